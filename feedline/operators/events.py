"""Validation events as rows.

Each check of each delivery becomes one event with ``check``, ``status`` and
a ``details`` map of text values (lists as JSON arrays). The events of a run
are a union of small per-check frames keyed by delivery, so one plan covers
any number of deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("run_date", T.StringType()),
    T.StructField("delivery_id", T.LongType()),
    T.StructField("check", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("details", T.MapType(T.StringType(), T.StringType())),
])



def _empty() -> Column:
    return F.create_map().cast("map<string,string>")


def _text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def _details(**pairs: Column) -> Column:
    if not pairs:
        return _empty()
    items = []
    for k, v in pairs.items():
        items += [F.lit(k), v]
    return F.create_map(*items)


def _event(df: DataFrame, check: str, status: Column, details: Column) -> DataFrame:
    return df.select(
        F.col("run_date_text").alias("run_date"),
        "delivery_id",
        F.lit(check).alias("check"),
        status.alias("status"),
        details.alias("details"),
    )


def misnamed_for(run_dates: list[str] | None) -> Column:
    """Misnamed files whose digits still begin with one of ``run_dates``; all misnamed files for None."""
    misnamed = F.col("name_status") == "FAIL"
    if run_dates is None:
        return misnamed
    return misnamed & F.substring(F.regexp_replace("base_name", "[^0-9]", ""), 1, 8).isin(run_dates)


def validation_events(batch, run_id: str, ts, include_misnamed: bool = False) -> DataFrame:
    """Every event of one run over the batch's current deliveries.

    ``batch`` is a ``FeedBatch``; deliveries of its run dates (or all) are
    covered, and misnamed files that show one of these dates (with ``include_misnamed``,
    all misnamed files). Order of checks per delivery: file naming, header, rejected
    reasons, row checks, then either the gate failure or the three dataset
    checks.
    """
    current = batch.checks.where("is_current")
    if batch.run_dates is not None and not batch.each_current:
        in_dates = F.col("run_date_text").isin(batch.run_dates)
        current = current.where(in_dates | misnamed_for(None if include_misnamed else batch.run_dates))
    dates = batch.checks.select("delivery_id", "run_date_text")
    naming = _event(current, "file_naming", F.col("name_status"), _details(file=F.col("base_name")))
    headed = current.where((F.col("name_status") == "PASS") & F.col("header_line").isNotNull())
    header = _event(
        headed, "schema_columns", F.col("header_status"),
        F.when(F.col("header_status") == "FAIL",
               _details(missing=F.to_json("missing"), extra=F.to_json("extra")))
        .when(F.col("header_status") == "WARN", _details(extra=F.to_json("extra")))
        .otherwise(_empty()),
    )
    rejected = _event(
        batch.reject_counts.join(dates, "delivery_id"), "row_checks", F.lit("REJECTED"),
        _details(reason=F.col("reason"), rows=_text("rows")),
    )
    rows = _event(
        batch.row_summary.join(dates, "delivery_id"), "row_checks", F.col("status"),
        _details(total_rows=_text("total_rows"), rejected_rows=_text("rejected_rows")),
    )
    gate_failed = _event(
        batch.gate.where(~F.col("passed")).join(dates, "delivery_id"), "rejected_fraction", F.lit("FAIL"),
        _details(
            fraction=_text(F.round("fraction", 3)),
            threshold=F.lit(str(batch.contract.max_rejected_fraction)),
        ),
    )
    dup = _event(batch.duplicates.join(dates, "delivery_id"), "duplicates", F.col("status"),
                 _details(duplicate_rows=_text("duplicate_rows")))
    multi = _event(batch.multi_region.join(dates, "delivery_id"), "tower_region_consistency", F.col("status"),
                   _details(towers_in_multiple_regions=_text("towers_in_multiple_regions")))
    anom = _event(batch.anomalies.join(dates, "delivery_id"), "volume_anomaly_zscore", F.col("status"),
                  _details(anomalous_rows=_text("anomalous_rows"), threshold=_text("threshold")))
    events = naming
    for part in (header, rejected, rows, gate_failed, dup, multi, anom):
        events = events.unionByName(part)
    return events.select(
        F.lit(run_id).alias("run_id"),
        F.lit(ts).cast("timestamp").alias("ts"),
        "run_date", "delivery_id", "check", "status", "details",
    )
