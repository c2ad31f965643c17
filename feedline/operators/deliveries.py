"""File-level operators over the delivery manifest.

A delivery is one landed file. Its name must follow the contract's naming
convention (which also carries the run date), its header must name every
required column, and when a path is uploaded again the latest upload replaces
the earlier ones. All of these read only the manifest, which holds one row
per file, never the file contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.contract import TOWER_FEED, FeedContract
from feedline.functions import base_name, folder_of, run_date_digits


def _latest_upload() -> Column:
    # Ordering of uploads of one path: latest modified_at, then higher delivery_id.
    return F.struct("modified_at", "delivery_id")


def redelivery_replacement(deliveries: DataFrame) -> DataFrame:
    """One row per file path: its current upload, upload count and superseded ids."""
    return (
        deliveries.groupBy("file_path")
        .agg(
            F.max_by("delivery_id", _latest_upload()).alias("current_delivery_id"),
            F.count(F.lit(1)).alias("uploads"),
            F.sort_array(F.collect_list("delivery_id")).alias("_ids"),
        )
        .select(
            "file_path",
            "current_delivery_id",
            "uploads",
            F.array_remove("_ids", F.col("current_delivery_id")).alias("superseded"),
        )
    )


def file_name_check(deliveries: DataFrame, contract: FeedContract = TOWER_FEED) -> DataFrame:
    """Name check of every landed file, with the run date its name carries."""
    name = base_name("file_path")
    digits = run_date_digits(name, contract.file_name_pattern)
    return deliveries.select(
        "delivery_id",
        "file_path",
        name.alias("base_name"),
        F.when(digits.isNotNull(), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        F.try_to_date(digits, contract.run_date_format).alias("run_date"),
    )


def header_columns(header_line: str | Column = "header_line") -> Column:
    col = F.col(header_line) if isinstance(header_line, str) else header_line
    return F.split(col, ",", -1)


def missing_columns(header: Column, contract: FeedContract = TOWER_FEED) -> Column:
    required = F.array(*[F.lit(c) for c in contract.required_columns])
    return F.filter(required, lambda c: ~F.array_contains(header, c))


def extra_columns(header: Column, contract: FeedContract = TOWER_FEED) -> Column:
    known = F.array(*[F.lit(c) for c in contract.required_columns + contract.optional_columns])
    return F.filter(
        header,
        lambda c: ~F.array_contains(known, c) & ~c.startswith(contract.private_prefix),
    )


def header_status(missing: Column, extra: Column) -> Column:
    return (
        F.when(F.size(missing) > 0, F.lit("FAIL"))
        .when(F.size(extra) > 0, F.lit("WARN"))
        .otherwise(F.lit("PASS"))
    )


def header_drift_check(deliveries: DataFrame, contract: FeedContract = TOWER_FEED) -> DataFrame:
    """Each delivered header against the required columns; order never matters."""
    header = header_columns()
    missing = missing_columns(header, contract)
    extra = extra_columns(header, contract)
    return deliveries.where(F.col("header_line").isNotNull()).select(
        "delivery_id",
        header_status(missing, extra).alias("status"),
        missing.alias("missing"),
        extra.alias("extra"),
    )


def delivery_checks(
    deliveries: DataFrame, contract: FeedContract = TOWER_FEED, each_current: bool = False
) -> DataFrame:
    """The manifest with every file-level verdict, one row per delivery.

    Adds ``base_name``, ``folder``, ``run_date_text`` (the name's digits),
    ``run_date``, ``name_status``, ``is_current``, ``header_status``,
    ``missing``, ``extra`` and ``is_processed`` (current, named correctly and
    with a header that names every required column).
    """
    if each_current:
        # Judge every upload on its own, as when it arrived.
        current = deliveries.select("delivery_id", F.lit(True).alias("is_current"))
    else:
        current = redelivery_replacement(deliveries).select(
            F.col("current_delivery_id").alias("delivery_id"), F.lit(True).alias("is_current")
        )
    name = base_name("file_path")
    digits = run_date_digits(name, contract.file_name_pattern)
    header = header_columns()
    missing = missing_columns(header, contract)
    extra = extra_columns(header, contract)
    has_header = F.col("header_line").isNotNull()
    named = digits.isNotNull()
    checked = (
        deliveries.join(current, "delivery_id", "left")
        .select(
            "delivery_id",
            "file_path",
            "size_bytes",
            "modified_at",
            "header_line",
            name.alias("base_name"),
            folder_of("file_path").alias("folder"),
            digits.alias("run_date_text"),
            F.try_to_date(digits, contract.run_date_format).alias("run_date"),
            F.when(named, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("name_status"),
            F.coalesce(F.col("is_current"), F.lit(False)).alias("is_current"),
            F.when(named & has_header, header_status(missing, extra)).alias("header_status"),
            F.when(named & has_header, missing).alias("missing"),
            F.when(named & has_header, extra).alias("extra"),
        )
    )
    return checked.withColumn(
        "is_processed",
        F.col("is_current") & (F.col("name_status") == "PASS")
        & F.coalesce(F.col("header_status") != "FAIL", F.lit(False)),
    )


def late_deliveries(checks: DataFrame, contract: FeedContract = TOWER_FEED) -> DataFrame:
    """Correctly named deliveries that landed after the run stopped waiting.

    The deadline of run date D is D + ``deadline_hours_after_run_date`` hours
    (06:00 UTC plus a four-hour wait, the day after D). Computed on epoch
    values so the session time zone plays no part.
    """
    deadline_s = F.unix_date("run_date").cast("bigint") * 86400 + F.lit(
        contract.deadline_hours_after_run_date * 3600
    )
    late_us = F.unix_micros("modified_at") - deadline_s * 1_000_000
    return checks.where(
        (F.col("name_status") == "PASS") & F.col("run_date").isNotNull() & (late_us > 0)
    ).select(
        "delivery_id",
        "file_path",
        "run_date",
        "modified_at",
        (late_us.cast("double") / 3.6e9).alias("hours_late"),
    )


def line_counts(readings: DataFrame) -> DataFrame:
    """Number of data lines per delivery (a partial aggregate, cheap to shuffle)."""
    return readings.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("lines"))


def delivery_status(
    checks: DataFrame,
    readings: DataFrame,
    first: str,
    last: str,
    contract: FeedContract = TOWER_FEED,
) -> DataFrame:
    """Present, empty or missing, per upload folder and run date in [first, last].

    The calendar comes from ``sequence`` exploded per folder, so the folder x
    date spine is generated, not joined. A path counts only when it equals the
    expected name exactly; its current upload decides the status.
    """
    folders = checks.select("folder").distinct()
    spine = folders.select(
        "folder",
        F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)))).alias("run_date"),
    ).withColumn(
        "file_path",
        F.concat(
            F.col("folder"),
            F.lit("/"),
            F.format_string(
                contract.file_name_template.replace("{date}", "%s"),
                F.date_format("run_date", contract.run_date_format),
            ),
        ),
    )
    current = (
        checks.where("is_current")
        .join(line_counts(readings), "delivery_id", "left")
        .select(
            "file_path",
            "delivery_id",
            F.col("modified_at").alias("arrived_at"),
            (
                (F.col("size_bytes") == 0)
                | F.col("header_line").isNull()
                | F.coalesce(F.col("lines"), F.lit(0)).__eq__(0)
            ).alias("is_empty"),
        )
    )
    return spine.join(current, "file_path", "left").select(
        "folder",
        "run_date",
        F.when(F.col("delivery_id").isNull(), F.lit("missing"))
        .when(F.col("is_empty"), F.lit("empty"))
        .otherwise(F.lit("present"))
        .alias("status"),
        "delivery_id",
        "arrived_at",
    )
