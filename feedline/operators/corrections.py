"""Late corrections to published readings, merged into silver by key.

Per measurement key only the latest correction counts (issued_at, then the
higher correction_id); repeated identical rows count once. A delete removes
the key, an upsert replaces signal and volume or inserts the key. An upsert
that would break a row rule is ignored and leaves the key as it was.

The merge is a full outer join of silver with one effective correction per
key, so it shuffles by key once and never broadcasts either side blindly.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.contract import TOWER_FEED, FeedContract
from feedline.functions import trim_spaces
from feedline.operators.refine import SILVER_COLUMNS, event_time_columns

CORRECTIONS_SOURCE = "corrections"


def effective_corrections(corrections: DataFrame, contract: FeedContract = TOWER_FEED) -> DataFrame:
    """The winning correction per key, with ``applies`` false for an invalid upsert."""
    keyed = corrections.select(
        "correction_id", "issued_at", "tower_id", trim_spaces("region").alias("region"),
        "unix_timestamp", "action", "signal_strength", "data_volume_mb",
    ).distinct()
    order = F.struct("issued_at", "correction_id")
    latest = keyed.groupBy(*contract.key).agg(
        F.max_by(F.struct("correction_id", "issued_at", "action", "signal_strength", "data_volume_mb"), order)
        .alias("c")
    ).select(*contract.key, "c.*")
    valid_upsert = (
        F.col("signal_strength").between(*contract.field("signal_strength").limits)
        & F.col("data_volume_mb").between(*contract.field("data_volume_mb").limits)
        & F.col("unix_timestamp").between(*contract.field("timestamp").limits)
        & (F.col("region") != "")
        & F.col("tower_id").isNotNull()
    )
    applies = (F.col("action") == "delete") | ((F.col("action") == "upsert") & F.coalesce(valid_upsert, F.lit(False)))
    return latest.withColumn("applies", applies)


def apply_corrections(
    silver: DataFrame, corrections: DataFrame, contract: FeedContract = TOWER_FEED,
    applied_at: datetime | None = None,
) -> DataFrame:
    """Silver after merging ``corrections`` (raw correction rows)."""
    eff = effective_corrections(corrections, contract).where("applies").select(
        *contract.key,
        F.col("action").alias("_action"),
        F.col("signal_strength").alias("_sig"),
        F.col("data_volume_mb").alias("_vol"),
    )
    merged = silver.join(eff, list(contract.key), "full_outer")
    upsert = F.col("_action") == "upsert"
    existing = F.col("event_ts").isNotNull()
    stamp = F.lit(applied_at).cast("timestamp") if applied_at else F.current_timestamp()
    kept = merged.where(F.col("_action").isNull() | upsert)
    times = dict(zip(("event_ts", "event_date", "event_hour"), event_time_columns()))
    return kept.select(
        "tower_id", "region", "unix_timestamp",
        F.when(upsert, F.col("_sig")).otherwise(F.col("signal_strength")).alias("signal_strength"),
        F.when(upsert, F.col("_vol")).otherwise(F.col("data_volume_mb")).alias("data_volume_mb"),
        F.when(existing, F.col("is_volume_anomaly")).otherwise(F.lit(False)).alias("is_volume_anomaly"),
        F.coalesce(F.col("event_ts"), times["event_ts"]).alias("event_ts"),
        F.coalesce(F.col("event_date"), times["event_date"]).alias("event_date"),
        F.coalesce(F.col("event_hour"), times["event_hour"]).alias("event_hour"),
        F.when(upsert, F.lit(CORRECTIONS_SOURCE)).otherwise(F.col("_source_file")).alias("_source_file"),
        F.when(upsert, stamp).otherwise(F.col("_ingested_at")).alias("_ingested_at"),
        *contract.optional_columns,
    ).select(*SILVER_COLUMNS, *contract.optional_columns)


def correction_event_dates(corrections: DataFrame) -> DataFrame:
    """UTC dates of the corrected keys: the silver and gold partitions a merge touches."""
    return corrections.select(event_time_columns()[1]).distinct()


def corrections_on(corrections: DataFrame, event_dates: list) -> DataFrame:
    """Corrections whose keys fall on ``event_dates``."""
    return corrections.where(event_time_columns()[1].isin(event_dates))
