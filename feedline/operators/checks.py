"""Delivery-level quality checks: row-check summary, the rejected-fraction
gate and the dataset checks on valid rows (duplicates, towers in several
regions, volume statistics and the z-score outlier flag).

Every check is keyed by delivery, so one plan checks any number of deliveries.
The statistics are aggregates joined back, not windows: a window would put a
whole delivery and region into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.contract import TOWER_FEED, FeedContract
from feedline.functions import trim_spaces


def delivery_region_profile(annotated: DataFrame) -> DataFrame:
    """One pass over checked rows, grouped by delivery, valid rows' region and reason.

    Valid rows group by trimmed region (reason ''); rejected rows by reason
    (region NULL). From this small table come the row-check counts, the
    rejected counts per reason, the gate and the volume statistics.
    """
    valid = F.col("is_valid")
    vol = F.when(valid, F.col("data_volume_mb_t"))
    return annotated.groupBy(
        "delivery_id",
        F.when(valid, trim_spaces("region")).alias("region"),
        F.col("reason"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~valid).alias("rejected_rows"),
        F.avg(vol).alias("mean_volume"),
        F.stddev_samp(vol).alias("stddev_volume"),
    )


def row_check_summary(processed: DataFrame, profile: DataFrame) -> DataFrame:
    """Total and rejected rows per processed delivery, PASS at zero rejects else WARN.

    ``processed`` holds the processed deliveries' manifest rows, so a delivery
    with a header and no data lines still gets a row with zero counts.
    """
    counts = profile.groupBy("delivery_id").agg(
        F.sum("rows").alias("total_rows"), F.sum("rejected_rows").alias("rejected_rows")
    )
    return processed.select("delivery_id", "run_date").join(counts, "delivery_id", "left").select(
        "delivery_id",
        "run_date",
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows"),
        F.when(F.coalesce("rejected_rows", F.lit(0)) == 0, F.lit("PASS"))
        .otherwise(F.lit("WARN"))
        .alias("status"),
    )


def rejected_fraction_gate(summary: DataFrame, contract: FeedContract = TOWER_FEED) -> DataFrame:
    """Fraction of rejected rows and whether the delivery may be published.

    Fails exactly when the fraction is strictly above the threshold; an empty
    delivery has a NULL fraction and passes.
    """
    fraction = F.try_divide(F.col("rejected_rows").cast("double"), F.col("total_rows").cast("double"))
    return summary.select(
        "delivery_id",
        "run_date",
        "total_rows",
        "rejected_rows",
        fraction.alias("fraction"),
        (~F.coalesce(fraction > F.lit(contract.max_rejected_fraction), F.lit(False))).alias("passed"),
    )


def reject_counts_by_reason(profile: DataFrame, processed: DataFrame) -> DataFrame:
    """Rejected rows per delivery and distinct reason string (from the profile)."""
    return (
        profile.where(F.col("reason") != "")
        .groupBy("delivery_id", "reason").agg(F.sum("rows").cast("bigint").alias("rows"))
        .join(processed.select("delivery_id", "run_date"), "delivery_id")
        .select("delivery_id", "run_date", "reason", "rows")
    )


def region_volume_stats(profile: DataFrame, accepted: DataFrame) -> DataFrame:
    """Mean and sample deviation of volume per accepted delivery and trimmed region."""
    return profile.where(F.col("region").isNotNull()).join(
        accepted.select("delivery_id"), "delivery_id", "left_semi"
    ).select("delivery_id", "region", "rows", "mean_volume", "stddev_volume")


def zscore(volume: str, mean: str, stddev: str):
    sigma = F.col(stddev)
    return F.when(sigma > 0, (F.col(volume) - F.col(mean)) / sigma)


def flag_volume_anomalies(valid: DataFrame, stats: DataFrame, contract: FeedContract = TOWER_FEED) -> DataFrame:
    """Join each valid row to its delivery-and-region statistics and flag outliers.

    ``is_volume_anomaly`` is true when sigma > 0 and |z| > threshold, never
    NULL; no row is dropped. The inner join also keeps only rows of the
    deliveries present in ``stats``, that is, accepted ones.
    """
    z = zscore("data_volume_mb", "mean_volume", "stddev_volume")
    return (
        valid.join(stats.select("delivery_id", "region", "mean_volume", "stddev_volume"),
                   ["delivery_id", "region"], "inner")
        .withColumn("z", z)
        .withColumn("is_volume_anomaly", F.coalesce(F.abs(F.col("z")) > F.lit(contract.anomaly_zscore), F.lit(False)))
    )


def key_profile(flagged: DataFrame, contract: FeedContract = TOWER_FEED) -> DataFrame:
    """Distinct measurement keys, their copies and flagged copies per delivery, tower and region.

    The duplicate, multi-region and anomaly checks all follow from this small
    table, so the valid rows are shuffled once for the three of them.
    """
    per_key = flagged.groupBy("delivery_id", *contract.key).agg(
        F.count(F.lit(1)).alias("copies"), F.count_if("is_volume_anomaly").alias("flagged")
    )
    return per_key.groupBy("delivery_id", "tower_id", "region").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("copies").alias("copies"), F.sum("flagged").alias("flagged")
    )


def duplicate_surplus_count(keys: DataFrame, accepted: DataFrame) -> DataFrame:
    """Surplus copies of measurement keys within each accepted delivery."""
    counts = keys.groupBy("delivery_id").agg(
        F.sum("copies").alias("rows"), F.sum("keys").alias("distinct_keys")
    )
    return accepted.select("delivery_id").join(counts, "delivery_id", "left").select(
        "delivery_id",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_keys", F.lit(0))).cast("bigint").alias("duplicate_rows"),
    ).withColumn("status", F.when(F.col("duplicate_rows") > 0, "WARN").otherwise("PASS"))


def multi_region_towers(keys: DataFrame, accepted: DataFrame) -> DataFrame:
    """Towers reporting from two or more distinct (trimmed) regions within a delivery."""
    towers = (
        keys.groupBy("delivery_id", "tower_id").agg(F.count_distinct("region").alias("regions"))
        .where(F.col("regions") > 1)
        .groupBy("delivery_id").agg(F.count(F.lit(1)).alias("n"))
    )
    return accepted.select("delivery_id").join(towers, "delivery_id", "left").select(
        "delivery_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("towers_in_multiple_regions"),
    ).withColumn("status", F.when(F.col("towers_in_multiple_regions") > 0, "WARN").otherwise("PASS"))


def anomaly_count(keys: DataFrame, accepted: DataFrame, contract: FeedContract = TOWER_FEED) -> DataFrame:
    """Volume outliers per accepted delivery, with the threshold used."""
    counts = keys.groupBy("delivery_id").agg(F.sum("flagged").alias("n"))
    return accepted.select("delivery_id").join(counts, "delivery_id", "left").select(
        "delivery_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("anomalous_rows"),
        F.lit(float(contract.anomaly_zscore)).alias("threshold"),
    ).withColumn("status", F.when(F.col("anomalous_rows") > 0, "WARN").otherwise("PASS"))
