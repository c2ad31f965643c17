"""Gold aggregates and the operational queries over them.

Both tables come from one pass over silver: sums, counts and a bitmap of towers for each
hour and region. Bitmaps give exact distinct counts and can be united, so hours roll up to
days. Volumes and signals are summed as exact decimals and rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.contract import TOWER_FEED, FeedContract
from feedline.functions import exact_decimal, exact_sum, mean_half_away, sum_half_away

# Sums of ten billion values below this fit in a decimal with the contract's scale.
LARGEST_EXACT = 1e15

HOURLY_GRAIN = ("event_date", "event_hour", "region")
DAILY_GRAIN = ("event_date", "region")
HOURLY_COLUMNS = HOURLY_GRAIN + (
    "total_data_volume_mb", "avg_signal_strength", "measurement_count", "active_towers",
)
DAILY_COLUMNS = DAILY_GRAIN + (
    "total_data_volume_mb", "avg_signal_strength", "measurement_count", "active_towers",
    "anomalous_measurements",
)


def _beyond_decimals(volume: str = "data_volume_mb") -> Column:
    """Valid volumes too large for an exact sum; they are summed as doubles beside it."""
    return F.abs(volume) >= LARGEST_EXACT


def hourly_profile(silver: DataFrame, contract: FeedContract = TOWER_FEED, apart: tuple[str, ...] = ()) -> DataFrame:
    """Sums, counts and towers per event date, hour and region: what both gold tables are made of.

    Rows that differ in the columns ``apart`` are kept apart.

    Towers stand in one row for each range of 32,768 ids, as one bit each.
    """
    s = contract.exact_scale
    return silver.groupBy(*apart, *HOURLY_GRAIN, F.bitmap_bucket_number("tower_id").alias("tower_range")).agg(
        exact_sum(F.when(~_beyond_decimals(), F.col("data_volume_mb")), s).alias("volume"),
        F.sum(F.when(_beyond_decimals(), F.col("data_volume_mb"))).alias("vast_volume"),
        exact_sum("signal_strength", s).alias("signal"),
        F.count(F.lit(1)).alias("measurement_count"),
        F.count_if("is_volume_anomaly").alias("anomalous_measurements"),
        F.bitmap_construct_agg(F.bitmap_bit_position("tower_id")).alias("towers"),
    )


def _summary(profile: DataFrame, grain: tuple[str, ...], columns: tuple[str, ...], contract: FeedContract) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("volume", "vast_volume", "signal", "measurement_count", "anomalous_measurements")]
    ranges = profile.groupBy(*grain, "tower_range").agg(
        *sums, F.bitmap_count(F.bitmap_or_agg("towers")).alias("active_towers")
    )
    d = contract.report_decimals
    mean = mean_half_away(F.col("signal"), F.col("measurement_count"), contract.exact_scale, d)
    total = F.coalesce(sum_half_away(F.col("volume"), d), F.lit(0.0)) + F.coalesce("vast_volume", F.lit(0.0))
    return ranges.groupBy(*grain).agg(*sums, F.sum("active_towers").alias("active_towers")).withColumns(
        {"total_data_volume_mb": total, "avg_signal_strength": mean}
    ).select(*columns)


def hourly_of(profile: DataFrame, contract: FeedContract = TOWER_FEED) -> DataFrame:
    return _summary(profile, HOURLY_GRAIN, HOURLY_COLUMNS, contract)


def daily_of(profile: DataFrame, contract: FeedContract = TOWER_FEED, apart: tuple[str, ...] = ()) -> DataFrame:
    return _summary(profile, apart + DAILY_GRAIN, apart + DAILY_COLUMNS, contract)


def region_hourly_metrics(silver: DataFrame, contract: FeedContract = TOWER_FEED) -> DataFrame:
    """Volume, mean signal, rows and distinct towers per event date, hour and region."""
    return hourly_of(hourly_profile(silver, contract), contract)


def region_daily_summary(silver: DataFrame, contract: FeedContract = TOWER_FEED) -> DataFrame:
    """The hourly measures per event date and region, plus flagged rows."""
    return daily_of(hourly_profile(silver, contract), contract)


def approx_active_towers_hourly(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Hourly rows with a HyperLogLog++ estimate of distinct towers.

    The sketch is merged map-side and never grows with the rows of a group;
    the relative standard deviation ``rsd`` bounds its error.
    """
    return silver.groupBy(*HOURLY_GRAIN).agg(
        F.count(F.lit(1)).alias("measurement_count"),
        F.approx_count_distinct("tower_id", rsd).cast("bigint").alias("approx_active_towers"),
    )


def hourly_preview(hourly: DataFrame, n: int = 12) -> DataFrame:
    """The first ``n`` hourly rows in grain order (a top-n, planned as TakeOrdered)."""
    return hourly.orderBy(*HOURLY_GRAIN).limit(n)


def traffic_by(silver: DataFrame, column: str) -> DataFrame:
    """Traffic and signal by day and value of ``column``; NULL is a value of its own."""
    return silver.groupBy("event_date", column).agg(
        F.sum("data_volume_mb").alias("total_data_volume_mb"),
        F.avg("signal_strength").alias("avg_signal_strength"),
        F.count(F.lit(1)).alias("measurement_count"),
    )


def busiest_regions(daily: DataFrame, as_of: str = "2024-03-31") -> DataFrame:
    """Regions by volume since seven days before ``as_of`` (eight dates, no upper bound)."""
    since, volume = F.date_sub(F.to_date(F.lit(as_of)), 7), "total_data_volume_mb"
    exact = F.sum(F.when(~_beyond_decimals(volume), exact_decimal(volume, 2))).cast("double")
    vast = F.sum(F.when(_beyond_decimals(volume), F.col(volume)))
    total = F.coalesce(exact, F.lit(0.0)) + F.coalesce(vast, F.lit(0.0))
    return (
        daily.where(F.col("event_date") >= since)
        .groupBy("region").agg(total.alias("volume_7d"))
        .orderBy(F.col("volume_7d").desc())
    )


def degraded_signal_hours(hourly: DataFrame, threshold: float = -85.0) -> DataFrame:
    """Region hours whose rounded mean signal is below ``threshold``, worst first."""
    return (
        hourly.where(F.col("avg_signal_strength") < F.lit(threshold))
        .select("event_date", "event_hour", "region", "avg_signal_strength")
        .orderBy("avg_signal_strength")
    )


def hourly_daily_reconciliation(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Daily counts against the sum of hourly counts, per date and region."""
    sums = hourly.groupBy(*DAILY_GRAIN).agg(
        F.sum("measurement_count").alias("hourly_count_sum"),
        F.max("active_towers").alias("max_hourly_towers"),
    )
    return daily.join(sums, list(DAILY_GRAIN), "left").select(
        "event_date",
        "region",
        F.col("measurement_count").alias("daily_count"),
        F.coalesce("hourly_count_sum", F.lit(0)).cast("bigint").alias("hourly_count_sum"),
        F.col("max_hourly_towers").cast("bigint").alias("max_hourly_towers"),
        (F.col("measurement_count") == F.coalesce("hourly_count_sum", F.lit(0))).alias("matches"),
    )


def hourly_signal_heatmap(
    silver: DataFrame, first: str | None = None, last: str | None = None,
    contract: FeedContract = TOWER_FEED,
) -> DataFrame:
    """Mean signal per region and hour of day over silver rows in a date range."""
    rows = silver
    if first is not None:
        rows = rows.where(F.col("event_date") >= F.to_date(F.lit(first)))
    if last is not None:
        rows = rows.where(F.col("event_date") <= F.to_date(F.lit(last)))
    s = contract.exact_scale
    agg = rows.groupBy("region", "event_hour").agg(
        exact_sum("signal_strength", s).alias("_sig"),
        F.count(F.lit(1)).alias("measurement_count"),
        F.count_distinct("event_date").alias("days"),
    )
    return agg.select(
        "region",
        "event_hour",
        mean_half_away(F.col("_sig"), F.col("measurement_count"), s, contract.report_decimals).alias(
            "avg_signal_strength"
        ),
        F.col("measurement_count").cast("bigint").alias("measurement_count"),
        F.col("days").cast("bigint").alias("days"),
    )


def compare_summaries(published: DataFrame, trial: DataFrame) -> DataFrame:
    """Two daily summaries side by side; a side without the row has nulls."""
    measures = {
        "volume_mb": "total_data_volume_mb", "measurements": "measurement_count", "anomalies": "anomalous_measurements",
    }
    sides = [
        daily.select("event_date", "region", *[F.col(column).alias(f"{side}_{name}") for name, column in measures.items()])
        for side, daily in (("published", published), ("trial", trial))
    ]
    return sides[0].join(sides[1], ["event_date", "region"], "full").select(
        "event_date", "region", *[f"{side}_{name}" for name in measures for side in ("published", "trial")]
    )
