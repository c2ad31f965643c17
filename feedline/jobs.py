"""Ready-to-run jobs: each takes a session and the folder holding the feed's
tables (``deliveries``, ``readings``, ``towers``, ``corrections`` as Parquet)
and returns a DataFrame. Parameters have the defaults an operations team uses.

Jobs whose purpose is to write (loads, rebuilds, repairs) live in
``feedline.plans.daily`` and are exposed here with the same signature; they
write under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.contract import TOWER_FEED, FeedContract
from feedline.operators import audit, deliveries as dlv, gold, master, monitoring, refine, revisions, rows, trends
from feedline.plans.feed import FeedBatch
from feedline.sources.landing import read_landing_tables, read_table

DEFAULT_FIRST_RUN_DATE = "2024-03-01"
DEFAULT_LAST_RUN_DATE = "2024-03-31"


def batch(spark: SparkSession, folder: str, **kwargs) -> FeedBatch:
    return FeedBatch(read_landing_tables(spark, folder), **kwargs)


# ---- file-level -------------------------------------------------------------

def file_name_check(spark: SparkSession, folder: str) -> DataFrame:
    return dlv.file_name_check(read_landing_tables(spark, folder).deliveries, TOWER_FEED)


def header_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    return dlv.header_drift_check(read_landing_tables(spark, folder).deliveries, TOWER_FEED)


def redelivery_replacement(spark: SparkSession, folder: str) -> DataFrame:
    return dlv.redelivery_replacement(read_landing_tables(spark, folder).deliveries)


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return dlv.late_deliveries(batch(spark, folder).checks, TOWER_FEED)


def delivery_status(
    spark: SparkSession, folder: str,
    first: str = DEFAULT_FIRST_RUN_DATE, last: str = DEFAULT_LAST_RUN_DATE,
) -> DataFrame:
    b = batch(spark, folder)
    return dlv.delivery_status(b.checks, b.landing.readings, first, last, TOWER_FEED)


# ---- row-level --------------------------------------------------------------

def typed_readings(spark: SparkSession, folder: str) -> DataFrame:
    return rows.typed_readings(read_landing_tables(spark, folder).readings)


def reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return rows.reject_reasons(batch(spark, folder).annotated)


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    return batch(spark, folder).quarantine


def valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    return batch(spark, folder).valid


def row_check_summary(spark: SparkSession, folder: str) -> DataFrame:
    return batch(spark, folder).row_summary


def reject_counts_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    return batch(spark, folder).reject_counts


def rejected_fraction_gate(spark: SparkSession, folder: str, threshold: float = 0.10) -> DataFrame:
    return batch(spark, folder, contract=TOWER_FEED.with_threshold(threshold)).gate


# ---- dataset checks ---------------------------------------------------------

def duplicate_surplus_count(spark: SparkSession, folder: str) -> DataFrame:
    return batch(spark, folder).duplicates


def multi_region_towers(spark: SparkSession, folder: str) -> DataFrame:
    return batch(spark, folder).multi_region


def region_volume_stats(spark: SparkSession, folder: str) -> DataFrame:
    return batch(spark, folder).stats


def volume_anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    return batch(spark, folder).flagged.select("delivery_id", "line_no", "z", "is_volume_anomaly")


def anomaly_count(spark: SparkSession, folder: str) -> DataFrame:
    return batch(spark, folder).anomalies


# ---- refinement -------------------------------------------------------------

def event_time_fields(spark: SparkSession, folder: str) -> DataFrame:
    return refine.event_time_fields(batch(spark, folder).valid)


def dedup_measurements(spark: SparkSession, folder: str) -> DataFrame:
    return batch(spark, folder).survivors


def silver_table(spark: SparkSession, folder: str) -> DataFrame:
    """Silver computed in one plan from every delivery, without writing."""
    return batch(spark, folder).silver


def duplicate_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_key_conflicts(batch(spark, folder).valid)


def run_event_date_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return audit.run_event_date_pairs(batch(spark, folder).valid)


def late_rows_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return audit.late_rows_by_delivery(batch(spark, folder).valid)


def touched_event_dates(spark: SparkSession, folder: str, run_dates: list[str] | None = None) -> DataFrame:
    b = batch(spark, folder)
    return audit.touched_event_dates(b.checks, b.landing.readings, run_dates)


# ---- gold -------------------------------------------------------------------

def region_hourly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return gold.region_hourly_metrics(batch(spark, folder).silver)


def region_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return gold.region_daily_summary(batch(spark, folder).silver)


def hourly_preview(spark: SparkSession, folder: str, n: int = 12) -> DataFrame:
    return gold.hourly_preview(region_hourly_metrics(spark, folder), n)


def busiest_regions(spark: SparkSession, folder: str, as_of: str = "2024-03-31") -> DataFrame:
    return gold.busiest_regions(region_daily_summary(spark, folder), as_of)


def degraded_signal_hours(spark: SparkSession, folder: str, threshold: float = -85.0) -> DataFrame:
    return gold.degraded_signal_hours(region_hourly_metrics(spark, folder), threshold)


def hourly_daily_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    silver = batch(spark, folder).silver
    return gold.hourly_daily_reconciliation(
        gold.region_hourly_metrics(silver), gold.region_daily_summary(silver)
    )


def daily_report_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's regional report as first issued and as it stands after late files, rows and re-uploads."""
    uploads = batch(spark, folder, each_current=True)
    return revisions.report_revisions(uploads.flagged, revisions.upload_intervals(uploads.landing.deliveries))


def hourly_signal_heatmap(
    spark: SparkSession, folder: str, first: str | None = None, last: str | None = None
) -> DataFrame:
    return gold.hourly_signal_heatmap(batch(spark, folder).silver, first, last)


def approx_active_towers_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return gold.approx_active_towers_hourly(batch(spark, folder).silver)


def flagged_volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    return audit.flagged_volume_spikes(batch(spark, folder))


# ---- audits and trends -------------------------------------------------------

def rejected_fraction_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.rejected_fraction_trend(batch(spark, folder).gate)


def reject_reason_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.reject_reason_trend(batch(spark, folder).annotated)


def sampled_reject_share(spark: SparkSession, folder: str, fraction: float = 0.05, seed: int = 7) -> DataFrame:
    return trends.sampled_reject_share(batch(spark, folder).annotated, fraction, seed)


def bronze_silver_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return audit.bronze_silver_reconciliation(batch(spark, folder))


def collector_health(
    spark: SparkSession, folder: str,
    first: str = DEFAULT_FIRST_RUN_DATE, last: str = DEFAULT_LAST_RUN_DATE,
) -> DataFrame:
    return audit.collector_health(batch(spark, folder), first, last)


def delivery_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return audit.delivery_quality_scorecard(batch(spark, folder))


def tower_region_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return master.tower_region_mismatch(batch(spark, folder).silver, read_table(spark, folder, "towers"))


def unregistered_towers(spark: SparkSession, folder: str) -> DataFrame:
    return master.unregistered_towers(batch(spark, folder).silver, read_table(spark, folder, "towers"))


def tower_outages(
    spark: SparkSession, folder: str, minutes: float = 60, as_of: str = "2024-04-01T00:00:00Z"
) -> DataFrame:
    return monitoring.tower_outages(batch(spark, folder).silver, minutes, as_of)


def outage_causes(
    spark: SparkSession, folder: str, minutes: float = 60, as_of: str = "2024-04-01T00:00:00Z",
    first: str = DEFAULT_FIRST_RUN_DATE, last: str = DEFAULT_LAST_RUN_DATE,
) -> DataFrame:
    """For each tower outage, whether the feed lost the readings or the tower itself fell silent."""
    from feedline.plans.sizing import materialize

    b = batch(spark, folder)
    outages, _ = materialize(monitoring.tower_outages(b.silver, minutes, as_of), "outages")
    current = b.checks.where("is_current").select("delivery_id", "folder")
    lines = rows.typed_readings(b.landing.readings).join(current, "delivery_id", "left_semi")
    sources = b.valid.select("tower_id", "delivery_id").distinct().join(current, "delivery_id")
    status = dlv.delivery_status(b.checks, b.landing.readings, first, last, TOWER_FEED)
    return monitoring.outage_causes(outages, lines, sources.select("tower_id", "folder").distinct(), status, as_of)


# ---- warehouse jobs -----------------------------------------------------------

def _fresh_warehouse(spark: SparkSession):
    from feedline.plans.sizing import scratch_folder
    from feedline.plans.warehouse import Warehouse

    return Warehouse.apart(scratch_folder(spark, "warehouse"))


def _full_load(spark: SparkSession, folder: str, **kwargs):
    from feedline.plans.daily import load_run_dates

    landing = read_landing_tables(spark, folder)
    warehouse = _fresh_warehouse(spark)
    result = load_run_dates(spark, landing, warehouse, **kwargs)
    return landing, warehouse, result


def _dates(values) -> list:
    from datetime import date

    return [date.fromisoformat(v) if isinstance(v, str) else v for v in values]


def bronze_ingest(spark: SparkSession, folder: str, run_dates: list[str] | None = None) -> DataFrame:
    """Land the deliveries of ``run_dates`` (default all) in bronze and return bronze."""
    from feedline.plans.daily import LoadResult, flush_row_counts, land_bronze, run_dates_of
    from feedline.plans.warehouse import read_layer

    landing = read_landing_tables(spark, folder)
    warehouse = _fresh_warehouse(spark)
    dates = run_dates_of(landing) if run_dates is None else run_dates
    batch_ = FeedBatch(landing, run_dates=dates)
    result = LoadResult("bronze", dates, [])
    land_bronze(spark, batch_, warehouse, "bronze", result)
    flush_row_counts(spark, warehouse, result)
    return read_layer(spark, warehouse.bronze).select(
        "delivery_id", "line_no", "tower_id", "region", "timestamp", "signal_strength",
        "data_volume_mb", "_source_file", "_ingested_at", "_run_date",
    )


def raw_to_gold_daily_run(spark: SparkSession, folder: str, run_dates: list[str] | None = None) -> DataFrame:
    """The daily run over ``run_dates`` (default all): daily gold of the touched event dates."""
    from feedline.plans.warehouse import read_layer

    _, warehouse, result = _full_load(spark, folder, run_dates=run_dates)
    return read_layer(spark, warehouse.gold_daily).where(
        F.col("event_date").isin(_dates(result.event_dates))
    ).select(*gold.DAILY_COLUMNS)


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivery and return the silver table as written."""
    from feedline.plans.warehouse import read_layer

    _, warehouse, _ = _full_load(spark, folder)
    return read_layer(spark, warehouse.silver).select(*refine.SILVER_COLUMNS)


def gold_build(spark: SparkSession, folder: str, event_dates: list[str] | None = None) -> DataFrame:
    """Rebuild gold and reports for ``event_dates`` (default every silver date) from silver."""
    from feedline.plans.daily import LoadResult, flush_row_counts, refresh_gold, write_reports
    from feedline.plans.warehouse import read_layer

    _, warehouse, result = _full_load(spark, folder)
    silver = read_layer(spark, warehouse.silver)
    dates = _dates(event_dates) if event_dates is not None else sorted(
        r[0] for r in silver.select("event_date").distinct().collect()
    )
    rebuilt = LoadResult(f"{result.run_id}-gold", [], dates)
    refresh_gold(spark, warehouse, dates, TOWER_FEED, rebuilt.run_id, rebuilt)
    write_reports(spark, warehouse, dates)
    flush_row_counts(spark, warehouse, rebuilt)
    return read_layer(spark, warehouse.gold_daily).where(F.col("event_date").isin(dates)).select(
        *gold.DAILY_COLUMNS
    )


def daily_csv_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load everything, write the reports, and read every report line back."""
    from feedline.plans.reports import read_reports

    _, warehouse, _ = _full_load(spark, folder)
    return read_reports(spark, warehouse)


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of each layer's non-empty partitions, as observed by a full load's writes."""
    from feedline.plans.warehouse import read_row_counts

    _, warehouse, result = _full_load(spark, folder)
    return (
        read_row_counts(spark, warehouse)
        .where((F.col("run_id") == result.run_id) & (F.col("rows") > 0))
        .select("layer", "partition", "rows")
    )


def validation_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """The validation events appended by one full load."""
    from feedline.plans.warehouse import read_events

    _, warehouse, result = _full_load(spark, folder)
    return read_events(spark, warehouse).where(F.col("run_id") == result.run_id)


def backfill_run_dates(
    spark: SparkSession, folder: str,
    first: str = DEFAULT_FIRST_RUN_DATE, last: str = DEFAULT_LAST_RUN_DATE,
) -> DataFrame:
    """Load a range of run dates in one job and report each date's outcome."""
    from feedline.plans.backfill import backfill

    return backfill(spark, read_landing_tables(spark, folder), _fresh_warehouse(spark), first, last)


def catch_up_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Load what the logged daily runs have loaded, then the run dates of the deliveries they missed.

    Returns the missed deliveries.
    """
    from feedline.plans.backfill import catch_up, find_unloaded
    from feedline.plans.daily import load_run_dates
    from feedline.sources.landing import Landing

    landing, task_runs = read_landing_tables(spark, folder), read_table(spark, folder, "task_runs")
    missed = find_unloaded(spark, landing, task_runs)
    warehouse = _fresh_warehouse(spark)
    known = landing.deliveries.join(missed, "delivery_id", "left_anti")
    load_run_dates(spark, Landing(known, landing.readings), warehouse)
    return catch_up(spark, landing, warehouse, task_runs, unloaded=missed)


def adopt_feed_column(spark: SparkSession, folder: str, column: str = "cell_band") -> DataFrame:
    """Load everything, take ``column`` into bronze and silver, and report traffic by day and its values."""
    from feedline.plans.adoption import adopt_columns
    from feedline.plans.warehouse import read_layer

    _, warehouse, _ = _full_load(spark, folder)
    wider = adopt_columns(spark, read_landing_tables(spark, folder, TOWER_FEED.with_column(column)), warehouse)
    return gold.traffic_by(read_layer(spark, wider.silver), column)


def restart_after_failed_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a full load after silver, rerun it, and count every table."""
    from feedline.plans.backfill import restart_drill

    return restart_drill(spark, read_landing_tables(spark, folder), _fresh_warehouse(spark))


def withdraw_bad_delivery(spark: SparkSession, folder: str, delivery_ids: list[int] | None = None) -> DataFrame:
    """Load everything, withdraw ``delivery_ids`` and return the rebuilt daily rows of the touched dates.

    Without ids, the accepted delivery with the highest rejected share (ties
    to the lower id) is withdrawn: the one a team would suspect first.
    """
    from feedline.plans.repairs import withdraw_deliveries
    from feedline.plans.warehouse import read_layer

    landing, warehouse, _ = _full_load(spark, folder)
    if delivery_ids is None:
        b = FeedBatch(landing, keep_lines=False)
        worst = b.gate.where("passed").orderBy(F.col("fraction").desc_nulls_last(), "delivery_id").limit(1)
        delivery_ids = [r[0] for r in worst.select("delivery_id").collect()]
    result = withdraw_deliveries(spark, landing, warehouse, delivery_ids)
    return read_layer(spark, warehouse.gold_daily).where(
        F.col("event_date").isin(_dates(result.event_dates))
    ).select(*gold.DAILY_COLUMNS)


def late_correction_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Load everything, merge the late corrections, and return silver after the merge."""
    from feedline.plans.repairs import merge_corrections
    from feedline.plans.warehouse import read_layer

    landing, warehouse, _ = _full_load(spark, folder)
    merge_corrections(spark, landing, warehouse, read_table(spark, folder, "corrections"))
    return read_layer(spark, warehouse.silver).select(*refine.SILVER_COLUMNS)


def quarantine_replay(
    spark: SparkSession, folder: str, signal_min: float = -120.0, signal_max: float = -30.0
) -> DataFrame:
    """Load everything, replay quarantined rows under the given signal bounds, return those published."""
    from feedline.plans.repairs import replay_quarantine

    landing, warehouse, _ = _full_load(spark, folder)
    return replay_quarantine(spark, landing, warehouse, signal_min, signal_max)


def catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load everything, and list the partitions of the tables by which users find the layers."""
    from feedline.plans.catalog import list_partitions

    _, warehouse, _ = _full_load(spark, folder)
    return list_partitions(spark, warehouse)


def small_file_compaction(spark: SparkSession, folder: str, layer: str = "bronze") -> DataFrame:
    """Load everything, compact ``layer`` ('bronze' or 'silver') and return rows per partition."""
    from feedline.plans.compaction import compact_layer

    _, warehouse, _ = _full_load(spark, folder)
    return compact_layer(spark, warehouse, layer)


def dq_alarm_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms from the validation events of every current delivery."""
    from datetime import datetime, timezone

    from feedline.operators.events import validation_events
    from feedline.operators.monitoring import dq_alarms

    events = validation_events(batch(spark, folder), "alarms", datetime.now(timezone.utc), True)
    return dq_alarms(events)


def gold_publish_sla(spark: SparkSession, folder: str, due_hours_after_event_date: int = 36) -> DataFrame:
    """Per event date: when its gold can be final and whether that misses the due time."""
    from feedline.operators.monitoring import gold_publish_sla as sla

    return sla(batch(spark, folder), due_hours_after_event_date)


def quality_settings_trial(
    spark: SparkSession, folder: str, trial: FeedContract = TOWER_FEED.with_threshold(0.5)
) -> DataFrame:
    """The published daily summary beside the one that bronze would give under the ``trial`` settings."""
    from feedline.plans.daily import bronze_landing
    from feedline.plans.warehouse import read_layer

    landing, warehouse, _ = _full_load(spark, folder)
    rebuilt = FeedBatch(bronze_landing(spark, landing, warehouse), trial).silver
    return gold.compare_summaries(read_layer(spark, warehouse.gold_daily), gold.region_daily_summary(rebuilt, trial))
