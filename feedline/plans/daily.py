"""Loads, rebuilds and repairs of the warehouse.

``load_run_dates`` is the daily entry point: it lands the current, correctly
named deliveries of the given run dates in bronze, checks them, writes the
quarantine and the validation events, then rebuilds silver for every event
date those deliveries touch now or touched before, and gold and the CSV
reports for the same dates. Loading one date or a whole range is the same
plan; reruns and any order of loading give the same tables.

A load judges its own deliveries only and keeps their valid readings, outliers marked, in
the ``judged`` state table. Silver is rebuilt per event date from the kept readings of every
run date that contributes to it (recorded in ``pairs``), so rows that cross midnight or arrive
days late land in the right partition and are never lost when a neighbouring day is reloaded,
and no delivery's lines are parsed or its volume statistics computed a second time.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.contract import TOWER_FEED, FeedContract
from feedline.operators import gold, refine
from feedline.operators.corrections import apply_corrections, corrections_on
from feedline.operators.events import misnamed_for, validation_events
from feedline.plans.feed import LINEAGE, FeedBatch
from feedline.plans.journal import COMPLETE, Journal
from feedline.plans.sizing import materialize, rows_per_task
from feedline.plans.warehouse import (
    Warehouse,
    append_events,
    clear_partitions,
    log_row_counts,
    read_corrections,
    read_layer,
    read_rejudged,
    read_withdrawn,
    replace_partitions,
)
from feedline.sources.landing import Landing

log = logging.getLogger(__name__)

STAGES = ("bronze", "quarantine", "events", "silver", "gold", "reports")


class LoadInterrupted(RuntimeError):
    """Raised by a load told to stop after a stage (recovery drills)."""


class DeliveriesFailed(RuntimeError):
    """Some deliveries failed a file, header or gate check; the others were published."""

    def __init__(self, failed: list[dict]):
        super().__init__(f"{len(failed)} deliveries failed their checks: {failed[:5]}")
        self.failed = failed


@dataclass
class LoadResult:
    run_id: str
    run_dates: list[str]
    event_dates: list
    failed: list[dict] = field(default_factory=list)
    row_counts: dict[str, dict[str, int]] = field(default_factory=dict)

    @property
    def ok(self) -> bool:
        return not self.failed


def run_dates_of(landing: Landing, contract: FeedContract = TOWER_FEED) -> list[str]:
    """Run dates named by the landing's correctly named deliveries (a small, calendar-sized list)."""
    b = FeedBatch(landing, contract, materialize=False)
    rows = b.checks.where(F.col("name_status") == "PASS").select("run_date_text").distinct().collect()
    return sorted(r[0] for r in rows)


def bronze_landing(
    spark: SparkSession, landing: Landing, warehouse: Warehouse, run_dates: list[str] | None = None
) -> Landing:
    """The bronze layer seen as a landing: its lines (partition-pruned) and the deliveries they came in.

    Uploads that are listed but not loaded yet are left out, so they replace nothing before they land.
    """
    lines = read_layer(spark, warehouse.bronze)
    if run_dates is not None:
        lines = lines.where(F.col("_run_date").isin(run_dates))
    lines = lines.select(
        "delivery_id", "line_no", "tower_id", "region", "timestamp", "signal_strength", "data_volume_mb",
        *warehouse.optional_columns,
    )
    held = landing.deliveries.join(lines.select("delivery_id").distinct(), "delivery_id", "left_semi")
    return Landing(held.select(landing.deliveries.columns), lines, landing.contract)


def _collect_dates(df: DataFrame, col: str) -> list:
    return sorted(r[0] for r in df.select(col).distinct().collect())


def settings_of(contract: FeedContract) -> str:
    """Tells readings judged under one contract from those judged under another."""
    return sha256(repr(contract).encode()).hexdigest()


def judged_readings(
    spark: SparkSession, landing: Landing, warehouse: Warehouse, event_dates: list, contract: FeedContract,
    exclude: list[int] | None = None,
) -> DataFrame:
    """Every copy of the valid readings on ``event_dates``, less those of the deliveries in ``exclude``.

    They were kept when their run dates were loaded. Only run dates loaded under other
    settings than ``contract`` are judged again from bronze.
    """
    pairs = read_layer(spark, warehouse.pairs).where(F.col("event_date").isin(event_dates))
    same = F.coalesce(F.col("settings") == settings_of(contract), F.lit(False))
    found = pairs.groupBy("_run_date").agg(F.min(same).alias("current")).collect()
    current, other = ([r[0] for r in found if r.current == kept] for kept in (True, False))
    columns = [f.name for f in warehouse.judged.schema.fields if f.name != "_run_date"]
    readings = read_layer(spark, warehouse.judged).where(F.col("_run_date").isin(current)).select(columns)
    if exclude:
        readings = readings.where(~F.col("delivery_id").isin(exclude))
    if other:
        source = FeedBatch(
            bronze_landing(spark, landing, warehouse, other), contract, run_dates=other,
            exclude=exclude, rejudged=read_rejudged(spark, warehouse),
        )
        again = source.flagged.withColumn("event_date", refine.event_time_columns()[1])
        readings = readings.unionByName(again.select(columns))
    return readings.where(F.col("event_date").isin(event_dates))


def rebuild_silver(
    spark: SparkSession, landing: Landing, warehouse: Warehouse, event_dates: list, contract: FeedContract,
    ingested_at: datetime, result: LoadResult, exclude: list[int] | None = None, corrections: DataFrame | None = None,
) -> None:
    """Rebuild silver alone, from the readings kept by loads and the corrections merged so far."""
    readings = judged_readings(spark, landing, warehouse, event_dates, contract, exclude)
    by_date = {row[0]: row[1] for row in readings.groupBy("event_date").count().collect()}
    tasks, shares = refine.share_out(by_date, rows_per_task(spark, sum(by_date.values())))
    silver = refine.silver_rows(
        readings, F.lit(ingested_at).cast("timestamp"), contract, max(tasks, 1),
        spark.createDataFrame(shares, "event_date date, first_task int, date_tasks int"),
    )
    if corrections is None:
        corrections = read_corrections(spark, warehouse)
    if corrections is not None:
        silver = apply_corrections(silver, corrections_on(corrections, event_dates), contract, applied_at=ingested_at)
    result.row_counts["silver"] = replace_partitions(silver, warehouse.silver, event_dates, by_value=corrections is None)


def rebuild_silver_and_gold(
    spark: SparkSession,
    landing: Landing,
    warehouse: Warehouse,
    event_dates: list,
    contract: FeedContract,
    run_id: str,
    ingested_at: datetime,
    result: LoadResult,
    exclude: list[int] | None = None,
    stop_after: str | None = None,
    corrections: DataFrame | None = None,
    journal: Journal | None = None,
) -> None:
    """Rebuild silver, gold and reports for ``event_dates`` from the readings kept by loads.

    ``corrections`` are those to apply; without them, all that were merged before.
    """
    if not event_dates:
        return
    if journal is None or journal.needs("silver"):
        rebuild_silver(spark, landing, warehouse, event_dates, contract, ingested_at, result, exclude, corrections)
        if journal is not None:
            journal.done("silver")
    _maybe_stop(stop_after, "silver")
    refresh_gold(spark, warehouse, event_dates, contract, run_id, result)
    _maybe_stop(stop_after, "gold")
    write_reports(spark, warehouse, event_dates)
    _maybe_stop(stop_after, "reports")


def refresh_gold(spark, warehouse, event_dates, contract, run_id, result) -> None:
    """Rebuild both gold tables for ``event_dates``, in one pass over their silver rows."""
    silver = read_layer(spark, warehouse.silver).where(F.col("event_date").isin(event_dates))
    profile, _ = materialize(gold.hourly_profile(silver, contract), "hourly-profile")
    hourly, daily = gold.hourly_of(profile, contract), gold.daily_of(profile, contract)
    for layer, df in ((warehouse.gold_hourly, hourly), (warehouse.gold_daily, daily)):
        result.row_counts[layer.name] = replace_partitions(df, layer, event_dates)


def write_reports(spark: SparkSession, warehouse: Warehouse, event_dates: list) -> None:
    """One headered, sorted CSV file per gold table and event date.

    Each date's rows go to one task (they are a few hundred rows), are sorted
    within it and written under ``report_date=...``; ``event_date`` stays in
    the file. Only the given dates are replaced; one without gold rows keeps no report lines.
    """
    specs = (
        ("hourly", warehouse.gold_hourly, ("event_hour", "region")),
        ("daily", warehouse.gold_daily, ("region",)),
    )
    for kind, layer, order in specs:
        rows = read_layer(spark, layer).where(F.col("event_date").isin(event_dates))
        cols = [c for c in (gold.HOURLY_COLUMNS if kind == "hourly" else gold.DAILY_COLUMNS)]
        out = (
            rows.select(*cols, F.col("event_date").alias("report_date"))
            .repartition("report_date")
            .sortWithinPartitions("report_date", *order)
        )
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .partitionBy("report_date").csv(warehouse.reports(kind)))
        emptied = {d.isoformat() for d in set(event_dates) - set(_collect_dates(rows, "event_date"))}
        clear_partitions(
            spark, out.drop("report_date").schema, "csv", warehouse.reports(kind), "report_date", emptied
        )


def _maybe_stop(stop_after: str | None, stage: str) -> None:
    if stop_after == stage:
        raise LoadInterrupted(f"load stopped after {stage}")


def _load_name(batch: FeedBatch) -> str:
    """Tells a load from one of other deliveries or settings."""
    ids = batch.landed_deliveries.agg(F.count(F.lit(1)), F.sum(F.xxhash64("delivery_id").cast("decimal(38,0)"))).first()
    return sha256(repr((batch.run_dates, batch.exclude, tuple(ids), batch.contract)).encode()).hexdigest()


def land_bronze(
    spark: SparkSession, batch: FeedBatch, warehouse: Warehouse, run_id: str, result: LoadResult,
    journal: Journal | None = None,
) -> FeedBatch:
    """Land the batch's run dates in bronze, in one pass over the landing area.

    Returns the batch over the landed lines, which later steps read by run date. Lines that
    came parsed are not read back, as they would have to be parsed again.
    """
    if journal is None or journal.needs("bronze"):
        bronze = batch.landed_lines.select(
            "delivery_id", "line_no", "tower_id", "region", "timestamp", "signal_strength", "data_volume_mb",
            "_source_file", batch.ingested_at_column().alias("_ingested_at"), "_run_date",
            *warehouse.optional_columns,
        )
        result.row_counts["bronze"] = replace_partitions(
            bronze, warehouse.bronze, batch.run_dates, by_value=batch.landing.parsed and batch.in_place
        )
        if journal is not None:
            journal.done("bronze")
    if batch.landing.parsed:
        return batch.over(batch.landing.readings, read_rejudged(spark, warehouse), parsed=True)
    landed = read_layer(spark, warehouse.bronze).where(F.col("_run_date").isin(batch.run_dates))
    return batch.over(landed.drop(*LINEAGE, "_ingested_at"), read_rejudged(spark, warehouse))


def keep_judged_readings(
    spark: SparkSession, batch: FeedBatch, warehouse: Warehouse, journal: Journal | None = None
) -> tuple[list, DataFrame]:
    """Keep the batch's valid readings, and note which event dates they fall on, beside those of its earlier load.

    Returns all of these dates, the silver and gold partitions to rebuild, and the new pairs
    alone. The earlier dates stay recorded until the rebuild is done, so a load that stops
    midway still knows them when it is run again. The batch goes on with the kept readings.
    """
    if journal is None or journal.needs("judged"):
        run_date = F.date_format("run_date", batch.contract.run_date_format)
        readings = batch.flagged.withColumns({"event_date": refine.event_time_columns()[1], "_run_date": run_date})
        # Lines are read by run date, so they need not be moved again to be written by run date.
        replace_partitions(
            readings, warehouse.judged, batch.run_dates, counts={}, order="event_date", by_value=batch.in_place
        )
        if journal is not None:
            journal.done("judged")
    batch.flagged = read_layer(spark, warehouse.judged).where(F.col("_run_date").isin(batch.run_dates))
    settings = F.lit(settings_of(batch.contract)).alias("settings")
    pairs, _ = materialize(batch.flagged.select("event_date", settings, "_run_date").distinct(), "run-event-dates")
    earlier, _ = materialize(
        read_layer(spark, warehouse.pairs).where(F.col("_run_date").isin(batch.run_dates)), "run-event-dates"
    )
    # These run dates have just been judged, so their earlier event dates carry the same settings.
    both = pairs.unionByName(earlier.withColumn("settings", settings)).distinct()
    replace_partitions(both, warehouse.pairs, batch.run_dates, counts={})
    return _collect_dates(both, "event_date"), pairs


def check_deliveries(
    spark: SparkSession, batch: FeedBatch, warehouse: Warehouse, run_id: str, result: LoadResult,
    stop_after: str | None = None, write_events=None, include_misnamed: bool = False, journal: Journal | None = None,
) -> None:
    """Write the quarantine of the batch's run dates, append its events, note failures."""
    if journal is None or journal.needs("quarantine"):
        # The profile has counted the rejected rows already.
        dates = F.date_format("run_date", batch.contract.run_date_format)
        rejected = {row[0]: row[1] for row in batch.row_summary.groupBy(dates).agg(F.sum("rejected_rows")).collect()}
        result.row_counts["quarantine"] = replace_partitions(
            batch.quarantine, warehouse.quarantine, batch.run_dates, rejected
        )
        if journal is not None:
            journal.done("quarantine")
    _maybe_stop(stop_after, "quarantine")
    if write_events is None:
        append_events(validation_events(batch, run_id, batch.ingested_at, include_misnamed), warehouse)
    else:
        write_events(run_id, batch.ingested_at)
    result.failed = failed_deliveries(batch, include_misnamed)
    _maybe_stop(stop_after, "events")


def load_run_dates(
    spark: SparkSession,
    landing: Landing,
    warehouse: Warehouse,
    run_dates: list[str] | None = None,
    contract: FeedContract | None = None,
    raise_on_failure: bool = False,
    stop_after: str | None = None,
    run_id: str | None = None,
    exclude: list[int] | None = None,
    write_events=None,
    resume: bool = False,
) -> LoadResult:
    """Take run dates (``yyyyMMdd``) from landing to gold in one job.

    Deliveries withdrawn earlier (kept in the warehouse state) and ``exclude``
    are treated as never having arrived.

    Deliveries failing a file, header or gate check are reported in the
    result (or raised as ``DeliveriesFailed``) after the others are published.

    With ``resume``, a load of the same deliveries that stopped midway goes on at its first
    unfinished layer. Events are logged again, under the new run id.
    """
    contract = contract or landing.contract
    run_id = run_id or uuid.uuid4().hex
    ingested_at = datetime.now(timezone.utc).replace(microsecond=0)
    dates = sorted(set(run_dates)) if run_dates is not None else run_dates_of(landing, contract)
    result = LoadResult(run_id, dates, [])
    excluded = sorted(set(read_withdrawn(spark, warehouse)) | set(exclude or []))
    batch = FeedBatch(landing, contract, run_dates=dates, ingested_at=ingested_at, exclude=excluded)
    journal = Journal(spark, warehouse.applied("load_stages"), _load_name(batch), run_id, resume)
    batch = land_bronze(spark, batch, warehouse, run_id, result, journal)
    try:
        _maybe_stop(stop_after, "bronze")
        # Once readings and quarantine are written, the lines are only counted again for the events.
        batch.keep_lines = journal.needs("judged") or journal.needs("quarantine")
        result.event_dates, pairs = keep_judged_readings(spark, batch, warehouse, journal)
        check_deliveries(spark, batch, warehouse, run_id, result, stop_after, write_events,
                         include_misnamed=run_dates is None, journal=journal)
    except LoadInterrupted:
        flush_row_counts(spark, warehouse, result)
        raise
    try:
        rebuild_silver_and_gold(
            spark, landing, warehouse, result.event_dates, contract, run_id, ingested_at, result,
            exclude=excluded, stop_after=stop_after, journal=journal,
        )
        replace_partitions(pairs, warehouse.pairs, dates, counts={})
        journal.done(COMPLETE)
    finally:
        flush_row_counts(spark, warehouse, result)
    if result.failed:
        log.warning("%d deliveries failed their checks", len(result.failed))
        if raise_on_failure:
            raise DeliveriesFailed(result.failed)
    return result


def flush_row_counts(spark: SparkSession, warehouse: Warehouse, result: LoadResult) -> None:
    """Log every count observed by this load's writes in one small append."""
    rows = [(result.run_id, layer, p, int(n))
            for layer, counts in result.row_counts.items() for p, n in sorted(counts.items())]
    log_row_counts(spark, warehouse, result.run_id, rows)


def failed_deliveries(batch: FeedBatch, all_misnamed: bool = False) -> list[dict]:
    """Deliveries stopped by their name, the header or the gate (one small row each)."""
    columns = "delivery_id", "base_name"
    name = batch.checks.where(F.col("is_current") & misnamed_for(None if all_misnamed else batch.run_dates))
    header = batch.landed_deliveries.where(F.col("header_status") == "FAIL")
    gate = batch.landed_deliveries.join(batch.gate.where(~F.col("passed")), "delivery_id", "left_semi")
    failed = name.select(*columns, F.lit("file_naming").alias("check")).unionByName(
        header.select(*columns, F.lit("schema_columns").alias("check"))
    ).unionByName(gate.select(*columns, F.lit("rejected_fraction").alias("check")))
    return [r.asDict() for r in failed.collect()]
