"""Monitoring built on the validation events and the delivery manifest:
data-quality alarms and the gold publication SLA.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.contract import TOWER_FEED, FeedContract


def dq_alarms(events: DataFrame, window_days: int = 7, min_history: int = 3, spike_factor: float = 2.0) -> DataFrame:
    """Alarms: one per FAIL event, and one per run date whose warning rate spikes.

    The warning rate of a run date is WARN events over all its events. It
    spikes when it exceeds ``spike_factor`` times the mean rate of the
    previous ``window_days`` run dates (at least ``min_history`` of them
    present). The trailing statistics are computed by sending each date's
    rate to the dates it is history for, then aggregating: no global window.
    """
    fails = events.where(F.col("status") == "FAIL").select(
        F.try_to_date("run_date", "yyyyMMdd").alias("run_date"),
        "delivery_id",
        F.lit("check_failed").alias("alarm"),
        "check",
        F.to_json("details").alias("detail"),
        F.lit(None).cast("double").alias("warning_rate"),
        F.lit(None).cast("double").alias("baseline_rate"),
    )
    rates = (
        events.where(F.col("run_date").isNotNull())
        .groupBy(F.try_to_date("run_date", "yyyyMMdd").alias("run_date"))
        .agg((F.count_if(F.col("status") == "WARN") / F.count(F.lit(1))).alias("warning_rate"))
    )
    history = rates.select(
        F.explode(F.sequence(F.date_add("run_date", 1), F.date_add("run_date", window_days))).alias("run_date"),
        F.col("warning_rate").alias("past"),
    ).groupBy("run_date").agg(F.avg("past").alias("baseline_rate"), F.count(F.lit(1)).alias("n"))
    spikes = (
        rates.join(history, "run_date")
        .where((F.col("n") >= min_history) & (F.col("warning_rate") > F.col("baseline_rate") * spike_factor)
               & (F.col("warning_rate") > 0))
        .select(
            "run_date",
            F.lit(None).cast("bigint").alias("delivery_id"),
            F.lit("warning_rate_spike").alias("alarm"),
            F.lit(None).cast("string").alias("check"),
            F.lit(None).cast("string").alias("detail"),
            "warning_rate",
            "baseline_rate",
        )
    )
    return fails.unionByName(spikes)


def gold_publish_sla(batch, due_hours_after_event_date: int = 36, contract: FeedContract = TOWER_FEED) -> DataFrame:
    """When each event date's gold can be final, against the time it is due.

    A file is processed by the daily run of its run date if it lands before
    that run stops waiting (at the run's start or on landing, whichever is
    later); a later file waits for the next day's run start after landing.
    Gold for an event date is final once every accepted delivery with valid
    rows on it has been processed. ``due`` is midnight UTC of the event date
    plus ``due_hours_after_event_date``.
    """
    day_s = 86400
    run_start = F.unix_date("run_date").cast("bigint") * day_s + (day_s + contract.run_start_hour_utc * 3600)
    deadline = F.unix_date("run_date").cast("bigint") * day_s + contract.deadline_hours_after_run_date * 3600
    landed = F.unix_seconds("modified_at")
    next_start = (F.floor((landed - contract.run_start_hour_utc * 3600) / day_s) + 1) * day_s + contract.run_start_hour_utc * 3600
    processed = F.when(landed <= deadline, F.greatest(landed, run_start)).otherwise(next_start)
    deliveries = batch.checks.join(batch.accepted.select("delivery_id"), "delivery_id", "left_semi").select(
        "delivery_id", processed.alias("processed_s")
    )
    dates = batch.valid.select(
        "delivery_id", F.date_from_unix_date(F.floor(F.col("unix_timestamp") / day_s).cast("int")).alias("event_date")
    ).distinct()
    per_date = dates.join(deliveries, "delivery_id").groupBy("event_date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max_by("delivery_id", F.struct("processed_s", "delivery_id")).alias("last_delivery_id"),
        F.max("processed_s").alias("processed_s"),
    )
    due_s = F.unix_date("event_date").cast("bigint") * day_s + due_hours_after_event_date * 3600
    hours_late = (F.col("processed_s") - due_s) / 3600.0
    return per_date.select(
        "event_date",
        F.col("deliveries").cast("bigint").alias("deliveries"),
        "last_delivery_id",
        F.timestamp_seconds("processed_s").alias("published_at"),
        F.timestamp_seconds(due_s).alias("due_at"),
        F.greatest(hours_late, F.lit(0.0)).alias("hours_late"),
        F.when(hours_late > 0, "LATE").otherwise("ON_TIME").alias("status"),
    )


def tower_outages(silver: DataFrame, minutes: float = 60, as_of: str = "2024-04-01T00:00:00Z") -> DataFrame:
    """Periods of more than ``minutes`` in which a tower sent no usable reading.

    A tower still silent at ``as_of`` has a null ``next_seen``. Gaps are sought within
    each day of a tower and then between its days, so a busy tower is spread over tasks.
    """
    # Both parts below need the times by tower and day, so they are brought together once for the two.
    times = silver.select("tower_id", "event_date", "event_ts").repartition("tower_id", "event_date").distinct()
    within = Window.partitionBy("tower_id", "event_date").orderBy("event_ts")
    between = Window.partitionBy("tower_id").orderBy("event_date")
    days = times.groupBy("tower_id", "event_date").agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
    gaps = times.select(
        "tower_id", F.col("event_ts").alias("last_seen"), F.lead("event_ts").over(within).alias("next_seen")
    ).where("next_seen IS NOT NULL").union(
        days.select("tower_id", "last", F.lead("first").over(between))
    )
    until = F.coalesce("next_seen", F.lit(as_of).cast("timestamp"))
    silent = (F.unix_micros(until) - F.unix_micros("last_seen")) / 60e6
    return gaps.withColumn("silent_minutes", silent).where(F.col("silent_minutes") > minutes)


def outage_causes(
    outages: DataFrame, lines: DataFrame, tower_folders: DataFrame, status: DataFrame, as_of: str = "2024-04-01T00:00:00Z"
) -> DataFrame:
    """Whether the feed lost a tower's readings (``stopped``, ``no file``) or the ``tower`` fell silent.

    ``lines`` are the typed lines of all current files, ``tower_folders`` the folders that each
    tower's valid rows come from, and ``status`` tells which folders' files are missing or empty.
    Lines meet outages by tower and day, so neither a busy tower nor a long outage multiplies them.
    """
    day = lambda seconds: F.floor(seconds / 86400)
    date_of = lambda seconds: F.date_from_unix_date(day(seconds).cast("int"))
    until = F.coalesce("next_seen", F.lit(as_of).cast("timestamp"))
    spans = outages.select(
        "tower_id", "last_seen", "next_seen", F.unix_seconds("last_seen").alias("after"), F.unix_seconds(until).alias("until")
    )
    by_day = spans.withColumn("day", F.explode(F.sequence(day(F.col("after")), day(F.col("until")))))
    times = lines.select(F.col("tower_id_t").alias("tower_id"), F.col("timestamp_t").alias("second"))
    second = F.col("second")
    before_end = (second < F.col("until")) | (F.col("next_seen").isNull() & (second == F.col("until")))
    stopped = (
        times.groupBy("tower_id", "second").agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("day", day(second))
        .join(by_day, ["tower_id", "day"])
        .where((second > F.col("after")) & before_end)
        .groupBy("tower_id", "last_seen").agg(F.sum("lines").alias("stopped_lines"))
    )
    # A folder has at most one absent file for each day of the calendar.
    absent = status.where(F.col("status").isin("missing", "empty")).groupBy("folder").agg(
        F.collect_list("run_date").alias("absent")
    )
    within = lambda run_date: run_date.between(date_of(F.col("after")), date_of(F.col("until")))
    missing = (
        spans.join(tower_folders.join(absent, "folder"), "tower_id")
        .groupBy("tower_id", "last_seen").agg(F.sum(F.size(F.filter("absent", within))).alias("files_missing"))
    )
    found = outages.select("tower_id", "last_seen", "next_seen")
    for counts in (stopped, missing):
        found = found.join(counts, ["tower_id", "last_seen"], "left")
    return found.fillna(0, ["stopped_lines", "files_missing"]).select(
        "tower_id", "last_seen", "next_seen", "stopped_lines", "files_missing",
        F.when(F.col("stopped_lines") > 0, "stopped").when(F.col("files_missing") > 0, "no file")
        .otherwise("tower").alias("cause"),
    )
