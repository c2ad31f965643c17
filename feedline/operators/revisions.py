"""How published reports changed later: two points in time from one pass over the readings.

An upload counts from the moment it lands until the next upload of its path. Each event date
was first reported when its daily run stopped waiting for files, and is finally reported from
the uploads that nothing replaced. A reading takes part in the reports at whose moment its
upload counted, so no date needs a computation of its own.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.contract import TOWER_FEED, FeedContract
from feedline.operators import gold, refine


def upload_intervals(deliveries: DataFrame) -> DataFrame:
    """``delivery_id``, ``landed_at`` and ``replaced_at`` (null for the current upload of each path)."""
    uploads = Window.partitionBy("file_path").orderBy("modified_at", "delivery_id")
    return deliveries.select(
        "delivery_id", F.col("modified_at").alias("landed_at"), F.lead("modified_at").over(uploads).alias("replaced_at")
    )


def report_revisions(flagged: DataFrame, intervals: DataFrame, contract: FeedContract = TOWER_FEED) -> DataFrame:
    """First and final volume and readings per event date and region; null where that report lacks the row.

    ``flagged``: the valid rows of all uploads that pass their checks, replaced ones included.
    """
    event_date = refine.event_time_columns()[1]
    issued_at = F.timestamp_seconds(
        F.unix_date(event_date).cast("long") * 86_400 + contract.deadline_hours_after_run_date * 3_600
    )
    counted = (F.col("landed_at") <= issued_at) & F.coalesce(F.col("replaced_at") > issued_at, F.lit(True))
    reports = F.array_compact(F.array(F.when(counted, "first"), F.when(F.col("replaced_at").isNull(), "final")))
    rows = flagged.join(intervals, "delivery_id").withColumn("report", F.explode(reports))
    per_report = replace(contract, key=("report", *contract.key))
    survivors = refine.choose_survivors(rows, ["is_volume_anomaly"], per_report).select("*", *refine.event_time_columns())
    daily = gold.daily_of(gold.hourly_profile(survivors, contract, ("report",)), contract, ("report",))
    measures = {"volume_mb": "total_data_volume_mb", "measurements": "measurement_count"}
    return daily.groupBy("event_date", "region").agg(*(
        F.max(F.when(F.col("report") == report, F.col(column))).alias(f"{report}_{name}")
        for name, column in measures.items() for report in ("first", "final")
    ))
