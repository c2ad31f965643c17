"""Checks of silver against the tower master table.

Silver is aggregated per tower (or tower and region) before it meets the
master table, so the join sees one row per group, never the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tower_region_mismatch(silver: DataFrame, towers: DataFrame) -> DataFrame:
    """Towers reporting from a region other than their registered one."""
    per_region = silver.groupBy("tower_id", "region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
    master = towers.where(F.col("region").isNotNull()).select(
        F.col("tower_id").alias("master_tower_id"), F.col("region").alias("master_region")
    )
    return (
        per_region.join(master, per_region["tower_id"].cast("bigint") == master["master_tower_id"])
        .where(F.col("master_region") != F.col("region"))
        .select("tower_id", "region", "master_region", "rows", "first_event_ts", "last_event_ts")
    )


def unregistered_towers(silver: DataFrame, towers: DataFrame) -> DataFrame:
    """Towers in silver that the master table does not know."""
    per_tower = silver.groupBy("tower_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_set("region")).alias("regions"),
        F.min("event_date").alias("first_event_date"),
        F.max("event_date").alias("last_event_date"),
    )
    known = towers.select(F.col("tower_id").alias("known_id"))
    return per_tower.join(
        known, per_tower["tower_id"].cast("bigint") == known["known_id"], "left_anti"
    )
