"""Refinement of valid rows into silver: event time, survivor choice and the
silver projection.

De-duplication is an aggregation, not a window: each measurement key keeps
the minimum of a struct whose leading fields encode the survivor order
(latest run date, then lowest signal, volume, delivery id and line number).
Few readings have copies, so rows are moved by key first and compared once, instead
of being sorted on both sides of the shuffle. Keys with very many copies are found
beforehand, and theirs are collapsed before they are moved: even a key with a third of
all rows never lands whole in one task. The choice does not depend on input order or
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.contract import TOWER_FEED, FeedContract
from feedline.functions import epoch_to_timestamp

SILVER_COLUMNS = (
    "tower_id",
    "region",
    "unix_timestamp",
    "signal_strength",
    "data_volume_mb",
    "is_volume_anomaly",
    "event_ts",
    "event_date",
    "event_hour",
    "_source_file",
    "_ingested_at",
)


def event_time_columns(seconds: str = "unix_timestamp") -> list[Column]:
    """UTC event timestamp, date and hour of an epoch second.

    Date and hour come from integer arithmetic on the epoch value, so the
    session time zone cannot shift them.
    """
    s = F.col(seconds)
    return [
        epoch_to_timestamp(s).alias("event_ts"),
        F.date_from_unix_date(F.floor(s / 86400).cast("int")).alias("event_date"),
        F.pmod(F.floor(s / 3600), F.lit(24)).cast("int").alias("event_hour"),
    ]


def event_time_fields(valid: DataFrame) -> DataFrame:
    return valid.select("delivery_id", "line_no", *event_time_columns())


def survivor_order() -> Column:
    """Sort key of copies: the minimum is the survivor."""
    return F.struct(
        (-F.unix_date("run_date")).alias("neg_run_day"),
        F.col("signal_strength"),
        F.col("data_volume_mb"),
        F.col("delivery_id"),
        F.col("line_no"),
    )


def crowded_keys(rows: DataFrame, contract: FeedContract = TOWER_FEED, one_in: int = 256, least: int = 400) -> DataFrame:
    """Measurement keys with so many copies (about ``one_in * least``) that one task should not get them all.

    They are estimated from one row in ``one_in``. Results never depend on which keys are found.
    """
    some = rows.where(F.pmod(F.xxhash64("delivery_id", "line_no"), F.lit(one_in)) == 0)
    return some.groupBy(*contract.key).agg(F.count(F.lit(1)).alias("found")).where(F.col("found") >= least).drop("found")


def share_out(rows_by_date: dict, per_task: int) -> tuple[int, list[tuple]]:
    """Give each event date tasks of its own, one for every ``per_task`` rows.

    Returns the number of tasks, and each date with its first task and how many it has.
    """
    first, shares = 0, []
    for date, rows in sorted(rows_by_date.items()):
        shares.append((date, first, -(-max(rows, 1) // per_task)))
        first += shares[-1][2]
    return first, shares


def choose_survivors(
    rows: DataFrame, payload: list[str], contract: FeedContract = TOWER_FEED, crowded: DataFrame | None = None,
    tasks: int | None = None, shares: DataFrame | None = None,
) -> DataFrame:
    """One row per measurement key: ``copies`` and the survivor's order fields and payload.

    ``crowded`` holds the keys whose copies are collapsed before they are moved. Rows are moved
    to ``tasks`` tasks, if given. With ``shares`` (see ``share_out``), each task gets rows of one
    event date only; ``rows`` and the result then have the column ``event_date``.
    """
    order = survivor_order()
    best = F.min(F.struct(order.alias("o"), F.struct(*payload).alias("p"))).alias("_best")
    date = [] if shares is None else ["event_date"]
    columns = *date, *contract.key, "run_date", "delivery_id", "line_no", "signal_strength", "data_volume_mb", *payload
    rows = rows.select(*dict.fromkeys(columns))
    crowded = F.broadcast(crowded_keys(rows, contract) if crowded is None else crowded)
    moved, kept = (rows.join(crowded, list(contract.key), how) for how in ("left_anti", "left_semi"))
    task = []
    if shares is not None:
        task = ["_task"]
        number = F.col("first_task") + F.pmod(F.xxhash64(*contract.key), F.col("date_tasks")).cast("int")
        moved, kept = (
            side.join(F.broadcast(shares), "event_date").withColumn("_task", number).drop("first_task", "date_tasks")
            for side in (moved, kept)
        )
        moved = moved.repartitionById(tasks, "_task")
    elif tasks is not None:
        moved = moved.repartition(tasks, *contract.key)
    else:
        moved = moved.repartition(*contract.key)
    # Grouping sorts by these columns in this order; times, the key's last one, differ most and so compare fastest.
    sides = [
        side.groupBy(*date, *reversed(contract.key), *task).agg(F.count(F.lit(1)).alias("copies"), best)
        for side in (moved, kept)
    ]
    return sides[0].unionByName(sides[1]).select(
        *date,
        *contract.key,
        "copies",
        F.col("_best.o.signal_strength").alias("signal_strength"),
        F.col("_best.o.data_volume_mb").alias("data_volume_mb"),
        F.col("_best.o.delivery_id").alias("delivery_id"),
        F.col("_best.o.line_no").alias("line_no"),
        F.date_from_unix_date(-F.col("_best.o.neg_run_day")).alias("run_date"),
        *[F.col(f"_best.p.{c}").alias(c) for c in payload],
    )


def dedup_measurements(valid: DataFrame, contract: FeedContract = TOWER_FEED) -> DataFrame:
    """Survivor identity and copy count per measurement key."""
    return choose_survivors(valid, [], contract).select(
        *contract.key, "copies", "delivery_id", "line_no"
    )


def silver_rows(
    flagged: DataFrame, ingested_at: Column, contract: FeedContract = TOWER_FEED,
    tasks: int | None = None, shares: DataFrame | None = None,
) -> DataFrame:
    """The silver table from flagged valid rows (with ``_source_file``), made by ``tasks`` tasks."""
    payload = ["is_volume_anomaly", "_source_file", *contract.optional_columns]
    survivors = choose_survivors(flagged, payload, contract, tasks=tasks, shares=shares)
    event_ts, event_date, event_hour = event_time_columns()
    return survivors.select(
        "tower_id",
        "region",
        "unix_timestamp",
        "signal_strength",
        "data_volume_mb",
        "is_volume_anomaly",
        event_ts,
        event_date if shares is None else "event_date",
        event_hour,
        "_source_file",
        ingested_at.alias("_ingested_at"),
        *contract.optional_columns,
    )
