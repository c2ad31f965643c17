"""Which copy of a reading survives, and how its copies are brought together."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from feedline.operators import gold, refine
from feedline.plans import feed
from landings import FIFTH, FOURTH, good, landing

COLUMNS = (
    "tower_id int, region string, unix_timestamp long, signal_strength double, data_volume_mb double, "
    "delivery_id long, line_no int, run_date date, _source_file string"
)


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.fixture
def copies(spark):
    """Made-up readings: tower 1 has 40 copies of one reading, the others one to three."""
    pick = random.Random(3)
    keys = [(1, "North", 60)] * 40 + [(tower, "East", 60) for tower in range(2, 12) for _ in range(tower % 3 + 1)]
    rows = [(*key, -80.0 - pick.randrange(3), 1.0 * pick.randrange(3), n % 4, n, f"2024-03-0{n % 2 + 1}", f"file {n}")
            for n, key in enumerate(keys)]
    return spark.createDataFrame(rows, COLUMNS.replace("run_date date", "run_date string")).withColumn(
        "run_date", F.to_date("run_date")
    )


def test_survivors_do_not_depend_on_which_keys_are_crowded(spark, copies):
    crowded = refine.crowded_keys(copies, one_in=1, least=10)
    assert [tuple(row) for row in crowded.collect()] == [(1, "North", 60)]
    found = refine.choose_survivors(copies, ["_source_file"], crowded=crowded)
    assertDataFrameEqual(found, refine.choose_survivors(copies, ["_source_file"]))
    rows = [row for row in copies.collect() if row.tower_id == 1]
    best = min(rows, key=lambda r: (-r.run_date.toordinal(), r.signal_strength, r.data_volume_mb, r.delivery_id, r.line_no))
    first = found.where("tower_id = 1").first()
    assert (first.copies, first.line_no, first["_source_file"]) == (40, best.line_no, best["_source_file"])


def test_readings_are_moved_before_they_are_sorted(copies):
    plan = final_plan(refine.choose_survivors(copies, ["_source_file"]))
    assert "REPARTITION_BY_COL" in plan
    # Without crowded keys, nothing is sorted and collapsed ahead of the move.
    assert "LeftSemi" not in plan


@pytest.mark.parametrize("report", [
    gold.hourly_signal_heatmap,
    lambda silver: gold.degraded_signal_hours(gold.region_hourly_metrics(silver), -70.0),
])
def test_signal_reports_sort_no_reading_before_it_is_moved(copies, report):
    silver = refine.silver_rows(copies.withColumn("is_volume_anomaly", F.lit(False)), F.lit(None).cast("timestamp"))
    found = report(silver)
    plan = final_plan(found)
    assert "REPARTITION_BY_COL" in plan and "LeftSemi" not in plan
    assert {row.region for row in found.collect()} == {"North", "East"}


def test_more_lines_get_more_tasks(spark, monkeypatch):
    source = landing(spark, [(1, FOURTH, 1), (2, FIFTH, 2)], [*good(1), *good(2, 1)])
    monkeypatch.setattr(feed, "rows_per_task", lambda spark, rows: 5)
    silver = feed.FeedBatch(source).silver
    plan = final_plan(gold.hourly_signal_heatmap(silver))
    assert re.search(r"hashpartitioning\(tower_id[^)]*, 5\), REPARTITION_BY_NUM", plan)
    assert silver.count() == 24


def test_tasks_with_one_date_each_choose_the_same_survivors(spark, copies):
    later = copies.withColumn("unix_timestamp", F.col("unix_timestamp") + 86_400 * F.pmod("tower_id", F.lit(3)))
    rows = later.withColumns({"is_volume_anomaly": F.lit(False), "event_date": refine.event_time_columns()[1]})
    tasks, shares = refine.share_out(dict(map(tuple, rows.groupBy("event_date").count().collect())), 10)
    assert [(first, n) for _, first, n in shares] == [(0, 1), (1, 5), (6, 2)] and tasks == 8
    never = F.lit(None).cast("timestamp")
    table = spark.createDataFrame(shares, "event_date date, first_task int, date_tasks int")
    placed = refine.silver_rows(rows, never, tasks=tasks, shares=table)
    assertDataFrameEqual(placed, refine.silver_rows(rows, never))
    per_task = placed.groupBy(F.spark_partition_id()).agg(F.count_distinct("event_date")).collect()
    assert {row[1] for row in per_task} == {1}
