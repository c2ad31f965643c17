"""What loads, repairs and reports leave behind, on small hand-built deliveries."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from feedline.contract import TOWER_FEED, Field, FeedContract, Rule
from feedline.operators import gold, rows
from feedline.plans import daily
from feedline.plans.daily import LoadInterrupted, bronze_landing, load_run_dates
from feedline.plans.warehouse import Warehouse, read_events, read_layer
from landings import DAY, FIFTH, FOURTH, NOON_4TH, good, landing

@pytest.fixture
def warehouse(tmp_path):
    return Warehouse.apart(str(tmp_path / "lake"))


def silver(spark, warehouse):
    rows = read_layer(spark, warehouse.silver).select("tower_id", "region", "unix_timestamp", "signal_strength")
    return sorted(map(tuple, rows.collect()))


def test_a_listed_upload_replaces_nothing_before_it_is_loaded(spark, warehouse):
    late = [(1, 500, "East", NOON_4TH + DAY, -70, 1)]  # belongs to the next day
    first = [*good(1), *late, *good(2, 1)]
    load_run_dates(spark, landing(spark, [(1, FOURTH, 1), (2, FIFTH, 2)], first), warehouse)
    before = silver(spark, warehouse)
    both = landing(spark, [(1, FOURTH, 1), (2, FIFTH, 2), (3, FOURTH, 9)], [*first, *good(3, towers=[7])])
    load_run_dates(spark, both, warehouse, ["20240305"])
    assert silver(spark, warehouse) == before
    load_run_dates(spark, both, warehouse, ["20240304"])
    assert {r[0] for r in silver(spark, warehouse)} == {7, *range(100, 112)}


@pytest.mark.parametrize("stage", ["bronze", "events", "silver"])
def test_an_interrupted_replacement_ends_clean(spark, warehouse, stage):
    old = landing(spark, [(1, FOURTH, 1)], [*good(1), (1, 500, "East", NOON_4TH + DAY, -70, 1)])
    load_run_dates(spark, old, warehouse)
    new = landing(spark, [(2, FOURTH, 5)], good(2, towers=range(20, 32)))
    with pytest.raises(LoadInterrupted):
        load_run_dates(spark, new, warehouse, ["20240304"], stop_after=stage)
    load_run_dates(spark, new, warehouse, ["20240304"])
    assert {r[0] for r in silver(spark, warehouse)} == set(range(20, 32))
    assert {r.event_date.day for r in read_layer(spark, warehouse.gold_daily).collect()} == {4}


def test_misnamed_files_are_reported_for_their_date(spark, warehouse):
    names = [(1, FOURTH, 1), (2, "network-metrics_20240304.csv", 2), (3, FOURTH + "\n", 3), (4, "network_20240305.csv", 4)]
    result = load_run_dates(spark, landing(spark, names, good(1)), warehouse, ["20240304"])
    assert sorted(f["delivery_id"] for f in result.failed if f["check"] == "file_naming") == [2, 3]
    failures = read_events(spark, warehouse).where("status = 'FAIL'").collect()
    assert sorted(r.delivery_id for r in failures) == [2, 3]


def test_volumes_of_any_size_add_up(spark):
    readings = [(1, 1e40, "A"), (2, 2.0, "A"), (3, 0.000000004, "B"), (4, 0.004999997, "B"), (5, 0.0, "C")]
    table = spark.createDataFrame(readings, "tower_id int, data_volume_mb double, region string").select(
        "*", F.lit("2024-03-04").cast("date").alias("event_date"), F.lit(1).alias("event_hour"),
        F.lit(-80.0).alias("signal_strength"), F.lit(False).alias("is_volume_anomaly"),
    )
    for job in (gold.region_hourly_metrics, gold.region_daily_summary):
        assert {r.region: r.total_data_volume_mb for r in job(table).collect()} == {"A": 1e40, "B": 0.01, "C": 0.0}


def test_another_feed_runs_through_the_same_rules(spark):
    tides = FeedContract(
        name="tides",
        required_columns=("gauge", "level"),
        fields=(Field("gauge", "string"), Field("level", "double", -5.0, 20.0)),
        rules=(Rule("no_gauge", "gauge", "blank"), Rule("no_level", "level", "without value"), Rule("odd_level", "level", "outside limits")),
    )
    lines = spark.createDataFrame([("a", "1.5"), (" ", "x"), ("b", "21"), ("c", "NaN"), (None, "20")], "gauge string, level string")
    assert [r.reason for r in rows.annotate(lines, tides).collect()] == ["", "no_gauge,no_level", "odd_level", "odd_level", "no_gauge"]


CORRECTIONS = """correction_id long, issued_at timestamp, tower_id int, region string, unix_timestamp long,
                 action string, signal_strength double, data_volume_mb double, note string"""


def correction(number, day, tower, signal, region="North"):
    return (number, datetime(2024, 3, day), tower, region, NOON_4TH, "upsert", signal, 10.0, None)


def test_a_stopped_load_goes_on_where_it_was(spark, warehouse):
    source = landing(spark, [(1, FOURTH, 1)], good(1))
    with pytest.raises(LoadInterrupted):
        load_run_dates(spark, source, warehouse, stop_after="quarantine")
    written = set(read_layer(spark, warehouse.bronze).inputFiles())
    result = load_run_dates(spark, source, warehouse, resume=True)
    assert set(read_layer(spark, warehouse.bronze).inputFiles()) == written and "bronze" not in result.row_counts
    assert len(silver(spark, warehouse)) == 12
    # A finished load is never taken for a stopped one, nor one of other deliveries.
    load_run_dates(spark, source, warehouse, resume=True)
    assert not written & set(read_layer(spark, warehouse.bronze).inputFiles())


def test_regions_with_vast_volumes_are_ranked(spark):
    rows = [("2024-03-30", "A", 1e40), ("2024-03-31", "A", 2.0), ("2024-03-24", "B", 3.25), ("2024-03-23", "B", 9.0)]
    daily = spark.createDataFrame(rows, "day string, region string, total_data_volume_mb double").selectExpr("*", "date(day) event_date")
    assert [tuple(r) for r in gold.busiest_regions(daily).collect()] == [("A", 1e40), ("B", 3.25)]


def test_late_rows_join_a_date_without_judging_its_other_deliveries_again(spark, warehouse, monkeypatch):
    vast = [(1, 600, "North", NOON_4TH, -80, 9000)]  # an outlier among the first day's volumes
    first = [*good(1), *vast, *good(1, 1, towers=[300])]
    late = [(2, 500, "East", NOON_4TH, -70, 10), (2, 100, "North", NOON_4TH, -99, 10), *good(2, 1)]
    both = landing(spark, [(1, FOURTH, 1), (2, FIFTH, 2)], [*first, *late])
    load_run_dates(spark, both, warehouse, ["20240304"])
    judged = []
    monkeypatch.setattr(daily, "bronze_landing", lambda *args: judged.append(args[3]) or bronze_landing(*args))
    load_run_dates(spark, both, warehouse, ["20240305"])
    assert not judged
    rows = silver(spark, warehouse)
    assert {(500, "East", NOON_4TH, -70.0), (100, "North", NOON_4TH, -99.0)} <= set(rows) and len(rows) == 27
    whole = Warehouse.apart(f"{warehouse.root}-whole")
    load_run_dates(spark, both, whole)
    columns = [c for c in read_layer(spark, whole.silver).columns if c != "_ingested_at"]
    assert_same = lambda a, b: assertDataFrameEqual(read_layer(spark, a).select(columns), read_layer(spark, b).select(columns))
    assert_same(warehouse.silver, whole.silver)
    assert [r.tower_id for r in read_layer(spark, warehouse.silver).where("is_volume_anomaly").collect()] == [600]
    # The first day was judged by another limit, so its readings are judged again.
    load_run_dates(spark, both, warehouse, ["20240305"], contract=replace(TOWER_FEED, anomaly_zscore=50.0))
    assert judged == [["20240304"]]
    assert read_layer(spark, warehouse.silver).where("is_volume_anomaly").count() == 0


def test_only_the_rebuilt_dates_of_kept_readings_are_read(spark, warehouse):
    source = landing(spark, [(1, FOURTH, 1), (2, FIFTH, 2)], [*good(1), *good(2, 1)])
    load_run_dates(spark, source, warehouse)
    readings = daily.judged_readings(spark, source, warehouse, [date(2024, 3, 5)], TOWER_FEED)
    plan = readings._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_run_date" in plan and "PushedFilters: [IsNotNull(event_date)" in plan, plan
    assert {r.delivery_id for r in readings.collect()} == {2}
