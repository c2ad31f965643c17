"""Loads into a fresh warehouse: reruns, order of loading and row accounting."""

import pytest
from pyspark.sql import functions as F

from feedline import jobs
from feedline.operators import gold
from feedline.plans.daily import load_run_dates, run_dates_of
from feedline.plans.warehouse import Warehouse, read_layer
from feedline.sources.landing import read_landing_tables

SILVER_KEY = ["tower_id", "region", "unix_timestamp", "signal_strength", "data_volume_mb",
              "is_volume_anomaly", "event_ts", "event_date", "event_hour", "_source_file"]


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def landing(spark, sf0001):
    return read_landing_tables(spark, sf0001)


@pytest.fixture(scope="module")
def full(spark, landing, tmp_path_factory):
    wh = Warehouse.apart(str(tmp_path_factory.mktemp("wh_full")))
    result = load_run_dates(spark, landing, wh)
    return wh, result


def test_full_load_equals_single_plan(spark, landing, full, sf0001):
    wh, _ = full
    expected = jobs.silver_table(spark, sf0001)
    assert _rows(read_layer(spark, wh.silver), SILVER_KEY) == _rows(expected, SILVER_KEY)
    assert _rows(read_layer(spark, wh.gold_daily), list(gold.DAILY_COLUMNS)) == _rows(
        gold.region_daily_summary(expected), list(gold.DAILY_COLUMNS)
    )


def test_later_dates_first_then_rerun(spark, landing, full, tmp_path_factory):
    """Loading the later half before the earlier one, then rerunning a day, gives the full load."""
    wh_full, _ = full
    wh = Warehouse.apart(str(tmp_path_factory.mktemp("wh_halves")))
    dates = run_dates_of(landing)
    half = len(dates) // 2
    load_run_dates(spark, landing, wh, dates[half:])
    load_run_dates(spark, landing, wh, dates[:half])
    load_run_dates(spark, landing, wh, [dates[half]])
    for layer in ("silver", "gold_hourly", "gold_daily"):
        a = read_layer(spark, getattr(wh, layer))
        b = read_layer(spark, getattr(wh_full, layer))
        cols = [c for c in a.columns if c != "_ingested_at"]
        assert _rows(a, cols) == _rows(b, cols), layer
    q = lambda w: _rows(read_layer(spark, w.quarantine), ["delivery_id", "line_no", "_dq_reason", "region"])
    assert q(wh) == q(wh_full)


def test_quarantine_keeps_values_untrimmed(spark, landing, full, sf0001):
    wh, _ = full
    written = _rows(read_layer(spark, wh.quarantine), ["delivery_id", "line_no", "tower_id", "region", "timestamp",
                                                       "signal_strength", "data_volume_mb", "_dq_reason"])
    expected = _rows(jobs.quarantine_rows(spark, sf0001), ["delivery_id", "line_no", "tower_id", "region",
                                                           "timestamp", "signal_strength", "data_volume_mb",
                                                           "_dq_reason"])
    assert written == expected


def test_row_accounting_laws(spark, sf0001):
    rec = jobs.bronze_silver_reconciliation(spark, sf0001).collect()
    for r in rec:
        assert r.bronze_rows == r.header_failed_rows + r.rejected_rows + r.gate_held_rows + r.valid_rows
        assert r.published_rows == r.valid_rows - r.surplus_rows
    assert sum(r.published_rows for r in rec) == jobs.silver_table(spark, sf0001).count()
    checks = jobs.hourly_daily_reconciliation(spark, sf0001).collect()
    assert checks and all(r.matches for r in checks)


def test_row_counts_are_observed_per_partition(spark, full):
    wh, result = full
    silver = read_layer(spark, wh.silver)
    by_date = {r[0].isoformat(): r[1] for r in silver.groupBy("event_date").count().collect()}
    logged = {k: v for k, v in result.row_counts["silver"].items() if v > 0}
    assert logged == by_date
