"""Physical plans: pruning reaches the scans, no Python evaluation, no cartesian joins."""

import datetime

import pytest
from pyspark.sql import functions as F

from feedline import jobs
from feedline.operators import gold
from feedline.plans.daily import load_run_dates
from feedline.plans.warehouse import Warehouse, read_layer
from feedline.sources.landing import read_landing_tables

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["region_daily_summary", "delivery_quality_scorecard", "bronze_silver_reconciliation",
                                  "collector_health", "duplicate_key_conflicts", "reject_reason_trend"])
def test_no_python_or_cartesian(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for word in BANNED:
        assert word not in plan, word


def test_readings_scan_prunes_columns(spark, sf0001):
    plan = _plan(jobs.region_daily_summary(spark, sf0001))
    assert "cell_band" not in plan and "_upload_seq" not in plan


def test_partition_filters_reach_layer_scans(spark, sf0001, tmp_path):
    landing = read_landing_tables(spark, sf0001)
    wh = Warehouse.apart(str(tmp_path / "wh"))
    load_run_dates(spark, landing, wh, ["20240301", "20240302"])
    day = datetime.date(2024, 3, 2)
    silver = read_layer(spark, wh.silver).where(F.col("event_date") == F.lit(day))
    plan = _plan(gold.region_daily_summary(silver))
    assert "PartitionFilters: [isnotnull(event_date" in plan
    bronze = read_layer(spark, wh.bronze).where(F.col("_run_date") == "20240301")
    assert "PartitionFilters: [isnotnull(_run_date" in _plan(bronze.select("line_no"))
