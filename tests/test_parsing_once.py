"""Delivered lines are parsed, written and shuffled no more often than their results need."""

from dataclasses import replace

import pytest
from feedline.operators.events import validation_events
from feedline.plans import feed
from feedline.plans.daily import LoadInterrupted, load_run_dates
from feedline.plans.feed import FeedBatch
from feedline.plans.warehouse import Warehouse, read_layer
from landings import FOURTH, good, landing


@pytest.fixture
def written(monkeypatch):
    """Names of the tables that batches write for their later steps."""
    names = []
    monkeypatch.setattr(feed, "materialize", lambda df, name: names.append(name) or materialize(df, name))
    return names


materialize = feed.materialize


def test_dataset_checks_share_one_count_of_keys(spark, written):
    source = landing(spark, [(1, FOURTH, 1)], [*good(1), *good(1, towers=[100]), *good(1, towers=[100, 101], region="East")])
    found = validation_events(FeedBatch(source), "run", None).where("check IN ('duplicates', 'tower_region_consistency')")
    details = {r.check: dict(r.details) for r in found.collect()}
    assert details == {"duplicates": {"duplicate_rows": "1"}, "tower_region_consistency": {"towers_in_multiple_regions": "2"}}
    assert written.count("key-profile") == 1


def test_a_resumed_load_keeps_the_readings_it_has_judged(spark, tmp_path, written):
    source, warehouse = landing(spark, [(1, FOURTH, 1)], good(1)), Warehouse.apart(f"{tmp_path}/lake")
    with pytest.raises(LoadInterrupted):
        load_run_dates(spark, source, warehouse, stop_after="silver")
    files = set(read_layer(spark, warehouse.judged).inputFiles())
    load_run_dates(spark, source, warehouse, resume=True)
    assert set(read_layer(spark, warehouse.judged).inputFiles()) == files
    assert written.count("checked-lines") == 1
    assert read_layer(spark, warehouse.gold_daily).first().measurement_count == 12
