"""Delivered lines are moved between tasks only where their results need it."""

import pytest
from pyspark.testing import assertDataFrameEqual
from feedline.plans.feed import FeedBatch
from landings import FIFTH, FOURTH, good, landing


@pytest.fixture
def threshold(spark):
    """Sets the session's broadcast threshold for one test."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    yield lambda value: spark.conf.set(name, value)
    spark.conf.set(name, before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_meet_their_volume_statistics_without_being_moved(spark, threshold):
    source = landing(spark, [(1, FOURTH, 1), (2, FIFTH, 2)], [*good(1), *good(2, 1), *good(2, 1, region="East")])
    expected = FeedBatch(source).flagged.collect()
    threshold("1")  # below any table's size
    flagged = FeedBatch(source).flagged
    assert "SortMergeJoin" not in _plan(flagged)
    assertDataFrameEqual(flagged, expected)
    threshold("-1")  # no broadcasts at all
    flagged = FeedBatch(source).flagged
    assert "BroadcastHashJoin" not in _plan(flagged)
    assertDataFrameEqual(flagged, expected)
