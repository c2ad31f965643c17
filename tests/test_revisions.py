"""Reports as first issued and as they stand, against a computation for every date."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from feedline.operators import gold, revisions
from feedline.plans.feed import FeedBatch
from feedline.sources.landing import Landing
from landings import FIFTH, FOURTH, good, landing


def test_revisions_equal_reports_computed_for_each_date(spark):
    at = lambda day, hour: datetime(2024, 3, day, hour)
    # Made up for the test: a file replaced after its report and one before, a late file, and a broken re-upload.
    files = [
        (1, FOURTH, at(5, 3)), (2, FOURTH, at(7, 1)), (3, FIFTH, at(6, 2)), (4, FIFTH, at(6, 9)),
        (5, "network_metrics_20240306.csv", at(9, 1)), (6, "network_metrics_20240307.csv", at(8, 1)),
        (7, "network_metrics_20240307.csv", at(9, 9)),
    ]
    lines = [
        *good(1), *good(1, region="East", towers=[1]), *good(2), *good(2, towers=[7]), *good(3, 1), *good(4, 1, towers=range(5)),
        *good(5, 2), *good(5, 1, towers=[50]), *good(6, 3), *[(7, "x", "North", "y", -80, 1)] * 4,
    ]
    source = landing(spark, files, lines)
    uploads = FeedBatch(source, each_current=True)
    found = revisions.report_revisions(uploads.flagged, revisions.upload_intervals(source.deliveries)).collect()
    final = {(r.event_date, r.region): r for r in gold.region_daily_summary(FeedBatch(source).silver).collect()}
    first = {}
    for day in range(4, 8):
        issued = at(day, 10) + timedelta(days=1)
        known = Landing(source.deliveries.where(F.col("modified_at") <= F.lit(issued)), source.readings)
        report = gold.region_daily_summary(FeedBatch(known).silver).where(F.dayofmonth("event_date") == day)
        first |= {(r.event_date, r.region): r for r in report.collect()}
    measures = lambda r: (r.total_data_volume_mb, r.measurement_count) if r else (None, None)
    assert {(r.event_date, r.region): ((r.first_volume_mb, r.first_measurements), (r.final_volume_mb, r.final_measurements)) for r in found} == {
        key: (measures(first.get(key)), measures(final.get(key))) for key in first.keys() | final.keys()
    }
    assert any(r.first_measurements is None for r in found) and any(r.final_measurements is None for r in found)
