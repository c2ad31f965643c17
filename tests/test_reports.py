"""Every report on one small landing area, against answers worked out by hand."""

from datetime import date, datetime

import pytest

from feedline import jobs
from landings import DAY, HEADER, NOON_4TH

NOON_5TH = NOON_4TH + DAY
FIRST, LAST = "2024-03-04", "2024-03-07"


def day(n):
    return date(2024, 3, n)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up deliveries: repeated, late, misnamed, empty, of a faulty header, and with too many faulty rows."""
    root = str(tmp_path_factory.mktemp("landing"))
    files = [
        (1, "in/gw1/network_metrics_20240304.csv", 90, datetime(2024, 3, 5, 8), HEADER),
        (2, "in/gw1/network_metrics_20240305.csv", 90, datetime(2024, 3, 6, 12), HEADER),
        (3, "in/gw2/network_metrics_20240304.csv", 90, datetime(2024, 3, 5, 9), HEADER),
        (4, "in/gw2/network_metrics_20240304.csv", 90, datetime(2024, 3, 6, 10), HEADER),
        (5, "in/gw2/metrics_20240305.csv", 90, datetime(2024, 3, 6, 8), HEADER),
        (6, "in/gw2/network_metrics_20240306.csv", 90, datetime(2024, 3, 7, 10), "tower_id,region,timestamp"),
        (7, "in/gw1/network_metrics_20240306.csv", 0, datetime(2024, 3, 7, 9), None),
        (8, "in/gw1/network_metrics_20240307.csv", 90, datetime(2024, 3, 8, 10, 30), HEADER),
    ]
    lines = [
        (1, 100, "North", NOON_4TH, -80, 10), (1, 100, " North", NOON_4TH, -80, 10), (1, 100, "South", NOON_4TH, -90, 20),
        (1, 101, "North", NOON_5TH, -70, 30),
        *[(2, tower, "North", NOON_5TH, -80, 10) for tower in range(200, 220)],
        (2, 220, "North", NOON_5TH, -80, 1000), (2, 101, "North", NOON_5TH, -75, 10),
        (2, 221, "North", NOON_5TH, None, 10), (2, 222, "North", NOON_5TH, 5, -1),
        (3, 300, "West", NOON_4TH - DAY, -60, 5), (4, 300, "West", NOON_4TH, -60, 5), (5, 301, "West", NOON_4TH, -60, 5),
        (6, 302, "West", NOON_4TH, None, None),
        *[(8, tower, "East", NOON_5TH, -80, 10) for tower in (400, 401, 402, 403, None)],
    ]
    rows = [(line[0], n, *(None if v is None else str(v) for v in line[1:])) for n, line in enumerate(lines, 2)]
    towers = [(100, "North"), (101, "South"), (220, None), *[(tower, "North") for tower in range(200, 220)]]
    for name, table, schema in (
        ("deliveries", files, "delivery_id long, file_path string, size_bytes long, modified_at timestamp, header_line string"),
        ("readings", rows, "delivery_id long, line_no int, tower_id string, region string, timestamp string, "
                           "signal_strength string, data_volume_mb string"),
        ("towers", towers, "tower_id long, region string"),
    ):
        spark.createDataFrame(table, schema).write.parquet(f"{root}/{name}.parquet")
    return root


NOON = datetime(2024, 3, 4, 12), datetime(2024, 3, 5, 12)
ANSWERS = [
    (jobs.duplicate_surplus_count, {}, [(1, 4, 3, 1, "WARN"), (2, 22, 22, 0, "PASS"), (4, 1, 1, 0, "PASS")]),
    (jobs.multi_region_towers, {}, [(1, 1, "WARN"), (2, 0, "PASS"), (4, 0, "PASS")]),
    (jobs.anomaly_count, {}, [(1, 0, 3.0, "PASS"), (2, 1, 3.0, "WARN"), (4, 0, 3.0, "PASS")]),
    (jobs.late_deliveries, {}, [
        (2, "in/gw1/network_metrics_20240305.csv", day(5), datetime(2024, 3, 6, 12), 2.0),
        (4, "in/gw2/network_metrics_20240304.csv", day(4), datetime(2024, 3, 6, 10), 24.0),
        (8, "in/gw1/network_metrics_20240307.csv", day(7), datetime(2024, 3, 8, 10, 30), 0.5),
    ]),
    (jobs.delivery_status, {"first": FIRST, "last": LAST}, [
        ("in/gw1", day(4), "present", 1, datetime(2024, 3, 5, 8)), ("in/gw1", day(5), "present", 2, datetime(2024, 3, 6, 12)),
        ("in/gw1", day(6), "empty", 7, datetime(2024, 3, 7, 9)), ("in/gw1", day(7), "present", 8, datetime(2024, 3, 8, 10, 30)),
        ("in/gw2", day(4), "present", 4, datetime(2024, 3, 6, 10)), ("in/gw2", day(5), "missing", None, None),
        ("in/gw2", day(6), "present", 6, datetime(2024, 3, 7, 10)), ("in/gw2", day(7), "missing", None, None),
    ]),
    (jobs.collector_health, {"first": FIRST, "last": LAST}, [
        ("in/gw1", 4, 3, 1, 0, 0, 2, 0, 0, 1), ("in/gw2", 4, 2, 0, 2, 1, 1, 1, 1, 0),
    ]),
    (jobs.rejected_fraction_trend, {}, [
        (day(4), 5, 0, 0.0, 0.0, 0.0), (day(5), 24, 2, 2 / 24, 2 / 29, 2 / 24), (day(7), 5, 1, 0.2, 3 / 34, 0.2),
    ]),
    (jobs.reject_reason_trend, {}, [
        (day(5), "data_volume_negative", 1, 1 / 24), (day(5), "signal_strength_null", 1, 1 / 24),
        (day(5), "signal_strength_out_of_range", 1, 1 / 24), (day(7), "tower_id_null", 1, 0.2),
    ]),
    (jobs.late_rows_by_delivery, {}, [
        (1, day(4), 4, 0, 1, day(4), day(5)), (2, day(5), 22, 0, 0, day(5), day(5)), (4, day(4), 1, 0, 0, day(4), day(4)),
    ]),
    (jobs.run_event_date_pairs, {}, [(day(4), day(4), 4, 2), (day(4), day(5), 1, 1), (day(5), day(5), 22, 1)]),
    (jobs.touched_event_dates, {"run_dates": ["20240304"]}, [(day(3),), (day(4),), (day(5),)]),
    (jobs.duplicate_key_conflicts, {}, [(101, "North", NOON_5TH, 2, 2, 2, -75.0, -70.0, 10.0, 30.0)]),
    (jobs.flagged_volume_spikes, {}, [(220, "North", NOON_5TH, NOON[1], 1000.0, "network_metrics_20240305.csv", 55.0)]),
    (jobs.busiest_regions, {"as_of": "2024-03-11"}, [("North", 1220.0), ("South", 20.0), ("West", 5.0)]),
    (jobs.busiest_regions, {"as_of": "2024-03-12"}, [("North", 1210.0)]),
    (jobs.hourly_signal_heatmap, {}, [("North", 12, -79.78, 23, 2), ("South", 12, -90.0, 1, 1), ("West", 12, -60.0, 1, 1)]),
    (jobs.tower_region_mismatch, {}, [
        (100, "South", "North", 1, NOON[0], NOON[0]), (101, "North", "South", 1, NOON[1], NOON[1]),
    ]),
    (jobs.unregistered_towers, {}, [(300, 1, ["West"], day(4), day(4))]),
    (jobs.delivery_quality_scorecard, {}, [
        (1, "PASS", "PASS", 4, 0, True, 1, 1, 0, "WARN"), (2, "PASS", "PASS", 24, 2, True, 0, 0, 1, "WARN"),
        (4, "PASS", "PASS", 1, 0, True, 0, 0, 0, "PASS"), (5, "FAIL", None, None, None, None, None, None, None, "FAIL"),
        (6, "PASS", "FAIL", None, None, None, None, None, None, "FAIL"),
        (7, "PASS", None, None, None, None, None, None, None, "PASS"),
        (8, "PASS", "PASS", 5, 1, False, None, None, None, "FAIL"),
    ]),
    (jobs.backfill_run_dates, {"first": FIRST, "last": LAST}, [
        (day(4), 2, 0, 0, 2, 5, 3), (day(5), 1, 0, 0, 1, 22, 22), (day(7), 1, 0, 1, 0, 0, 0),
        (day(6), 2, 1, 0, 0, 0, 0),  # an empty file fails no check, but has nothing to accept either
    ]),
]


@pytest.mark.parametrize("job, settings, expected", ANSWERS, ids=[f"{job.__name__}-{i}" for i, (job, *_) in enumerate(ANSWERS)])
def test_answers(spark, folder, job, settings, expected):
    found = [tuple(row) for row in job(spark, folder, **settings).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_tower_estimates_are_close(spark, folder):
    found = {(r.event_date, r.region): (r.measurement_count, r.approx_active_towers)
             for r in jobs.approx_active_towers_hourly(spark, folder).collect()}
    assert set(found) == {(day(4), "North"), (day(4), "South"), (day(4), "West"), (day(5), "North")}
    rows, towers = found[day(5), "North"]
    assert rows == 22 and abs(towers - 22) <= 1.1
