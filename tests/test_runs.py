"""Deliveries that runs missed, and the causes of outages, on small hand-built tables."""

from datetime import date, datetime, timezone

from feedline.operators import monitoring

RUNS = "run_id long, folder string, run_date date, task string, started_at timestamp, state string"


def at(day, hour=0):
    return datetime(2024, 3, day, hour, tzinfo=timezone.utc)


def test_outage_causes(spark):
    outages = spark.createDataFrame(
        [(1, at(4, 1), at(6, 1)), (2, at(4, 1), at(4, 5)), (3, at(30), None), (4, at(4), at(5))],
        "tower_id int, last_seen timestamp, next_seen timestamp",
    )
    seconds = lambda when: int(when.timestamp())
    lines = spark.createDataFrame(
        [(1, seconds(at(4, 1))), (1, seconds(at(5))), (1, seconds(at(5))), (1, seconds(at(6)) + 3599), (1, seconds(at(6, 1))),
         (3, seconds(at(31)) + 86_400), (3, seconds(at(31)) + 86_401), (2, 2**62), (None, seconds(at(5))), (2, None)],
        "tower_id_t int, timestamp_t long",
    )
    folders = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (4, "b")], "tower_id int, folder string")
    status = spark.createDataFrame(
        [("a", date(2024, 3, 4), "missing"), ("a", date(2024, 3, 7), "missing"), ("b", date(2024, 3, 4), "present"),
         ("b", date(2024, 3, 3), "empty")],
        "folder string, run_date date, status string",
    )
    found = monitoring.outage_causes(outages, lines, folders, status).orderBy("tower_id").drop("last_seen", "next_seen")
    assert [tuple(r) for r in found.collect()] == [(1, 3, 1, "stopped"), (2, 0, 1, "no file"), (3, 1, 0, "stopped"), (4, 0, 0, "tower")]
