"""Operators on small frames built here, checked against brute-force answers."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from feedline.operators import corrections, gold, monitoring, refine, trends
from feedline.operators.deliveries import delivery_checks, header_drift_check, redelivery_replacement

SILVER = ("tower_id int, region string, unix_timestamp bigint, signal_strength double, data_volume_mb double, "
          "is_volume_anomaly boolean, event_ts timestamp, event_date date, event_hour int, _source_file string, "
          "_ingested_at timestamp")
CORR = ("correction_id bigint, issued_at timestamp, tower_id int, region string, unix_timestamp bigint, "
        "action string, signal_strength double, data_volume_mb double, note string")


def _silver_row(tower, region, ts, sig, vol, flag):
    when = datetime.fromtimestamp(ts, timezone.utc).replace(tzinfo=None)
    return (tower, region, ts, sig, vol, flag, when, when.date(), when.hour, "network_metrics_20240301.csv",
            datetime(2024, 3, 2))


def test_corrections_merge(spark):
    silver = spark.createDataFrame([
        _silver_row(1, "North", 1709251200, -80.0, 10.0, True),
        _silver_row(2, "South", 1709251200, -81.0, 11.0, False),
        _silver_row(3, "East", 1709251200, -82.0, 12.0, False),
    ], SILVER)
    t = datetime(2024, 3, 5)
    later = datetime(2024, 3, 6)
    corr = spark.createDataFrame([
        # made up for the test: a repeated row, a later winner, an invalid upsert, a delete, an insert
        (10, t, 1, "North ", 1709251200, "upsert", -70.0, 20.0, None),
        (10, t, 1, "North ", 1709251200, "upsert", -70.0, 20.0, None),
        (11, later, 1, "North", 1709251200, "upsert", -71.0, 21.0, "second"),
        (12, later, 2, "South", 1709251200, "upsert", -150.0, 5.0, "out of range: ignored"),
        (13, t, 3, "East", 1709251200, "delete", None, None, None),
        (14, t, 4, "West", 1709337600, "upsert", -90.0, 30.0, None),
    ], CORR)
    out = {(r.tower_id, r.region): r for r in corrections.apply_corrections(silver, corr, applied_at=later).collect()}
    assert set(out) == {(1, "North"), (2, "South"), (4, "West")}
    assert (out[(1, "North")].signal_strength, out[(1, "North")].data_volume_mb) == (-71.0, 21.0)
    assert out[(1, "North")].is_volume_anomaly is True and out[(1, "North")]._source_file == "corrections"
    assert out[(2, "South")].signal_strength == -81.0 and out[(2, "South")]._source_file != "corrections"
    assert out[(4, "West")].is_volume_anomaly is False and out[(4, "West")].event_date == date(2024, 3, 2)


def test_survivor_does_not_depend_on_partitioning(spark):
    rows = [
        (7, 1, 5, "North", 100, -80.0, 3.0, date(2024, 3, 1)),
        (8, 1, 5, "North", 100, -85.0, 3.0, date(2024, 3, 2)),
        (9, 2, 5, "North", 100, -90.0, 2.0, date(2024, 3, 2)),
        (9, 1, 5, "North", 100, -90.0, 1.0, date(2024, 3, 2)),
        (6, 4, 5, "North", 100, -90.0, 1.0, date(2024, 3, 2)),
    ]
    schema = ("delivery_id bigint, line_no int, tower_id int, region string, unix_timestamp bigint, "
              "signal_strength double, data_volume_mb double, run_date date")
    answers = set()
    for parts in (1, 3, 5):
        df = spark.createDataFrame(rows, schema).repartition(parts)
        r = refine.dedup_measurements(df).collect()[0]
        answers.add((r.copies, r.delivery_id, r.line_no))
    assert answers == {(5, 6, 4)}


def test_manifest_checks(spark):
    deliveries = spark.createDataFrame([
        (1, "inbound/gw1/network_metrics_20240301.csv", 10, datetime(2024, 3, 2, 1), "tower_id,region,timestamp,signal_strength,data_volume_mb"),
        (2, "inbound/gw1/network_metrics_20240301.csv", 10, datetime(2024, 3, 3, 1), "region,tower_id,timestamp,data_volume_mb,signal_strength,cell_band,_upload_seq"),
        (3, "inbound/gw1/network_metrics_20240302.CSV", 10, datetime(2024, 3, 3, 1), "tower_id,region,timestamp,signal_strength,data_volume_mb"),
        (4, "inbound/gw2/network_metrics_20240302.csv", 10, datetime(2024, 3, 3, 1), "tower_id,region,timestamp,data_volume_mb"),
        (5, "inbound/gw2/network_metrics_20240303.csv", 0, datetime(2024, 3, 4, 1), None),
    ], "delivery_id bigint, file_path string, size_bytes bigint, modified_at timestamp, header_line string")
    rep = {r.file_path: r for r in redelivery_replacement(deliveries).collect()}
    assert rep["inbound/gw1/network_metrics_20240301.csv"].current_delivery_id == 2
    assert rep["inbound/gw1/network_metrics_20240301.csv"].superseded == [1]
    hdr = {r.delivery_id: (r.status, r.missing, r.extra) for r in header_drift_check(deliveries).collect()}
    assert hdr[2] == ("WARN", [], ["cell_band"])
    assert hdr[4] == ("FAIL", ["signal_strength"], [])
    checks = {r.delivery_id: r for r in delivery_checks(deliveries).collect()}
    assert [d for d, r in sorted(checks.items()) if r.is_processed] == [2]
    assert checks[3].name_status == "FAIL" and checks[3].run_date is None


def test_seeded_sample_is_repeatable(spark):
    df = spark.range(20000).select(F.col("id").alias("delivery_id"), (F.col("id") % 7).cast("int").alias("line_no"))
    keep = trends.bernoulli_keep(0.05, 11, "delivery_id", "line_no")
    a = sorted(r[0] for r in df.repartition(3).where(keep).collect())
    b = sorted(r[0] for r in df.repartition(7).where(keep).collect())
    assert a == b and 700 < len(a) < 1300


def test_tower_outages(spark):
    at = lambda day, hour, minute=0: datetime(2024, 3, day, hour, minute, tzinfo=timezone.utc)
    times = [(1, at(30, 8)), (1, at(30, 9)), (1, at(30, 10, 30)), (1, at(30, 10, 30)), (1, at(31, 1)), (2, at(31, 23, 30))]
    silver = spark.createDataFrame(times, "tower_id int, event_ts timestamp").withColumn("event_date", F.to_date("event_ts"))
    found = {(row.tower_id, row.silent_minutes, row.next_seen is None) for row in monitoring.tower_outages(silver).collect()}
    assert found == {(1, 90.0, False), (1, 870.0, False), (1, 1380.0, True)}


def test_compared_summaries_keep_rows_of_either_side(spark):
    schema = "event_date date, region string, total_data_volume_mb double, measurement_count bigint, anomalous_measurements bigint"
    day = date(2024, 3, 1)
    published = spark.createDataFrame([(day, "North", 1.0, 1, 0), (day, "South", 2.0, 2, 0)], schema)
    trial = spark.createDataFrame([(day, "North", 3.0, 3, 1), (day, "West", 4.0, 4, 0)], schema)
    assert {tuple(row)[1:] for row in gold.compare_summaries(published, trial).collect()} == {
        ("North", 1.0, 3.0, 1, 3, 0, 1), ("South", 2.0, None, 2, None, 0, None), ("West", None, 4.0, None, 4, None, 0),
    }
