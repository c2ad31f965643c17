"""Small landings built by hand, shared by tests of loads and repairs."""

from datetime import datetime

from feedline.sources.landing import Landing

HEADER = "tower_id,region,timestamp,signal_strength,data_volume_mb"
NOON_4TH = 1709553600  # 2024-03-04T12:00:00Z
DAY = 86_400
FOURTH, FIFTH = "network_metrics_20240304.csv", "network_metrics_20240305.csv"


def landing(spark, files, lines):
    """``files``: id, name, landed at (an hour of the 6th, or a time); ``lines``: delivery, tower, region, timestamp, signal, volume."""
    at = lambda when: when if isinstance(when, datetime) else datetime(2024, 3, 6, when)
    manifest = [(i, f"inbound/gw0001/{name}", 100, at(when), HEADER) for i, name, when in files]
    numbered = [(line[0], n, *(None if v is None else str(v) for v in line[1:])) for n, line in enumerate(lines, 2)]
    return Landing(
        spark.createDataFrame(manifest, "delivery_id long, file_path string, size_bytes long, modified_at timestamp, header_line string"),
        spark.createDataFrame(numbered, "delivery_id long, line_no int, tower_id string, region string, timestamp string, signal_strength string, data_volume_mb string"),
    )


def good(delivery, day=0, towers=range(100, 112), region="North"):
    return [(delivery, tower, region, NOON_4TH + day * DAY, -80, 10) for tower in towers]
