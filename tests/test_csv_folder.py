"""Folders of delivered CSV files, written here with the faults that deliveries have."""

from feedline.sources import csv_folder
from feedline.sources.csv_folder import land_csv_folder, read_csv_folder

# Made up for the test: reordered, extra and missing columns, quotes, blank lines and all line ends.
FILES = {
    "gw1/network_metrics_20240401.csv": b"tower_id,region,timestamp,signal_strength,data_volume_mb\n1, North ,10,-80.0,5.5\n\n  \n2,,11,\"-76,5\",6.5,7\n3,East",
    "gw1/network_metrics_20240402.csv": b"\xef\xbb\xbfdata_volume_mb,vendor,tower_id,region\r\n1.5,Arvo,4,S\xc3\xbcd\r\n",
    "gw2/odd name+1.csv": b"\r \rcell_band,tower_id\rn28,5\rn1,\"6\"\r",
    "gw2/network_metrics_20240403.csv": b"",
    "gw2/network_metrics_20240404.csv": b"tower_id,region\n",
}
EXPECTED = {
    ("gw1/network_metrics_20240401.csv", 2, "1", " North ", "10", "-80.0", "5.5", None, None),
    ("gw1/network_metrics_20240401.csv", 5, "2", None, "11", "-76,5", "6.5", None, None),
    ("gw1/network_metrics_20240401.csv", 6, "3", "East", None, None, None, None, None),
    ("gw1/network_metrics_20240402.csv", 2, "4", "Süd", None, None, "1.5", None, None),
    ("gw2/odd name+1.csv", 4, "5", None, None, None, None, "n28", None),
    ("gw2/odd name+1.csv", 5, "6", None, None, None, None, "n1", None),
}


def _write(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


def _rows(deliveries, readings):
    rows = deliveries.select("delivery_id", "file_path").join(readings, "delivery_id").drop("delivery_id").collect()
    assert len(rows) == len(set(rows))
    return {tuple(row) for row in rows}


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    _write(tmp_path, FILES)
    landing = read_csv_folder(spark, str(tmp_path))
    assert _rows(landing.deliveries, landing.readings) == EXPECTED
    manifest = {row.file_path: (row.size_bytes, row.header_line) for row in landing.deliveries.collect()}
    assert {path: size for path, (size, _) in manifest.items()} == {path: len(text) for path, text in FILES.items()}
    assert manifest["gw2/network_metrics_20240403.csv"][1] is None
    assert manifest["gw1/network_metrics_20240402.csv"][1] == "data_volume_mb,vendor,tower_id,region"


def test_line_numbers_hold_across_splits(spark, tmp_path):
    lines = [f"{n},North" if n % 7 else "" for n in range(2, 3000)]
    _write(tmp_path, {"long.csv": "\r\n".join(["tower_id,region", *lines]).encode()})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = read_csv_folder(spark, str(tmp_path)).readings.select("line_no", "tower_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((row.line_no, int(row.tower_id)) for row in found) == [(n, n) for n in range(2, 3000) if n % 7]


def test_landing_again_repeats_no_row(spark, tmp_path):
    files, target = tmp_path / "files", str(tmp_path / "tables")
    _write(files, dict(list(FILES.items())[:2]))
    land_csv_folder(spark, str(files), target)
    _write(files, dict(list(FILES.items())[2:]))
    land_csv_folder(spark, str(files), target)
    deliveries, readings = land_csv_folder(spark, str(files), target)
    assert deliveries.count() == len(FILES) and _rows(deliveries, readings) == EXPECTED


def test_landing_again_reads_only_new_files(spark, tmp_path, monkeypatch):
    files, target, read = tmp_path / "files", str(tmp_path / "tables"), []
    whole = csv_folder.read_csv_files
    monkeypatch.setattr(csv_folder, "read_csv_files", lambda spark, new, *more: read.append(sorted(r.file_path for r in new.collect())) or whole(spark, new, *more))
    _write(files, {"a [1] {x}*.csv": b"tower_id\n1\n"})
    land_csv_folder(spark, str(files), target)
    _write(files, {"b.csv": b"tower_id\n2\n", "empty.csv": b""})
    land_csv_folder(spark, str(files), target)
    _write(files, {"b.csv": b"tower_id\n3\n4\n"})  # uploaded again
    deliveries, readings = land_csv_folder(spark, str(files), target)
    assert read == [["a [1] {x}*.csv"], ["b.csv", "empty.csv"], ["b.csv"]]
    assert deliveries.count() == 4 and sorted(r.tower_id for r in readings.collect()) == ["1", "2", "3", "4"]
