"""Spark queries against the reference SQL, run in DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from feedline import jobs
from feedline.operators import reference_sql as R


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _folders(root):
    names = ["sf0.01"] + (["odd"] if os.path.isdir(os.path.join(root, "odd")) else [])
    return [os.path.join(root, n) for n in names]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("deliveries", "readings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


CASES = [
    ("reject_reasons", jobs.reject_reasons, R.REJECT_REASONS_SQL),
    ("row_check_summary", jobs.row_check_summary, R.ROW_CHECK_SUMMARY_SQL),
    ("silver", jobs.silver_table, R.SILVER_BUILD_SQL),
    ("region_daily_summary", jobs.region_daily_summary, R.REGION_DAILY_SUMMARY_SQL),
    ("region_hourly_metrics", jobs.region_hourly_metrics, R.REGION_HOURLY_METRICS_SQL),
    ("valid_rows", jobs.valid_rows, R.VALID_ROWS_SQL),
    ("reject_counts_by_reason", jobs.reject_counts_by_reason, R.REJECT_COUNTS_BY_REASON_SQL),
    ("degraded_signal_hours", jobs.degraded_signal_hours, R.DEGRADED_SIGNAL_HOURS_SQL),
    ("hourly_preview", jobs.hourly_preview, R.HOURLY_PREVIEW_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, name, job, sql):
    for folder in _folders(data_root):
        _compare(spark, _duck(folder), folder, job, sql)


def _compare(spark, duck, folder, job, sql):
    df = job(spark, folder)
    cols = [c for c in df.columns if c != "_ingested_at"]
    got = sorted(tuple(_norm(x) for x in r) for r in df.select(*cols).collect())
    exp = sorted(
        tuple(_norm(x) for x in r)
        for r in duck.sql(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    )
    assert len(got) == len(exp)
    assert got == exp
