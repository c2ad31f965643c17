"""Row rules and parsing on small rows built here, odd values included."""

import math

import pytest
from pyspark.sql import functions as F

from feedline.contract import TOWER_FEED
from feedline.functions import parsing
from feedline.operators import rows


def _typed(spark, values, kind):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    fn = {"int": "parse_int", "long": "parse_long", "double": "parse_double"}[kind]
    return [r[0] for r in df.select(getattr(parsing, fn)("v")).collect()]


def test_integer_parsing(spark):
    got = _typed(spark, ["12", " 12 ", "012", "+12", "-1", "12.0", "1e3", "2147483648", "\t12", "ABC", "", None, "1 2"], "int")
    assert got == [12, 12, 12, 12, -1, None, None, None, None, None, None, None, None]


def test_double_parsing(spark):
    got = _typed(spark, ["-76.5", "1.5e2", "2.25E2", "NaN", "nan", "Infinity", "-infinity", "1.5d", "-76,5", "n/a", "", "inf", "0x10", None], "double")
    assert got[:3] == [-76.5, 150.0, 225.0]
    assert math.isnan(got[3]) and math.isnan(got[4])
    assert got[5] == float("inf") and got[6] == float("-inf")
    assert got[7:] == [None] * 7


def test_only_the_ends_of_numbers_are_searched(spark):
    odd = ["\t1", "1\t", " 1\x1f", "\x7f1", "1\x7f ", "1,", "/1", "1:", "+", "0x1p3", "0X1P3", "1f", "\u0661"]
    for kind in ("int", "long", "double"):
        assert _typed(spark, odd, kind) == [None] * len(odd)
        plan = spark.createDataFrame([("1",)], "v string").select(getattr(parsing, f"parse_{kind}")("v"))
        assert "translate" not in plan._jdf.queryExecution().optimizedPlan().toString()


def _reasons(spark, data, contract=TOWER_FEED):
    schema = "delivery_id bigint, line_no int, tower_id string, region string, timestamp string, signal_strength string, data_volume_mb string"
    df = spark.createDataFrame(data, schema)
    out = rows.annotate(df, contract).orderBy("line_no").select("reason", "is_valid").collect()
    for r in out:
        assert r["is_valid"] == (r["reason"] == "")
    return [r["reason"] for r in out]


def test_rule_boundaries(spark):
    ok = ("101", "North", "1709251200")
    data = [
        (1, 1, *ok, "-120", "0"),
        (1, 2, *ok, "-30", "10.5"),
        (1, 3, *ok, "-120.01", "1"),
        (1, 4, *ok, "-29.99", "1"),
        (1, 5, *ok, "NaN", "1"),
        (1, 6, *ok, "-80", "NaN"),
        (1, 7, *ok, "-80", "Infinity"),
        (1, 8, *ok, "-80", "-Infinity"),
        (1, 9, "101", "North", "1709251200000", "-80", "1"),
        (1, 10, None, "  ", "not_a_ts", None, None),
        (1, 11, "ABC", "\tNorth", "1709251200", "-150.0", "-1.0"),
        (1, 12, " 12 ", " North ", "1709251200", "-80", "1"),
    ]
    assert _reasons(spark, data) == [
        "",
        "",
        "signal_strength_out_of_range",
        "signal_strength_out_of_range",
        "signal_strength_out_of_range",
        "data_volume_not_finite",
        "data_volume_not_finite",
        "data_volume_negative",
        "timestamp_invalid",
        "tower_id_null,region_null,timestamp_invalid,signal_strength_null,data_volume_null",
        "tower_id_not_castable,signal_strength_out_of_range,data_volume_negative",
        "",
    ]


def test_revised_bounds(spark):
    data = [(1, 1, "101", "North", "1709251200", "-125", "1")]
    assert _reasons(spark, data) == ["signal_strength_out_of_range"]
    assert _reasons(spark, data, TOWER_FEED.with_signal_bounds(-130, -30)) == [""]


def test_exact_rounding(spark):
    from feedline.functions import exact_decimal, mean_half_away, sum_half_away

    df = spark.createDataFrame([(1, 1.005), (2, -84.345), (3, 0.125), (3, 0.125)], "g int, v double")
    out = {
        r["g"]: (r["s"], r["m"])
        for r in df.groupBy("g").agg(
            sum_half_away(F.sum(exact_decimal("v", 6)), 2).alias("s"),
            mean_half_away(F.sum(exact_decimal("v", 6)), F.count("*"), 6, 2).alias("m"),
        ).collect()
    }
    assert out[1] == (1.01, 1.01)
    assert out[2] == (-84.35, -84.35)
    assert out[3] == (0.25, 0.13)


def test_exact_sums_equal_the_sums_of_decimals(spark):
    from feedline.functions import exact_decimal, exact_sum

    values = [0.1, -80.3, 1e5, 99999.9999, 99999.99995, 1 / 3, 1e-7, 123456789.123456, -0.0, 1e14 + 0.5]
    rows = [(n, v) for n, v in enumerate(values)] + [(10, v) for v in values] + [(11, 0.1), (11, 0.2), (12, None)]
    sums = spark.createDataFrame(rows, "n int, v double").groupBy("n").agg(
        F.sum(exact_decimal("v", 12)).alias("decimals"), exact_sum("v", 12).alias("found")
    ).collect()
    assert len(sums) == 13 and all(row.decimals == row.found for row in sums)
