"""Row-level operators: safe typing and the contract's row rules.

A feed's contract declares each field's type and limits, and each rule as a test of one
field. The tests here know nothing of a particular feed. Text that does not parse gives
NULL, never an error, and all rules are tried on every row, so a row names every fault.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.contract import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS, TOWER_FEED, FeedContract, Field
from feedline.functions import parse_double, parse_int, parse_long, trim_spaces

_PARSERS = {"int": parse_int, "bigint": parse_long, "double": parse_double}


def _parsed(field: Field) -> Column:
    """The typed helper column of a field; plain text has none and stands for itself."""
    return F.col(field.name if field.kind == "string" else f"{field.name}_t")


def typed_columns(contract: FeedContract = TOWER_FEED) -> list[Column]:
    return [_PARSERS[f.kind](f.name).alias(f"{f.name}_t") for f in contract.fields if f.kind in _PARSERS]


def typed_readings(readings: DataFrame, contract: FeedContract = TOWER_FEED) -> DataFrame:
    """Each reading with its raw values cast to the target types (NULL on failure)."""
    return readings.select("delivery_id", "line_no", *typed_columns(contract))


def timestamp_in_range(ts: Column) -> Column:
    return ts.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def usable(field: Field) -> Column:
    """Whether a field holds a value of its type within its limits; never NULL."""
    if field.kind == "string":
        within = trim_spaces(field.name) != ""
    elif field.low is None and field.high is None and field.kind != "double":
        within = _parsed(field).isNotNull()
    else:
        within = _parsed(field).between(*field.limits)
    return F.coalesce(within, F.lit(False))


#: What a rule can hold against a field. A test that gives NULL finds no fault.
TESTS: dict[str, Callable[[Field], Column]] = {
    "absent": lambda field: F.isnull(field.name),
    "without value": lambda field: F.isnull(_parsed(field)),
    "unreadable": lambda field: F.isnull(_parsed(field)) & F.isnotnull(field.name),
    "blank": lambda field: ~usable(field),
    "unusable": lambda field: ~usable(field),
    "outside limits": lambda field: ~_parsed(field).between(*field.limits),
    "too low": lambda field: _parsed(field) < field.limits[0],
    "too high": lambda field: _parsed(field) > field.limits[1],
}


def valid_condition(contract: FeedContract = TOWER_FEED) -> Column:
    """True exactly when every field is usable: cheaper than trying each rule, so filters use it."""
    condition = F.lit(True)
    for field in contract.fields:
        condition = condition & usable(field)
    return condition


def reason_column(contract: FeedContract = TOWER_FEED) -> Column:
    """Names of all rules that a row breaks, in the contract's order, with commas between."""
    names = F.array(*(F.when(TESTS[rule.test](contract.field(rule.field)), rule.name) for rule in contract.rules))
    return F.array_join(names, ",")


def annotate(readings: DataFrame, contract: FeedContract = TOWER_FEED) -> DataFrame:
    """Add the typed helpers, ``is_valid`` and ``reason`` ('' exactly when valid).

    The reason string is only assembled for rows that break a rule.
    """
    typed = readings.select("*", *typed_columns(contract)).withColumn("is_valid", valid_condition(contract))
    return typed.withColumn(
        "reason", F.when(F.col("is_valid"), F.lit("")).otherwise(reason_column(contract))
    )


def annotations(contract: FeedContract = TOWER_FEED) -> list[str]:
    """Names of the columns that ``annotate`` adds."""
    return [f"{f.name}_t" for f in contract.fields if f.kind in _PARSERS] + ["is_valid", "reason"]


def reject_reasons(annotated: DataFrame) -> DataFrame:
    return annotated.select("delivery_id", "line_no", "reason")


def rule_names_broken(reason: str | Column = "reason") -> Column:
    """The rule names in a reason string as an array (empty for a valid row)."""
    col = F.col(reason) if isinstance(reason, str) else reason
    return F.when(col == "", F.array().cast("array<string>")).otherwise(F.split(col, ","))


def valid_projection() -> list[Column]:
    """Columns of a valid row: typed values, trimmed region and its run date."""
    return [
        F.col("delivery_id"),
        F.col("line_no"),
        F.col("tower_id_t").alias("tower_id"),
        trim_spaces("region").alias("region"),
        F.col("timestamp_t").alias("unix_timestamp"),
        F.col("signal_strength_t").alias("signal_strength"),
        F.col("data_volume_mb_t").alias("data_volume_mb"),
        F.col("run_date"),
    ]
