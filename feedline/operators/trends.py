"""Trends of the rejected share over run dates, per rule, and from a sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.operators.rows import rule_names_broken

_TOTAL = "*"


def rejected_fraction_trend(gate: DataFrame, window_days: int = 7) -> DataFrame:
    """Rejected share per run date, over a trailing window, and its worst delivery.

    The trailing window is built by sending each run date's totals to the
    ``window_days`` dates it counts for, then summing per date: a distributed
    aggregate instead of a global ordered window.
    """
    per_date = gate.groupBy("run_date").agg(
        F.sum("total_rows").alias("total_rows"),
        F.sum("rejected_rows").alias("rejected_rows"),
        F.max("fraction").alias("worst_delivery_fraction"),
    )
    spread = per_date.select(
        F.explode(F.sequence("run_date", F.date_add("run_date", window_days - 1))).alias("run_date"),
        F.col("total_rows").alias("t"),
        F.col("rejected_rows").alias("r"),
    ).groupBy("run_date").agg(F.sum("t").alias("t7"), F.sum("r").alias("r7"))
    return per_date.join(spread, "run_date", "left").select(
        "run_date",
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("rejected_rows").cast("bigint").alias("rejected_rows"),
        F.try_divide(F.col("rejected_rows").cast("double"), F.col("total_rows").cast("double")).alias("fraction"),
        F.try_divide(F.col("r7").cast("double"), F.col("t7").cast("double")).alias("fraction_7d"),
        "worst_delivery_fraction",
    )


def reject_reason_trend(annotated: DataFrame) -> DataFrame:
    """Rows breaking each rule per run date, and their share of the day's rows.

    One pass: each row contributes to a total marker and to every rule it
    breaks, so totals and per-rule counts come from the same aggregate.
    """
    counts = annotated.select(
        "run_date",
        F.explode(F.concat(F.array(F.lit(_TOTAL)), rule_names_broken("reason"))).alias("rule"),
    ).groupBy("run_date", "rule").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.where(F.col("rule") == _TOTAL).select("run_date", F.col("rows").alias("total"))
    return counts.where(F.col("rule") != _TOTAL).join(totals, "run_date").select(
        "run_date", "rule", "rows", (F.col("rows") / F.col("total")).alias("share")
    )


def bernoulli_keep(fraction: float, seed: int, *cols: str):
    """Keep a row with probability ``fraction``, decided by a seeded hash of its identity.

    Unlike ``rand(seed)``, the decision does not depend on partitioning or
    row order, so the same seed always gives the same sample.
    """
    h = F.xxhash64(*[F.col(c) for c in cols], F.lit(seed))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return u < F.lit(fraction)


def sampled_reject_share(annotated: DataFrame, fraction: float = 0.05, seed: int = 7) -> DataFrame:
    """Rejected share per run date estimated from a Bernoulli sample of lines."""
    sample = annotated.where(bernoulli_keep(fraction, seed, "delivery_id", "line_no"))
    return sample.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        F.count_if(~F.col("is_valid")).alias("sampled_rejected"),
    ).select(
        "run_date", "sampled_rows", "sampled_rejected",
        (F.col("sampled_rejected") / F.col("sampled_rows")).alias("estimated_fraction"),
    )
