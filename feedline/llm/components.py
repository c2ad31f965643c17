"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.plans.sizing import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that the links ``a``, ``b`` reach from it.

    Each round points every node's neighbours to the smallest node it knows, first the
    larger neighbours and then the smaller ones, until all links of a component meet in
    its smallest node. Rounds grow with the logarithm of a component's size. Every round
    is written to the shared checkpoint folder, so a lost executor costs little. A node's
    links are only reduced to their minimum or joined, never gathered in one place.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    current, count = materialize(links.where("a != b").select(larger, smaller).distinct(), "links")
    before = None
    while count:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        outward = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        outward = outward.distinct()
        least = outward.groupBy("a").agg(F.min("b").alias("least"))
        inward = outward.join(least, "a").select(
            F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("least").alias("b"),
        ).union(least.select("a", "least"))
        current, count = materialize(inward.where("a != b").distinct(), "links")
        # Links that no longer change have reached the smallest nodes.
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
