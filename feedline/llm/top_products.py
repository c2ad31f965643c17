"""Exact search for the largest inner products.

No inner product exceeds the product of the two lengths, so vectors are sorted by length
and the longest come first: once a query has found enough, shorter vectors often cannot
matter. For the others, all vectors are turned so that the first coordinates hold most of
the queries' length. The product over these plus the product of the remaining lengths
bounds the whole, and only pairs whose bound reaches what was found are worked out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.llm.text import small_batches
from feedline.llm.vectors import longest, matrix, products, whole_vectors
from feedline.plans.sizing import materialize

NEIGHBOURS = 20
SCALE = 64
#: Queries searched for at once: this many bytes of them go to every task.
QUERY_BYTES = 16_000_000
#: The longest vectors are searched first, to know from the start what a neighbour must reach.
FIRST = 2_048
#: Queries and vectors compared in one matrix product.
TILE = 1_024
_NONE = 1 - 2**63


@dataclass
class Queries:
    """``least``: the score and id that a query's last neighbour has at least."""

    rows: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    least: tuple[np.ndarray, np.ndarray] | None = None

    def __post_init__(self) -> None:
        if self.least is None:
            self.least = np.full(len(self.rows), _NONE), np.full(len(self.rows), 2**63 - 1)
        self.turn = np.linalg.svd(self.vectors.T @ self.vectors)[0]


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors**2).sum(axis=1))


class Search:
    """The best ``k`` of the vectors seen so far, for every query."""

    def __init__(self, queries: Queries, k: int):
        self.queries, self.k, self.leading = queries, k, queries.vectors.shape[1] // 2
        self.least_scores, self.least_ids = (values.copy() for values in queries.least)
        self.scores = np.full((len(queries.rows), k), _NONE)
        self.ids = np.full((len(queries.rows), k), 2**63 - 1)
        self.turned = queries.vectors @ queries.turn
        self.lengths, self.rests = _lengths(queries.vectors), _lengths(self.turned[:, self.leading :])

    def add(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        turned, reach = vectors @ self.queries.turn, _lengths(vectors).max(initial=0)
        rests = _lengths(turned[:, self.leading :])
        for start in range(0, len(self.lengths), TILE):
            limits = self.lengths[start : start + TILE] * reach
            slack = 1e-9 * limits + 1e-6  # bounds are rounded, scores are not
            asking = start + np.flatnonzero(limits + slack >= self.least_scores[start : start + TILE])
            bounds = self.turned[asking, : self.leading] @ turned[:, : self.leading].T
            bounds += np.outer(self.rests[asking], rests) + slack[asking - start, None]
            open_ = bounds >= self.least_scores[asking, None]
            asking, seen = asking[open_.any(axis=1)], np.flatnonzero(open_.any(axis=0))
            if len(asking) and len(seen):
                self._compare(asking, rows[seen], ids[seen], vectors[seen])

    def _compare(self, asking: np.ndarray, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores, least = products(self.queries.vectors[asking], vectors), self.least_scores[asking, None]
        better = (scores > least) | (scores == least) & (ids <= self.least_ids[asking, None])
        query, vector = np.nonzero(better & (self.queries.rows[asking, None] != rows))
        if not len(query):
            return
        # Beside what each of these queries holds already, sorted by score and id.
        asking, query_at = asking[np.unique(query)], asking[query]
        who = np.concatenate([np.repeat(asking, self.k), query_at])
        scores = np.concatenate([self.scores[asking].ravel(), scores[query, vector]])
        ids = np.concatenate([self.ids[asking].ravel(), ids[vector]])
        order = np.lexsort((ids, -scores, who))
        who, scores, ids = who[order], scores[order], ids[order]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        top = place < self.k
        self.scores[who[top], place[top]], self.ids[who[top], place[top]] = scores[top], ids[top]
        last, last_id = self.scores[asking, -1], self.ids[asking, -1]
        least, least_id = self.least_scores[asking], self.least_ids[asking]
        raised = (last > least) | (last == least) & (last_id < least_id)
        self.least_scores[asking[raised]], self.least_ids[asking[raised]] = last[raised], last_id[raised]

    def found(self) -> pa.RecordBatch:
        query, place = np.nonzero(self.scores != _NONE)
        columns = self.queries.rows[query], self.queries.ids[query], self.ids[query, place], self.scores[query, place]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["row", "query_id", "vec_id", "score"])


def _parts(table: pa.Table | pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``row``, ``vec_id`` and the vectors."""
    whole = table.column("whole")
    whole = whole.combine_chunks() if isinstance(whole, pa.ChunkedArray) else whole
    return table.column("row").to_numpy(), table.column("vec_id").to_numpy(), matrix(whole, width)


def largest_products(
    vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, scale: float = SCALE
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best vectors for every row where ``is_query``.

    Components are taken as ``floor(scale * x)``, so scores are exact whole numbers; ties go to
    the smaller ``vec_id``. A row is never its own neighbour, but a repeated row is a neighbour of
    its copy, and is a query of its own. With fewer than ``k`` other vectors, all are returned.
    Rows without an id or a usable vector take no part, an empty table gives no rows, and
    missing components at a vector's end count as zero. Other columns are ignored.

    Queries go to the tasks in groups of bounded size, each searched for in one pass.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(
        vectors.where("vec_id is not null"), scale, F.col("vec_id").cast("long").alias("vec_id"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    length = F.aggregate("whole", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    order = [F.desc("length"), F.asc("vec_id")]
    sorted_, _ = materialize(
        whole.withColumn("length", length).repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("row", F.monotonically_increasing_id()),
        "vectors-by-length",
    )
    width, queries = longest(sorted_), sorted_.where("asks")
    groups = max(1, -(-queries.count() * width * 8 // QUERY_BYTES))
    first = _parts(sorted_.orderBy(*order).limit(FIRST).select("row", "vec_id", "whole").toArrow(), width)

    def searched(group: int) -> DataFrame:
        own = queries.where(F.pmod(F.xxhash64("row"), F.lit(groups)) == group)
        asked = Queries(*_parts(own.select("row", "vec_id", "whole").toArrow(), width))
        start = Search(asked, k)
        start.add(*first)
        asked.least = start.least_scores, start.least_ids
        shared = spark.sparkContext.broadcast(asked)

        def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search = Search(shared.value, k)
            for batch in small_batches(batches, TILE):
                search.add(*_parts(batch, width))
            yield search.found()

        found = sorted_.select("row", "vec_id", "whole").mapInArrow(
            compared, "row long, query_id long, vec_id long, score long"
        )
        best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        return materialize(ranked.select("query_id", "rank", "vec_id", "score"), "neighbours")[0]

    return reduce(DataFrame.union, map(searched, range(groups)))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others."""
    return largest_products(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
