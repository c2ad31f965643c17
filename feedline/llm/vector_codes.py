"""Short codes for vectors: each part of a vector is named by the nearest entry of a codebook.

A codebook's entries stand in a tree (GNAT). Some of a node's entries are split points, each
other one belongs to the split point nearest to it, and the node knows how near and how far
each split point is to the entries of each subtree. A point's distances to the split points
then rule out whole subtrees by the triangle inequality. Only what is surely farther is
ruled out; the rest is decided by squared distances in whole numbers, so ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.llm.text import small_batches
from feedline.llm.vectors import EXACT, as_integers, longest, matrix, whole_vectors
from feedline.plans.sizing import materialize, sized_broadcast

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4_096
#: Split points of a tree node.
SPLITS = 4
#: Distances are rounded square roots; ranges are widened by this share.
_ROUNDING = 1e-9


def _squares(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return ((points - point) ** 2).sum(axis=1)


class Tree:
    """The entries ``members`` of a codebook, arranged to find a point's nearest one."""

    def __init__(self, entries: np.ndarray, members: np.ndarray):
        self.entries = entries
        self.splits = members[:: -(-len(members) // SPLITS) or 1]
        rest = np.setdiff1d(members, self.splits)
        gaps = np.array([np.sqrt(_squares(entries[rest].astype("f8"), entries[split])) for split in self.splits])
        owner = gaps.argmin(axis=0) if len(rest) else np.empty(0, int)
        self.subtrees = []
        for number in np.unique(owner):
            own = gaps[:, owner == number]
            ranges = own.min(axis=1) * (1 - _ROUNDING), own.max(axis=1) * (1 + _ROUNDING)
            self.subtrees.append((Tree(entries, rest[owner == number]), *ranges))

    def search(self, points: np.ndarray, nearest: np.ndarray, least: np.ndarray) -> None:
        """Improve each point's ``nearest`` entry and its squared distance ``least``; of equally near ones, the first."""
        squares = np.array([_squares(points, self.entries[split]) for split in self.splits])
        for split, square in zip(self.splits, squares):
            better = (square < least) | (square == least) & (split < nearest)
            nearest[better], least[better] = split, square[better]
        away = np.sqrt(squares.astype("f8"))
        for subtree, low, high in self.subtrees:
            reach = np.sqrt(least.astype("f8")) * (1 + _ROUNDING)
            open_ = ((away - reach <= high[:, None]) & (away + reach >= low[:, None])).all(axis=0)
            if open_.any():
                found, square = nearest[open_], least[open_]
                subtree.search(points[open_], found, square)
                nearest[open_], least[open_] = found, square


class Codebooks:
    """``entries``: for each part of the vectors its entries, by part, entry and component."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.trees = [Tree(part, np.arange(len(part))) for part in entries]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector and part, the nearest entry and its squared distance."""
        farthest = np.abs(vectors).max(initial=0) + np.abs(self.entries).max()
        if farthest**2 * vectors.shape[1] >= EXACT:
            vectors = as_integers(vectors)
        nearest = np.full((len(self.trees), len(vectors)), len(self.entries[0]))
        least = np.full(nearest.shape, np.inf, vectors.dtype)
        for number, (tree, part) in enumerate(zip(self.trees, np.split(vectors, len(self.trees), axis=1))):
            tree.search(part, nearest[number], least[number])
        return nearest.T, least.T

    def digest(self) -> str:
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def improve(vectors: DataFrame, width: int, codebooks: Codebooks) -> Codebooks:
    """Move every entry to the mean, rounded down, of the parts nearest to it; one without parts stays."""
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)
    parts, entries, size = codebooks.entries.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, size + 1), "i8")
        for batch in small_batches(batches, 4_096):
            rows = matrix(batch.column(0), width)
            nearest = shared.value.encode(rows)[0]
            counted = np.concatenate([rows.reshape(-1, parts, size), np.ones((len(rows), parts, 1))], axis=2)
            np.add.at(sums, (np.arange(parts), nearest), counted.astype("i8"))
        places = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel()[places])], ["place", "total"])

    totals = np.zeros(parts * entries * (size + 1), object)
    found = vectors.select("whole").mapInArrow(summed, "place long, total long").groupBy("place")
    for row in found.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        totals[row.place] = int(row.total)
    totals = totals.reshape(parts, entries, size + 1)
    counts = totals[:, :, -1:]
    means = totals[:, :, :-1] // np.where(counts == 0, 1, counts)
    return Codebooks(np.where(counts == 0, codebooks.entries, means).astype("i8"))


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: float = SCALE
) -> tuple[DataFrame, Codebooks | None]:
    """``vec_id``, ``label``, ``code`` (an entry for each part) and ``error`` (squared) of every usable vector, and the codebooks.

    Components become ``floor(scale * x)``. The codebooks start as the parts of the ``entries``
    vectors with the smallest ids (of equal ids, the smallest vectors; missing ids last), and
    are improved ``rounds`` times over all vectors. Repeated rows get equal codes. Vectors that
    are shorter than the longest, or whose length ``parts`` does not divide, are taken to end in zeros.
    Without a usable vector there are no rows and no codebooks.
    """
    whole, _ = materialize(whole_vectors(vectors, scale, "vec_id", "label"), "whole-vectors")
    width = -(-longest(whole) // parts) * parts
    schema = T.StructType([whole.schema["vec_id"], whole.schema["label"]])
    schema = schema.add("code", T.ArrayType(T.IntegerType())).add("error", T.LongType())
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "whole").limit(entries).select("whole").toArrow()
    if not first.num_rows or not width:
        return vectors.sparkSession.createDataFrame([], schema), None
    start = matrix(first.column(0).combine_chunks(), width).astype("i8")
    codebooks = Codebooks(start.reshape(len(start), parts, -1).swapaxes(0, 1))
    for _ in range(rounds):
        codebooks = improve(whole, width, codebooks)
    shared = whole.sparkSession.sparkContext.broadcast(codebooks)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 4_096):
            nearest, least = shared.value.encode(matrix(batch.column(2), width))
            codes = pa.FixedSizeListArray.from_arrays(pa.array(nearest.astype("i4").ravel()), parts)
            errors = np.clip(least.sum(axis=1), 0, 2**63 - 1).astype("i8")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], codes.cast(pa.list_(pa.int32())), pa.array(errors)], schema.fieldNames()
            )

    return whole.mapInArrow(encoded, schema), codebooks


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compress every embedding, and show how well codes fit it and the embeddings that share its label."""
    coded, codebooks = compress(spark.read.parquet(f"{folder}/embeddings.parquet"))
    coded, _ = materialize(coded, "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    totals, small = sized_broadcast(totals, "label-errors")
    joined = coded.join(F.broadcast(totals) if small else totals, F.col("label").eqNullSafe(F.col("of_label")), "left")
    digits = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    return joined.select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(codebooks.digest() if codebooks else None).cast("string").alias("codebooks_sha256"),
    )
