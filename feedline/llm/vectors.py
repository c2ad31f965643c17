"""Embedding vectors as exact whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components larger than this after scaling count as not finite: they could not be summed exactly.
LARGEST = 2.0**40
#: Doubles hold all whole numbers below this.
EXACT = 2.0**53


def whole_vectors(vectors: DataFrame, scale: float, *others: str | Column) -> DataFrame:
    """``others`` and ``whole``, the components ``floor(scale * x)`` of ``embedding``, of every usable row.

    Rows whose vector is null or holds a null or a component that is not finite are left out.
    """
    components = F.col("embedding").cast("array<double>")
    usable = F.forall(components, lambda x: x.isNotNull() & (F.abs(x * scale) <= LARGEST))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        *others, F.transform(components, lambda x: F.floor(x * scale)).alias("whole")
    )


def longest(whole: DataFrame) -> int:
    return whole.agg(F.max(F.size("whole"))).first()[0] or 0


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """A row for each vector; shorter vectors end in zeros."""
    sizes = column.value_lengths().to_numpy()
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return rows


def as_integers(numbers: np.ndarray) -> np.ndarray:
    """The same whole numbers as Python's own, which are exact at any size but slow."""
    return numbers.astype("i8").astype(object)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner products of all rows of ``a`` and ``b``, exact; those beyond a long's range become its ends."""
    if a.size and b.size and (a**2).sum(axis=1).max() * (b**2).sum(axis=1).max() >= EXACT**2:
        return np.clip(as_integers(a) @ as_integers(b).T, 1 - 2**63, 2**63 - 1).astype("i8")
    return (a @ b.T).astype("i8")
