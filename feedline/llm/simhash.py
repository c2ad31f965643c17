"""Near-duplicate documents by SimHash fingerprints, compared in bit slices.

Documents with equal fingerprints are grouped first, so copies cost one comparison.
Two fingerprints within the radius agree on all but ``radius`` of their blocks of bits,
so every pair to find shares a bucket for some choice of blocks. In a bucket, bit planes
hold one bit of 64 fingerprints in a word: a few bitwise operations add to 64 distances
at once in carry-save counters, and words whose distances all exceed the radius are left.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.llm.components import connected_components
from feedline.llm.text import read_documents, small_batches
from feedline.plans.sizing import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Buckets hold about this many fingerprints at most: larger ones are compared tile by tile.
TILE = 2_048
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in more than half of the text's shingle hashes."""
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(shingle), HASH_SEED) for shingle in shingles), ">u8")
    counts = np.zeros(64, "i8")
    for part in np.array_split(hashes, len(hashes) // 16_384 + 1):
        counts += np.unpackbits(part.view("u1").reshape(-1, 8), axis=1).sum(axis=0, dtype="i4")
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint's bits as a signed long); no words give zero."""

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            prints = [fingerprint(text or "", shingle_words) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, "u8").view("i8"))], ["doc_id", "print"]
            )

    schema = T.StructType([docs.schema["doc_id"], T.StructField("print", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(printed, schema)


def _near(planes: np.ndarray, shift: int, pairs: int, radius: int) -> np.ndarray:
    """The rows i below ``pairs`` whose fingerprint is within ``radius`` of row i + shift."""
    words = np.arange((pairs + 63) // 64)
    skip, bit = np.divmod(shift, 64)
    # Counters start so high that they overflow at the first distance over the radius.
    size = radius.bit_length()
    spare = (1 << size) - 1 - radius
    counters = [np.full(len(words), _ALL if spare >> i & 1 else 0, "u8") for i in range(size)]
    far = np.zeros(len(words), "u8")
    for number, plane in enumerate(planes):
        other = plane[words + skip] >> np.uint64(bit)
        if bit:
            other |= plane[words + (skip + 1)] << np.uint64(64 - bit)
        carry = plane[words] ^ other
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        far |= carry
        if number % 8 == 7:
            left = far != _ALL
            if not left.all():
                words, far, counters = words[left], far[left], [counter[left] for counter in counters]
                if not len(words):
                    return words
    bits = np.unpackbits((~far).astype("<u8").view("u1"), bitorder="little").reshape(-1, 64)
    word, place = np.nonzero(bits)
    rows = words[word] * 64 + place
    return rows[rows < pairs]


def bucket_links(buckets: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows of a bucket whose fingerprints are within ``radius``, one per row at most.

    Each linked fingerprint points to one of its group, so a group of any size gives no
    more links than it has rows.
    """
    _, bucket, size = np.unique(buckets, return_inverse=True, return_counts=True)
    order = np.lexsort((prints.view("u8"), bucket, -size[bucket]))
    bucket, prints, size = bucket[order], prints[order], size[bucket[order]]
    bits = np.unpackbits(prints.astype(">i8").view("u1").reshape(-1, 8), axis=1)
    padded = np.zeros((64, (len(prints) // 64 + 3) * 64), "u1")
    padded[:, : len(prints)] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    group = np.arange(len(prints))

    def root(row: int) -> int:
        while group[row] != row:
            group[row] = group[group[row]]
            row = group[row]
        return row

    for shift in range(1, int(size.max(initial=1))):
        rows = int(np.searchsorted(-size, -shift))  # those in buckets of more than ``shift`` rows
        near = _near(planes, shift, rows - shift, radius)
        near = near[(bucket[near] == bucket[near + shift]) & (group[near] != group[near + shift])]
        for row in near.tolist():
            a, b = root(row), root(row + shift)
            group[max(a, b)] = min(a, b)
        if len(near):
            while (flat := group[group]).tolist() != group.tolist():
                group = flat
    linked = np.flatnonzero(group != np.arange(len(group)))
    return prints[linked], prints[group[linked]]


def close_prints(prints: DataFrame, n_prints: int, radius: int = MAX_DISTANCE) -> DataFrame:
    """``a``, ``b``: links that connect all different fingerprints within ``radius`` bits, found without loss.

    More fingerprints get finer blocks, so that buckets stay small; the links connect
    the same fingerprints whatever the number of blocks.
    """
    blocks = radius + 1
    while blocks < 64 and n_prints >> (64 * (blocks - radius) // blocks) > TILE // 2:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for kept in combinations(range(blocks), blocks - radius):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in kept)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)))
    keyed = prints.select("print", F.explode(keys).alias("key"))
    sizes = keyed.groupBy("key").count().where("count > 1")
    # A large bucket is cut into tiles, and each pair of tiles is compared as a bucket of its own.
    tiles = F.ceil(F.col("count") / TILE).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    rows = (
        keyed.join(sizes, "key")
        .select("key", "print", tiles.alias("tiles"))
        .select("key", "print", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "print")
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.empty((2, 0), "i8")]
        for batch in batches:
            held.append(np.array([column.to_numpy() for column in batch.columns]))
            rows = np.concatenate(held, axis=1)
            # The last bucket may go on in the next batch.
            whole = int(np.searchsorted(rows[0], rows[0, -1]))
            held = [rows[:, whole:]]
            yield found(rows[:, :whole])
        yield found(np.concatenate(held, axis=1))

    def found(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in bucket_links(*rows, radius)], ["a", "b"])

    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(linked, "a long, b long").distinct()


def _grouped(docs: DataFrame, shingle_words: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of every row, and for each fingerprint its ``component`` and ``component_id``."""
    printed, _ = materialize(fingerprints(docs, shingle_words), "fingerprints")
    # One row for each different fingerprint stands for all its documents.
    firsts, n_prints = materialize(printed.groupBy("print").agg(F.min("doc_id").alias("first")), "first-documents")
    links = close_prints(firsts.select("print"), n_prints, radius)
    members = connected_components(links)
    grouped = firsts.join(members, firsts["print"] == members["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return printed, grouped.join(least, "component").select("print", "component", "component_id")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id``, the smallest id that links of fingerprints reach.

    Null, empty and blank texts share the fingerprint zero, which links like any other.
    Every row gives a row; a null id is never a component's id while another is there.
    Other columns are ignored.
    """
    printed, named = _grouped(docs, shingle_words, radius)
    return printed.join(named, "print").select("doc_id", "print", "component_id")


def keep_one_of_each(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE
) -> DataFrame:
    """One row of ``docs``, all columns, for each group of near duplicates: the one with the smallest id.

    Of rows that share this id, or if no row of the group has one, the smallest text stays.
    """
    printed, named = _grouped(docs, shingle_words, radius)
    # An id that one row has decides about that row; rows that share an id or have none are judged one by one.
    shared = F.col("doc_id").isNull() | (F.count(F.lit(1)) > 1)
    judged = printed.join(named, "print").groupBy("doc_id").agg(
        shared.alias("shared"), F.min(F.col("doc_id") == F.col("component_id")).alias("first")
    )
    judged, _ = materialize(
        judged.where("shared or not first").select(F.col("doc_id").alias("judged_id"), "shared"), "judged-ids"
    )
    same = docs["doc_id"].eqNullSafe(judged["judged_id"])
    kept = docs.join(judged, same, "left_anti")
    if judged.where("shared").isEmpty():
        return kept
    rows = docs.join(judged.where("shared"), same, "left_semi").select(F.struct(*docs.columns).alias("doc_id"), "text")
    firsts = fingerprints(rows, shingle_words).join(named, "print").where("doc_id.doc_id <=> component_id")
    one = firsts.groupBy("component").agg(F.min_by("doc_id", F.coalesce("doc_id.text", F.lit(""))).alias("row"))
    return kept.union(one.select("row.*"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and name the group of near duplicates it belongs to."""
    groups = near_duplicates(read_documents(spark, folder))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
