"""Removal of long passages that occur twice, by sorting suffixes.

A string of ``length`` bytes that occurs twice starts two suffixes that stand next to
each other in sorted order. Sorting a suffix for every byte would move many times the
corpus, so suffixes are sorted in two passes. Every such string contains a shorter
gram that its content alone selects (the one with the least hash), and neighbouring
strings mostly select the same one; the first pass sorts one suffix for each such
stretch. Stretches that occur twice as a whole are done, and stretches whose gram occurs
nowhere else cannot repeat. Only in the others, at the edges of repeated passages, does
the second pass sort the suffix of every single byte; a stretch that occurs many times
takes part once or twice for all its copies.

Suffixes are range-partitioned by their leading bytes at sampled splitters, each range
is sorted by itself, and neighbours are compared across the ranges' boundaries too. Ties
are split by document, so a passage found everywhere fills many ranges, not one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.llm.text import read_documents, small_batches
from feedline.plans.sizing import materialize

LENGTH = 200
#: Bytes of the gram that stands for the strings around it.
GRAM = 100
#: Texts are worked on by so many starting positions at a time; with a string's own bytes, places fit in 18 bits.
STRETCH = (1 << 18) - 4_096

_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 18) - 1)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.ones(count, "u8")
    powers[1:] = np.uint64(base)
    return np.multiply.accumulate(powers)


_UP = _powers(_BASE, 1 << 18)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), 1 << 18)
#: A random 64-bit number for each byte value.
_BYTES = np.random.default_rng(7).integers(0, 1 << 64, 256, "u8")


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


class Stretch:
    """Hashes of any substring of a piece of text, from one running sum over its bytes."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.sums = np.zeros(len(data) + 1, "u8")
        np.cumsum(_BYTES[data] * _UP[: len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * _DOWN[starts])

    def all_hashes(self, length: int) -> np.ndarray:
        return _mixed((self.sums[length:] - self.sums[:-length]) * _DOWN[: len(self.sums) - length])

    def leading(self, starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Sort keys: the first four bytes in text order, then half of the hash."""
        key = np.zeros(len(starts), "u8")
        for i in range(4):
            key = key << np.uint64(8) | self.data[starts + i]
        return key << np.uint64(32) | hashes >> np.uint64(32)


def _stretches(text: bytes, length: int) -> Iterator[tuple[int, Stretch]]:
    data = np.frombuffer(text, "u1")
    for start in range(0, len(data) - length + 1, STRETCH):
        yield start, Stretch(data[start : start + STRETCH + length - 1])


def zones(text: bytes, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``start``, ``count``, ``key``, ``digest`` of runs of strings that select the same gram.

    ``key`` stands for the gram, ``digest`` for all bytes that the run's strings cover.
    """
    for offset, stretch in _stretches(text, length):
        grams = stretch.all_hashes(gram)
        places = np.arange(len(grams), dtype="u8")
        least = grams & ~_PLACE | places
        # The least of each ``width`` neighbours, doubling the width; of equal grams, the first.
        width, wanted = 1, length - gram + 1
        while 2 * width <= wanted:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < wanted:
            least = np.minimum(least[: width - wanted], least[wanted - width :])
        starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        counts = np.diff(np.append(starts, len(least)))
        chosen = (least[starts] & _PLACE).astype("i8")
        keys = stretch.leading(chosen, grams[chosen])
        yield starts + offset, counts, keys, stretch.hashes(starts, starts + counts + length - 1)


def strings(text: bytes, length: int, places: list[tuple[int, int]]) -> Iterator[tuple[np.ndarray, ...]]:
    """The same columns for every single string that starts in ``places`` (start, count)."""
    starts = np.concatenate([np.arange(start, start + count) for start, count in places])
    for offset, stretch in _stretches(text, length):
        own = starts[(starts >= offset) & (starts < offset + STRETCH)] - offset
        digests = stretch.hashes(own, own + length)
        yield own + offset, np.ones(len(own), "i8"), stretch.leading(own, digests), digests


_SUFFIXES = "key long, digest long, {doc}, start long, count int"


def _suffix_batch(documents: list, parts: list[tuple[np.ndarray, ...]], doc_type: pa.DataType) -> pa.RecordBatch:
    """``documents``: the id of each part."""
    starts, counts, keys, digests = (np.concatenate(x) for x in zip(*parts))
    ids = pa.array(documents, doc_type).take(pa.array(np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])))
    # Signed longs sort like the unsigned keys once the first bit is turned.
    columns = [(keys ^ np.uint64(1 << 63)).view("i8"), digests.view("i8"), ids, starts.astype("i8"), counts.astype("i4")]
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["key", "digest", "doc_id", "start", "count"])


def _repeated(suffixes: DataFrame, spark: SparkSession) -> DataFrame:
    """``doc_id``, ``start``, ``count`` of suffixes that have a neighbour of equal key.

    ``whole``: one of equal digest; ``split``: one of another digest. Of equal suffixes
    beside another digest, one or two are ``split`` and stand for the others.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = TaskContext.get().partitionId(), None
        first = True
        for batch in batches:
            if not batch.num_rows:
                continue
            table = batch if held is None else pa.concat_batches([held, batch])
            yield neighbours(table, part, first, last=False)
            # The last two rows stay: the one before the last is needed to judge the last.
            held, first = table.slice(max(0, table.num_rows - 2)), first and table.num_rows < 2
        if held is not None:
            yield neighbours(held, part, first, last=True)

    def neighbours(table: pa.RecordBatch, part: int, first: bool, last: bool) -> pa.RecordBatch:
        keys, digests = table.column(0).to_numpy(), table.column(1).to_numpy()
        same = np.concatenate(([False], keys[1:] == keys[:-1], [False]))
        equal = same & np.concatenate(([False], digests[1:] == digests[:-1], [False]))
        split = same & ~equal
        whole, split = equal[1:] | equal[:-1], split[1:] | split[:-1]
        # The first row was judged before unless it begins the range; the last one waits unless it ends it.
        judged = slice(0 if first else min(1, len(keys)), len(keys) if last else -1)
        edge = np.zeros(len(keys), "i1")
        edge[0] |= first
        edge[-1] |= 2 * last
        rows = np.arange(len(keys))[judged]
        rows = rows[whole[rows] | split[rows] | (edge[rows] > 0)]
        flags = [whole[rows], split[rows], edge[rows], np.full(len(rows), part, "i4")]
        return pa.RecordBatch.from_arrays([*table.take(pa.array(rows)).columns, *map(pa.array, flags)], names)

    schema = T.StructType(suffixes.schema.fields)
    for name, kind in (("whole", T.BooleanType()), ("split", T.BooleanType()), ("edge", T.ByteType()), ("part", T.IntegerType())):
        schema = schema.add(name, kind)
    names = schema.fieldNames()
    order = ["key", "digest", "doc_id", "start"]
    found, _ = materialize(
        suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compared, schema), "suffixes"
    )
    # Two rows for each range at most: where one range ends and the next begins.
    edges = found.where("edge > 0").orderBy("part", *order).collect()
    across = []
    for left, right in zip(edges, edges[1:]):
        if left.part != right.part and left.key == right.key:
            equal = left.digest == right.digest
            across += [(row.doc_id, row.start, row["count"], equal, not equal) for row in (left, right)]
    places = found.where("whole or split").select("doc_id", "start", "count", "whole", "split")
    return places.union(spark.createDataFrame(across, places.schema)) if across else places


def repeated_places(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``doc_id``, ``start``, ``count``: the runs of ``length``-byte strings that also start anywhere else.

    ``doc_id`` is never null, and rows that share one have the same text; null texts are empty.
    """
    spark, doc = docs.sparkSession, docs.schema["doc_id"]
    schema = _SUFFIXES.format(doc=f"doc_id {doc.dataType.simpleString()}")

    def zoned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            owners, parts = [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for part in zones((text or "").encode(), length, gram):
                    owners.append(key)
                    parts.append(part)
            if parts:
                yield _suffix_batch(owners, parts, batch.schema.field(0).type)

    places = _repeated(docs.select("doc_id", "text").mapInArrow(zoned, schema), spark)
    edges = places.where("split").distinct().groupBy(F.col("doc_id").alias("edge_id")).agg(
        F.collect_list(F.struct("start", "count")).alias("places")
    )
    near_edges = docs.join(edges, docs["doc_id"] == edges["edge_id"]).select(docs["doc_id"], "text", "places")

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            owners, parts = [], []
            for key, text, found in zip(*(column.to_pylist() for column in batch.columns)):
                for part in strings(text.encode(), length, [(x["start"], x["count"]) for x in found]):
                    owners.append(key)
                    parts.append(part)
            if parts:
                yield _suffix_batch(owners, parts, batch.schema.field(0).type)

    singles = _repeated(near_edges.mapInArrow(single, schema), spark)
    return places.where("whole").union(singles.where("whole")).select("doc_id", "start", "count")


def _covered(size: int, found: list[dict], length: int) -> np.ndarray:
    """Which of ``size`` bytes the strings starting at the places ``found`` cover."""
    steps = np.zeros(size + 1, "i4")
    starts = np.array([x["start"] for x in found], "i8")
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + np.array([x["count"] for x in found], "i8") + length - 1, -1)
    return np.cumsum(steps[:-1]) > 0


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``docs`` with two more columns: ``kept_bytes``, the text without repeated passages, and ``removed_runs``.

    Every byte inside a string of ``length`` bytes that also starts anywhere else goes,
    the first copy included, judged on the texts as they came. ``removed_runs`` holds each
    removed run's start and end. Texts are UTF-8 bytes, null ones empty; ids may be null or
    shared. Existing columns of these names are replaced.
    """
    docs = docs.drop("kept_bytes", "removed_runs")
    # Places belong to a text: beside the id, its hash tells apart rows that share an id or have none.
    # Rows equal in both have the same places, each needed once.
    owner = F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"))
    found = repeated_places(docs.select(owner.alias("doc_id"), "text"), length, gram)
    found = found.groupBy(F.col("doc_id").alias("_place_id")).agg(
        F.collect_set(F.struct("start", "count")).alias("_places")
    )
    joined = docs.join(found, owner == found["_place_id"], "left").select(*(docs[c] for c in docs.columns), "_places")
    at = docs.columns.index("text")
    schema = T.StructType(docs.schema.fields).add("kept_bytes", T.BinaryType())
    run = T.StructType().add("start", T.LongType()).add("end", T.LongType())
    schema = schema.add("removed_runs", T.ArrayType(run))
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            kept, runs = [], []
            for text, places in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                data = (text or "").encode()
                if not places:
                    kept.append(data)
                    runs.append([])
                    continue
                gone = _covered(len(data), places, length)
                kept.append(np.frombuffer(data, "u1")[~gone].tobytes())
                bounds = np.flatnonzero(np.diff(gone.astype("i1"), prepend=0, append=0)).reshape(-1, 2)
                runs.append([{"start": a, "end": b} for a, b in bounds.tolist()])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(kept, pa.binary()), pa.array(runs, run_type)], schema.fieldNames()
            )

    return joined.mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages from every document and report what went and what stays."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    removed = F.expr("aggregate(removed_runs, 0L, (sum, run) -> sum + run.end - run.start)")
    return remove_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed_runs").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
