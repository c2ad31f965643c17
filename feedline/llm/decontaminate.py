"""Benchmark passages in documents, by a prefix-filtered set join.

A document contains a window of benchmark words only if it contains the window's rarest
word, so that word alone is looked up in the documents (for full containment, the
necessary prefix in order of rarity is one word long). The word's place in the window
then fixes where the window would start; if it fits between the document's first and last
word, its words are compared one by one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.llm.text import read_documents, small_batches
from feedline.plans.sizing import materialize

WINDOW = 10
#: Benchmark words sent to the tasks at once. A larger benchmark is searched in several parts.
PART_WORDS = 1_000_000

_LETTERS = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte > 127 else 32
    for byte in range(256)
)

#: For each rarest word: its place in a window and the window's length, then the window's words and their items.
Index = dict[bytes, dict[tuple[int, int], dict[tuple[bytes, ...], frozenset[str]]]]


def split_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode().translate(_LETTERS).split()


def item_windows(words: list[bytes], length: int = WINDOW) -> set[tuple[bytes, ...]]:
    """All runs of ``length`` words; a shorter item is one window, an empty one has none."""
    return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def count_words(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often the words of ``vocabulary`` occur in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in small_batches(batches):
            for text in batch.column(0).to_pylist():
                counts.update(filter(shared.value.__contains__, split_words(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
        )

    found = docs.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row.word): row.n for row in found.collect()}


def build_index(docs: DataFrame, windows: dict[tuple[bytes, ...], set[str]]) -> Index:
    """File each window under its rarest word in ``docs``; of equally rare ones, the first in byte order."""
    counts = count_words(docs, {word for window in windows for word in window})
    index: Index = {}
    for window, items in windows.items():
        rarest = min(window, key=lambda word: (counts.get(word, 0), word))
        if rarest in counts:
            place = window.index(rarest), len(window)
            index.setdefault(rarest, {}).setdefault(place, {})[window] = frozenset(items)
    return index


def indexes(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW) -> Iterator[Index]:
    """The benchmark's windows as indexes of bounded size, at least one."""
    windows: dict[tuple[bytes, ...], set[str]] = {}
    rows = benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator()
    for item, text in rows:
        for window in item_windows(split_words(text), length):
            windows.setdefault(window, set()).update([] if item is None else [item])
        if len(windows) * length >= PART_WORDS:
            yield build_index(docs, windows)
            windows = {}
    yield build_index(docs, windows)


def search(words: list[bytes], index: Index) -> tuple[set[int], set[str]]:
    """The places of words inside benchmark windows, and the items whose windows occur."""
    hit: set[int] = set()
    items: set[str] = set()
    for at in [at for at, word in enumerate(words) if word in index]:
        for (place, length), windows in index[words[at]].items():
            start = at - place
            if start >= 0 and start + length <= len(words):
                found = windows.get(tuple(words[start : start + length]))
                if found is not None:
                    hit.update(range(start, start + length))
                    items |= found
    return hit, items


def find_items(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``hit_words`` (places) and ``items`` (ids as strings) of every document.

    Null and empty texts have no words and no hits; null or empty items have no windows.
    An item without an id counts as a hit but cannot be named. Repeated items count once.
    Other columns are ignored. Every row gives a row, whatever its id.
    """

    def searched(found: DataFrame, index: Index) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                sizes, hits, items = [], [], []
                for text, *earlier in zip(*(column.to_pylist() for column in batch.columns[1:4])):
                    words = split_words(text)
                    hit, named = search(words, shared.value)
                    sizes.append(len(words))
                    hits.append(sorted(hit.union(earlier[0])))
                    items.append(sorted(named.union(earlier[1])))
                yield pa.RecordBatch.from_arrays([
                    *batch.columns[:2], pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string())),
                    pa.array(sizes, pa.int64()),
                ], schema.fieldNames())

        return found.mapInArrow(rows, schema)

    found = docs.select(
        "doc_id", "text", F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<string>").alias("items"),
        F.lit(0).cast("long").alias("n_words"),
    )
    schema = T.StructType([T.StructField(field.name, field.dataType) for field in found.schema])
    for number, index in enumerate(indexes(docs, benchmark, length)):
        # Written between parts, so that one part's index is held at a time.
        found = searched(materialize(found, "found-items")[0] if number else found, index)
    return found.select("doc_id", "n_words", "hit_words", "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """The rows of ``docs``, all columns, that contain no benchmark window; no shuffle of the texts."""
    at = docs.columns.index("text")
    for index in indexes(docs, benchmark, length):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                hits = [search(split_words(text), shared.value)[0] for text in batch.column(at).to_pylist()]
                yield batch.filter(pa.array([not hit for hit in hits], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Say for every document how many of its words repeat benchmark passages, and from which items."""
    found = find_items(read_documents(spark, folder), read_benchmark(spark, folder))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
