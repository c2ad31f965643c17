"""Drawing documents that look like a target: importance resampling over hashed words.

A bucket's gain says how much more common its words are in the target than in the corpus.
A document's weight is the sum of its words' gains; with a random number of its own added
(Gumbel noise), the documents with the highest scores are a draw without replacement in
proportion to the weights. No sort finds them: counting the rows above a threshold, again and
again, closes in on the score that exactly as many rows reach as are wanted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.llm.decontaminate import read_benchmark, split_words
from feedline.llm.text import read_documents, small_batches
from feedline.plans.sizing import materialize

BUCKETS = 10_000
#: Features are runs of one to so many words.
LONGEST_RUN = 1
SEED = 2024
PERCENT = 10
MIN_WORDS = 20
#: Thresholds tried in one count job.
THRESHOLDS = 15


def features(words: list[bytes], longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """The buckets of all runs of one to ``longest`` words, joined by spaces."""
    found = hashes = list(map(crc32, words))
    for length in range(2, longest + 1):
        # A checksum goes on from that of the run without its last word.
        hashes = [crc32(b" " + word, before) for word, before in zip(words[length - 1 :], hashes)]
        found = found + hashes
    return np.array(found, "i8") % buckets


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, "i8")
        for batch in small_batches(batches):
            for text in batch.column(0).to_pylist():
                counts += np.bincount(features(split_words(text), longest, buckets), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    totals = np.zeros(buckets, "i8")
    sums = texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in sums.collect():
        totals[row.bucket] = row.n
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, rounded down."""
    s_all, t_all = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    ratios = (((t + 1) * s_all) / ((s + 1) * t_all) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], "i8")


def noise(doc_id: object, seed: int = SEED) -> int:
    """The same number whenever and wherever a document is scored."""
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    draw = (int(sha256(name.encode()).hexdigest()[:8], 16) + 0.5) / 4_294_967_296
    return math.floor(-1000 * math.log(-math.log(draw)))


def score(docs: DataFrame, target: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row."""
    found = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    shared = docs.sparkSession.sparkContext.broadcast(found)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = split_words(text)
                own = features(words, longest, buckets)
                weight = int(shared.value[own].sum())
                rows.append((len(words), len(own), weight, weight + noise(doc_id, seed)))
            columns = np.array(rows, "i8").reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], schema.fieldNames())

    schema = T.StructType([docs.schema["doc_id"]])
    for name in ("n_words", "n_features", "weight", "score"):
        schema = schema.add(name, T.LongType())
    return docs.select("doc_id", "text").mapInArrow(scored, schema)


def highest(rows: DataFrame, value: Column, wanted: int) -> tuple[int, int]:
    """The largest number that at least ``wanted`` rows reach in ``value``, and how many rows exceed it."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    above = 0  # rows that exceed ``high``
    while low < high:
        # At least ``wanted`` rows reach ``low``; fewer exceed ``high``.
        tries = sorted({low + (high - low) * i // (THRESHOLDS + 1) + 1 for i in range(THRESHOLDS + 1)} - {low})
        counts = rows.agg(*(F.count_if(value >= t) for t in tries)).first()
        enough = sum(count >= wanted for count in counts)
        if enough < len(tries):
            high, above = tries[enough] - 1, counts[enough]
        if enough:
            low = tries[enough - 1]
    return low, above


def drawn(scored: DataFrame, wanted: int) -> Column:
    """Whether a row is among the ``wanted`` highest scores, ties to smaller ids, then to smaller ``row`` numbers."""
    keys = [F.col("score"), *(F.bitwise_not(F.coalesce(F.col(name), F.lit(2**63 - 1))) for name in ("doc_id", "row"))]
    chosen, tied, rows = F.lit(False), F.lit(True), scored
    for key in keys:
        if wanted <= 0:
            return chosen
        cutoff, above = highest(rows, key, wanted)
        chosen = chosen | tied & (key > cutoff)
        tied, rows, wanted = tied & (key == cutoff), rows.where(key == cutoff), wanted - above
        if rows.count() == wanted:
            break
    return chosen | tied


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
    longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED,
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row; rows not drawn have no rank.

    Of the documents with ``min_words`` words, ``percent`` in a hundred are drawn, rounded down.
    Null and empty texts have no features and weight 0. Repeated rows and rows that share an id are
    drawn one by one; rows without an id come last among equal scores. An empty table gives no
    rows, and an empty target leaves every weight to the corpus alone. Other columns are ignored.
    """
    scores = score(docs, target, longest, buckets, seed).withColumn("row", F.monotonically_increasing_id())
    scored, _ = materialize(scores, "document-scores")
    able = scored.where(F.col("n_words") >= min_words)
    choice = drawn(able, percent * able.count() // 100)
    choice = (F.col("n_words") >= min_words) & choice

    # Each range of scores is numbered by itself; what stands before it is known from the ranges' sizes.
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]
    ranges, _ = materialize(
        scored.where(choice).repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumns({"range": F.spark_partition_id(), "place": F.monotonically_increasing_id()}),
        "drawn-documents",
    )
    sizes, before = [], 0
    for row in ranges.groupBy("range").agg(F.count("*").alias("n"), F.min("place").alias("first")).orderBy("range").collect():
        sizes.append((row.range, before - row.first + 1))
        before += row.n
    offsets = docs.sparkSession.createDataFrame(sizes, "range int, offset long")
    ranked = ranges.join(F.broadcast(offsets), "range").withColumn("rank", F.col("place") + F.col("offset"))
    rest = scored.where(~choice).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).union(rest.select(columns))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the tenth of the documents whose words are most like the benchmark's."""
    return resample(read_documents(spark, folder), read_benchmark(spark, folder))
