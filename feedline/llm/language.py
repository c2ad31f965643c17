"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.llm.text import read_documents, sample_texts, small_batches

BUCKETS = 1 << 16
SMOOTHING = 0.5
# About this many labelled documents are learned from; it bounds the time of training.
TRAINING_DOCUMENTS = 50_000
UNKNOWN = "und"
_MULTIPLIERS = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, "u4")
    for code in range(0x110000):
        if (letter := chr(code)).isalpha():
            lower = letter.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def ngrams(text: str) -> np.ndarray:
    """Buckets of all one- to three-letter sequences, with one mark between words; none without letters."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
    codes = np.concatenate(([0], codes, [0]))
    codes = codes[(codes != 0) | (np.roll(codes, 1) != 0)].astype("u8")  # one mark for each gap
    if not codes.any():
        return np.empty(0, "i8")
    hashes, found = codes * _MULTIPLIERS[0], []
    for length in range(1, 4):
        found.append(hashes)
        if length < 3:
            hashes = (hashes[:-1] ^ (hashes[:-1] >> np.uint64(29))) * _MULTIPLIERS[length] + codes[length:]
    mixed = np.concatenate(found) * _MULTIPLIERS[0]
    return (mixed >> np.uint64(48)).astype("i8")


def train(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """The languages in ``lang``, and their log-probabilities: a row for each bucket, the priors last.

    At most languages x buckets sums reach the driver. Rows without a language are left out.
    """
    labelled = labelled.where(F.col("lang").isNotNull())
    sample = sample_texts(labelled, documents, "text", "lang")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in small_batches(batches):
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                row = counts.setdefault(lang, np.zeros(BUCKETS + 1, "i8"))
                row[:BUCKETS] += np.bincount(ngrams(text or ""), minlength=BUCKETS)
                row[BUCKETS] += 1
        for lang, row in counts.items():
            found = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found)), pa.array(found.astype("i4")), pa.array(row[found])],
                ["lang", "bucket", "n"],
            )

    sums = sample.mapInArrow(counted, "lang string, bucket int, n long")
    totals = sums.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(totals["lang"].unique())
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[totals["bucket"], np.searchsorted(languages, totals["lang"])] = totals["n"]
    if languages:
        grams = table[:BUCKETS] + SMOOTHING
        table = np.log(np.vstack([grams / grams.sum(axis=0), table[BUCKETS] / table[BUCKETS].sum()]))
    return languages, table.astype("f4")


def predict(docs: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its posterior probability) of every whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every text if
    nothing was learned. Equal scores go to the first language in alphabetical order.
    """
    model = docs.sparkSession.sparkContext.broadcast((languages, table))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, table = model.value
        for batch in small_batches(batches):
            best, scores = [], []
            for text in batch.column(1).to_pylist():
                found = ngrams(text or "")
                if not len(found) or not languages:
                    best.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                buckets, counts = np.unique(found, return_counts=True)
                likelihoods = counts @ table[buckets].astype("f8") + table[BUCKETS]
                chances = np.exp(likelihoods - likelihoods.max())
                best.append(languages[int(chances.argmax())])
                scores.append(float(chances.max() / chances.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(best, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())
    ])
    return docs.select("doc_id", "text").mapInArrow(predicted, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the documents, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learn languages from the labelled documents outside the held-out fifth, and predict all documents'."""
    docs = read_documents(spark, folder)
    languages, table = train(docs.where(~held_out()))
    return predict(docs, languages, table).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
