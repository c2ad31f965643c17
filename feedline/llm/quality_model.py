"""A quality classifier learned without labels.

Simple heuristics vote on each document or abstain. Expectation-maximisation finds from
their agreement alone how often each is right, and so how probably each document is good.
These probabilities train a linear scorer over hashed word shapes, which also judges
documents on which no heuristic votes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.llm.quality_rules import Measures
from feedline.llm.text import Remembered, read_documents, sample_texts, small_batches

BUCKETS = 1 << 14
#: About this many documents train the scorer; it bounds what reaches the driver.
TRAINING_DOCUMENTS = 5_000


def _vote(good: bool, bad: bool) -> int:
    return int(good) - int(bad)


_PLAIN_WORD = re.compile(rb"[(\"']?[A-Za-z'\x80-\xff-]+[.,;:?!)\"']?")


def _prose(measures: Measures) -> int:
    """Prose is made of changing, plain words with at most one punctuation mark."""
    plain = sum(map(bool, map(_PLAIN_WORD.fullmatch, measures.words)))
    share = plain / max(1, len(measures.words)) - measures.echo_share
    return _vote(share >= 0.9, share < 0.75)


#: Each gives 1 for a good document, -1 for a bad one, 0 for no opinion.
LABELLERS: dict[str, Callable[[Measures], int]] = {
    "prose": _prose,
    "symbols": lambda m: _vote(False, 10 * m.n_symbols > len(m.words)),
    "capitals": lambda m: _vote(False, m.capital_share > 0.5),
    "echoes": lambda m: _vote(False, m.echo_share > 0.2),
    "repeated_windows": lambda m: _vote(False, 2 * m.n_repeat_words > len(m.words)),
    "duplicate_lines": lambda m: _vote(False, m.duplicate_line_share > 0.6),
}


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Each labeller's accuracy when it votes, and each vote pattern's probability of being good.

    ``votes`` has a row for each pattern and ``counts`` its documents. Labellers are taken to
    be right more often than not, which settles what "good" means.
    """
    accuracy, prior = np.full(votes.shape[1], 0.8), 0.5
    cast = np.abs(votes) * counts[:, None]
    for _ in range(rounds):
        odds = votes @ np.log(accuracy / (1 - accuracy)) + np.log(prior / (1 - prior))
        good = 1 / (1 + np.exp(-odds))
        right = np.where(votes > 0, good[:, None], 1 - good[:, None])
        accuracy = np.clip(((cast * right).sum(axis=0) + 4) / (cast.sum(axis=0) + 5), 0.55, 0.99)
        prior = float(np.clip(good @ counts / max(1.0, counts.sum()), 0.2, 0.8))
    return accuracy, good


@lru_cache(maxsize=1)
def _shapes() -> Remembered:
    """A word's shape as a bucket: runs of capitals, small letters and digits shrink to one sign each."""
    kinds = bytes(
        65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else 97 if 97 <= b <= 122 or b > 127 else b for b in range(256)
    )

    def shape(word: bytes) -> int:
        runs = bytes(b for b, before in zip(word.translate(kinds), b"\0" + word.translate(kinds)) if b != before)
        bucket = 0
        for byte in runs[:8] + runs[-2:]:
            bucket = (bucket * 257 + byte + 1) % 1_000_003
        return bucket % (BUCKETS - 1)

    return Remembered(shape, 200_000)


def features(measures: Measures) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and values of length one: word shapes, and in the last bucket words that repeat the one before."""
    shapes = np.fromiter(map(_shapes().__getitem__, measures.words), "i4", len(measures.words))
    buckets, counts = np.unique(shapes, return_counts=True)
    echoes = measures.echo_share * len(measures.words)
    if echoes:
        buckets, counts = np.append(buckets, BUCKETS - 1), np.append(counts, echoes)
    values = np.sqrt(counts / max(1, len(measures.words)))
    return buckets.astype("i4"), values.astype("f4")


def train(docs: DataFrame, labellers: dict = LABELLERS, documents: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """The scorer's weights, the constant last.

    Votes are counted over all documents by pattern, of which there are three to the
    number of labellers at most.
    """
    votes_of = list(labellers.values())

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            votes, buckets, values = [], [], []
            for text, chosen in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                measures = Measures(text or "")
                votes.append([vote(measures) for vote in votes_of])
                found = features(measures) if chosen else (None, None)
                buckets.append(found[0])
                values.append(found[1])
            yield pa.RecordBatch.from_arrays([
                pa.array(votes, pa.list_(pa.int8())),
                pa.array(buckets, pa.list_(pa.int32())),
                pa.array(values, pa.list_(pa.float32())),
            ], ["votes", "buckets", "values"])

    def voted_rows(texts: DataFrame, chosen: bool = True) -> DataFrame:
        return texts.select("text", F.lit(chosen).alias("chosen")).mapInArrow(
            voted, "votes array<tinyint>, buckets array<int>, values array<float>"
        )

    patterns = voted_rows(docs, chosen=False).groupBy("votes").count().collect()
    if not patterns:
        return np.zeros(BUCKETS + 1)
    good = fit_votes(np.array([p.votes for p in patterns]), np.array([p["count"] for p in patterns], "f8"))[1]
    chance = {tuple(p.votes): g for p, g in zip(patterns, good)}
    # Only the sampled texts' words are looked at a second time.
    sample = voted_rows(sample_texts(docs, documents, "text")).collect()
    return fit_scorer([(r.buckets, r["values"]) for r in sample], np.array([chance[tuple(r.votes)] for r in sample]))


def fit_scorer(rows: list[tuple[list[int], list[float]]], target: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Logistic regression on probabilities by gradient descent with momentum."""
    weights, speed = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    if not rows:
        return weights
    row = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    bucket = np.array([b for r in rows for b in r[0]], "i8")
    value = np.array([v for r in rows for v in r[1]])
    for _ in range(rounds):
        score = np.bincount(row, value * weights[bucket], len(rows)) + weights[-1]
        error = 1 / (1 + np.exp(-score)) - target
        slope = np.bincount(bucket, value * error[row], BUCKETS + 1) / len(rows)
        slope[-1] = error.mean()
        speed = 0.9 * speed - (slope + 1e-5 * weights)
        weights += speed
    return weights


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``score`` (the probability of being good) and ``good`` (0.5 or more) of every whole text.

    A text without words scores 0. Repeated rows score alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in small_batches(batches):
            scores = np.zeros(batch.num_rows)
            for at, text in enumerate(batch.column(1).to_pylist()):
                if (measures := Measures(text or "")).words:
                    buckets, values = features(measures)
                    scores[at] = 1 / (1 + np.exp(-(values @ weights[buckets] + weights[-1])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array(scores >= 0.5)], ["doc_id", "score", "good"]
            )

    schema = T.StructType([docs.schema["doc_id"]]).add("score", T.DoubleType()).add("good", T.BooleanType())
    return docs.select("doc_id", "text").mapInArrow(scored, schema)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from all documents what their heuristics agree on, and score every document."""
    docs = read_documents(spark, folder)
    return score(docs, train(docs))
