"""Importance resampling against its definition."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from feedline.llm import resampling

ITEMS = ["The ring was thin and long", None, "", "a b the the on"]


def expected(rows, percent, min_words, longest):
    def runs(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return words, [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    corpus = Counter(bucket for _, text in rows for bucket in runs(text)[1])
    target = Counter(bucket for text in ITEMS for bucket in runs(text)[1])
    s_all, t_all = corpus.total() + 10_000, target.total() + 10_000
    scored = []
    for doc_id, text in rows:
        words, found = runs(text)
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in found)
        h = int(sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((doc_id, len(found), weight, score, len(words) >= min_words))
    able = sorted((r for r in scored if r[4]), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranked = [(*row[:4], rank) for rank, row in enumerate(able[: percent * len(able) // 100], 1)]
    return ranked + [(*row[:4], None) for row in able[len(ranked) :] + [r for r in scored if not r[4]]]


@pytest.mark.parametrize("percent,min_words,longest", [(10, 20, 1), (55, 1, 2), (100, 0, 1), (1, 20, 3)])
def test_draw_equals_sorting_all_scores(spark, docs, texts, percent, min_words, longest):
    # Beside the shared texts, rows that share an id, have none, or are repeated many times.
    more = [(3, texts[10]), (3, texts[10]), (None, texts[11]), (None, texts[11]), *[(5, texts[12])] * 40]
    rows = [*texts.items(), *more]
    corpus = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    target = spark.createDataFrame([(1, text) for text in ITEMS], "item_id long, text string")
    found = resampling.resample(corpus, target, percent, min_words, longest).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(rows, percent, min_words, longest), key=str)


def test_empty_tables(spark, docs, no_docs, texts):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert resampling.resample(no_docs, nothing).count() == 0
    assert resampling.resample(docs, nothing).count() == len(texts)


def test_the_cutoff_is_exact_at_every_size(spark):
    values = [5, 5, 5, -9, 2**40, 0, 7, -(2**50), 5]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for wanted in range(1, len(values) + 1):
        cutoff = sorted(values, reverse=True)[wanted - 1]
        assert resampling.highest(rows, rows["v"], wanted) == (cutoff, sum(v > cutoff for v in values))
