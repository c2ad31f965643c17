"""Quality rules as a short-circuit cascade.

A document is kept if no rule rejects it, so the order of the rules changes the
cost but never the verdict. Each rule's cost and the share it rejects are measured on
a sample of the documents, and rules run in order of rejections per second: cheap rules
that reject much spare the others their work.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.llm.text import read_documents, sample_texts, small_batches

SYMBOLS = "#*$%&|<>"
WORD_BREAKS = " \t\n\v\f\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# About this many documents are measured to order the rules; it bounds the cost, not the verdicts.
SAMPLE_DOCUMENTS = 2_000


@dataclass
class Measures:
    """What rules look at; each measure is computed when a rule first asks for it."""

    text: str
    words: list[bytes] = field(init=False)

    def __post_init__(self) -> None:
        self.words = self.text.encode().split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, WORD_BREAKS))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def _lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(WORD_BREAKS)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self._lines) - len(set(self._lines))

    @cached_property
    def duplicate_line_share(self) -> float:
        return self.n_dup_lines / max(1, len(self._lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that the text holds twice or more."""
        if len(self.words) < 4:
            return 0
        numbers: dict[bytes, int] = {}
        ids = np.array([numbers.setdefault(word, len(numbers)) for word in self.words])
        # Pairs are numbered anew before the third word joins, so keys stay small for any length.
        pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
        _, window, count = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
        repeated = count[window] > 1
        covered = np.zeros(len(ids), bool)
        for shift in range(3):
            covered[shift : shift + len(repeated)] |= repeated
        return int(covered.sum())

    @cached_property
    def capital_share(self) -> float:
        capitals, small = len(re.findall(r"[A-Z]", self.text)), len(re.findall(r"[a-z]", self.text))
        return capitals / max(1, capitals + small)

    @cached_property
    def echo_share(self) -> float:
        """Share of words that repeat the word before them."""
        return sum(map(bytes.__eq__, self.words, self.words[1:])) / max(1, len(self.words))


#: Each rule says whether it rejects a document.
RULES: dict[str, Callable[[Measures], bool]] = {
    "odd_word_length": lambda m: not 2 * len(m.words) <= m.word_chars <= 20 * len(m.words),
    "symbols": lambda m: 10 * m.n_symbols > len(m.words),
    "capitals": lambda m: m.capital_share > 0.5,
    "echoed_words": lambda m: m.echo_share > 0.2,
    "duplicate_lines": lambda m: m.duplicate_line_share > 0.6,
}


#: Rules about length and repetition, reported apart from the others.
BASE_RULES: dict[str, Callable[[Measures], bool]] = {
    "few_words": lambda m: len(m.words) < MIN_WORDS,
    "repeated_windows": lambda m: 100 * m.n_repeat_words > MAX_REPEATED_PERCENT * len(m.words),
}


def base_failed(measures: Measures) -> bool:
    return any(rule(measures) for rule in BASE_RULES.values())


def rule_order(docs: DataFrame, rules: dict = RULES, sample_documents: int = SAMPLE_DOCUMENTS) -> list[str]:
    """The rules' names by falling rejections per second of work, measured on a sample of ``docs``.

    Every rule is timed on a fresh document, so it pays for the measures that it needs.
    """
    names = list(rules)

    def timed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = dict.fromkeys(names, 0.0), dict.fromkeys(names, 0)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for name in names:
                    measures = Measures(text)
                    start = time.perf_counter()
                    rejected[name] += bool(rules[name](measures))
                    seconds[name] += time.perf_counter() - start
        yield pa.RecordBatch.from_pydict(
            {"rule": names, "seconds": [seconds[n] for n in names], "rejected": [rejected[n] for n in names]}
        )

    sample = sample_texts(docs, sample_documents, "text")
    costs = sample.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        timed, "rule string, seconds double, rejected long"
    ).groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds")).collect()
    gain = {row.rule: row.rejected / max(row.seconds, 1e-9) for row in costs}
    return sorted(names, key=lambda name: -gain.get(name, 0.0))


def judge(docs: DataFrame, rules: dict = RULES) -> DataFrame:
    """The base measures of every whole text, and whether the document is kept.

    A null text has no words and is rejected. Repeated rows are judged alike; other
    columns are ignored.
    """
    cascade = [rules[name] for name in rule_order(docs, rules)]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                m = Measures(text or "")
                failed = base_failed(m)
                kept = not failed and not any(rule(m) for rule in cascade)
                rows.append((len(m.words), m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, failed, kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 5 + [pa.bool_()] * 2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema.fieldNames())

    schema = T.StructType([docs.schema["doc_id"]])
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"):
        schema = schema.add(name, T.LongType())
    schema = schema.add("base_failed", T.BooleanType()).add("kept", T.BooleanType())
    return docs.select("doc_id", "text").mapInArrow(judged, schema)


def keep_good(docs: DataFrame, rules: dict = RULES) -> DataFrame:
    """The rows of ``docs``, all columns, whose text no rule rejects; one pass without a shuffle."""
    rules, at = BASE_RULES | rules, docs.columns.index("text")
    cascade = [rules[name] for name in rule_order(docs, rules)]

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = map(Measures, (text or "" for text in batch.column(at).to_pylist()))
            yield batch.filter(pa.array([not any(rule(m) for rule in cascade) for m in texts], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure and judge every document."""
    return judge(read_documents(spark, folder))
