"""Small helpers shared by the text operators."""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A space that a visible character follows starts a new word for the tokenizers
# used here, whatever stands before it, so texts may be cut in front of it.
_WORD_START = re.compile(r" (?=\S)")
#: Marks that no token joins to the letters before them.
MARKS = ".,;:!?*#$%&"
#: Texts without spaces may be one word; longer words than this are not remembered.
LONGEST_WORD = 64


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, read where the job is planned.

    ``folder`` defaults to the environment variable TOKENIZER_DIR. The files hold
    about one megabyte, so tasks carry the content and need no shared folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


_KEPT: dict[tuple, Any] = {}
_KEPT_FOR: list[int | None] = [None]


def _forget_other_stages() -> None:
    stage = context.stageId() if (context := TaskContext.get()) else None
    if [stage] != _KEPT_FOR:
        _KEPT_FOR[0] = stage
        if _KEPT:
            _KEPT.clear()
            gc.collect()


def kept_for_a_stage(make: Callable) -> Callable:
    """Share what ``make`` returns among a Python worker's tasks, until it works on another Spark stage.

    Workers live on between stages; what one stage has remembered would take memory from the next.
    """

    @wraps(make)
    def kept(*arguments: Any) -> Any:
        _forget_other_stages()
        if (key := (make.__qualname__, make.__module__, arguments)) not in _KEPT:
            _KEPT[key] = make(*arguments)
        return _KEPT[key]

    return kept


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches short enough for a task's working copies of long texts."""
    _forget_other_stages()
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def sample_texts(docs: DataFrame, rows: int, *columns: str) -> DataFrame:
    """About ``rows`` different combinations of ``columns``, chosen by their content; at least one if there are any.

    The choice does not depend on how the table is split, and repeated rows count once.
    """
    docs, share = docs.select(*columns), rows / max(1, docs.count())
    if share >= 1:
        return docs.distinct()
    chosen = docs.where(F.xxhash64(*columns) < int((share - 0.5) * 2.0**64)).distinct()
    return docs.limit(1) if chosen.isEmpty() else chosen


class Remembered(dict):
    """Results by key, computed on first use; at most ``limit`` are held.

    When half of them are new, the older half is dropped, but for what was used since.
    Long keys are computed each time, so that a limit bounds the memory too.
    """

    def __init__(self, compute: Callable[[Any], Any], limit: int = 400_000, longest: int = LONGEST_WORD):
        super().__init__()
        self.compute, self.half, self.longest, self.older = compute, limit // 2, longest, {}

    def __missing__(self, key: Any) -> Any:
        if len(key) > self.longest:
            return self.compute(key)
        if (value := self.older.get(key)) is None:
            value = self.compute(key)
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class WordResults:
    """Applies a function to a text word by word, computing each distinct word once.

    ``compute`` gets a word with the space before it, and whatever other white
    space and punctuation follows up to the next such space. If results can be ``joined``,
    that of the letters before a mark serves for the word with every ending.
    """

    def __init__(self, compute: Callable[[str], Any], limit: int = 400_000, joined: bool = False):
        self.compute, self.joined = compute, joined
        self.first = Remembered(compute, limit // 16)
        self.endings = Remembered(compute, limit // 16)
        self.later = Remembered(self._later, limit)

    def _later(self, word: str) -> Any:
        letters = word.rstrip(MARKS)
        if self.joined and len(letters) < len(word) and letters.isalpha():
            return self.later[letters] + self.endings[word[len(letters) :]]
        return self.compute(" " + word)

    def __call__(self, text: str) -> Iterator[Any]:
        first, *later = _WORD_START.split(text)
        yield self.first[first]
        yield from map(self.later.__getitem__, later)
