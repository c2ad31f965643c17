"""URL rules by Bloom filter cascades, which answer exactly without joining the list.

A cascade's first filter holds the listed keys. Of all keys that the pages can ask for,
some unlisted ones pass it too; the second filter holds those, the third the listed keys
that pass the second, and so on until none is left. A key is listed if the first
filter that it fails has an even number. The filters are a few bits for each listed key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.text import small_batches
from feedline.plans.sizing import materialize

#: Host, path, and what becomes of pages below them.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
UNLISTED = "allow"
#: Listed keys in one set of filters. A longer list is looked up in several parts.
PART_KEYS = 5_000_000


def split_urls(pages: DataFrame) -> DataFrame:
    """``page_id``, ``host`` and ``path``; both are empty if the URL is null or has no ``://``."""
    start = F.instr("url", "://")
    rest = F.when(start > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(
        F.regexp_extract(rest, r"\A([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return pages.select(
        "page_id", host.alias("host"), F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1).alias("path")
    )


def key_hash(key: str) -> int:
    return xxhash.xxh64_intdigest(key.encode())


def candidate_keys(host: str, path: str, path_lengths: list[int]) -> list[str]:
    """The rules that could fit a page, longest first: its host and parent domains with its path's starts."""
    labels = host.split(".") if host else []
    starts = [path[:length] for length in path_lengths if length <= len(path)]
    keys = [".".join(labels[i:]) + start for i in range(len(labels)) for start in starts]
    return sorted(keys, key=len, reverse=True)


class Bloom:
    """A set of 64-bit hashes that may also claim a share of ``false_share`` of all others."""

    def __init__(self, hashes: np.ndarray, false_share: float, salt: int):
        self.factor = np.uint64(0x9E3779B97F4A7C15 * (2 * salt + 1) % (1 << 64))
        self.rounds = max(1, round(-np.log2(false_share)))
        self.size = max(64, int(len(hashes) * self.rounds / np.log(2)) + 1)
        bits = np.zeros(self.size, bool)
        for places in self._places(hashes):
            bits[places] = True
        self.bits = np.packbits(bits)

    def _places(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        mixed = (hashes ^ (hashes >> np.uint64(31))) * self.factor
        step = (mixed >> np.uint64(32)) | np.uint64(1)
        for number in range(self.rounds):
            spread = (mixed + step * np.uint64(number)) * np.uint64(0xD6E8FEB86659FD93)
            yield (spread >> np.uint64(16)) % np.uint64(self.size)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for places in self._places(hashes):
            found &= (self.bits[places >> np.uint64(3)] >> (7 - (places & np.uint64(7))).astype("u1") & 1).astype(bool)
        return found


class Cascade:
    def __init__(self, first: Bloom, listed: np.ndarray, others: np.ndarray):
        """``others``: all unlisted hashes that the pages ask for and the ``first`` filter holds."""
        self.levels, inside, outside = [first], others, listed
        while len(inside):
            level = Bloom(inside, 0.5, len(self.levels))
            self.levels.append(level)
            inside, outside = outside[level.holds(outside)], inside

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        failed = np.full(len(hashes), len(self.levels))
        for number, level in reversed(list(enumerate(self.levels))):
            failed[~level.holds(hashes)] = number
        return failed % 2 == 1


def _hashes(batch: pa.RecordBatch, path_lengths: list[int]) -> tuple[list[list[str]], np.ndarray]:
    keys = [
        candidate_keys(host, path, path_lengths)
        for host, path in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
    ]
    return keys, np.fromiter((key_hash(key) for page in keys for key in page), "u8")


def build_cascade(urls: DataFrame, listed: np.ndarray, path_lengths: list[int], n_pages: int) -> Cascade:
    """A cascade that is exact for every key that a row of ``urls`` can ask for.

    The first filter's false share falls as pages grow, so the keys that reach the
    driver stay about as many as the listed ones.
    """
    first = Bloom(listed, min(0.5, max(1, len(listed)) / (16 * max(1, n_pages))), 0)
    shared = urls.sparkSession.sparkContext.broadcast(first)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 4_096):
            hashes = np.unique(_hashes(batch, path_lengths)[1])
            yield pa.RecordBatch.from_arrays([pa.array(hashes[shared.value.holds(hashes)].view("i8"))], ["hash"])

    found = urls.mapInArrow(passing, "hash long").distinct().toPandas()["hash"].to_numpy("i8").view("u8")
    return Cascade(first, listed, np.setdiff1d(found, listed))


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = UNLISTED) -> DataFrame:
    """``page_id``, ``host``, ``path``, the longest fitting ``rule`` and its ``verdict`` for every page.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains
    where the page's path starts with the rule's. Of equally long rules the one with the
    longer host wins; a key listed with several verdicts has the last in alphabetical order. Without a
    fitting rule the verdict is ``unlisted``. Every row gives a row, also repeated ones.
    """
    urls, n_pages = split_urls(pages), pages.count()
    keyed = rules.where("host is not null and path is not null").groupBy(
        F.concat("host", "path").alias("key"), F.char_length("path").alias("length")
    ).agg(F.max("verdict").alias("verdict"))
    path_lengths = [row.length for row in keyed.select("length").distinct().orderBy("length").collect()]
    n_parts = -(-keyed.count() // PART_KEYS) or 1

    def looked_up(part: int, found: DataFrame) -> DataFrame:
        own = keyed.where(F.pmod(F.xxhash64("key"), F.lit(n_parts)) == part).select("key", "verdict").toPandas()
        cascades = {
            verdict: build_cascade(urls, np.fromiter(map(key_hash, keys), "u8"), path_lengths, n_pages)
            for verdict, keys in own.groupby("verdict")["key"]
        }
        shared = pages.sparkSession.sparkContext.broadcast(cascades)

        def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, 4_096):
                keys, hashes = _hashes(batch, path_lengths)
                names = np.full(len(hashes), None, object)
                for verdict, cascade in shared.value.items():
                    names[cascade.holds(hashes)] = verdict
                rules, verdicts, at = batch.column(3).to_pylist(), batch.column(4).to_pylist(), 0
                for row, page in enumerate(keys):
                    # A rule from an earlier part stays unless a longer one fits here.
                    held = len(page) if rules[row] is None else page.index(rules[row])
                    for place, name in enumerate(names[at : at + held]):
                        if name is not None:
                            rules[row], verdicts[row] = page[place], name
                            break
                    at += len(page)
                columns = [*batch.columns[:3], pa.array(rules, pa.string()), pa.array(verdicts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "host", "path", "rule", "verdict"])

        return found.mapInArrow(judged, found.schema)

    nothing = F.lit(None).cast("string")
    found = urls.select("*", nothing.alias("rule"), nothing.alias("verdict"))
    for part in range(n_parts):
        # Written between parts, so that one part's filters are held at a time.
        found = looked_up(part, materialize(found, "url-verdicts")[0] if part else found)
    return found.withColumn("verdict", F.coalesce("verdict", F.lit(unlisted)))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page by ``RULES``."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)
