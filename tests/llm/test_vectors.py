"""Vector search and codes against brute force in whole numbers."""

import math
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedline.llm import top_products, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, whole string, length int, row int"
NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: of any length, in one dense group of copies, faulty, repeated and short."""
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(330, 8)) * rng.choice([0.1, 1, 6], (330, 1))
    vectors[100:200] = vectors[100]
    found = [(i, v.astype("f4").tolist(), i % 3 or None) for i, v in enumerate(vectors)]
    odd = [None, [None] * 8, [1.0, NAN, *[0.0] * 6], [INFINITY] * 8, [2.0, -1.0], [0.0] * 8, []]
    found += [(400 + i, v, 1) for i, v in enumerate(odd)] + [(None, [3.0] * 8, None), found[20], found[150]]
    return found


def frame(spark, rows):
    return spark.createDataFrame([(*row, "x", 0, 0) for row in rows], SCHEMA).repartition(5)


def whole(rows, scale):
    kept = [(i, v, label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    return [(i, [math.floor(scale * x) for x in v] + [0] * (8 - len(v)), label) for i, v, label in kept]


@pytest.mark.parametrize("query_bytes,scale", [(16_000_000, 64), (500, 64), (16_000_000, 2.0**29)])
def test_neighbours_equal_comparing_all(spark, rows, monkeypatch, query_bytes, scale):
    monkeypatch.setattr(top_products, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(top_products, "FIRST", 25)
    table = [row for row in whole(rows, scale) if row[0] is not None]
    expected = []
    for at, (i, query, _) in enumerate(table):
        if i % 10 == 0:
            scores = [(-sum(a * b for a, b in zip(query, v)), j) for k, (j, v, _) in enumerate(table) if k != at]
            best = sorted((max(s, 1 - 2**63), j) for s, j in scores)[:7]
            expected += [(i, rank, j, min(-s, 2**63 - 1)) for rank, (s, j) in enumerate(best, 1)]
    found = top_products.largest_products(frame(spark, rows), F.col("vec_id") % 10 == 0, 7, scale)
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_few_or_no_vectors(spark, rows):
    few = top_products.largest_products(frame(spark, rows[:4]), F.lit(True))
    assert few.count() == 12
    for none in (frame(spark, rows[:4]).limit(0), frame(spark, [(1, None, 1)])):
        assert top_products.largest_products(none, F.lit(True)).count() == 0
        coded, codebooks = vector_codes.compress(none)
        assert coded.count() == 0 and codebooks is None


@pytest.mark.parametrize("parts,entries,scale", [(4, 16, 4096), (8, 40, 3), (2, 500, 4096), (4, 16, 2.0**26)])
def test_codes_equal_trying_every_entry(spark, rows, parts, entries, scale):
    table, size = whole(rows, scale), 8 // parts
    first = sorted(table, key=lambda row: (row[0] is None, row[0], row[1]))[:entries]
    books = [[v[p * size : (p + 1) * size] for _, v, _ in first] for p in range(parts)]

    def nearest(book, part):
        return min((sum((a - b) ** 2 for a, b in zip(entry, part)), at) for at, entry in enumerate(book))

    def encode(v):
        return [nearest(books[p], v[p * size : (p + 1) * size]) for p in range(parts)]

    for _ in range(2):
        codes = [encode(v) for _, v, _ in table]
        for p in range(parts):
            for entry in range(len(first)):
                own = [v[p * size : (p + 1) * size] for code, (_, v, _) in zip(codes, table) if code[p][1] == entry]
                if own:
                    books[p][entry] = [sum(column) // len(own) for column in zip(*own)]
    expected = [(i, label, tuple(at for _, at in code), sum(d for d, _ in code)) for (i, _, label), code in zip(table, map(lambda r: encode(r[1]), table))]
    coded, codebooks = vector_codes.compress(frame(spark, rows), parts, entries, 2, scale)
    found = [(r.vec_id, r.label, tuple(r.code), r.error) for r in coded.collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert codebooks.digest() == sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()


def test_reports_on_a_folder(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=16).round(3).tolist(), i % 4 or None) for i in range(60)]
    frame(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    codes = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    labels = {i: label for i, _, label in rows}
    for row in codes:
        same = [other.error for other in codes if labels[other.vec_id] == labels[row.vec_id]]
        assert row.label_error == sum(same) and len(bytes.fromhex(row.code)) == 8 and len(row.codebooks_sha256) == 64
    found = top_products.embedding_neighbours(spark, str(tmp_path)).collect()
    assert {(r.query_id, r.rank) for r in found} == {(q, rank) for q in (0, 20, 40) for rank in range(1, 21)}
