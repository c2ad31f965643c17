"""The reports on a folder's tables, against plain definitions of what they return."""

import base64
import os
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from feedline.llm import byte_bpe, decontaminate, language, quality_rules, simhash, suffixes, token_files, url_filter

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


@pytest.fixture(scope="module")
def items(texts):
    """Made-up benchmark items: a passage of a document, single words, nothing, and words found nowhere."""
    return {"b1": " ".join(texts[12].split()[5:30]).upper(), "a2": "Two words", "c3": None, "d4": "  ", "e5": "quite unheard of"}


@pytest.fixture(scope="module")
def folder(spark, docs, items, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def rows_of(report):
    return {row.doc_id: tuple(row)[1:] for row in report.collect()}


def hexed(numbers) -> str:
    return sha256(",".join(map(str, numbers)).encode()).hexdigest()


def test_token_digests_equal_the_library(spark, folder, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    ids = {i: library.encode_ordinary(t or "") for i, t in texts.items()}
    assert rows_of(byte_bpe.token_digests(spark, folder)) == {
        i: (len(ids[i]), hexed(ids[i]), sha256((t or "").encode()).hexdigest()) for i, t in texts.items()
    }


def test_token_file_checksums_equal_the_library(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY_FILE))
    library.encode_special_tokens = True
    expected, start = {}, 0
    for i, text in sorted(texts.items()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected[i] = (start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert rows_of(token_files.token_file_contents(spark, folder)) == expected


def test_fingerprints_follow_their_definition(spark, folder, texts):
    def fingerprint(text):
        words = SPACED.findall((text or "").translate(LOWER))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert rows_of(simhash.document_near_duplicates(spark, folder)) == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_quality_measures_follow_their_definition(spark, folder, texts):
    rows = {row.doc_id: row for row in quality_rules.document_quality(spark, folder).collect()}
    assert set(rows) == set(texts)
    for i, text in texts.items():
        words = SPACED.findall(text or "")
        windows = [tuple(words[at : at + 3]) for at in range(len(words) - 2)]
        often = Counter(windows)
        inside = {at + step for at, window in enumerate(windows) if often[window] > 1 for step in range(3)}
        lines = [line for line in (text or "").split("\n") if SPACED.search(line)]
        failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
        row = rows[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(inside), failed,
        ), i
        assert not (failed and row.kept)
    assert sum(row.kept for row in rows.values()) > 15


def test_repeat_digests_equal_counting_all_strings(spark, folder, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    counts = Counter(d[at : at + 200] for d in data.values() for at in range(len(d) - 199))
    expected = {}
    for i, d in data.items():
        gone = np.zeros(len(d) + 2, bool)  # one byte more on both sides, to count the runs
        for at in range(len(d) - 199):
            if counts[d[at : at + 200]] > 1:
                gone[at + 1 : at + 201] = True
        kept = bytes(byte for byte, cut in zip(d, gone[1:-1]) if not cut)
        expected[i] = (len(d), int(gone.sum()), int(np.sum(gone[1:] & ~gone[:-1])), sha256(kept).hexdigest())
    assert rows_of(suffixes.document_repeats(spark, folder)) == expected


def test_contamination_equals_searching_every_place(spark, folder, texts, items):
    split = lambda text: WORDS.findall((text or "").translate(LOWER))
    windows = {}
    for item, text in items.items():
        words = split(text)
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(item)
    expected = {}
    for i, text in texts.items():
        words, hit, found = split(text), set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    found |= owners
        expected[i] = (len(words), len(hit), len(found), hexed(sorted(found)), bool(hit))
    assert {row[4] for row in expected.values()} == {True, False}
    assert rows_of(decontaminate.document_contamination(spark, folder)) == expected


def test_held_out_documents_teach_nothing(spark, folder, texts):
    rows = rows_of(language.document_languages(spark, folder))
    assert {i: row[0] for i, row in rows.items()} == {i: crc32(str(i).encode()) % 5 == 0 for i in texts}
    for i, text in texts.items():
        assert rows[i][1] == ("xx" if any(map(str.isalpha, text or "")) else "und") and 0 <= rows[i][2] <= 1


def test_pages_are_judged_by_the_longest_rule(spark, tmp_path):
    # Made-up addresses.
    expected = {
        "https://Example.COM/en/a?b": ("example.com", "/en/a", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://m.example.com/en/x#y": ("m.example.com", "/en/x", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/es/1": ("a.net", "/es/1", "net/es/", "block"),
        "ftp://a.com/de/": ("a.com", "/de/", "com/", "allow"),
    }
    pages = [(i, url) for i, url in enumerate([*expected, "http://a.net/de/", "no address", None])]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {row.page_id: row for row in url_filter.page_verdicts(spark, str(tmp_path)).collect()}
    judged = [(row.host, row.path, row.rule, row.verdict) for _, row in sorted(found.items())]
    assert judged[: len(expected)] == list(expected.values())
    assert [(found[i].host, found[i].path, found[i].rule) for i in (6, 7, 8)] == [("a.net", "/de/", None), ("", "", None), ("", "", None)]
