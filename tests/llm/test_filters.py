import re

import pytest
from pyspark.sql import functions as F

from feedline.llm import decontaminate, language, quality_model, quality_rules, url_filter
from feedline.llm.text import sample_texts


def test_measures_equal_their_definitions(docs, no_docs, texts):
    for row in quality_rules.judge(docs).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        if len(words) < 1_000:
            twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
            assert row.n_repeat_words == len(twice)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == sum(line in lines[:i] for i, line in enumerate(lines))
        assert not (row.kept and row.base_failed)
    kept = {r.doc_id for r in quality_rules.judge(docs).where("kept").collect()}
    assert set(range(10, 34)) <= kept and not kept & {i for i, t in texts.items() if t and ("***" in t or "!!" in t)}
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == kept
    assert quality_rules.judge(no_docs).count() == quality_rules.keep_good(no_docs).count() == 0


def test_cheap_rules_that_reject_run_first(docs):
    def slow(measures):
        return sum(range(20_000)) < 0

    rules = {"slow": slow, "never": lambda m: False, "often": lambda m: len(m.text) > 2}
    assert quality_rules.rule_order(docs, rules)[0] == "often"


def test_windows_equal_searching_every_place(spark, docs, no_docs, texts, monkeypatch):
    words = decontaminate.split_words(texts[14])
    item = b" ".join(words[20:45]).upper().decode()
    rows = [(1, item), (2, "Two, WORDS"), (3, None), (4, " .. "), (1, item), (None, "one"), (5, "not anywhere at all")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    windows = {}
    for i, text in rows:
        for window in decontaminate.item_windows(decontaminate.split_words(text)):
            windows.setdefault(window, set()).update([] if i is None else [str(i)])
    for part_words in (1_000_000, 10):  # in one part, and in several
        monkeypatch.setattr(decontaminate, "PART_WORDS", part_words)
        # Repeated rows and rows without an id stay rows of their own.
        again = docs.where("doc_id in (14, 20)").withColumn("doc_id", F.lit(None).cast("long"))
        both = decontaminate.find_items(docs.union(again).union(again), benchmark).where("doc_id is null").collect()
        assert sorted(bool(row.hit_words) for row in both) == [False, False, True, True]
        for row in decontaminate.find_items(docs, benchmark).collect():
            words, hit, items = decontaminate.split_words(texts[row.doc_id]), set(), set()
            for window, names in windows.items():
                for i in range(len(words) - len(window) + 1):
                    if tuple(words[i : i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        items |= names
            assert (row.n_words, sorted(row.hit_words), row["items"]) == (len(words), sorted(hit), sorted(items))
        clean = {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()}
        assert 14 not in clean and 15 in clean
    assert decontaminate.find_items(no_docs, benchmark).count() == 0


URLS = [
    None, "", "no-scheme.com/", "http://", "https://COM/", "http://a.example.com/en/x?y://z", "http://example.com/en",
    "http://www.example.com/en/1", "http://m.www.Example.com/en/", "http://xexample.com/en/", "https://net/es/",
    "https://b.net/fr/#t", "https://b.net/de/", "https://b.com", "ftp://b.com:80/", "http://x.org?u=http://net/es/",
]


@pytest.mark.parametrize("part_keys", [5_000_000, 2])
def test_rules_equal_trying_each_one(spark, part_keys, monkeypatch):
    monkeypatch.setattr(url_filter, "PART_KEYS", part_keys)
    listed = url_filter.RULES + [(f"h{i}.org", f"/{i}/", "block") for i in range(300)]
    urls = URLS + [f"http://h{i}.org/{i + i % 2}/" for i in range(300)] + [f"http://s{i}.h{i}.org/{i}/p" for i in range(99)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(listed, "host string, path string, verdict string")
    rows = url_filter.judge_urls(pages.union(pages.where("page_id < 20")), rules).collect()
    assert len(rows) == len(urls) + 20
    for row in rows:
        rest = (urls[row.page_id] or "").partition("://")[2]
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        host = host.lower()
        fits = [r for r in listed if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        expected = (best[0] + best[1], best[2]) if best else (None, "allow")
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *expected)
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_languages_are_told_apart(spark, no_docs):
    # Invented sentences in two made-up spellings.
    rows = [(i, ("the ring was thin and long " if i % 2 else "für schön über groß und ") * (1 + i % 5), "en" if i % 2 else "de") for i in range(60)]
    docs = spark.createDataFrame([*rows, (60, None, "en"), (61, "12 !", None), (62, "the thing", None)], "doc_id long, text string, lang string")
    languages, table = language.train(docs.where("doc_id >= 10"))
    found = {r.doc_id: r for r in language.predict(docs, languages, table).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert [found[i].lang_pred for i in (60, 61, 62)] == ["und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language.train(no_docs)
    assert {r.lang_pred for r in language.predict(docs, *nothing).collect()} == {"und"}


def test_quality_is_learned_from_votes(docs, no_docs, texts):
    found = {r.doc_id: r for r in quality_model.score(docs, quality_model.train(docs)).collect()}
    assert all(found[i].good for i in range(10, 34))
    assert not any(found[i].good for i, t in texts.items() if t is None or "***" in t or "!!" in t or not t.strip())
    assert quality_model.score(no_docs, quality_model.train(no_docs)).count() == 0


def test_few_of_many_rows_still_teach(spark):
    """A sample is never empty, and rows that look alike count once."""
    # Made-up rows: one text repeated without ids, and one other.
    rows = [(None, "the same words again")] * 400 + [(None, "something else entirely")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert sample_texts(docs, 1_000, "text").count() == 2
    for wanted in (1, 1e-12):
        assert 1 <= sample_texts(docs, wanted, "text").count() <= 2
    many = spark.range(20_000).selectExpr("cast(id as string) as text")
    assert 350 < sample_texts(many, 500, "text").count() < 650
