import hashlib
from collections import Counter

import numpy as np

from feedline.llm import components, simhash, suffixes


def groups(prints: list[int], radius: int) -> list[int]:
    """The first member of each fingerprint's group, by comparing all pairs."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_equal_comparing_all_pairs(docs, no_docs, texts):
    prints = {i: simhash.fingerprint(t or "") for i, t in texts.items()}
    ids = sorted(prints)
    expected = dict(zip(ids, (ids[g] for g in groups([prints[i] for i in ids], 3))))
    rows = simhash.near_duplicates(docs.union(docs.where("doc_id = 12"))).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: r.component_id for r in rows} == expected
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())
    assert simhash.near_duplicates(no_docs).count() == 0


def test_dense_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)  # cuts every larger bucket into tiles
    rng = np.random.default_rng(3)
    prints = {0, 1 << 63}
    for centre in rng.integers(0, 1 << 63, 6):
        for _ in range(60):
            prints.add(int(centre) ^ sum(1 << int(b) for b in set(rng.integers(0, 64, 4))))
    prints = sorted(prints)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    for radius in (0, 2, 3):
        links = simhash.close_prints(spark.createDataFrame(signed, "print long"), len(prints), radius).collect()
        place = {p: i for i, (p,) in enumerate(signed)}
        group = list(range(len(prints)))
        for link in links:
            a, b = group[place[link.a]], group[place[link.b]]
            assert ((link.a ^ link.b) & (1 << 64) - 1).bit_count() <= 64
            group = [min(a, b) if g in (a, b) else g for g in group]
        assert group == groups(prints, radius)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 240)] + [(5, 5)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == dict.fromkeys(range(100, 161), 100) | dict.fromkeys([7, *range(200, 240)], 7)


def test_repeated_passages_equal_counting_all_strings(docs, no_docs, texts):
    length, data = 200, {i: (t or "").encode() for i, t in texts.items()}
    counts = Counter(d[i : i + length] for d in data.values() for i in range(len(d) - length + 1))
    rows = {r.doc_id: r for r in suffixes.remove_repeats(docs).collect()}
    for i, d in data.items():
        gone = np.zeros(len(d), bool)
        for start in range(len(d) - length + 1):
            if counts[d[start : start + length]] > 1:
                gone[start : start + length] = True
        kept = bytes(np.frombuffer(d, "u1")[~gone])
        assert hashlib.sha256(rows[i].kept_bytes).digest() == hashlib.sha256(kept).digest(), i
        assert sum(run.end - run.start for run in rows[i].removed_runs) == gone.sum()
    assert suffixes.remove_repeats(no_docs).count() == 0


def test_rows_that_share_an_id_or_have_none_lose_their_own_repeats(spark, texts):
    passage = texts[10][:250]
    # Made-up rows: ids that are missing, shared by texts of different lengths, and repeated with their text.
    rows = [(None, f"a {passage}"), (None, texts[11]), (1, f"{texts[12]} {passage} b"), (1, texts[13][:220]), (2, texts[15]), (2, texts[15])]
    found = suffixes.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    kept = Counter((r.doc_id, r.kept_bytes.decode()) for r in found)
    assert kept == Counter([(None, "a"), (None, texts[11]), (1, f"{texts[12]} b"), (1, texts[13][:220]), (2, ""), (2, "")])


def test_stretches_of_long_texts_overlap(monkeypatch, docs, texts):
    whole = {r.doc_id: r.removed_runs for r in suffixes.remove_repeats(docs).collect()}
    places = sorted(x for start, *_ in suffixes.zones(texts[10].encode(), 200, 100) for x in start)
    monkeypatch.setattr(suffixes, "STRETCH", 150)
    cut = [part for part in suffixes.zones(texts[10].encode(), 200, 100)]
    assert sum(int(part[1].sum()) for part in cut) == len(texts[10].encode()) - 199
    assert set(places) <= {int(x) for part in cut for x in part[0]} and whole
