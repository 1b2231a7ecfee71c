"""Near copies, repeated passages and benchmark leaks against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.texts import documents, frame, prose, shingles
from wattcast.llm import decontamination, passages
from wattcast.llm import near_copies as near
from wattcast.llm.components import components
from wattcast.llm.decontamination import benchmark_leaks, without_leaks
from wattcast.llm.passages import without_repeats
from wattcast.llm.suffixes import suffix_array


def grouped(rows):
    sets = [shingles(text) for _, text, _ in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            linked = both and 100 * both >= 75 * len(sets[a] | sets[b])
            if None not in (rows[a][0], rows[b][0]) and (linked or rows[a][0] == rows[b][0]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    texts = list({(r[0], frozenset(s)) for r, s in zip(rows, sets) if r[0] is not None and s})
    links = Counter(a for a, s in texts for b, t in texts if (a, s) != (b, t) and 100 * len(s & t) >= 75 * len(s | t))
    return sorted(((r[0], len(s), least[g], links[r[0]]) for r, s, g in zip(rows, sets, group)), key=str)


def test_groups_equal_brute_force(spark):
    rng = random.Random(1)
    rows = documents()
    words = prose(99, 100).split()
    for k in range(60):  # copies of one text with ever more changes, of which some are linked only through others
        words = [w if rng.random() > 0.02 else f"new{rng.random()}" for w in words]
        rows.append((500 + k, " ".join(words), "d"))
    rows += [(600, rows[-1][1], "d")] * 2 + [(601, rows[-1][1] + " end", "d"), (600, prose(96, 50), "d"), (602, prose(96, 50) + " end", "d")]
    found = near.near_copies(frame(spark, rows).withColumn("component", F.lit(1)))
    assert sorted(map(tuple, found.collect()), key=str) == grouped(rows)


def test_large_cluster_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_SETS", 7)
    rng = random.Random(2)
    words = prose(98, 90).split()
    rows = [(k, " ".join(w if rng.random() > 0.015 else f"x{rng.random()}" for w in words), "a") for k in range(50)]
    assert sorted(map(tuple, near.near_copies(frame(spark, rows)).collect()), key=str) == grouped(rows)


def test_sets_are_sent_to_few_tasks(spark):
    """Many small groups of near copies that all have one passage in common: it brings no two groups together."""
    passage, rows = prose(60, 12), []
    for group in range(60):
        words = prose(1000 + group, 80).split()
        for copy in range(4):
            words[20 * copy] = f"changed{copy}"
            rows.append((10 * group + copy, " ".join(words) + " " + passage, "a"))
    sets = frame(spark, rows).select(F.col("doc_id").alias("node"), near.packed_set("text").alias("shingles"))
    sets = sets.withColumn("set", F.md5("shingles")).withColumn("copies", F.lit(1))
    sent, _ = near.sent_sets(sets, 75)
    assert sent.count() <= 1.2 * len(rows)
    assert sorted(map(tuple, near.near_copies(frame(spark, rows)).collect()), key=str) == grouped(rows)


def test_one_document_of_each_group_stays(spark):
    kept = near.one_of_each(frame(spark)).collect()
    ids = [r["doc_id"] for r in kept]
    assert {3, 10, 11, 12, 13, None} <= set(ids) and not {5, 8, 9, 14} & set(ids)
    assert ids.count(18) == 1 and len([i for i in ids if i and i >= 100]) == 7


def test_repeated_id_with_and_without_words(spark):
    text = prose(95, 50)
    rows = [(1, text, "a"), (2, None, "a"), (2, text, "a"), (2, text, "a"), (3, None, "a"), (3, prose(94, 50), "a")]
    assert sorted(map(tuple, near.near_copies(frame(spark, rows)).collect()), key=str) == grouped(rows)
    assert sorted(r["doc_id"] for r in near.one_of_each(frame(spark, rows)).collect()) == [1, 3, 3]


def test_empty_tables(spark):
    empty = frame(spark, [])
    assert near.near_copies(empty).count() == 0
    assert without_repeats(empty).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks(empty, items).count() == 0
    assert without_leaks(frame(spark), items).count() == len(documents())


def test_components(spark):
    links = [(k, k + 1) for k in range(20, 40)] + [(7, 7), (50, 3), (50, 4), (50, 4), (60, 50)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: 20 for k in range(20, 41)} | {3: 3, 4: 3, 50: 3, 60: 3}


def test_suffix_array():
    rng = np.random.default_rng(0)
    for _ in range(300):
        text = rng.integers(1, rng.integers(2, 6), rng.integers(0, 40))
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda k: text[k:].tolist())


def without_earlier(rows):
    last = 1 << 62
    texts = [(last if i is None else i, (text or "").encode()) for i, text, _ in rows]
    first: dict[bytes, int] = {}
    for i, text in texts:
        for k in range(len(text) - 49):
            first[text[k : k + 50]] = min(i, first.get(text[k : k + 50], last))
    expected = []
    for i, text in texts:
        gone = [False] * len(text)
        for k in range(len(text) - 49):
            if first[text[k : k + 50]] < i:
                gone[k : k + 50] = [True] * 50
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected.append((None if i == last else i, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
    return sorted(expected, key=str)


def cut_rows(documents):
    cut = without_repeats(documents.withColumn("cut", F.lit(0)))
    found = cut.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept_sha256", F.coalesce("cut.text", F.lit("")))
    return sorted(map(tuple, found.collect()), key=str)


def test_repeats_equal_brute_force(spark):
    assert cut_rows(frame(spark)) == without_earlier(documents())


def test_passage_of_very_many_documents(spark, monkeypatch):
    """Each document has other text around the passage, and still no suffix array outgrows its bound."""
    bound, compared = 4096, passages.earliest

    def bounded(stretches, ids):
        assert sum(map(len, stretches)) <= 4 * bound
        return compared(stretches, ids)

    monkeypatch.setattr(passages, "GROUP_BYTES", bound)
    monkeypatch.setattr(passages, "earliest", bounded)
    line = prose(97, 20)
    rows = documents() + [(1000 + k, f"{prose(2000 + k, 12)} {line} {prose(4000 + k // 2, 12)}", "a") for k in range(600)]
    rows += [(2000 + k, "#" * (5000 + k), "a") for k in range(3)]
    assert cut_rows(frame(spark, rows)) == without_earlier(rows)


def test_leaks_equal_brute_force(spark):
    long = prose(7, 20_000).split()
    questions = [(1, " ".join(long[9000:9030])), (2, " ".join(long[100:160])), (3, "one two"), (4, None), (5, " "), (6, prose(77, 40)), (7, " ".join([*long[500:540], "but", "then", "not"]))]
    found = benchmark_leaks(frame(spark), spark.createDataFrame(questions, "item_id long, text string"))
    sets = {i: shingles(text) for i, text in questions}
    expected = [(d, i, len(s & own), len(s)) for d, text, _ in documents() for own in [shingles(text)] for i, s in sets.items() if s and 4 * len(s & own) >= 3 * len(s)]
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) >= 4
    clean = without_leaks(frame(spark), spark.createDataFrame(questions, "item_id long, text string"))
    assert {r["doc_id"] for r in clean.collect()} == {r[0] for r in documents()} - {d for d, *_ in expected}


def test_every_exact_item_is_found(spark):
    """Items of 5 to 60 words, each copied into the middle of a long text."""
    items = [(k, prose(4000 + k, 5 + k % 56)) for k in range(600)]
    rows = [(10_000 + at, "\n".join(prose(5000 + k, 60) + " " + items[k][1] for k in range(at, at + 20)) + " " + prose(at, 40), "a") for at in range(0, 600, 20)]
    found = benchmark_leaks(frame(spark, rows), spark.createDataFrame([*items, (None, items[3][1])], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found if r["item_id"] is not None} == {(10_000 + k // 20 * 20, k) for k in range(600)}
    assert [r["doc_id"] for r in found if r["item_id"] is None] == [10_000]


def test_items_in_several_blocks(spark, monkeypatch):
    """Blocks end by number of items or by length, and the result is that of one block."""
    items = [(k, prose(6000 + k, 8 + k)) for k in range(60)]
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = [(k, f"{prose(7000 + k, 30)} {items[k][1]} {prose(8000 + k, 30)}" if k % 2 else prose(k, 60), "a") for k in range(60)]
    expected = sorted(map(tuple, benchmark_leaks(frame(spark, rows), table).collect()))
    assert [r[:2] for r in expected] == [(k, k) for k in range(1, 60, 2)]
    for name, bound in (("ITEMS_AT_ONCE", 25), ("SHINGLES_AT_ONCE", 1)):
        monkeypatch.setattr(decontamination, name, bound)
        assert len(decontamination.item_blocks(table, 75)) > 1
        assert sorted(map(tuple, benchmark_leaks(frame(spark, rows), table).collect())) == expected
        assert sorted(r["doc_id"] for r in without_leaks(frame(spark, rows), table).collect()) == list(range(0, 60, 2))
