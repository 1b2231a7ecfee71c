"""Quality, URL and transcript models: exact counts, held-out accuracy, constraints."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.texts import WORD, documents, frame, prose
from wattcast.llm import transcripts as chat
from wattcast.llm.quality import COUNTS, counts_of, good_documents
from wattcast.llm.trees import fit_trees
from wattcast.llm.urls import Rule, fit_url_model, judged_urls


def test_counts_equal_brute_force(spark):
    found = frame(spark).select("doc_id", counts_of("text").alias("c")).select("doc_id", *(f"c.{x}" for x in COUNTS[:5]))
    expected = []
    for doc_id, text, _ in documents():
        words, seen, twice = WORD.findall(text or ""), [], set()
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = list(zip(words, words[1:], words[2:]))
        times = Counter(runs)
        for k, run in enumerate(runs):
            twice |= {k, k + 1, k + 2} if times[run] > 1 else set()
        repeats = sum(x in lines[:k] for k, x in enumerate(lines)) if len(lines) < 5000 else len(lines) - len(set(lines))
        expected.append((doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), repeats, len(twice)))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_trees_learn_and_keep_their_constraints():
    rng = np.random.default_rng(0)
    rows = rng.random((4000, 3))
    labels = ((rows[:, 0] > 0.6) ^ (rng.random(4000) < 0.05) | (rows[:, 1] > 0.9)).astype(float)
    trees = fit_trees(rows[:3000], labels[:3000], rising=[0, 1])
    assert ((trees.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.9
    for f in (0, 1):
        moved = np.repeat(rows[:200], 20, 0)
        moved[:, f] = np.tile(np.linspace(0, 1, 20), 200)
        assert (np.diff(trees.score(moved).reshape(200, 20)) >= -1e-12).all()
    assert fit_trees(rows[:0], labels[:0], []).score(rows[:2]).max() < 0.01


def test_good_documents_stay(spark):
    noisy = lambda k: " ".join(f"{w}###" if i % 2 else f"{w}%%%" for i, w in enumerate(prose(k, 80).split()))
    rows = [(k, noisy(k) if k % 4 == 0 else prose(k, 80), "a") for k in range(400)] + [(1000, None, "a"), (1001, "too short", "a")]
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(200)] + [(5, None), (9999, 0)], "doc_id long, quality int")
    table = frame(spark, rows).withColumn("kept", F.lit("own column"))
    kept = good_documents(table, labels)
    assert kept.columns == table.columns
    assert {r["doc_id"] for r in kept.collect()} == {k for k in range(400) if k % 4}
    assert good_documents(table, labels.limit(0)).count() == 400


def test_urls(spark):
    rules = [Rule("org", "/", "allow"), Rule("site.org", "/es/", "block")]
    bad, good = ["casino", "pills", "betting"], ["library", "school", "weather"]
    labelled = [(f"http://{w}{k}.example.com/{k}", int(w in bad)) for w in bad + good for k in range(30)] + [(None, 1), ("http://x.com", None)]
    model = fit_url_model(spark.createDataFrame(labelled, "url string, bad int"))
    urls = {
        "https://New-Casino.example.net/x?y": ("new-casino.example.net", "/x", None, "block"),
        "http://city-library.net": ("city-library.net", "", None, "allow"),
        "http://a.site.ORG/es/1#/z": ("a.site.org", "/es/1", "site.org/es/", "block"),
        "http://casino.org/a": ("casino.org", "/a", "org/", "allow"),
        "http://notsite.org/es/": ("notsite.org", "/es/", "org/", "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, verdict string")
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged_urls(pages, rules, model).collect()} == urls
    odd = judged_urls(spark.createDataFrame([(None,), ("no host/",)], "url string"), rules, None).collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in odd] == [("", "", None, "allow")] * 2
    assert fit_url_model(spark.createDataFrame([], "url string, bad int")) is None


def conversation(conv_id, n):
    """Made-up chat turns, of which some lack a speaker's name."""
    names = {"user": "User: ", "assistant": "Assistant: "}
    for k in range(n):
        role = ("user", "assistant")[k % 2]
        body = prose(conv_id * 100 + k, 6) + "?" if role == "user" else prose(conv_id * 100 + k, 25) + "."
        yield conv_id, k, role, ("" if k % 7 == 3 else names[role]) + body


def test_speakers_are_recovered(spark, monkeypatch):
    schema = "conv_id long, turn long, role string, text string"
    known = spark.createDataFrame([x for c in range(30) for x in conversation(c, 10)] + [(1, 99, None, None)], schema)
    model = chat.fit_speakers(known)
    rows = [x for c in range(50, 60) for x in conversation(c, 30)] + [(99, 0, "user", None), (98, 0, "user", "")]
    table = spark.createDataFrame(rows, schema).withColumnRenamed("turn", "part")
    whole = chat.recovered_turns(table, model).collect()
    role = {(c, k): r for c, k, r, _ in rows}
    assert len(whole) > 270 and np.mean([role[r["conv_id"], r["part"]] == r["role"] for r in whole]) > 0.9
    assert all(not r["text"].startswith(("User:", "Assistant:")) for r in whole)
    monkeypatch.setattr(chat, "BLOCK_ROWS", 4)
    cut = chat.recovered_turns(table, model).collect()
    begins = lambda turns: {(r["conv_id"], r["part"], r["line"], r["role"]) for r in turns if not r["continues"]}
    assert begins(cut) == begins(whole)
    assert chat.recovered_turns(table.limit(0), model).count() == 0
