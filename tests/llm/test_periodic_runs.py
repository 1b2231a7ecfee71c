"""Runs of repeated words against a search of every stretch and period."""

from __future__ import annotations

import hashlib
import random

import pytest

from tests.llm.texts import WORD, documents, frame
from wattcast.llm.periodic_runs import periodic_runs, run_summary


def plain(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    """For each period the stretches that keep it; of one stretch the smallest period counts."""
    words = WORD.findall(text or "")
    n, runs, gone = len(words), {}, set()
    for q in range(1, n // 4 + 1):
        start = 0
        for k in range(q, n + 1):
            if k == n or words[k] != words[k - q]:
                if k - start >= max(6, 4 * q):
                    runs.setdefault((start, k - start), q)
                start = k - q + 1
    for (start, length), q in runs.items():
        gone.update(range(start + q, start + length))
    return sorted((s, length, q) for (s, length), q in runs.items()), " ".join(w for k, w in enumerate(words) if k not in gone)


def texts() -> list[str]:
    rng = random.Random(5)
    made = []
    for k in range(400):  # few different words, so that runs of all kinds arise, also within each other
        words = rng.choices("abc"[: 1 + k % 3], k=rng.randint(0, 12))
        while len(words) < rng.randint(5, 120):
            part = rng.choices("abcdef"[: rng.randint(1, 6)], k=rng.randint(1, 9))
            words += (part * rng.randint(1, 12))[: rng.randint(1, 60)]
        made.append(rng.choice([" ", "\n", " \t "]).join(words) + rng.choice(["", " "]))
    return [*made, "a " * 3000, "a b c d e f g " * 900 + "a b x", "A a a a a a a", "é é é é é é", "long " * 5]


def test_runs_equal_plain_search(spark):
    rows = documents()[:-40] + [(1000 + k, text, "a") for k, text in enumerate(texts())]
    found = periodic_runs(frame(spark, rows).selectExpr("*", "1 as runs", "2 as collapsed")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert ([tuple(r) for r in row["runs"]], row["collapsed"]) == plain(row["text"])


def summary(doc_id, text):
    runs, collapsed = plain(text)
    start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
    lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
    exponent = length and 1000 * length // period
    return doc_id, len(runs), start, length, period, exponent, *(hashlib.sha256(x.encode()).hexdigest() for x in (lines, collapsed))


def test_summary(spark):
    rows = [(k, text, None) for k, text in enumerate([*texts()[:60], None, ""])]
    assert sorted(map(tuple, run_summary(frame(spark, rows)).collect())) == [summary(k, text) for k, text, _ in rows]
    assert run_summary(frame(spark, [])).count() == 0


@pytest.mark.parametrize("words", [200_000])
def test_very_long_text(spark, words):
    row = run_summary(frame(spark, [(1, "one two three " * (words // 3), "a")])).first()
    assert (row["n_runs"], row["start"], row["period"], row["length"]) == (1, 0, 3, words // 3 * 3)
