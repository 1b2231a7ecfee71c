"""Made-up documents with odd cases, and plain versions of the rules that the jobs follow."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed: int, n: int) -> str:
    """``n`` invented words with some line breaks."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnoprstuvéß"
    return "".join("".join(rng.choices(letters, k=rng.randint(2, 8))) + rng.choice(["  ", " ", " ", " ", " ", "\n"]) for _ in range(n)).strip()


def documents() -> list[tuple[int | None, str | None, str | None]]:
    """Id, text and source: copies, near copies, shared passages, and rows with something missing."""
    base, passage = prose(1, 120), prose(2, 60)
    edited = base.split(" ")
    edited[40], edited[41] = "Changed", "twice"
    rows = [
        (5, base, "a"),
        (3, base, "a"),
        (9, base.translate({b: a for a, b in LOWER.items()}), "b"),
        (8, " ".join(edited), "a"),
        (1, prose(3, 80) + "\n" + passage, "a"),
        (2, passage + " " + prose(4, 90), "b"),
        (4, prose(5, 30) + passage[:200] + prose(6, 30), None),
        (10, None, "a"),
        (11, "", "b"),
        (12, " \t\n ", "b"),
        (13, "one two", "a"),
        (14, "One\ttwo", "a"),
        (15, "word " * 300, "c"),
        (16, "日本語 　 テスト 😀   é\n\n\n", "c"),
        (17, prose(7, 20_000), "c"),
        (None, prose(8, 50), "a"),
        (18, "#" * 60 + " $ %", "a"),
        (18, "#" * 60 + " $ %", "a"),
    ]
    return rows + [(100 + k, prose(50 + k % 7, 70), "a") for k in range(40)]


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, "doc_id long, text string, source string")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
