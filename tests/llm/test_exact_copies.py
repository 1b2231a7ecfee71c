"""Groups of equal texts against a plain grouping in Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from tests.llm.texts import LOWER, documents, frame
from wattcast.llm.exact_copies import exact_copies, list_copies


def plain(rows, pick):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    found = []
    for text, ids in groups.items():
        known = [x for x in ids if x is not None]
        keep = pick(known) if known else None
        kept = [False] * len(ids)
        kept[ids.index(keep)] = True
        found += [(i, keep, len(ids), k, hashlib.sha256(text.encode()).hexdigest()) for i, k in zip(ids, kept)]
    return sorted(found, key=str)


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_groups_equal_plain_grouping(spark, keep, pick):
    rows = documents() + [(None, "alone without an id", "a"), (None, None, "a"), (700, "one Two", "a")]
    found = exact_copies(frame(spark, rows).selectExpr("*", "1 as edge", "2 as content"), keep)
    assert sorted(map(tuple, found.collect()), key=str) == plain(rows, pick)


def test_group_over_many_ranges(spark):
    """Half of all rows are one text and most others begin alike, so ranges are cut inside both."""
    rows = [(k, "Same text" if k % 2 else f"a common beginning of {k % 300}", "a") for k in range(4000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = exact_copies(frame(spark, rows).repartition(5))
        assert sorted(map(tuple, found.collect()), key=str) == plain(rows, min)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_no_documents(spark):
    assert exact_copies(frame(spark, [])).count() == 0


def test_whole_table(spark, sf0001):
    rows = [(r["doc_id"], r["text"], None) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    assert sorted(map(tuple, list_copies(spark, sf0001).collect()), key=str) == plain(rows, max)
