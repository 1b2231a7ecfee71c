"""The audit against applying the filters one after the other, in every order."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

from tests.llm.texts import WORD, documents, frame, prose
from wattcast.llm.filter_audit import FILTERS, audit_filters, filter_audit


def fails(text: str) -> set[str]:
    words = WORD.findall(text)
    rules = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
    }
    return {k for k, failed in rules.items() if failed}


def plain(rows, labels):
    ids = defaultdict(list)
    for doc_id, text, _ in rows:
        if doc_id is not None:
            ids[text or ""].append(doc_id)
    parts = defaultdict(list)
    for doc_id, text, source in rows:
        copy = doc_id is not None and doc_id > min(ids[text or ""])
        parts[source or ""].append((fails(text or "") | ({"E"} if copy else set()), *labels.get(doc_id, (0, 0))))
    result, fair = {}, Counter()
    for part, docs in parts.items():
        for order in permutations(FILTERS):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                failing = sum(name in d[0] for d in docs)
                unique = sum(d[0] == {name} for d in docs)
                fair[part, name] += len(gone)
                result[part, "".join(order), step] = (name, len(left), len(gone), failing - len(gone), unique, sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone))
    return {key: (*row, fair[key[0], row[0]]) for key, row in result.items()}


def check(found, rows, labels):
    found = found.collect()
    table = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in found}
    assert len(found) == len(table) and table == plain(rows, labels)


def test_audit_equals_applying_the_filters(spark):
    rows = documents() + [(900 + k, prose(k, 60).upper() if k % 3 else "# " + prose(k % 4, 60), f"s{k % 2}") for k in range(30)]
    rows += [(None, rows[0][1], "a"), (5, rows[0][1], "b"), (3, rows[0][1], "other"), (999, "", None)]
    labels = {k: (k % 2, int(k % 3 == 0)) for k in range(0, 930, 2)}
    table = [(k, *x) for k, x in labels.items()] + [(4, None, 1), (4, 0, None), (None, 1, 1), (10**6, 1, 1)]
    labels[4] = (max(labels[4][0], 0), 1)
    found = filter_audit(frame(spark, rows).selectExpr("*", "1 as part", "2 as good"), spark.createDataFrame(table, "doc_id long, quality int, toxic int"))
    check(found, rows, labels)


def test_no_documents_or_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit(frame(spark, []), labels).count() == 0
    check(filter_audit(frame(spark), labels), documents(), {})


def test_whole_table(spark, sf0001):
    rows = [(r["doc_id"], r["text"], r["source"]) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in spark.read.parquet(f"{sf0001}/labels.parquet").collect()}
    check(audit_filters(spark, sf0001), rows, labels)
