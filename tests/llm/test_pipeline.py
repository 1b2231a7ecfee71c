"""All stages in a row on a small corpus with known copies, leaks and poor texts."""

from __future__ import annotations

import pytest

from tests.llm.texts import prose

pipeline = pytest.importorskip("corpus_pipeline")


def test_each_stage_removes_what_it_should(spark, scratch_dir):
    clean = {k: prose(2000 + k, 150) for k in range(1, 41)}
    passage, item = prose(3000, 60), prose(3001, 30)
    edited = clean[7].split(" ")
    edited[50] = "changed"
    rows = [(k, text) for k, text in clean.items()]
    rows += [(101, clean[5]), (102, " ".join(edited))]  # a copy and a near copy
    rows += [(201, prose(3002, 100) + " " + passage), (202, passage + " " + prose(3003, 100))]
    rows += [(301, prose(3004, 80) + " " + item + " " + prose(3005, 80))]  # has a benchmark item
    rows += [(401, prose(3006, 20)), (402, "again and again " * 60), (403, None), (404, "")]  # poor
    documents = spark.createDataFrame([(k, text, "en", "a", len(text or "")) for k, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(1, 30)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item), (2, prose(3007, 30))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    left, docs = [], documents
    for _, stage in pipeline.STAGES[:4]:
        docs = spark.createDataFrame(stage(spark, docs, scratch_dir).collect(), documents.schema)
        left.append({r["doc_id"]: r["text"] for r in docs.collect()})
    good, single, cut, safe = left
    assert set(good) == {k for k, _ in rows if k < 400}
    assert set(single) == set(good) - {101, 102}
    assert set(cut) == set(single) and single[202].endswith(cut[202]) and passage not in cut[202]
    assert {k: v for k, v in cut.items() if k != 202} == {k: v for k, v in single.items() if k != 202}
    assert set(safe) == set(cut) - {301}

    found = {r["doc_id"]: r for r in pipeline.run(spark, scratch_dir).collect()}
    assert set(found) == set(safe)
    assert all(r["same_ids"] and r["same_text"] and r["n_tokens"] > 50 for r in found.values())
