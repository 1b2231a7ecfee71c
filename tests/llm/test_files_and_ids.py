"""Token ids, archives and shards: exact round trips on made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.texts import documents, frame, prose
from wattcast.llm.files import open_file
from wattcast.llm.sentencepiece_ids import decoded_texts, read_model, with_ids
from wattcast.llm.sharding import interleaved_shards
from wattcast.llm.tables import lowest_hashes
from wattcast.llm.token_files import IdFile, read_ids, write_ids
from wattcast.llm.warc import read_archives, records, write_archives


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_token_files_hold_the_tokenizers_ids(spark, definition, scratch_dir):
    files = write_ids(frame(spark), definition, scratch_dir)
    found = sorted((r["start"], r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in read_ids(files).collect())
    own, start, expected = Tokenizer.from_str(definition), 0, {}
    for doc_id, text, _ in documents():
        expected[doc_id] = np.array([*own.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
    assert [x[1] for x in found] == sorted((r[0] for r in documents()), key=lambda i: -1 if i is None else i)
    for at, doc_id, n, check in found:
        assert (at, n, check) == (start, len(expected[doc_id]), zlib.crc32(expected[doc_id].tobytes()))
        start += n
    for row in files.collect():
        one = IdFile(row["path"], row["dictionary"])
        for doc_id in one.doc_ids[one.doc_ids >= 0].tolist():
            assert one.find(doc_id).tolist() == expected[doc_id].tolist()
        with pytest.raises(KeyError):
            one.find(999_999)


def test_no_documents_make_no_files(spark, definition, scratch_dir):
    assert read_ids(write_ids(frame(spark, []), definition, scratch_dir)).count() == 0


def test_sentencepiece_ids_and_back(spark):
    model = read_model()
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = with_ids(frame(spark), model).withColumn("text", decoded_texts(model)("ids"))
    expected = sorted((str(i), own.encode(text or ""), text or "") for i, text, _ in documents())
    rows = found.collect()
    assert sorted((str(r["doc_id"]), r["ids"], r["text"]) for r in rows) == expected
    assert all(r["same_ids"] and r["same_text"] and r["n_tokens"] == len(r["ids"]) for r in rows)


# Invented pages; the line break in the last URL is deliberate.
PAGES = [(3, "http://a.example/1", "<p>same</p>"), (1, "http://a.example/2", "<p>same</p>"), (2, None, None), (7, "x", ""), (4, "http://a.example/\r\n3", "é" * 30_000), (None, "y", "<p>same</p>")]


def test_archives_give_back_every_page(spark, scratch_dir):
    files = write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"), scratch_dir)
    first = {"<p>same</p>": 1, "": 2, "é" * 30_000: 4}
    digest = lambda x: base64.b32encode(hashlib.sha1(x.encode()).digest()).decode()
    expected = []
    for page_id, _, html in PAGES:
        known = page_id is not None and first[html or ""] < page_id
        expected.append((page_id, len((html or "").encode()), digest(html or ""), "revisit" if known else "response", first[html or ""] if known else None))
    assert sorted(map(tuple, read_archives(files).collect()), key=str) == sorted(expected, key=str)
    payloads = Counter(payload for r in files.collect() for fields, _, payload in records(r["path"]) if fields["WARC-Type"] == "response")
    assert payloads == {b"<p>same</p>": 2, b"": 1, ("é" * 30_000).encode(): 1}


def test_archived_pages_share_a_trained_dictionary(spark, scratch_dir):
    # Invented pages of one layout, as a site would have.
    html = lambda k: f"<html><head><title>Item {k}</title></head><body><div class='item'>{prose(k, 40)}</div></body></html>"
    pages = [(k, f"http://shop.example/{k}", html(k)) for k in range(600)]
    files = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch_dir)
    found = {}
    for row in files.collect():
        with open_file(row["path"]) as f:
            magic, size = struct.unpack("<II", f.read(8))
            assert magic == 0x184D2A5D and size > 1000
            dictionary, first = f.read(size), f.read(1 << 16)
        assert zstandard.get_frame_parameters(first).dict_id == zstandard.ZstdCompressionDict(dictionary).dict_id() != 0
        found |= {fields["WARC-Target-URI"]: payload.decode() for fields, _, payload in records(row["path"])}
    assert found == {url: text for _, url, text in pages}


def test_no_pages_make_no_archives(spark, scratch_dir):
    assert read_archives(write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch_dir)).count() == 0


def test_samples_hold_the_rows_with_the_lowest_hashes(spark):
    rows = spark.range(50_000, numPartitions=40).withColumn("hash", F.xxhash64("id"))
    every = sorted((r["hash"], r["id"]) for r in rows.collect())
    assert [(r["hash"], r["id"]) for r in lowest_hashes(rows, 300, "id").collect()] == every[:300]
    assert lowest_hashes(rows.limit(10), 300, "id").count() == 10
    assert lowest_hashes(rows.limit(0), 300, "id").count() == 0


def test_shards_have_equal_sizes_and_the_same_mixture(spark):
    rows = [(k, None, "a" if k % 3 else f"s{k % 5}") for k in range(997)] + [(5, None, None)] * 3
    found = interleaved_shards(frame(spark, rows).drop("text"), 10).collect()
    shards = Counter(r["shard"] for r in found)
    assert len(found) == 1000 and set(shards.values()) == {100}
    assert sorted((r["shard"], r["slot"]) for r in found) == [(s, k) for s in range(10) for k in range(100)]
    share = Counter((r["shard"], r["source"]) for r in found)
    for source, n in Counter(r[2] for r in rows).items():
        assert all(abs(share[s, source] - n / 10) <= 3 for s in range(10))
    assert interleaved_shards(frame(spark, []).drop("text"), 10).count() == 0
    assert interleaved_shards(frame(spark, rows[:3]).drop("text"), 10).agg(F.countDistinct("shard")).first()[0] == 3
