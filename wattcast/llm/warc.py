"""Web archives whose records are compressed one by one with a shared dictionary.

Each ``.warc.zst`` file begins with a skippable Zstandard frame that holds the
dictionary; every record after it is a frame of its own, so that one record
can be read without the others. A payload that several pages share is stored
with one of them (a response); the others are revisit records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.llm.files import create, open_file
from wattcast.llm.tables import lowest_hashes, one_task_each, written
from wattcast.llm.words import pieces
from wattcast.session import new_run_dir

SKIPPABLE = 0x184D2A5D
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DICTIONARY_BYTES = 64 << 10
# The dictionary is fitted on this many pages (those with the lowest hashes),
# of at most this many characters each.
SAMPLE_PAGES, SAMPLE_CHARS = 300, 50_000


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A WARC 1.1 record of an HTTP reply; a revisit keeps the reply's headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        # A line break inside a URL would end the header early.
        f"WARC-Target-URI: {re.sub(r'[\r\n]', lambda m: f'%{ord(m[0]):02X}', url or '')}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    body = http + (payload if refers_to is None else b"")
    return "\r\n".join([*head, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def parsed(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """The WARC headers, the length of the full payload, and the payload as stored."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload


def trained_dictionary(pages: DataFrame) -> bytes:
    """A Zstandard dictionary for page records, or nothing if there are too few to train on."""
    short = pages.where(F.length("html") <= SAMPLE_CHARS)
    rows = lowest_hashes(short, SAMPLE_PAGES, "page_id").collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [record(r.page_id, r.url, r.html.encode(), None) for r in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id`` and ``refers_to`` of pages whose payload an earlier page has too."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    digests = pages.where(F.length(payload) >= least_bytes).select("page_id", F.sha1(payload).alias("digest"))
    shared = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(shared, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archive all pages below ``folder``; returns the table of files (``path``, ``n_records``).

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    A missing page text is archived as an empty payload, a missing URL as an
    empty one. Of pages with equal payloads of ``least_bytes`` or more, the one
    with the smallest id is the response. Repeated rows of one page are
    archived each; if their payloads are equal they have the same kind, as
    they have the same id. A page without an id is always a response.
    """
    pages = pages.select("page_id", "url", "html")
    dictionary = trained_dictionary(pages)
    earlier = revisits(pages, least_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        path, file, n = "", None, 0
        for batch in pieces(batches, "html"):
            for row in batch.to_pylist():
                if file is None:
                    path, file = create(folder, ".warc.zst")
                    file.write(struct.pack("<II", SKIPPABLE, len(dictionary)) + dictionary)
                file.write(packer.compress(record(row["page_id"], row["url"], (row["html"] or "").encode(), row["refers_to"])))
                n += 1
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})

    digest_of = F.sha1(F.coalesce(F.col("html").cast("binary"), F.lit(b"")))
    joined = pages.withColumn("digest", digest_of).repartition("page_id").join(earlier, ["page_id", "digest"], "left")
    return written(joined.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string, n_records long"), "archives")


def records(path: str) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """Read an archive record by record; memory holds one record."""
    with open_file(path) as file:
        magic, size = struct.unpack("<II", file.read(8))
        if magic != SKIPPABLE:
            raise ValueError(f"{path} has no dictionary frame")
        dictionary = file.read(size)
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        rest = b""
        frame, out = unpacker.decompressobj(), []
        while rest or (rest := file.read(1 << 20)):
            out.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else b""
            if frame.eof:
                yield parsed(b"".join(out))
                frame, out = unpacker.decompressobj(), []


def read_archives(files: DataFrame) -> DataFrame:
    """Every record of the archives, without its payload.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload,
    also for revisits. A response whose payload differs from its digest or
    length raises ValueError.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda x: int(x[len("<urn:page:") : -1]) if x and x != "<urn:page:>" else None
        for path in (x for batch in batches for x in batch["path"].to_pylist()):
            rows = []
            for fields, size, payload in records(path):
                said = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if fields["WARC-Type"] == "response" and (len(payload) != size or digest(payload) != said):
                    raise ValueError(f"{fields['WARC-Record-ID']} in {path} is damaged")
                rows.append((number(fields["WARC-Record-ID"]), size, said, fields["WARC-Type"], number(fields.get("WARC-Refers-To"))))
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return one_task_each(files.select("path")).mapInArrow(read, schema)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all crawled pages and list the records that the archives hold."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return read_archives(write_archives(pages, new_run_dir(spark, "warc")))
