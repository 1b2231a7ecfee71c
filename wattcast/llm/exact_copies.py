"""Find documents with equal texts by sorting the corpus by content.

Splitters taken from a sample deal the texts out in ranges, each range is
sorted (on disk if need be), and equal texts become neighbours that are
compared in full. The ranges are cut by the first bytes of a text, a checksum
of all of it and the id, so that neither texts with a common beginning nor a
very large group of copies gather in one task. Where a group runs over several
ranges, its parts are put together from two rows for each range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from wattcast.llm.tables import in_small_batches, written
from wattcast.llm.words import LOWER, texts_of

# Bytes of a text that order the ranges; texts that agree in them are told apart by checksum.
HEAD_BYTES = 16
COPIES = "doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string, edge long"


@F.arrow_udf(BinaryType())
def normalised(column: pa.Array) -> pa.Array:
    """UTF-8 bytes with A-Z lower-cased; null becomes empty."""
    data, bounds = texts_of(column)
    buffers = [None, pa.py_buffer(np.ascontiguousarray(bounds)), pa.py_buffer(LOWER[data])]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(column), buffers).cast(pa.binary())


def runs_of_equals(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, pa.Array]]:
    """Each text of a sorted range once, with the ids of all its rows in order."""
    text, ids = None, []
    for batch in batches:
        column, keys = batch["content"], batch["doc_id"]
        check = batch["check"].to_numpy()
        new = np.append(True, check[1:] != check[:-1])
        for k in np.flatnonzero(~new).tolist():
            new[k] = column[k].as_py() != column[k - 1].as_py()
        starts = np.flatnonzero(new).tolist()
        for start, stop in zip(starts, [*starts[1:], len(check)], strict=True):
            own = column[start].as_py()
            if own != text:
                if text is not None:
                    yield text, pa.concat_arrays(ids)
                text, ids = own, []
            ids.append(keys.slice(start, stop - start))
    if text is not None:
        yield text, pa.concat_arrays(ids)


def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``COPIES`` for one range; ``edge`` numbers its first and last text, which may go on elsewhere."""
    edge = 2 * TaskContext.get().partitionId()
    held: list[tuple[str, pa.Array, int | None]] = []

    def rows() -> pa.RecordBatch:
        sizes = np.array([len(ids) for _, ids, _ in held])
        first = np.cumsum(sizes) - sizes
        ids = pa.concat_arrays([ids for _, ids, _ in held])
        spread = pa.array(np.repeat(np.arange(len(held)), sizes))
        kept = np.zeros(len(ids), bool)
        kept[first] = True
        sums, edges = pa.array([s for s, _, _ in held]), pa.array([e for _, _, e in held], pa.int64())
        columns = [ids, ids.take(pa.array(first)).take(spread), pa.array(sizes).take(spread), pa.array(kept), sums.take(spread), edges.take(spread)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "keep_id", "group_size", "kept", "text_sha256", "edge"])

    for number, (text, ids) in enumerate(runs_of_equals(batches)):
        if len(held) >= 10_000:
            last = held.pop()
            yield rows()
            held = [last]
        held.append((hashlib.sha256(text).hexdigest(), ids, edge if number == 0 else None))
    if held:
        digest, ids, own = held[-1]
        held[-1] = (digest, ids, edge + 1 if own is None else own)
        yield rows()


def exact_copies(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``documents``.

    Texts are equal if they are identical after lower-casing A-Z; a missing
    text counts as empty, and all empty texts are equal. Of each group one row
    stays, that with the ``smallest`` or ``largest`` id: ``kept`` is true for
    it and ``keep_id`` names it. Of rows that repeat an id and a text only one
    is kept. A row without an id is kept only if no row of its group has one,
    and ``keep_id`` is null then. The checksum is that of the normalised text.
    """
    order = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}[keep]("doc_id")
    texts = in_small_batches(documents).select("doc_id", normalised("text").alias("content"))
    texts = texts.select("doc_id", F.substring("content", 1, HEAD_BYTES).alias("head"), F.xxhash64("content").alias("check"), "content")
    ranges = texts.repartitionByRange("head", "check", order).sortWithinPartitions("head", "check", "content", order)
    found = written(ranges.select("doc_id", "check", "content").mapInArrow(compared, COPIES), "exact-copies")

    ends = found.where("edge is not null").groupBy("edge").agg(F.first("text_sha256"), F.max("group_size"), F.max("keep_id") if keep == "largest" else F.min("keep_id"))
    joined = []
    for _, parts in groupby(sorted(map(tuple, ends.collect())), key=lambda end: end[1]):
        parts = list(parts)
        if len(parts) > 1:
            joined += [(part[0], parts[0][3], sum(x[2] for x in parts), part is parts[0]) for part in parts]
    whole = documents.sparkSession.createDataFrame(joined, "edge long, _keep long, _size long, _first boolean")
    rows = found.join(F.broadcast(whole), "edge", "left")  # at most two rows for each range
    return rows.select(
        "doc_id",
        F.when(F.col("_size").isNull(), F.col("keep_id")).otherwise(F.col("_keep")).alias("keep_id"),
        F.coalesce("_size", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce("_first", F.lit(True))).alias("kept"),
        "text_sha256",
    )


def list_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of all with its text: the latest, which has the largest id."""
    return exact_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep="largest")
