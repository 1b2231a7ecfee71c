"""Which of a document's marks occur in another document too.

Marks are 64-bit hashes taken from a text, such as its shingles. Most occur
in one document only, and finding the others needs every mark in the corpus to
meet its equals. Marks are therefore packed into arrays, dealt out by value,
and compared at 32 bits within a bucket of fixed size: now and then a mark
passes for shared that isn't, but never the other way round. Callers use the
answer to leave out what can't match, and compare the rest exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.llm.words import mixed, pieces

# Bytes of text whose marks go to one bucket, on average.
BUCKET_BYTES = 16 << 20
PACKED = "bucket int, totals binary, keys binary, sizes binary, marks binary"


def text_bytes(documents: DataFrame) -> int:
    return documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]


def binary_lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive runs of ``values`` as one binary value each."""
    ends = np.append(0, np.cumsum(sizes)).astype(np.int64) * values.itemsize
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


class Packed(NamedTuple):
    """For each key the number of its marks here and, in one row, their low halves; ``totals`` is -1 where unknown."""

    totals: np.ndarray
    keys: np.ndarray
    sizes: np.ndarray
    marks: np.ndarray


def dealt(rows: Packed, owner_bucket: np.ndarray, mark_bucket: np.ndarray) -> Iterator[tuple[int, Packed]]:
    """Split rows by bucket: marks by their own, and rows with totals by ``owner_bucket`` too.

    The work and what is sent grow with the marks, not with rows times buckets.
    """
    n = max(1, len(rows.keys))
    home = owner_bucket * n + np.arange(len(rows.keys))
    order = np.argsort(mark_bucket, kind="stable")
    # A place is a row in a bucket; each has its marks side by side.
    marked = (mark_bucket * n + np.repeat(np.arange(len(rows.keys)), rows.sizes))[order]
    places = np.union1d(marked, home)
    ends = np.searchsorted(marked, places, "right")
    sizes = np.diff(ends, prepend=0).astype(np.int32)
    bucket, row = np.divmod(places, n)
    totals = np.where(np.isin(places, home), rows.totals[row], -1).astype(np.int32)
    names, first = np.unique(bucket, return_index=True)
    bounds = np.append(first, len(places))
    ends, marks = np.append(0, ends), rows.marks[order]
    for b, i, j in zip(names.tolist(), bounds[:-1], bounds[1:], strict=True):
        yield b, Packed(totals[i:j], rows.keys[row[i:j]], sizes[i:j], marks[ends[i] : ends[j]])


def as_table(rows: list[tuple[int, Packed]]) -> pa.RecordBatch:
    columns = [pa.array([x.tobytes() for x in column], pa.binary()) for column in zip(*(r for _, r in rows), strict=True)] if rows else [pa.array([], pa.binary())] * 4
    return pa.RecordBatch.from_arrays([pa.array([b for b, _ in rows], pa.int32()), *columns], ["bucket", "totals", "keys", "sizes", "marks"])


def from_table(table: pa.Table) -> Packed:
    kinds = {"totals": np.int32, "keys": np.int64, "sizes": np.int32, "marks": np.uint32}
    return Packed(*(np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in kinds.items()))


def sent_back(rows: Packed, home: np.ndarray) -> pa.RecordBatch:
    """All marks of each row to its document's bucket, and nothing to any other, which would receive rows from every task."""
    return as_table(list(dealt(rows, home, np.repeat(home, rows.sizes))))


def shared_marks(documents: DataFrame, marks_of: Callable[[pa.Array], Iterator[np.ndarray]], n_bytes: int) -> DataFrame:
    """``key``, ``n_marks``, ``shared`` for each row of ``documents``, which has ``key`` (a long) and ``text``.

    ``marks_of`` gives each text's distinct marks. ``shared`` packs the low 32
    bits of those that another row has too. Of rows with equal keys one gets
    the shared marks of all, and the others none. ``n_bytes`` is the size of
    all texts, and sets the number of buckets.

    A mark that many documents have can't fill a bucket: of each run of texts
    only two of its holders are sent, and the others know already.
    """
    buckets = 1 + n_bytes // BUCKET_BYTES
    home = lambda keys: (mixed(keys.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """To a mark's bucket; what is known already goes to its document's, marked by a number below 0."""
        for batch in pieces(batches):
            lists = list(marks_of(batch["text"]))
            keys, totals = batch["key"].to_numpy(), np.array([len(x) for x in lists], np.int32)
            marks = np.concatenate(lists)
            order = np.argsort(marks)
            ordered = marks[order]
            known = np.zeros(len(marks), bool)
            known[order[2:][ordered[2:] == ordered[:-2]]] = True
            answered = -1 - home(keys)
            bucket = np.where(known, np.repeat(answered, totals), ((marks >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64))
            yield as_table(list(dealt(Packed(totals, keys, totals, marks.astype(np.uint32)), answered, bucket)))

    def compare(table: pa.Table) -> pa.Table:
        """Keep the marks that occur twice, and send them to their document's bucket."""
        if table["bucket"][0].as_py() < 0:
            return table
        rows = from_table(table)
        order = np.argsort(rows.marks)
        same = rows.marks[order][1:] == rows.marks[order][:-1]
        shared = np.zeros(len(rows.marks), bool)
        shared[order[1:][same]] = True
        shared[order[:-1][same]] = True
        owner = np.repeat(np.arange(len(rows.keys)), rows.sizes)[shared]
        sizes = np.bincount(owner, minlength=len(rows.keys)).astype(np.int32)
        has = sizes > 0
        left = Packed(rows.totals[has], rows.keys[has], sizes[has], rows.marks[shared])
        return pa.Table.from_batches([sent_back(left, -1 - home(left.keys))])

    def gather(table: pa.Table) -> pa.Table:
        """One row for each document, with all its shared marks."""
        rows = from_table(table)
        order = np.argsort(np.repeat(rows.keys, rows.sizes), kind="stable")
        documents = np.argsort(rows.keys, kind="stable")
        documents = documents[rows.totals[documents] >= 0]
        keys = rows.keys[documents]
        owners, counts = np.unique(np.repeat(rows.keys, rows.sizes), return_counts=True)
        sizes = np.zeros(len(keys), np.int64)
        sizes[np.searchsorted(keys, owners)] = counts
        return pa.table({"key": keys, "n_marks": rows.totals[documents], "shared": binary_lists(rows.marks[order], sizes)})

    packed = documents.select("key", "text").mapInArrow(deal, PACKED)
    answers = packed.groupBy("bucket").applyInArrow(compare, PACKED)
    return answers.groupBy("bucket").applyInArrow(gather, "key long, n_marks int, shared binary")
