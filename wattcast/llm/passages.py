"""Remove passages that an earlier document already has.

Every byte goes that lies in a run of 50 bytes which also begins in a document
with a smaller id. Equal runs are found as neighbours in a suffix array.

The suffixes are dealt out so that equal runs meet: each run of 50 bytes has a
mark, the smallest hash among the 20-byte strings in it, which is the same
wherever the run occurs. Neighbouring runs mostly have the same mark and travel
together as one stretch of text. Stretches whose mark no other document has
are left out, and the rest are gathered by mark into groups of fixed size,
each of which gets its own suffix array.

A passage that very many documents share has other text around it in each, so
that its first and last mark have ever more different stretches. Marks with
more than a group's worth are not gathered: their runs are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.llm.marks import binary_lists, shared_marks, text_bytes
from wattcast.llm.suffixes import suffix_array
from wattcast.llm.tables import in_small_batches, small_side, written
from wattcast.llm.words import MIX_A, MIX_B, STEP, Texts, pieces, texts_of

RUN, SEED = 50, 20
# Bytes of stretches for one suffix array, on average, and the most that one mark may add to it.
GROUP_BYTES = 1 << 20
# Runs, of 50 bytes and an id, that every executor may hold.
SMALL_RUNS = 100_000
# Stands for a missing document id: such a document comes after all others.
NO_ID = 2**63 - 1


class Stretches(NamedTuple):
    """Runs ``start`` to ``stop`` - 1 of a text begin there and have the same mark."""

    start: np.ndarray
    stop: np.ndarray
    mark: np.ndarray
    owner: np.ndarray


def stretches_of(texts: Texts) -> Stretches:
    data, bounds = texts
    n = len(data) - RUN + 1
    if n < 1:
        return Stretches(*(np.zeros(0, np.int64),) * 2, np.zeros(0, np.uint64), np.zeros(0, np.int64))
    eights = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    m = len(data) - SEED + 1
    least = eights[:m] * MIX_A
    least ^= least >> np.uint64(32)
    least = (least + eights[8 : 8 + m]) * MIX_B
    least ^= least >> np.uint64(29)
    least = (least + eights[SEED - 8 : SEED - 8 + m]) * STEP
    least ^= least >> np.uint64(32)
    wide, most = 1, RUN - SEED + 1
    while wide < most:
        step = min(wide, most - wide)
        least = np.minimum(least[:-step], least[step:])
        wide += step
    begins = np.zeros(n, bool)
    begins[1:] = least[1:] != least[:-1]
    begins[bounds[:-1][bounds[:-1] < n]] = True
    # Runs that would cross the end of a text don't count.
    last = np.maximum(bounds[1:] - RUN + 1, bounds[:-1])
    begins[last[last < n]] = True
    start = np.flatnonzero(begins)
    stop = np.append(start[1:], n)
    owner = np.searchsorted(bounds, start, "right") - 1
    inside = start < last[owner]
    return Stretches(start[inside], stop[inside], least[start[inside]], owner[inside])


def text_marks(column: pa.Array) -> Iterator[np.ndarray]:
    found = stretches_of(texts_of(column))
    for marks in np.split(found.mark, np.searchsorted(found.owner, np.arange(1, len(column)))):
        yield np.unique(marks)


def earliest(stretches: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every run in each stretch, the smallest id of a stretch that has it too.

    Returned as one array, with the bounds of the stretches in it.
    """
    sizes = np.array([len(x) for x in stretches])
    data = np.frombuffer(b"\0".join(stretches) + b"\0" * 9, np.uint8)
    first = np.cumsum(sizes + 1) - sizes - 1
    text = data[: first[-1] + sizes[-1] + 1].astype(np.int64) + len(sizes) + 1
    text[first + sizes] = np.arange(1, len(sizes) + 1)  # an end of its own for each stretch
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    order = suffix_array(text)
    order = order[order + RUN <= (first + sizes)[owner[order]]]
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    new = np.zeros(len(order), bool)
    new[0] = True
    for k in (*range(0, RUN - 8, 8), RUN - 8):
        part = eights[order + k]
        new[1:] |= part[1:] != part[:-1]
    begins = np.flatnonzero(new)
    least = np.minimum.reduceat(ids[owner[order]], begins)
    result = np.full(len(text), NO_ID)
    result[order] = np.repeat(least, np.diff(np.append(begins, len(order))))
    runs = sizes - RUN + 1
    ends = np.append(0, np.cumsum(runs))
    return result[np.arange(ends[-1]) + np.repeat(first - ends[:-1], runs)], ends


def by_marks(table: pa.Table, size: int = GROUP_BYTES) -> Iterator[pa.Table]:
    """Cut stretches between marks into parts of about ``size`` bytes, or one mark with more."""
    table = table.take(pa.array(np.argsort(table["mark"].to_numpy(), kind="stable")))
    mark, sizes = table["mark"].to_numpy(), table["stop"].to_numpy() - table["start"].to_numpy() + RUN - 1
    first = np.flatnonzero(np.append(True, mark[1:] != mark[:-1]))
    part = (np.cumsum(sizes) - sizes)[first] // size
    cuts = first[np.append(True, part[1:] != part[:-1])]
    for i, j in zip(cuts, np.append(cuts[1:], len(mark)), strict=True):
        yield table.slice(i, j - i)


def single_runs(stretches: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``start`` and ``stop`` of each run in ``stretches`` that a smaller id has too.

    Every run is a row of its own, so that no task has to hold all stretches of a mark.
    """
    places = F.explode(F.expr("sequence(start, stop - 1)")).alias("place")
    runs = stretches.select("doc_id", "text_key", "start", "stretch", places)
    runs = runs.select("doc_id", "text_key", "place", F.expr(f"substring(stretch, int(place - start) + 1, {RUN})").alias("run"))
    firsts = runs.groupBy("run").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    firsts = small_side(written(firsts.select("run", "first_id"), "first-runs"), SMALL_RUNS)
    return runs.join(firsts, "run").where("doc_id > first_id").select("doc_id", "text_key", F.col("place").alias("start"), (F.col("place") + 1).alias("stop"))


def repeated_runs(documents: DataFrame, n_bytes: int) -> DataFrame:
    """``doc_id``, ``text_key`` and ``spans`` (starts and stops, 8 bytes each) of what to remove.

    ``documents`` has ``doc_id``, ``text_key``, ``key`` and ``text``.
    """
    found = written(shared_marks(documents, text_marks, n_bytes).where(F.length("shared") > 0).select("key", "shared"), "shared-marks")
    n_marks = found.agg(F.coalesce(F.sum(F.length("shared")), F.lit(0))).first()[0] // 4
    groups = 1 + n_marks * (RUN + 16) // GROUP_BYTES
    rows = documents.join(found, "key").select("doc_id", "text_key", "text", "shared")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = texts_of(batch["text"])
            all_, shared = stretches_of(texts), []
            bounds = np.searchsorted(all_.owner, np.arange(batch.num_rows + 1))
            for k, packed in enumerate(batch["shared"].to_pylist()):
                own = all_.mark[bounds[k] : bounds[k + 1]].astype(np.uint32)
                shared.append(np.isin(own, np.frombuffer(packed, np.uint32)))
            start, stop, mark, owner = (x[np.concatenate(shared)] for x in all_)
            if not len(start):
                continue
            sizes = stop - start + RUN - 1
            ends = np.append(0, np.cumsum(sizes))
            spelled = binary_lists(texts.data[np.arange(ends[-1]) + np.repeat(start - ends[:-1], sizes)], sizes)
            ids = batch["doc_id"].to_numpy()[owner]
            # Of equal stretches in these texts only the one with the smallest id is compared further.
            same = spelled.dictionary_encode().indices.to_numpy()
            order = np.lexsort((ids, same))
            leads = np.append(True, same[order][1:] != same[order][:-1])
            least = np.empty(len(ids), np.int64)
            least[order] = ids[order][leads][np.cumsum(leads) - 1]
            sent = np.zeros(len(ids), bool)
            sent[order[leads]] = True
            sent |= ids == least
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array((mark >> np.uint64(24)).astype(np.int64), mask=~sent),
                    pa.array(ids),
                    pa.array(batch["text_key"].to_numpy()[owner]),
                    pa.array(start - texts.bounds[owner]),
                    pa.array(stop - texts.bounds[owner]),
                    pc.if_else(pa.array(sent), spelled, pa.scalar(None, pa.binary())),
                ],
                ["mark", "doc_id", "text_key", "start", "stop", "stretch"],
            )

    def compare(table: pa.Table) -> pa.Table:
        """Runs have equals only under their own mark, so a group with much text is compared in parts."""
        return pa.concat_tables([compare_part(x) for x in by_marks(table)])

    def compare_part(table: pa.Table) -> pa.Table:
        coded = table["stretch"].combine_chunks().dictionary_encode()
        number, ids = coded.indices.to_numpy(), table["doc_id"].to_numpy()
        least = np.full(len(coded.dictionary), NO_ID)
        np.minimum.at(least, number, ids)
        first_id, ends = earliest(coded.dictionary.to_pylist(), least)
        runs = ends[number + 1] - ends[number]
        bounds = np.append(0, np.cumsum(runs))
        row = np.repeat(np.arange(len(number)), runs)
        inside = np.arange(bounds[-1]) - bounds[row]
        gone = first_id[ends[number[row]] + inside] < ids[row]
        edge = np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))
        cut = gone[1:] & gone[:-1] & (row[1:] != row[:-1])
        starts = np.union1d(np.flatnonzero(edge == 1), np.flatnonzero(cut) + 1)
        stops = np.union1d(np.flatnonzero(edge == -1), np.flatnonzero(cut) + 1)
        at, base = row[starts], table["start"].to_numpy()[row[starts]] + inside[starts]
        return pa.table({"doc_id": ids[at], "text_key": table["text_key"].to_numpy()[at], "start": base, "stop": base + stops - starts})

    span = "doc_id long, text_key long, start long, stop long"
    # Without a mark are stretches that need no comparing: a smaller id is known to have them.
    sent = written(rows.mapInArrow(send, f"mark long, {span}, stretch binary"), "stretches")
    known, open_ = sent.where("mark is null").select("doc_id", "text_key", "start", "stop"), sent.where("mark is not null")
    sizes = open_.groupBy("mark").agg(F.sum(F.col("stop") - F.col("start") + RUN - 1).alias("n_bytes"))
    heavy = small_side(written(sizes.where(F.col("n_bytes") > GROUP_BYTES).select("mark"), "heavy-marks"))
    light = open_.join(heavy, "mark", "left_anti").select(F.pmod("mark", F.lit(groups)).alias("group"), "mark", "doc_id", "text_key", "start", "stop", "stretch")
    spans = light.groupBy("group").applyInArrow(compare, span).unionAll(known).unionAll(single_runs(open_.join(heavy, "mark", "left_semi")))
    return spans.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


CUT_TYPE = "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string,text:string>"


def cut(with_text: bool):
    """A column function that takes the spans' bytes out of each text, or all of it if it is a copy."""

    @F.arrow_udf(CUT_TYPE)
    def cut_text(texts: pa.Array, copied: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, copy, found in zip(texts.cast(pa.binary()), copied.to_pylist(), spans, strict=True):
            own = text.as_py() or b""
            if not (found.is_valid or copy and len(own) >= RUN):
                rows.append((len(own), 0, 0, hashlib.sha256(own).hexdigest(), own.decode() if with_text and text.is_valid else None))
                continue
            change = np.zeros(len(own) + 1, np.int64)
            if copy:
                change[[0, len(own)]] = 1, -1
            else:
                start, stop = (x.to_numpy() for x in found.values.flatten())
                np.add.at(change, start, 1)
                np.add.at(change, stop + RUN - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            kept = np.frombuffer(own, np.uint8)[~gone].tobytes()
            n_spans = int((gone & ~np.append(False, gone[:-1])).sum())
            rows.append((len(own), int(gone.sum()), n_spans, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore") if with_text else None))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = [pa.int64()] * 3 + [pa.string()] * 2
        return pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], ["n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    return cut_text


def without_repeats(documents: DataFrame, with_text: bool = True) -> DataFrame:
    """``documents`` with ``cut``: ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``text``.

    The checksum is that of the remaining bytes. ``cut.text`` is what remains,
    without characters of which only a part does; it is null if not asked for.

    Texts are compared as UTF-8; a missing one counts as empty. All judgements
    are made on the whole input: what is removed from a document still counts
    as having been there. Rows with the same id don't remove from each other.
    A row without an id is compared like one with the largest id of all. A
    column named ``cut`` is replaced; ``_id``, ``_key``, ``_copied`` and
    ``_spans`` are used inside.
    """
    text_key = F.xxhash64("text")
    rows = in_small_batches(documents).drop("cut").withColumn("_id", F.coalesce("doc_id", F.lit(NO_ID))).withColumn("_key", text_key)
    own = rows.select(F.col("_id").alias("doc_id"), F.col("_key").alias("text_key"), F.xxhash64("_id", "_key").alias("key"), "text").where(F.length("text") > 0)
    # A text that an earlier document has as a whole goes as a whole.
    digests = own.select("doc_id", "text_key", F.md5("text").alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    copies = written(digests.join(firsts, "digest").where("doc_id > first_id").select("doc_id", "text_key").distinct(), "copies")
    marked = small_side(copies)
    spans = written(repeated_runs(own.join(marked, ["doc_id", "text_key"], "left_anti"), text_bytes(own)), "spans")
    named = lambda table: table.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    joined = rows.join(named(marked.withColumn("_copied", F.lit(True))), ["_id", "_key"], "left").join(named(spans.withColumnRenamed("spans", "_spans")), ["_id", "_key"], "left")
    return joined.withColumn("cut", cut(with_text)("text", F.coalesce("_copied", F.lit(False)), "_spans")).drop("_id", "_key", "_copied", "_spans")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is repeated from earlier ones, and a checksum of what stays."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(documents, with_text=False).select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept_sha256")
