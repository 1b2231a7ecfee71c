"""Group documents whose five-word shingles overlap by three quarters or more.

Two sets of shingles are linked if they share at least 75 % of their union. A
set of n shingles then has at least T = 0.75 n in common with its partner, so
partners are found by a search for T occurrences in inverted lists, as in
DivideSkip: short lists are merged, and the few long ones are only probed for
sets that can still reach T.

Before that, documents are left out that have fewer than T shingles in common
with all others together, and equal sets are made one. Of the n - T + 1 rarest
shingles of each set linked sets share at least one. All sets that have one of
these shingles form its family, and families with the same first member are
one. A set is sent to its families only, mostly one or two.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from wattcast.llm.components import components
from wattcast.llm.marks import binary_lists, shared_marks, text_bytes
from wattcast.llm.tables import in_small_batches, small_side, written
from wattcast.llm.words import shingle_lists, slices

# Cells of the table that estimates how many sets a shingle is in; its size is fixed.
CELLS, SLICES = 1 << 18, 64
# Sets, named by a checksum, that every executor may hold.
SMALL_SETS = 250_000
# Sets searched together.
BLOCK_SETS = 1000
# Stands for a missing document id.
NO_ID = -(2**63)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    return (np.unique(x) for x in shingle_lists(column))


@F.arrow_udf(BinaryType())
def packed_set(column: pa.Array) -> pa.Array:
    """The distinct shingles of each text in ascending order, 8 bytes each."""
    parts = [list(shingle_sets(column.slice(*run))) for run in slices(column)]
    found = [binary_lists(np.concatenate(x), np.array([len(y) for y in x])) for x in parts]
    return pa.concat_arrays(found) if found else pa.array([], pa.binary())


def list_lengths(sets: DataFrame) -> np.ndarray:
    """For each cell, how many shingles of all sets fall into it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            every = np.frombuffer(b"".join(batch["shingles"].to_pylist()), np.uint64)
            total += np.bincount((every & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)
        yield pa.RecordBatch.from_pydict({"slice": pa.array(range(SLICES), pa.int32()), "counts": [x.tobytes() for x in total.reshape(SLICES, -1)]})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int64) for x in table["counts"].to_pylist())
        return pa.table({"slice": table["slice"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    counted = sets.select("shingles").mapInArrow(count, "slice int, counts binary")
    rows = sorted(counted.groupBy("slice").applyInArrow(add, "slice int, counts binary").collect())
    return np.frombuffer(b"".join(r["counts"] for r in rows), np.int64) if rows else np.zeros(CELLS, np.int64)


def short_lists(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle``, ``node``: the rarest shingles of each set, one more than it may lack."""
    lengths = list_lengths(sets)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for x in batch["shingles"].to_pylist():
                own = np.frombuffer(x, np.uint64)
                keep = len(own) + (-percent * len(own)) // 100 + 1
                chosen.append(own[np.lexsort((own, lengths[own & np.uint64(CELLS - 1)]))[:keep]])
            sizes = [len(x) for x in chosen]
            columns = [np.concatenate(chosen).view(np.int64), np.repeat(batch["node"].to_numpy(), sizes)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["shingle", "node"])

    return sets.mapInArrow(choose, "shingle long, node long")


class Families(NamedTuple):
    """Which pairs of sets are counted in this task, so that no link is counted in two.

    Two sets may meet in several families. They count in the first they have in
    common: ``keys`` holds each set's families in a fixed order, and ``own``
    tells which of them this task counts.
    """

    keys: list[np.ndarray]
    own: list[np.ndarray]
    members: dict[int, np.ndarray]

    @staticmethod
    def of(keys: list[np.ndarray], own: list[np.ndarray]) -> Families:
        every, owner = np.concatenate(keys), np.repeat(np.arange(len(keys)), [len(x) for x in keys])
        order = np.argsort(every, kind="stable")
        names, first = np.unique(every[order], return_index=True)
        return Families(keys, own, dict(zip(names.tolist(), np.split(owner[order], first[1:]), strict=True)))

    def counted(self, q: int, linked: np.ndarray) -> np.ndarray:
        """Those of ``linked`` whose link with set ``q`` counts here."""
        here = np.zeros(len(self.keys), bool)
        for key, own in zip(self.keys[q][::-1].tolist(), self.own[q][::-1], strict=True):
            here[self.members[key]] = own
        return linked[here[linked]]


def found_links(shingles: list[np.ndarray], copies: np.ndarray, percent: int, queries: np.ndarray, index: np.ndarray, families: Families) -> tuple[np.ndarray, np.ndarray]:
    """For each set its group, named by a set in it, and the number of texts that it is linked with.

    Links between sets numbered in ``queries`` and in ``index`` are looked for,
    which are the same sets or have none in common. ``copies`` tells how many
    texts have each set.

    For each query the inverted lists of its shingles are merged by counting,
    all but the longest few. Only sets counted often enough to reach the
    threshold with those few are looked up in them, by binary search.
    """
    sizes = np.array([len(x) for x in shingles])
    n = len(sizes)
    _, number, times = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    first = np.cumsum(sizes) - sizes
    indexed = np.isin(np.arange(n), index)
    holder = np.repeat(np.arange(n), sizes)
    used = indexed[holder] & (times[number] > 1)
    entries = np.sort(number[used] * n + holder[used])
    bounds = np.searchsorted(entries, np.arange(len(times) + 1) * n)
    holders = entries % n
    group, links = np.arange(n), np.zeros(n, np.int64)
    apart = not indexed[queries].any()
    for q in queries:
        own = number[first[q] : first[q] + sizes[q]]
        lengths = bounds[own + 1] - bounds[own]
        own = own[np.argsort(lengths, kind="stable")][int((lengths == 0).sum()) :]
        least = -(-percent * sizes[q] // 100)
        if len(own) < least:
            continue
        long = min(least - 1, int(least / (1 + np.log2(1 + lengths.max()))))
        merged = own[: len(own) - long]
        counts = np.bincount(np.concatenate([holders[bounds[t] : bounds[t + 1]] for t in merged]), minlength=n)
        near = np.flatnonzero((counts >= least - long) & (np.arange(n) != q))
        if not len(near):
            continue
        wanted = own[len(own) - long :][:, None] * n + near
        at = np.minimum(np.searchsorted(entries, wanted), len(entries) - 1)
        shared = counts[near] + (entries[at] == wanted).sum(0)
        linked = near[100 * shared >= percent * (sizes[q] + sizes[near] - shared)]
        if (group[linked] != group[q]).any():
            group[np.isin(group, group[linked])] = group[q]
        linked = families.counted(q, linked)
        links[q] += copies[linked].sum()
        if apart:
            links[linked] += copies[q]
    return group, links


def sent_sets(sets: DataFrame, percent: int) -> tuple[DataFrame, int]:
    """``sets`` once for each task that looks for links of them, and the number of tasks for small families.

    Small families share tasks, dealt by the remainder of their first member's
    id. A family of more than ``BLOCK_SETS`` sets is dealt into blocks, and every two
    blocks meet in a task. ``family`` names such a one; ``low`` and ``high``
    are the task's blocks, or its number where it has small families, and
    ``mine`` is the set's own.
    """
    lists = written(short_lists(sets, percent), "short-lists")
    first = lists.groupBy("shingle").agg(F.min("node").alias("family"), F.count("*").alias("n")).where("n > 1").drop("n")
    families = written(lists.join(first, "shingle").select("node", "family").distinct(), "families")
    tasks = 1 + 2 * (families.count() // (2 * BLOCK_SETS))
    blocks = (1 + F.floor(F.count("*") / BLOCK_SETS)).cast("int").alias("blocks")
    large = small_side(written(families.groupBy("family").agg(blocks).where("blocks > 1"), "large-families"))
    members = families.join(large, "family", "left").groupBy("node").agg(
        F.array_sort(F.collect_list(F.when(F.col("blocks").isNull(), F.col("family")))).alias("small"),
        F.array_sort(F.collect_list(F.when(F.col("blocks").isNotNull(), F.struct("family", "blocks")))).alias("large"),
    )
    places = F.expr(f"""concat(
        transform(array_distinct(transform(small, f -> pmod(f, {tasks}L))), t -> struct(cast(null as long) as family, t as low, t as high, t as mine)),
        flatten(transform(large, f -> transform(sequence(0, f.blocks - 1), o -> struct(f.family as family,
            least(o, pmod(xxhash64(node), f.blocks)) as low, greatest(o, pmod(xxhash64(node), f.blocks)) as high, pmod(xxhash64(node), f.blocks) as mine)))))""")
    placed = written(members.select("node", "small", F.col("large.family").alias("large"), F.inline(places)), "placed-sets")
    return sets.join(small_side(placed, SMALL_SETS), "node"), tasks


def links_of(sets: DataFrame, percent: int) -> DataFrame:
    """``set``, ``n_links``, ``a`` and ``b``: links counted for a set, and two nodes that hang together.

    ``sets`` has ``node``, ``set``, ``copies`` and ``shingles``. A set has a row
    for each task that found links of it.
    """
    rows, tasks = sent_sets(sets, percent)

    def search(table: pa.Table) -> pa.Table:
        # A row that repeats id and text repeats its set.
        table = table.take(pa.array(np.unique(table["set"].to_numpy(), return_index=True)[1]))
        nodes, mine = table["node"].to_numpy(), table["mine"].to_numpy()
        family, low = table["family"][0].as_py(), table["low"][0].as_py()
        small, large = ([np.array(x, np.int64) for x in table[name].to_pylist()] for name in ("small", "large"))
        own = [np.append((x % tasks == low) & (family is None), y == family if family is not None else y != y) for x, y in zip(small, large, strict=True)]
        families = Families.of([np.append(x, y) for x, y in zip(small, large, strict=True)], own)
        shingles = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        group, links = found_links(shingles, table["copies"].to_numpy(), percent, np.flatnonzero(mine == mine.min()), np.flatnonzero(mine == mine.max()), families)
        found = pa.table({"set": table["set"], "n_links": links, "a": nodes, "b": nodes[group]})
        return found.filter(pa.array(links > 0))

    return written(rows.groupBy("family", "low", "high").applyInArrow(search, "set string, n_links long, a long, b long"), "found-links")


def near_copies(documents: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``documents``.

    ``component_id`` is the smallest id that can be reached by links, the
    document's own if it has none. ``n_links`` is the number of other documents
    that share enough shingles with this one itself, equal ones included. Words are compared with A-Z lower-cased; a
    text of fewer than five words is one shingle, and a text that is missing or
    has no words has none and is linked with nothing. Rows that repeat an id
    count as one document with the links of all its different texts, which are
    added up. Rows without an id are not linked and have no ``component_id``.
    """
    known = in_small_batches(documents).select(F.coalesce("doc_id", F.lit(NO_ID)).alias("key"), "text")
    found = shared_marks(known, shingle_sets, text_bytes(known)).withColumn("n_shared", F.length("shared") / 4).drop("shared")
    found = written(found, "shared-shingles")
    enough = found.groupBy("key").agg(F.min(F.when(F.col("n_marks") > 0, F.col("n_marks"))).alias("n"), F.sum("n_shared").alias("shared"))
    enough = written(enough.where(f"n > 0 and 100 * shared >= {percent} * n").select("key").where(f"key <> {NO_ID}"), "candidates")
    texts = known.join(small_side(enough), "key", "left_semi").select("key", packed_set("text").alias("shingles")).where(F.length("shingles") > 0)
    members = written(texts.select("key", F.md5("shingles").alias("set")).distinct(), "set-members")
    firsts = written(members.groupBy("set").agg(F.min("key").alias("node"), F.count("*").alias("copies")), "sets")
    sets = known.join(small_side(firsts.select(F.col("node").alias("key")).distinct()), "key", "left_semi").select(F.col("key").alias("node"), packed_set("text").alias("shingles"))
    sets = sets.withColumn("set", F.md5("shingles")).join(small_side(firsts, SMALL_SETS), ["node", "set"])
    links = links_of(written(sets, "sets"), percent)
    placed = written(members.join(firsts, "set"), "placed-members")
    # The sets of a repeated id hang together.
    several = placed.groupBy("key").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    ties = placed.join(several, "key").select(F.col("node").alias("a"), "b")
    groups = written(components(links.select("a", "b").unionAll(ties)), "groups")
    counts = links.groupBy("set").agg(F.sum("n_links").alias("n_links"))
    placed = placed.join(groups, "node", "left").join(counts, "set", "left")
    placed = placed.select(F.col("key").alias("doc_id"), F.coalesce("component", "node").alias("component_id"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    placed = placed.groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.sum("n_links").alias("n_links"))
    sizes = found.select(F.col("key").alias("doc_id"), F.col("n_marks").cast("long").alias("n_shingles"))
    result = sizes.join(placed, "doc_id", "left")
    doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))
    return result.select(doc_id.alias("doc_id"), "n_shingles", F.coalesce("component_id", doc_id).alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_of_each(documents: DataFrame, percent: int = 75) -> DataFrame:
    """``documents`` with only the smallest id of each group of near copies, once.

    An id with different texts keeps a row for each. Rows without an id all stay.
    """
    found = written(near_copies(documents, percent).where("doc_id is not null"), "near-copies")
    later = written(found.where("component_id <> doc_id").select("doc_id").distinct(), "later-copies")
    repeated = written(found.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    first = documents.join(small_side(later), "doc_id", "left_anti").select(*documents.columns)
    once = first.join(small_side(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*documents.columns)
    return first.join(small_side(repeated), "doc_id", "left_anti").select(*documents.columns).unionAll(once)


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document of the corpus belongs to, and how many it is linked with."""
    return near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
