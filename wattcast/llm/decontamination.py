"""Find short test items inside long documents, to keep them out of training data.

An item is found in a document that has at least three quarters of the item's
five-word shingles. MinHash estimates likeness of sets of similar size, so
items are put into classes by length and each document is cut into
overlapping windows that fit a class. An item and a window that share one of
many minima become a candidate, and every candidate is checked exactly. Items
of a few shingles would be missed now and then, so each of theirs is looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.llm.files import create, open_file
from wattcast.llm.tables import written
from wattcast.llm.words import mixed, pieces, shingle_lists, slices
from wattcast.session import new_run_dir

HASHES = 64
BLOCK = 8
# Items searched for at once; more are taken in further passes over the documents.
ITEMS_AT_ONCE, SHINGLES_AT_ONCE = 20_000, 4_000_000
# Cells of the table that tells whether any item has a minimum.
CELLS = 1 << 18
LEAK = "doc_id long, item_id long, n_shared long, n_item long"
FACTORS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


class SizeClass(NamedTuple):
    """Items of ``size`` to 2 * ``size`` - 1 shingles: their minima, sorted per hash function."""

    size: int
    minima: np.ndarray
    items: np.ndarray
    seen: np.ndarray


class ShortItems(NamedTuple):
    """All shingles of items with fewer than ``BLOCK``, in ascending order, and whose they are."""

    shingles: np.ndarray
    items: np.ndarray
    seen: np.ndarray

    @staticmethod
    def of(sets: list[np.ndarray]) -> ShortItems:
        short = [k for k, s in enumerate(sets) if len(s) < BLOCK]
        every = np.concatenate([np.zeros(0, np.uint64), *(sets[k] for k in short)])
        items = np.repeat(np.array(short, np.int64), [len(sets[k]) for k in short])
        order = np.argsort(every)
        seen = np.zeros(CELLS, bool)
        seen[every & np.uint64(CELLS - 1)] = True
        return ShortItems(every[order], items[order], seen)

    def found_in(self, shingles: np.ndarray, texts: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of text and item numbers with a shingle in common; ``texts`` holds each shingle's text."""
        at = np.flatnonzero(self.seen[shingles & np.uint64(CELLS - 1)])
        first, last = (np.searchsorted(self.shingles, shingles[at], side) for side in ("left", "right"))
        hits = last > first
        return {(int(texts[k]), int(item)) for k, a, b in zip(at[hits], first[hits], last[hits], strict=True) for item in self.items[a:b]}


def size_classes(sets: list[np.ndarray]) -> list[SizeClass]:
    """The classes of all items with ``BLOCK`` shingles or more."""
    sizes = np.array([1 << int(len(s)).bit_length() - 1 for s in sets])
    classes = []
    for size in np.unique(sizes[sizes >= BLOCK]):
        members = np.flatnonzero(sizes == size)
        minima = np.stack([np.min(sets[m][:, None] * FACTORS, axis=0) for m in members])
        order = np.argsort(minima, axis=0)
        seen = np.zeros((HASHES, CELLS), bool)
        seen[np.arange(HASHES)[None, :], minima & np.uint64(CELLS - 1)] = True
        classes.append(SizeClass(int(size), np.take_along_axis(minima, order, 0), members[order], seen))
    return classes


def candidates(shingles: np.ndarray, text_of_block: np.ndarray, starts: np.ndarray, classes: list[SizeClass]) -> set[tuple[int, int]]:
    """Pairs of text and item numbers that share a minimum in some window.

    ``starts`` are the places in ``shingles`` where blocks begin. A window runs
    over three sizes of its class and begins every size, so that any stretch of
    an item's length lies wholly in one; it may run on into the next text,
    which adds candidates but hides none.
    """
    found = set()
    for k in range(HASHES):
        blocks = np.minimum.reduceat(shingles * FACTORS[k], starts)
        for group in classes:
            step = group.size // BLOCK
            coarse = np.minimum.reduceat(blocks, np.arange(0, len(blocks), step))
            padded = np.append(coarse, [coarse[-1]] * 3)
            wide = np.minimum(np.minimum(padded[: len(coarse)], padded[1 : len(coarse) + 1]), padded[2 : len(coarse) + 2])
            for at in np.flatnonzero(group.seen[k][wide & np.uint64(CELLS - 1)]):
                a, b = np.searchsorted(group.minima[:, k], wide[at], "left"), np.searchsorted(group.minima[:, k], wide[at], "right")
                last = min((at + 4) * step, len(text_of_block)) - 1
                for text in range(text_of_block[at * step], text_of_block[last] + 1) if b > a else ():
                    found.update((text, int(item)) for item in group.items[a:b, k])
    return found


class Items:
    """The items of one file. It is read where they are searched for, so that a plan holds only its path."""

    def __init__(self, path: str, percent: int):
        self.path, self.percent = path, percent

    @cached_property
    def ids(self) -> list[int | None]:
        return self.table["item_id"].to_pylist()

    @cached_property
    def table(self) -> pa.Table:
        with open_file(self.path) as file:
            return pa.ipc.open_stream(file).read_all()

    @cached_property
    def sets(self) -> list[np.ndarray]:
        return [x.values.to_numpy() for x in self.table["shingles"]]

    @cached_property
    def classes(self) -> list[SizeClass]:
        return size_classes(self.sets)

    @cached_property
    def short(self) -> ShortItems:
        return ShortItems.of(self.sets)

    def found_in(self, texts: pa.Array) -> list[tuple[int, int | None, int, int]]:
        """Number of the text, item id, shared shingles and shingles of the item, for each leak."""
        lists = list(shingle_lists(texts))
        full = [k for k, x in enumerate(lists) if len(x)]
        if not full:
            return []
        sizes = np.array([len(lists[k]) for k in full])
        first = np.cumsum(sizes) - sizes
        starts = np.concatenate([np.arange(a, a + n, BLOCK) for a, n in zip(first, sizes, strict=True)])
        owner = np.repeat(full, -(-sizes // BLOCK))
        every, rows = np.concatenate([lists[k] for k in full]), []
        found = candidates(every, owner, starts, self.classes) | self.short.found_in(every, np.repeat(full, sizes))
        for text, item in sorted(found):
            shared, n_item = int(np.isin(self.sets[item], lists[text]).sum()), len(self.sets[item])
            if 100 * shared >= self.percent * n_item:
                rows.append((text, self.ids[item], shared, n_item))
        return rows


def item_blocks(items: DataFrame, percent: int) -> list[Items]:
    """Write the distinct shingles of all items with words to files of about ``ITEMS_AT_ONCE`` items.

    Only the paths come back. A file ends early if its items are very long.
    """
    folder = new_run_dir(items.sparkSession, "items")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets = [], []

        def saved() -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, sets)])
            block = pa.table({"item_id": pa.array(ids, pa.int64()), "shingles": pa.LargeListArray.from_arrays(ends, np.concatenate(sets))})
            path, file = create(folder, ".items")
            with file, pa.ipc.new_stream(file, block.schema) as out:
                out.write_table(block)
            return pa.RecordBatch.from_pydict({"path": [path]})

        for batch in pieces(batches):
            for item_id, shingles in zip(batch["item_id"].to_pylist(), shingle_lists(batch["text"]), strict=True):
                if len(shingles):
                    ids.append(item_id)
                    sets.append(np.unique(shingles))
            if sum(map(len, sets)) >= SHINGLES_AT_ONCE:
                yield saved()
                ids, sets = [], []
        if sets:
            yield saved()

    rows = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    dealt = rows.repartition(1 + items.count() // ITEMS_AT_ONCE)
    return [Items(row["path"], percent) for row in dealt.mapInArrow(write, "path string").collect()]


def leaks_of(documents: DataFrame, block: Items) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            if rows := block.found_in(batch["text"]):
                text, *others = (pa.array(x, pa.int64()) for x in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(text), *others], ["doc_id", "item_id", "n_shared", "n_item"])

    return documents.select("doc_id", "text").mapInArrow(find, LEAK)


def benchmark_leaks(documents: DataFrame, items: DataFrame, percent: int = 75) -> DataFrame:
    """A row for each document and item found in it: ``doc_id``, ``item_id``, ``n_shared``, ``n_item``.

    ``n_item`` counts the item's distinct shingles and ``n_shared`` those that
    the document has, which are at least ``percent`` in 100. Words are compared
    with A-Z lower-cased. An item or document of fewer than five words is one
    shingle, so a shorter item is found only where it is the whole document. Items
    or documents without words are never found. Repeated rows are found each.
    An item without an id is found too. The items are the stated questions:
    they are taken in blocks of ``ITEMS_AT_ONCE``, each in one pass over the
    documents.
    """
    result = documents.sparkSession.createDataFrame([], LEAK)
    for block in item_blocks(items, percent):
        result = result.unionAll(leaks_of(documents, block))
    return result


def without_leaks(documents: DataFrame, items: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``documents`` in which no item is found, with their columns.

    What one block of items leaves is written before the next block is searched
    for, so that a task never holds more than one.
    """
    for k, block in enumerate(item_blocks(items, percent)):
        if k:
            documents = written(documents, "documents-without-leaks")

        @F.arrow_udf("boolean")
        def clean(texts: pa.Array) -> pa.Array:
            result = np.ones(len(texts), bool)
            for at, length in slices(texts):
                result[[at + row[0] for row in block.found_in(texts.slice(at, length))]] = False
            return pa.array(result)

        documents = documents.where(clean("text"))
    return documents


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that is found in a document of the corpus."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return benchmark_leaks(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
