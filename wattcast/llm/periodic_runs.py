"""Find stretches of a text that repeat the same few words over and over.

Two equal pieces of a text that neither the word before nor the word after
them prolongs are a maximal pair. If they start q words apart and are at least
3 q words long, they overlap in a run of period q that is as long as it gets,
so runs are read off such pairs and need not be extended.

Maximal pairs come from the LCP-interval tree of the suffix array, walked from
the longest common prefixes to the shortest. Each interval keeps the places
where its piece occurs, in text order and with the word to the left of each as
its class. When two intervals are joined, a place is paired with the nearest ones of
the other interval that are of another class: a run's first two places have no
other place between them, or its period would be smaller.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattcast.llm.tables import in_small_batches
from wattcast.llm.words import STEP, Texts, mixed, slices, span_hashes, texts_of, windows, words_of

# A run has at least this many periods and words.
PERIODS, LEAST_WORDS = 4, 6
# Its pieces are one period shorter than the run.
LEAST_PIECE = LEAST_WORDS - 1
RUN = T.StructType([T.StructField(x, T.LongType()) for x in ("start", "length", "period")])
RUNS = T.StructType([T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of a sequence of numbers, and how many each suffix shares with the one before it.

    Pieces of 1, 2, 4, ... numbers are named in sorted order until all names
    differ; the same names then tell the common prefixes.
    """
    _, names = np.unique(words, return_inverse=True)
    levels = []
    while True:
        names = np.append(names + 1, 0)
        levels.append(names)
        if names.max() == len(words):
            break
        step = 1 << len(levels) - 1
        after = np.append(names[step:-1], np.zeros(min(step, len(words)), np.int64))
        _, names = np.unique(names[:-1] * (len(words) + 1) + after, return_inverse=True)
    order = np.argsort(levels[-1][:-1])
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(order), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        same = levels[k][a] == levels[k][b]
        for x in (a, b, shared[1:]):
            x[same] += 1 << k
    return order, shared


def maximal_pairs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Maximal pairs that overlap in a run: first place, distance, and length of the pieces."""
    order, shared = sorted_suffixes(words)
    left = np.concatenate([np.zeros(1, words.dtype), words[:-1]]).tolist()
    joins = np.flatnonzero(shared >= LEAST_PIECE)
    joins = joins[np.argsort(-shared[joins], kind="stable")]
    # An interval is known by its first and last place in the suffix array.
    first, last = {}, {}
    places: dict[int, list[int]] = {}
    suffix, length = order.tolist(), shared.tolist()
    found = []
    for k in joins.tolist():
        start, stop = first.pop(k - 1, k - 1), last.pop(k, k)
        some, more = places.pop(start, None) or [suffix[start]], places.pop(k, None) or [suffix[k]]
        if len(some) > len(more):
            some, more = more, some
        piece = length[k]
        near = piece // (PERIODS - 1)
        for x in some:
            at = bisect_left(more, x)
            if at and x - more[at - 1] <= near and left[x] != left[more[at - 1]]:
                found.append((more[at - 1], x - more[at - 1], piece))
            if at < len(more) and more[at] - x <= near and left[x] != left[more[at]]:
                found.append((x, more[at] - x, piece))
        if 8 * len(some) < len(more):
            for x in some:
                insort(more, x)
        else:
            more.extend(some)
            more.sort()
        first[stop], last[start], places[start] = start, stop, more
    return found


def runs_in(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """All runs as rows of text number, start, length and period, in that order; and which words to keep.

    Words after the first period of a run are not kept.
    """
    words = words_of(texts)
    count = np.diff(words.first)
    owner = np.repeat(np.arange(len(count)), count)
    # Equal words of different texts get different numbers, so that no piece is found across texts.
    keys = mixed(span_hashes(texts.data, words.start, words.end) + owner.astype(np.uint64) * STEP)
    kept = np.ones(len(keys), bool)
    # A text in which no piece of the least length occurs twice has no run.
    _, number, times = np.unique(windows(keys, LEAST_PIECE), return_inverse=True, return_counts=True)
    repeats = np.zeros(len(count), bool)
    repeats[owner[np.flatnonzero(times[number] > 1)]] = True
    at = np.flatnonzero(repeats[owner])
    pairs = np.array(maximal_pairs(keys[at]) if len(at) else [], np.int64).reshape(-1, 3)
    start, period = at[pairs[:, 0]], pairs[:, 1]
    size = pairs[:, 2] + period
    long = size >= LEAST_WORDS
    start, period, size = start[long], period[long], size[long]
    # Multiples of a run's period give the same stretch again.
    by = np.lexsort((period, size, start))
    new = np.append(True, (np.diff(start[by]) != 0) | (np.diff(size[by]) != 0))[: len(by)]
    start, period, size = start[by][new], period[by][new], size[by][new]
    change = np.zeros(len(keys) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + size, -1)
    kept[np.cumsum(change)[:-1] > 0] = False
    runs = np.stack([owner[start], start - words.first[owner[start]], size, period], 1)
    return runs[np.lexsort((period, runs[:, 1], runs[:, 0]))], kept


def joined_words(texts: Texts, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between them."""
    words = words_of(texts)
    number = np.flatnonzero(kept)
    text = np.searchsorted(words.first, number, "right") - 1
    followed = np.append(text[1:] == text[:-1], False)[: len(text)]
    change = np.zeros(len(texts.data) + 2, np.int8)
    change[words.start[number]] = 1
    change[words.end[number] + followed] -= 1  # the byte after a word stands for the space
    data = texts.data.copy()
    data[words.end[number[followed]]] = 0x20
    inside = np.cumsum(change[: len(data)], dtype=np.int8) > 0
    ends = np.append(0, np.cumsum(inside))[texts.bounds]
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[inside])).cast(pa.string())


@F.arrow_udf(RUNS)
def runs_of(column: pa.Array) -> pa.Array:
    """A column function: the runs of each text by start and period, and the text without their repeats."""
    found = []
    for at, length in slices(column):
        texts = texts_of(column.slice(at, length))
        runs, kept = runs_in(texts)
        bounds = np.searchsorted(runs[:, 0], np.arange(length + 1))
        rows = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], RUN.names)
        found.append(pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows), joined_words(texts, kept)], RUNS.names))
    empty = pa.struct([("runs", pa.list_(pa.struct([(x, pa.int64()) for x in RUN.names]))), ("collapsed", pa.string())])
    return pa.concat_arrays(found) if found else pa.array([], empty)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with ``runs`` (``start``, ``length``, ``period``) and ``collapsed``.

    Words are compared as they are and numbered from 0. A run is a stretch of
    at least six words and four times its smallest period that can't be
    prolonged. ``collapsed`` is the text without the words that only repeat a
    run's first period, one space between the rest. A text that is missing or
    has no words has no runs and collapses to an empty one. Rows are judged one by one, so
    repeated ids do no harm; columns named ``runs`` or ``collapsed`` are replaced.
    """
    found = in_small_batches(documents).withColumn("runs", runs_of("text"))
    return found.withColumn("collapsed", F.col("runs.collapsed")).withColumn("runs", F.col("runs.runs"))


def run_summary(documents: DataFrame) -> DataFrame:
    """One row for each document: its number of runs, the longest, and checksums of all runs and of the collapsed text.

    Of equally long runs the first counts, then that with the smaller period;
    without any run its four columns are null.
    """
    runs, longest = F.col("runs"), F.col("longest")
    order = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(documents.select("doc_id", "text")).withColumn("longest", order).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        (-longest["start"]).alias("start"),
        longest["length"].alias("length"),
        (-longest["period"]).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
