"""Judge documents by counts of their text: fixed limits, then trained trees.

The limits reject texts that are too short or repeat themselves. What passes
is scored by gradient-boosted trees fitted to labelled documents; more
symbols, repeated lines or repeated words never improve a document's score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattcast.llm.tables import in_small_batches, lowest_hashes, written
from wattcast.llm.trees import Trees, fit_trees
from wattcast.llm.words import SEPARATOR, STEP, counted, mixed, slices, span_hashes, texts_of, windows, words_of

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks", "n_digits"]
COUNTS_TYPE = T.StructType([T.StructField(x, T.LongType()) for x in COUNTS])
# Shares that can only speak against a document: symbols, repeated lines, repeated words.
AGAINST = [1, 2, 3]
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
# The trees are fitted to at most this many labelled documents, those with the lowest hashes.
LABELLED_ROWS = 20_000


def marked(of: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(of.encode())] = True
    return table


SYMBOLS = marked("#*$%&|<>")
CAPITALS = marked("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
MARKS = marked("!?.,;:\"'()[]{}-_/\\=+~^@`")
DIGITS = marked("0123456789")
# Bytes that continue a character begun before them.
CONTINUES = np.arange(256) >> 6 == 2


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each text; all 0 for an empty or missing text.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words that lie in a run of three words found at
    least twice in the text.
    """
    texts = texts_of(column)
    data, bounds = texts
    words = words_of(texts)
    own = lambda first: np.repeat(np.arange(len(column), dtype=np.uint64), np.diff(first))

    breaks = np.flatnonzero(data == 0x0A)
    start = np.union1d(bounds[:-1], breaks + 1)
    start = start[start < len(data)]
    end = np.minimum(np.append(start[1:], len(data)), np.append(breaks, len(data))[np.searchsorted(breaks, start)])
    first_line = np.searchsorted(start, bounds)
    full = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    keys = mixed(span_hashes(data, start, end) + own(first_line) * STEP)
    first_seen = np.zeros(len(keys), bool)
    first_seen[np.unique(keys, return_index=True)[1]] = True

    runs = windows(span_hashes(data, words.start, words.end), 3)
    text_of_word = own(words.first)
    whole = np.flatnonzero(text_of_word[: len(runs)] == text_of_word[2:])
    _, number, times = np.unique(mixed(runs[whole] + text_of_word[whole] * STEP), return_inverse=True, return_counts=True)
    twice = whole[times[number] > 1]
    repeated = np.zeros(len(words.start), bool)
    for k in range(3):
        repeated[twice + k] = True

    return {
        "n_words": np.diff(words.first),
        "word_chars": counted(~SEPARATOR[data] & ~CONTINUES[data], bounds),
        "n_symbols": counted(SYMBOLS[data], bounds),
        "n_dup_lines": counted(full & ~first_seen, first_line),
        "n_repeat_words": counted(repeated, words.first),
        "n_lines": counted(full, first_line),
        "n_capitals": counted(CAPITALS[data], bounds),
        "n_marks": counted(MARKS[data], bounds),
        "n_digits": counted(DIGITS[data], bounds),
    }


@F.arrow_udf(COUNTS_TYPE)
def counts_of(column: pa.Array) -> pa.Array:
    parts = [text_counts(column.slice(*run)) for run in slices(column)]
    return pa.StructArray.from_arrays([pa.array(np.concatenate([x[name] for x in parts] or [np.zeros(0, np.int64)])) for name in COUNTS], COUNTS)


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """What the trees see: lengths and shares, so that a long text is judged like a short one."""
    n = {k: np.asarray(v, float) for k, v in counts.items()}
    words, chars, lines = (np.maximum(n[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    shares = [n["n_symbols"] / chars, n["n_dup_lines"] / lines, n["n_repeat_words"] / words]
    return np.stack([chars / words, *shares, words / lines, n["n_capitals"] / chars, n["n_marks"] / chars, n["n_digits"] / chars], 1)


def failed(counts: Column) -> Column:
    """Too few words, or more than half of them in repeated runs."""
    n, repeated = counts["n_words"], counts["n_repeat_words"]
    return (n < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n)


def fit_quality(counted_documents: DataFrame, labels: DataFrame) -> Trees:
    """Trees that give the probability of a bad document (``quality`` 0).

    ``counted_documents`` has ``doc_id`` and ``counts``. Labels that are missing
    or belong to no document are passed over; without any, no document is bad.
    """
    usable = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = lowest_hashes(counted_documents.join(usable, "doc_id"), LABELLED_ROWS, "doc_id")
    table = rows.select("counts.*", "quality").toArrow()
    found = features({k: table[k].to_numpy() for k in COUNTS})
    return fit_trees(found, (table["quality"].to_numpy() == 0).astype(float), AGAINST)


def with_verdict(counted_documents: DataFrame, trees: Trees, limit: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``bad_score`` and ``kept`` to rows with ``counts``."""

    @F.arrow_udf("double")
    def score(counts: pa.Array) -> pa.Array:
        return pa.array(trees.score(features({k: counts.field(k).to_numpy(zero_copy_only=False) for k in COUNTS})))

    rows = counted_documents.withColumn("base_failed", failed(F.col("counts"))).withColumn("bad_score", score("counts"))
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("bad_score") < limit))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are kept, with their columns."""
    texts = in_small_batches(documents).select("doc_id", F.struct("*").alias("row"), counts_of("text").alias("counts"))
    found = written(texts, "counted-documents")  # with the texts, so that they are counted once
    return with_verdict(found, fit_quality(found, labels)).where("kept").select("row.*")


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts of every document and whether to keep it, by limits and by trees fitted to the labels."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = written(in_small_batches(documents).select("doc_id", counts_of("text").alias("counts")), "text-counts")
    trees = fit_quality(found, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return with_verdict(found, trees).select("doc_id", *(f"counts.{x}" for x in COUNTS[:5]), "base_failed", "kept", "bad_score")
