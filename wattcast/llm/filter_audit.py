"""Show how text filters interact: what each removes in every order they can be applied in.

A document that several filters reject is removed by whichever comes first.
How many documents each of the 32 sets of filters removes together says all:
what a step removes is the difference between the set after it and the set
before it, and a filter's fair share of all removals, its Shapley value, is the
solution of a least-squares problem over the sets. It is solved in fractions,
so that all results are exact.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from wattcast.llm.quality import CAPITALS, CONTINUES, marked
from wattcast.llm.tables import in_small_batches, written
from wattcast.llm.words import STEP, counted, mixed, slices, span_hashes, texts_of, words_of

# Too few words, too few different words, too many capitals, symbols, a copy.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 50, 65, 5
SYMBOLS = marked("#$%&*|")
MEASURES = ["n", "good", "toxic"]
AUDIT = (
    "part string, filter_order string, step int, filter string, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(column: pa.Array) -> np.ndarray:
    """For each text a bit for each of the filters A to D that rejects it."""
    texts = texts_of(column)
    words = words_of(texts)
    n_words = np.diff(words.first)
    owner = np.repeat(np.arange(len(n_words)), n_words)
    keys = mixed(span_hashes(texts.data, words.start, words.end) + owner.astype(np.uint64) * STEP)
    distinct = np.bincount(owner[np.unique(keys, return_index=True)[1]], minlength=len(n_words))
    capitals, chars, symbols = (counted(x[texts.data], texts.bounds) for x in (CAPITALS, ~CONTINUES, SYMBOLS))
    fails = [n_words < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * n_words, 100 * capitals > MAX_CAPITAL_PERCENT * chars, symbols > 0]
    return sum(x.astype(np.int32) << k for k, x in enumerate(fails))


@F.arrow_udf(IntegerType())
def failures(column: pa.Array) -> pa.Array:
    found = [text_failures(column.slice(*run)) for run in slices(column)]
    return pa.array(np.concatenate([np.zeros(0, np.int32), *found]))


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``failed`` and how many documents (``n``), ``good`` and ``toxic`` ones fail just those filters.

    A copy is a document whose text one with a smaller id has, anywhere in the
    table. The first of each text is reduced from all its copies and taken off
    their number, so that no task meets all rows of a frequent text.
    """
    text = F.coalesce("text", F.lit(""))
    rows = in_small_batches(documents).select("doc_id", F.coalesce("source", F.lit("")).alias("part"), failures("text").alias("failed"), F.md5(text).alias("digest"))
    marks = labels.groupBy("doc_id").agg(*(F.max(F.coalesce(F.col(x) == 1, F.lit(False)).cast("int")).alias(y) for x, y in (("quality", "good"), ("toxic", "toxic"))))
    keys = ["part", "failed", "good", "toxic"]
    rows = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    rows = written(rows.groupBy("digest", "doc_id", *keys).agg(F.count("*").alias("n")), "judged-texts")
    known = rows.where("doc_id is not null")
    by_id = known.groupBy("digest", "doc_id").agg(F.collect_list(F.struct(*keys, "n")).alias("rows"))
    firsts = by_id.groupBy("digest").agg(F.min(F.struct("doc_id", "rows")).alias("first")).select(F.inline("first.rows"))
    copies = known.select(*keys, "n").unionAll(firsts.withColumn("n", -F.col("n"))).withColumn("failed", F.col("failed").bitwiseOR(COPY))
    every = copies.unionAll(firsts).unionAll(rows.where("doc_id is null").select(*keys, "n"))
    return every.groupBy("part", "failed").agg(F.sum("n").alias("n"), *(F.sum(F.col("n") * F.col(x)).alias(x) for x in ("good", "toxic")))


def coalitions(failed: np.ndarray, counts: np.ndarray) -> list[int]:
    """How many documents each set of filters removes, the sets as bits."""
    return [int(counts[failed & s != 0].sum()) for s in range(1 << len(FILTERS))]


def shares(removed: list[int]) -> list[Fraction]:
    """The Shapley value of each filter, given what every set of filters removes.

    The values are those that come closest to all sets' removals as sums of
    their members', each set weighted by the Shapley kernel, while their total
    is what all filters remove. The last unknown is the multiplier of that
    condition.
    """
    n = len(FILTERS)
    rows = [[Fraction(0)] * (n + 2) for _ in range(n)] + [[Fraction(1)] * n + [Fraction(0), Fraction(removed[-1])]]
    for s in range(1, (1 << n) - 1):
        members = [k for k in range(n) if s >> k & 1]
        weight = Fraction(n - 1, comb(n, len(members)) * len(members) * (n - len(members)))
        for a in members:
            for b in members:
                rows[a][b] += weight
            rows[a][-1] += weight * removed[s]
    for k in range(n):
        rows[k][n] = Fraction(1)
    for k in range(n + 1):
        pivot = next(r for r in range(k, n + 1) if rows[r][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for r in range(n + 1):
            if r != k and rows[r][k]:
                rows[r] = [x - rows[r][k] * y for x, y in zip(rows[r], rows[k], strict=True)]
    return [row[-1] for row in rows[:n]]


def audited(table: pa.Table) -> pa.Table:
    """The rows of ``AUDIT`` for one part, from at most 32 counts."""
    failed = table["failed"].to_numpy()
    lost = {x: coalitions(failed, table[x].to_numpy()) for x in MEASURES}
    total, gone, every = int(table["n"].to_numpy().sum()), lost["n"], (1 << len(FILTERS)) - 1
    orders = list(permutations(range(len(FILTERS))))
    fair = [int(x * len(orders)) for x in shares(gone)]
    rows = []
    for order in orders:
        before = 0
        for step, k in enumerate(order, 1):
            after = before | 1 << k
            removed = gone[after] - gone[before]
            unique = gone[every] - gone[every ^ 1 << k]
            labelled = [lost[x][after] - lost[x][before] for x in ("good", "toxic")]
            rows.append((step, FILTERS[k], total - gone[after], removed, gone[1 << k] - removed, unique, *labelled, fair[k]))
            before = after
    names = [x.split()[0] for x in AUDIT.split(", ")]
    spelled = ["".join(FILTERS[k] for k in order) for order in orders for _ in order]
    columns = [[table["part"][0].as_py()] * len(rows), spelled, *zip(*rows, strict=True)]
    return pa.table({name: pa.array(x, pa.int32() if name == "step" else None) for name, x in zip(names, columns, strict=True)})


def filter_audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """For each source, order of the filters and step: what is removed and lost there.

    ``part`` is the source, empty if missing. ``filter`` is the one applied at
    ``step``. Of the documents it rejects, ``removed`` go here and
    ``redundant`` had gone before; ``unique_fails`` pass all other filters.
    ``good_lost`` and ``toxic_lost`` count removed documents with such a label;
    of repeated labels one is enough. ``shapley`` is the filter's removals
    summed over all orders. A missing text counts as empty. Rows with the same
    id are not copies of each other. A row without an id is never a copy, nor
    is another one a copy of it. Without documents there are no parts.
    """
    return failure_counts(documents, labels).groupBy("part").applyInArrow(audited, AUDIT)


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How five text filters would interact on each source of the corpus."""
    return filter_audit(*(spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels")))
