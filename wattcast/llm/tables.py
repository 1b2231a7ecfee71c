"""Intermediate tables, size-checked joins and global row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.session import new_run_dir

# Rows of a narrow table (a few numbers each) that every executor may hold.
SMALL_ROWS = 1_000_000
ROW_BITS = 33


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts`` as it is; from now on the session hands Python at most 1,000 rows or 8 MB at a time.

    The usual 10,000 texts take hundreds of megabytes in each task.
    """
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    return texts


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared work folder: computed once, safe from lost executors."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_task_each(files: DataFrame) -> DataFrame:
    """Deal a written table of files out by ``path``, into as many tasks as there are files.

    Without a number Spark would join the tasks again, as the names are small and not what they name.
    """
    return files.repartition(max(1, files.count()), "path")


def lowest_hashes(rows: DataFrame, n: int, *key: str) -> DataFrame:
    """At most ``n`` of the rows: those whose keys have the lowest hashes.

    A limit alone would move ``n`` rows of every partition. The hashes below
    which about 2 * ``n`` rows lie are known from the number of rows, so only
    those are moved, whatever the number of partitions.
    """
    share = 2 * n / max(1, rows.count())
    if share < 1:
        rows = rows.where(F.xxhash64(*key) < int(share * 2**64) - 2**63)
    return rows.orderBy(F.xxhash64(*key), *key).limit(n)


def small_side(table: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """Mark a written narrow table for broadcasting if it has at most ``rows`` rows."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def numbered(df: DataFrame, order: list[Column | str], column: str, name: str) -> DataFrame:
    """Write ``df`` with its rows numbered from 0 in the given total order.

    Range partitioning splits equal leading keys by the later ones, so a
    frequent key does not gather in one task. Only one count per partition is
    shared between tasks.
    """
    at = F.monotonically_increasing_id()
    placed = written(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", at), name)
    part = F.shiftright("_at", ROW_BITS)
    counts = sorted(placed.groupBy(part.alias("part")).count().collect())
    before, starts = 0, []
    for row in counts:
        starts.append((row["part"], before))
        before += row["count"]
    offsets = df.sparkSession.createDataFrame(starts, "_part long, _before long")
    return (
        placed.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(column, F.col("_before") + F.col("_at").bitwiseAND((1 << ROW_BITS) - 1))
        .drop("_at", "_part", "_before")
    )
