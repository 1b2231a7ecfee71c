"""A keyed table that streaming batches upsert into, one version per batch.

The table may be split into partitions by an expression of the key (for
readings, the month of the hour). A micro-batch writes a new version holding
only the partitions its updates touch, to ``<root>/v_<batch id>_<token>``;
Spark's committer writes ``_SUCCESS`` only when the version is whole. The
current table is, for every partition, its copy in the latest committed
version that holds it. New readings mostly touch the latest months and late
corrections a few older ones, so a batch rewrites a small part of the table.

A batch replayed after a stop rebuilds its version from the versions before
it, so replays are idempotent; versions are never modified in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "_part"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def month_of(column: str = "time") -> Column:
    """Partition readings by the month of their hour."""
    return F.date_format(F.col(column), "yyyyMM")


class SnapshotTable:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: list[str],
        partition: Column | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.partition = partition if partition is not None else F.lit("all")

    # ------------------------------------------------------------ listing

    def _versions(self) -> list[tuple[int, str]]:
        root, fs = _fs(self.spark, self.root)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not name.startswith("v_"):
                continue
            success, _ = _fs(self.spark, f"{status.getPath().toString()}/_SUCCESS")
            if fs.exists(success):
                out.append((int(name.split("_")[1]), status.getPath().toString()))
        return sorted(out)

    def _partitions(self, before: int | None = None) -> dict[str, str]:
        """Latest committed folder of every partition (versions before ``before``)."""
        latest: dict[str, str] = {}
        for batch, path in self._versions():
            if before is not None and batch >= before:
                continue
            p, fs = _fs(self.spark, path)
            for status in fs.listStatus(p):
                name = status.getPath().getName()
                if status.isDirectory() and name.startswith(f"{PART}="):
                    latest[name.split("=", 1)[1]] = status.getPath().toString()
        return latest

    def latest_path(self, before: int | None = None) -> str | None:
        """Folder of the latest committed version (``None`` when there is none)."""
        versions = [v for v in self._versions() if before is None or v[0] < before]
        return versions[-1][1] if versions else None

    def _read_parts(self, paths: list[str], schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The current table (as of the versions before ``before``)."""
        parts = self._partitions(before)
        if not parts:
            return None
        schema = self.spark.read.parquet(next(iter(parts.values()))).schema
        return self._read_parts(list(parts.values()), schema)

    def next_version(self) -> int:
        """A number above all committed versions."""
        versions = self._versions()
        return versions[-1][0] + 1 if versions else 0

    def touched_by(self, updates: DataFrame, before: int | None = None) -> DataFrame:
        """The current rows of the partitions that ``updates`` fall in."""
        parts = self._partitions(before)
        names = [r[0] for r in updates.select(self.partition.alias("p")).distinct().collect()]
        schema = self.read(before).schema
        paths = [parts[p] for p in names if p in parts]
        return self._read_parts(paths, schema) if paths else self.spark.createDataFrame([], schema)

    # ------------------------------------------------------------ writing

    def write_version(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` (all rows of the partitions it holds) as a new version, and return it as written."""
        path = f"{self.root}/v_{batch_id:012d}_{uuid.uuid4().hex[:8]}"
        # every task writes its share of each partition: a month of all areas
        # is never funnelled through one task
        df.withColumn(PART, self.partition).sortWithinPartitions(PART).write.partitionBy(
            PART
        ).parquet(path)
        return self._read_parts([path], df.schema).select(*df.columns)

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Replace the rows of the updated keys with ``updates`` (full values),
        rewriting only the partitions the updates fall in."""
        parts = self._partitions(before=batch_id)
        touched = [
            r[0] for r in updates.select(self.partition.alias("p")).distinct().collect()
        ]
        old_paths = [parts[p] for p in touched if p in parts]
        if old_paths:
            old = self._read_parts(old_paths, updates.schema)
            new = old.join(updates.select(*self.key), self.key, "left_anti").unionByName(
                updates
            )
        else:
            new = updates
        self.write_version(new, batch_id)
