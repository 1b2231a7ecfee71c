"""Session settings every job relies on, and the shared work folder.

All hourly keys are UTC wall-clock values stored as ``timestamp_ntz``. Spark
interprets zoned timestamps in the session time zone, so each job pins the
session to UTC before building its plan.

Jobs that cut lineage, keep streaming checkpoints or publish outputs write
below the cluster's shared checkpoint folder (``spark.checkpoint.dir``), or
below Spark's warehouse folder where that is not set.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone so NTZ hour keys mean UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


# What one task reads, compressed. Lines and pages take 15 to 40 times as much
# when they are sorted, so Spark's 128 and 64 MB would take gigabytes. Opening a
# file counts as 64 KB: at Spark's 4 MB a task would read four small files only.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def prepare_session(spark: SparkSession) -> None:
    """UTC hour keys, plans adapted to sizes measured at run time, and tasks whose size does not grow with the tables."""
    use_utc(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    for name, value in TASK_SIZES.items():
        spark.conf.set(name, value)


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and published tables.

    Reads the checkpoint folder of the running context, then the
    ``spark.checkpoint.dir`` setting, and last the warehouse folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None
        )
        if not root:
            root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run used, below the shared work folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
