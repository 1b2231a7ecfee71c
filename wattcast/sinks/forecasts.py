"""Publishing forecasts: per-area, per-run-date outputs that a rerun replaces.

CSV outputs carry a header line in every file. Each ``(area, run date)``
output is written by one task (rows are repartitioned by that pair first), so
it is one file; dynamic partition overwrite replaces exactly the outputs
being written and leaves the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattcast.sinks.tables import write_partitioned

CSV_TIME = "yyyy-MM-dd HH:mm:ss"


def write_forecast_csv(forecast: DataFrame, out_dir: str) -> None:
    """One CSV per area and run date with the header ``item_id,timestamp,mean``."""
    rows = forecast.select(
        "item_id",
        F.date_format("time", CSV_TIME).alias("timestamp"),
        "mean",
        F.col("item_id").alias("area"),
        "run_date",
    )
    write_partitioned(
        rows,
        out_dir,
        ["area", "run_date"],
        fmt="csv",
        single_file=True,
        order=["timestamp"],
        header="true",
    )


def read_forecast_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    """Data lines of published CSV forecasts, as written."""
    schema = T.StructType(
        [
            T.StructField("item_id", T.LongType()),
            T.StructField("timestamp", T.StringType()),
            T.StructField("mean", T.DoubleType()),
            T.StructField("area", T.LongType()),
            T.StructField("run_date", T.DateType()),
        ]
    )
    df = spark.read.schema(schema).option("header", "true").csv(out_dir)
    return df.select(
        "item_id", "run_date", F.col("timestamp").alias("time_text"), "mean"
    )


def write_run_output(forecast: DataFrame, out_dir: str, run_date: dt.date) -> None:
    """Write one run's rows under ``run_date=<date>``, replacing that run only."""
    rows = forecast.withColumn("run_date", F.lit(run_date))
    write_partitioned(rows, out_dir, ["run_date"])
