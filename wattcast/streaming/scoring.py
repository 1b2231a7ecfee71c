"""Scoring published forecasts as actual emission factors arrive.

Forecasts are a static table (materialised once). Actual mix readings arrive
as a stream of Parquet files; each batch is joined to the forecasts on
``(item_id, time)`` and its errors are upserted per request and hour, so that
an actual that arrives again, corrected, replaces its error instead of
counting twice. The checkpoint lets a restart continue where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.plans.common import merged_readings, tables
from wattcast.plans.requests import baseline_forecasts
from wattcast.session import new_run_dir, prepare_session
from wattcast.streaming.snapshots import SnapshotTable, month_of

ACTUALS_SCHEMA = "item_id bigint, time timestamp_ntz, actual double"
SCORED_KEY = ["request_id", "time"]


def score_stream(
    spark: SparkSession,
    forecasts_path: str,
    actuals_dir: str,
    root: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Running MAE per request from actuals landing in ``actuals_dir``."""
    prepare_session(spark)
    forecasts = spark.read.parquet(forecasts_path)
    actuals = (
        spark.readStream.schema(ACTUALS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(actuals_dir)
        .select("item_id", "time", "actual", F.col("_metadata.file_modification_time").alias("landed_at"))
    )
    hours = SnapshotTable(spark, f"{root}/scored-hours", SCORED_KEY, month_of("time"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        newest = batch.groupBy("item_id", "time").agg(F.max(F.struct("landed_at", "actual")).alias("w"))
        scored = newest.join(forecasts, ["item_id", "time"]).select(
            "request_id", "item_id", "run_date", "time", F.abs(F.col("w.actual") - F.col("mean")).alias("abs_error")
        ).persist()
        if not scored.isEmpty():
            hours.upsert(scored, batch_id)
        scored.unpersist()

    q = (
        actuals.writeStream.option("checkpointLocation", f"{root}/_checkpoints/scores")
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    out = hours.read()
    if out is None:
        return spark.createDataFrame(
            [],
            "request_id bigint, item_id bigint, run_date date, n_hours bigint, "
            "mae double, last_time timestamp_ntz",
        )
    return out.where("abs_error is not null").groupBy("request_id", "item_id", "run_date").agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg("abs_error").alias("mae"), F.max("time").alias("last_time")
    )


def land_actuals(merged: DataFrame, out_dir: str, n_files: int = 8) -> None:
    """Write actual mix emission factors as time-ordered Parquet files."""
    actual = merged.where(~F.col("is_forecast") & (F.col("source") == "mix")).select(
        F.col("point_id").alias("item_id"), "time", F.col("emissionfactor").alias("actual")
    )
    actual.repartitionByRange(n_files, "time").write.parquet(out_dir)


def stream_forecast_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline forecasts of every request scored as actuals stream in."""
    root = new_run_dir(spark, "stream-forecast-scoring")
    baseline_forecasts(spark, tables_dir).write.parquet(f"{root}/forecasts")
    land_actuals(merged_readings(tables(spark, tables_dir)), f"{root}/actuals")
    return score_stream(spark, f"{root}/forecasts", f"{root}/actuals", root, 1)
