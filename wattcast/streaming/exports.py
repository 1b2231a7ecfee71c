"""Streaming jobs over export lines as they land.

Export files land as Parquet under a folder; the stream picks up new files.
Each batch is merged into the readings table, where a reading keeps
``loaded_at``, ``file_name`` and ``line_no`` of its line and the line count:
the same total order as the batch ingest, so the final table does not depend
on arrival order or batch boundaries, and a line arriving after a later-loaded
line for its key cannot replace it. The streams keep no state that grows with
the readings. A batch is merged with what the batches before it left, so a
restart neither loses nor double-counts lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.functions.columns import plus_hours, renewable_totals
from wattcast.operators.readings import wide_actuals
from wattcast.operators.rollups import zone_hourly
from wattcast.session import new_run_dir, prepare_session
from wattcast.sinks.tables import write_partitioned
from wattcast.sources.exports import READING_KEY, quarantined_lines, typed_lines
from wattcast.sources.tables import EXPORT_ROWS, landing_folder, read_table
from wattcast.streaming.snapshots import SnapshotTable, month_of


# Landed files that one micro-batch takes. Each batch rewrites the months it
# touches, so a long backlog is worked off in few batches.
FILES_PER_BATCH = 10_000


def export_line_stream(
    spark: SparkSession, source_dir: str, tables_dir: str, files_per_batch: int = 1,
    pattern: str = "*.parquet",
) -> DataFrame:
    """Typed export lines from the Parquet files landing in ``source_dir``."""
    raw = (
        spark.readStream.schema(EXPORT_ROWS)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    return typed_lines(raw, read_table(spark, tables_dir, "source_types"))


def merge_lines(table: SnapshotTable, lines: DataFrame, batch_id: int) -> DataFrame:
    """Merge a batch of typed lines into the readings; doing it again changes nothing.

    Returns all readings of the months that the batch touches.
    """
    line = ["loaded_at", "file_name", "line_no", "volume", "emissionfactor"]
    seen = lines.where(F.col("time").isNotNull()).select(*READING_KEY, *line, F.lit(1).cast("long").alias("n_lines"))
    if table.read(batch_id) is not None:
        seen = seen.unionByName(table.touched_by(seen, batch_id).select(*seen.columns))
    merged = seen.groupBy(*READING_KEY).agg(F.max(F.struct(*line)).alias("w"), F.sum("n_lines").alias("n_lines"))
    return table.write_version(merged.select(*READING_KEY, "w.*", "n_lines"), batch_id)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_export_stream(
    spark: SparkSession,
    source_dir: str,
    tables_dir: str,
    root: str,
    files_per_batch: int = 1,
    pattern: str = "*.parquet",
) -> DataFrame:
    """Process every landed file not yet processed and return the readings.

    ``root`` holds the checkpoints, the readings snapshots and the quarantine;
    calling again with the same ``root`` resumes where the last run stopped.
    """
    prepare_session(spark)
    lines = export_line_stream(spark, source_dir, tables_dir, files_per_batch, pattern)
    readings = SnapshotTable(spark, f"{root}/readings", READING_KEY, month_of("time"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_lines(readings, batch, batch_id)

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        rows = quarantined_lines(batch).withColumn("batch_id", F.lit(batch_id))
        write_partitioned(rows, f"{root}/quarantine", ["batch_id"])

    q1 = (
        lines.writeStream.outputMode("append")
        .option("checkpointLocation", f"{root}/_checkpoints/readings")
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    q2 = (
        lines.where(F.col("time").isNull())
        .writeStream.outputMode("append")
        .option("checkpointLocation", f"{root}/_checkpoints/quarantine")
        .foreachBatch(quarantine)
        .trigger(availableNow=True)
        .start()
    )
    _run(q1)
    _run(q2)
    return readings.read()


def stream_export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines ingested as a stream; the final readings table."""
    root = new_run_dir(spark, "stream-export-ingest")
    source, pattern = landing_folder(spark, tables_dir, "export_rows")
    out = ingest_export_stream(spark, source, tables_dir, root, FILES_PER_BATCH, pattern)
    return out.select(*READING_KEY, "volume", "emissionfactor", "loaded_at", "file_name", "n_lines")


# ---------------------------------------------------------------- zone totals

ZONE_KEY = ["zone", "time"]


def zone_totals_stream(
    spark: SparkSession,
    source_dir: str,
    tables_dir: str,
    root: str,
    late_days: int = 60,
    files_per_batch: int = 1,
    pattern: str = "*.parquet",
) -> DataFrame:
    """Hourly zone totals maintained from streaming export lines.

    A line is dropped when it lands more than ``late_days`` after its hour
    ended (judged from its own times, so the result does not depend on
    arrival order); dropped lines are counted per batch in ``root/dropped``.
    Each batch is merged into the readings, and the zone totals of the months
    it touched are computed again from them.
    """
    prepare_session(spark)
    lines = export_line_stream(spark, source_dir, tables_dir, files_per_batch, pattern)
    limit = F.timestamp_add("DAY", F.lit(late_days), plus_hours("time", 1)).cast("timestamp")
    too_late = F.col("time").isNotNull() & (F.col("loaded_at") > limit)
    grid_points = read_table(spark, tables_dir, "grid_points")
    readings = SnapshotTable(spark, f"{root}/readings", READING_KEY, month_of("time"))
    totals = SnapshotTable(spark, f"{root}/zone_totals", ZONE_KEY, month_of("time"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        current = merge_lines(readings, batch, batch_id)
        totals.write_version(zone_hourly(renewable_totals(wide_actuals(current)), grid_points), batch_id)

    def count_dropped(batch: DataFrame, batch_id: int) -> None:
        counts = batch.agg(F.count(F.lit(1)).alias("n_dropped")).withColumn(
            "batch_id", F.lit(batch_id)
        )
        write_partitioned(counts, f"{root}/dropped", ["batch_id"])

    q1 = (
        lines.where(~too_late)
        .writeStream.outputMode("append")
        .option("checkpointLocation", f"{root}/_checkpoints/readings")
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    q2 = (
        lines.where(too_late)
        .writeStream.outputMode("append")
        .option("checkpointLocation", f"{root}/_checkpoints/dropped")
        .foreachBatch(count_dropped)
        .trigger(availableNow=True)
        .start()
    )
    _run(q1)
    _run(q2)
    out = totals.read()
    if out is None:
        return spark.createDataFrame(
            [],
            "zone string, time timestamp_ntz, n_points bigint, total_volume double, "
            "green_volume double, emissionfactor double",
        )
    return out


def stream_zone_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly zone totals from streamed export lines, late lines dropped."""
    root = new_run_dir(spark, "stream-zone-totals")
    source, pattern = landing_folder(spark, tables_dir, "export_rows")
    return zone_totals_stream(spark, source, tables_dir, root, 60, FILES_PER_BATCH, pattern)


# ---------------------------------------------------------------- stale series

SERIES_KEY = ["point_id", "source"]


def stale_series_stream(
    spark: SparkSession,
    source_dir: str,
    tables_dir: str,
    root: str,
    stale_hours: int = 48,
    files_per_batch: int = 1,
    pattern: str = "*.parquet",
) -> DataFrame:
    """Area sources whose actual readings stopped while others keep reporting.

    The stream keeps the latest reading time per area and source. After each
    batch the overall latest time ``T`` is recomputed; series whose latest
    time is before ``T - stale_hours`` are stale, and series that turned stale
    in this batch are appended to ``root/alerts``.
    """
    prepare_session(spark)
    lines = export_line_stream(spark, source_dir, tables_dir, files_per_batch, pattern)
    last = (
        lines.where(F.col("time").isNotNull() & ~F.col("is_forecast"))
        .groupBy(*SERIES_KEY)
        .agg(F.max("time").alias("last_time"))
    )
    latest = SnapshotTable(spark, f"{root}/latest", SERIES_KEY)

    def stale_of(table: DataFrame | None) -> DataFrame | None:
        if table is None:
            return None
        # the overall latest time is one value; it travels as a literal
        top = table.agg(F.max("last_time")).first()[0]
        t_max = F.lit(top).cast("timestamp_ntz")
        hours = (
            F.unix_seconds(t_max.cast("timestamp"))
            - F.unix_seconds(F.col("last_time").cast("timestamp"))
        ) / 3600
        return table.where(F.col("last_time") < plus_hours(t_max, -stale_hours)).select(
            *SERIES_KEY, "last_time", F.floor(hours).cast("long").alias("hours_behind")
        )

    def apply(batch: DataFrame, batch_id: int) -> None:
        latest.upsert(batch, batch_id)
        now = stale_of(latest.read())
        before = stale_of(latest.read(before=batch_id))
        fresh = now if before is None else now.join(
            before.select(*SERIES_KEY), SERIES_KEY, "left_anti"
        )
        write_partitioned(
            fresh.withColumn("batch_id", F.lit(batch_id)), f"{root}/alerts", ["batch_id"]
        )

    q = (
        last.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/_checkpoints/latest")
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    out = stale_of(latest.read())
    if out is None:
        return spark.createDataFrame(
            [], "point_id bigint, source string, last_time timestamp_ntz, hours_behind bigint"
        )
    return out


def stream_stale_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area sources that stopped reporting, from streamed export lines."""
    root = new_run_dir(spark, "stream-stale-series")
    source, pattern = landing_folder(spark, tables_dir, "export_rows")
    return stale_series_stream(spark, source, tables_dir, root, 48, FILES_PER_BATCH, pattern)
