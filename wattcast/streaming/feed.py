"""Applying feed pages to the readings table as they are fetched.

Pages of a request window arrive one by one, retries included, and may land
again later with other content. The stream keeps one row per window page: its
latest landing, decoded, and the largest page count that was reported. A batch
merges its landings into that table and rewrites only the months it touches.

Readings follow from the table and the export readings: a window counts while
every page ``1..n`` has landed and all volumes are numbers. A window that turns
bad or grows by a page thus gives way to what other windows or the export say,
and comes back when the missing or corrected page lands. The stream itself has
no state that grows with the windows seen. The final table is the same for any
batching and order, since all steps are those of the batch merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.operators.readings import latest_readings, merge_readings
from wattcast.session import new_run_dir, prepare_session
from wattcast.sinks.tables import path_exists
from wattcast.sources.exports import READING_KEY, typed_lines
from wattcast.sources.feed import (
    WINDOW,
    decoded_landings,
    landed_again,
    latest_landings,
    newest_records,
    usable_records,
    with_window_status,
)
from wattcast.sources.tables import FEED_PAGES, landing_folder, read_table
from wattcast.streaming.snapshots import SnapshotTable, month_of


def held_pages(spark: SparkSession, root: str) -> SnapshotTable:
    """The latest landing of each window page, by the month in which the window starts."""
    return SnapshotTable(spark, f"{root}/pages", [*WINDOW, "page"], month_of("start_date"))


def merge_landings(table: SnapshotTable, batch: DataFrame, batch_id: int) -> None:
    """Merge a batch of landed pages into the held ones; doing it again changes nothing."""
    landed = latest_landings(decoded_landings(batch)).persist()
    merged = landed
    if table.latest_path(batch_id) is not None:
        known = table.touched_by(landed, batch_id)
        known = known.select(*landed.columns).join(landed.select(*table.key), table.key, "left_semi")
        merged = landed_again(known, landed)
    merged = merged.persist()
    if not merged.isEmpty():
        table.upsert(merged, batch_id)
    merged.unpersist()
    landed.unpersist()


def feed_upsert_stream(
    spark: SparkSession,
    source_dir: str,
    tables_dir: str,
    root: str,
    files_per_batch: int = 1,
    pattern: str = "*.parquet",
) -> DataFrame:
    """Apply landed feed pages to the readings table; returns the final table.

    Calling again with the same ``root`` resumes after the last committed
    batch; the initial export readings are written only once. Windows held back
    for a volume that is no number are listed in ``root/quarantine``.
    """
    prepare_session(spark)
    export_path = f"{root}/export-readings"
    if not path_exists(spark, f"{export_path}/_SUCCESS"):
        lines = typed_lines(read_table(spark, tables_dir, "export_rows"), read_table(spark, tables_dir, "source_types"))
        latest_readings(lines, with_count=False).write.mode("overwrite").parquet(export_path)
    pages = (
        spark.readStream.schema(FEED_PAGES)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    table = held_pages(spark, root)
    q = (
        pages.writeStream.option("checkpointLocation", f"{root}/_checkpoints/pages")
        .foreachBatch(lambda batch, batch_id: merge_landings(table, batch, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    held = table.read()
    if held is None:
        held = latest_landings(decoded_landings(spark.createDataFrame([], FEED_PAGES)))
    status = with_window_status(held)
    bad = status.where("has_bad_volume").select(*WINDOW).distinct()
    bad.write.mode("overwrite").parquet(f"{root}/quarantine")
    updates = newest_records(usable_records(status))
    return merge_readings(spark.read.parquet(export_path), updates).select(
        *READING_KEY, "volume", "emissionfactor", "updated_at", "origin"
    )


def stream_feed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed pages applied to the export readings as a stream."""
    root = new_run_dir(spark, "stream-feed-upsert")
    source, pattern = landing_folder(spark, tables_dir, "feed_pages")
    return feed_upsert_stream(spark, source, tables_dir, root, 100, pattern)
