"""Landing jobs: typed readings, observations, weather and feed tables.

Each public function with the ``(spark, tables_dir)`` signature returns the
job's result as a lazy DataFrame. The ``land_*`` functions write the result
(and its quarantine) to an output folder the caller names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.functions.columns import plus_hours, to_ntz
from wattcast.operators.readings import readings_as_of as _as_of
from wattcast.plans.common import export_lines, export_readings, tables
from wattcast.session import cut_lineage, new_run_dir
from wattcast.sinks.tables import read_back, write_partitioned
from wattcast.streaming.snapshots import SnapshotTable, month_of
from wattcast.sources import exports, feed, stations, weather
from wattcast.sources.exports import READING_KEY


# ---------------------------------------------------------------- exports


def ingest_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed hourly readings, one per area, source, kind and hour.

    The latest landed line wins; ``n_lines`` counts all lines of the key.
    Writes the readings table (partitioned by source) and the quarantine to a
    new run folder and returns the written readings.
    """
    out = new_run_dir(spark, "readings")
    land_export_readings(spark, tables_dir, out)
    return read_back(spark, f"{out}/readings", export_readings(tables(spark, tables_dir)))


def export_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines kept for ingest that have no usable time, with a reason."""
    return exports.quarantined_lines(export_lines(tables(spark, tables_dir)))


def land_export_readings(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the readings table (partitioned by source) and its quarantine.

    Partitions are replaced, so a rerun over the same input leaves the same table.
    """
    t = tables(spark, tables_dir)
    write_partitioned(export_readings(t), f"{out_dir}/readings", ["source"])
    write_partitioned(
        export_quarantine(spark, tables_dir), f"{out_dir}/quarantine", ["reason"]
    )


def scan_series_files(
    spark: SparkSession, tables_dir: str, source: str = "land-wind"
) -> DataFrame:
    """All lines of one source's yearly history files, repeats kept."""
    t = tables(spark, tables_dir)
    return exports.scan_series_files(t.export_rows, t.source_types, source)


def select_series(
    spark: SparkSession,
    tables_dir: str,
    source: str = "sea-wind",
    is_forecast: bool = False,
) -> DataFrame:
    """Export lines of one type and kind at hourly granularity for production."""
    t = tables(spark, tables_dir)
    return exports.select_series(t.export_rows, t.source_types, source, is_forecast)


def filter_time_range(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime = dt.datetime(2024, 12, 24),
    end: dt.datetime = dt.datetime(2024, 12, 31),
) -> DataFrame:
    """Readings with ``start <= time < end`` (UTC); the end hour is excluded."""
    r = export_readings(tables(spark, tables_dir))
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return r.where((F.col("time") >= lo) & (F.col("time") < hi)).select(
        *READING_KEY, "volume", "emissionfactor"
    )


def readings_as_of(
    spark: SparkSession,
    tables_dir: str,
    known_at: dt.datetime = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """The readings table as known at ``known_at``: later landings are ignored."""
    return _as_of(export_lines(tables(spark, tables_dir)), known_at)


# ---------------------------------------------------------------- stations


def ingest_station_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly air temperature per station from observation text files.

    Writes the observations table and the quarantined lines to a new run
    folder and returns the written observations.
    """
    out = new_run_dir(spark, "observations")
    land_station_observations(spark, tables_dir, out)
    like = stations.station_observations(tables(spark, tables_dir).station_lines)
    return read_back(spark, f"{out}/observations", like)


def station_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station data lines whose date or hour does not parse, with a reason."""
    return stations.quarantined_station_lines(tables(spark, tables_dir).station_lines)


def land_station_observations(
    spark: SparkSession, tables_dir: str, out_dir: str
) -> None:
    """Write the observations table and the quarantined data lines."""
    t = tables(spark, tables_dir)
    stations.station_observations(t.station_lines).write.mode("overwrite").parquet(
        f"{out_dir}/observations"
    )
    stations.quarantined_station_lines(t.station_lines).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/quarantine")


# ---------------------------------------------------------------- weather


def ingest_weather_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly values per location, model and variable; latest issue wins.

    Writes the hourly weather table (partitioned by variable) and the
    quarantined blocks to a new run folder and returns the written table.
    """
    out = new_run_dir(spark, "weather")
    land_hourly_weather(spark, tables_dir, out)
    like = weather.hourly_weather(tables(spark, tables_dir).weather_blocks)
    return read_back(spark, f"{out}/weather", like)


def weather_block_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather blocks whose value count disagrees with their bounds."""
    q = weather.quarantined_blocks(tables(spark, tables_dir).weather_blocks)
    return q.select(
        "block_id", "location_id", "model", "variable", "issued_at", "start_s", "end_s",
        "interval_s", F.size("block_values").alias("n_values"), "reason",
    )


def land_hourly_weather(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the hourly weather table and the quarantined blocks."""
    t = tables(spark, tables_dir)
    write_partitioned(
        weather.hourly_weather(t.weather_blocks), f"{out_dir}/weather", ["variable"]
    )
    weather.quarantined_blocks(t.weather_blocks).drop("block_values").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/quarantine")


def weather_window(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = dt.datetime(2024, 12, 20, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Temperature of each area location's latest model run issued by ``as_of``,
    from 28 days before to 10 days after the run date."""
    t = tables(spark, tables_dir)
    as_of_col = F.lit(as_of).cast("timestamp")
    day = to_ntz(F.to_date(as_of_col).cast("timestamp"))
    locations = t.grid_points.select("location_id").distinct()
    blocks = weather.temperature_blocks(t.weather_blocks).where(
        F.col("issued_at") <= as_of_col
    )
    latest = blocks.groupBy("location_id").agg(
        F.max(F.struct("issued_at", "block_id")).alias("w")
    ).select("location_id", F.col("w.block_id").alias("block_id"))
    chosen = blocks.join(latest, ["location_id", "block_id"]).join(
        locations, "location_id"
    )
    values = weather.expand_blocks(chosen, keep=("block_id",))
    lo, hi = plus_hours(day, -28 * 24), plus_hours(day, 10 * 24)
    return values.where((F.col("time") >= lo) & (F.col("time") < hi)).select(
        "location_id",
        "time",
        F.col("value").alias("air_temperature"),
        "block_id",
    )


# ---------------------------------------------------------------- feed


def ingest_feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings from complete, unquarantined feed windows."""
    r = feed.feed_readings(tables(spark, tables_dir).feed_pages)
    return r.drop("start_date")


def feed_window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows that are incomplete (including those never landed with status
    200) or quarantined for a missing volume."""
    pages = tables(spark, tables_dir).feed_pages
    landed = pages.groupBy(*feed.WINDOW).agg(F.count(F.lit(1)).alias("landings"))
    status = landed.join(feed.window_status(pages), feed.WINDOW, "left")
    return status.select(
        *feed.WINDOW,
        F.coalesce("n_pages", F.lit(1)).alias("n_pages"),
        F.coalesce("pages_landed", F.lit(0)).cast("long").alias("pages_landed"),
        F.coalesce("complete", F.lit(False)).alias("complete"),
        F.coalesce("quarantined", F.lit(False)).alias("quarantined"),
    ).where(~F.col("complete") | F.col("quarantined"))


def feed_page_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected pages per requested window and whether each landed usable."""
    return feed.page_manifest(tables(spark, tables_dir).feed_pages)


def align_feed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources of each feed fetch side by side on the union of their hours."""
    rows, _ = feed.aligned_fetches(tables(spark, tables_dir).feed_pages)
    return rows


def feed_repeated_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches rejected because a source repeats an hour."""
    _, rejected = feed.aligned_fetches(tables(spark, tables_dir).feed_pages)
    return rejected


def upsert_feed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export readings merged with feed readings; the newest stamp wins.

    The stored readings table (a versioned snapshot in a new run folder)
    starts as the export readings; the feed readings are merged into it as
    the next version, replacing only the keys they touch. Returns the table.
    """
    t = tables(spark, tables_dir)
    stored = SnapshotTable(
        spark, f"{new_run_dir(spark, 'readings')}/table", READING_KEY, month_of("time")
    )
    return merge_into_stored(stored, export_readings(t), feed.feed_readings(t.feed_pages))


STORED = [*READING_KEY, "volume", "emissionfactor", "updated_at", "prio", "start_date"]


def merge_into_stored(stored: SnapshotTable, history: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge feed ``updates`` into the stored readings; returns the whole table.

    The table begins as the export ``history``, which is read only if nothing
    is stored yet. Each call adds a version in which the months that the
    updates touch are rewritten. A stored row keeps all that decides between
    versions of a reading (stamp, export before feed, request window), so
    batches may come in any order, and again.
    """
    # the decoded updates are read several times (touched months, merge)
    updates = cut_lineage(
        updates.withColumn("updated_at", F.col("fetched_at")).withColumn("prio", F.lit(0)).select(*STORED)
    )
    if stored.latest_path() is None:
        first = history.withColumn("updated_at", F.col("loaded_at")).withColumn("prio", F.lit(1))
        stored.write_version(first.withColumn("start_date", F.lit(None).cast("date")).select(*STORED), 0)
    current = stored.touched_by(updates).select(*STORED)
    current = current.join(updates.select(*READING_KEY).distinct(), READING_KEY, "left_semi")
    newest = F.max(F.struct("updated_at", "prio", "start_date", "volume", "emissionfactor")).alias("w")
    merged = current.unionByName(updates).groupBy(*READING_KEY).agg(newest).select(*READING_KEY, "w.*").select(*STORED)
    stored.upsert(merged, stored.next_version())
    origin = F.when(F.col("prio") == 1, "export").otherwise("feed").alias("origin")
    return stored.read().select(*STORED[:-2], origin)


# ---------------------------------------------------------------- raw files


def export_rows_from_files(spark: SparkSession, files_dir: str, tables_dir: str) -> DataFrame:
    """Export CSV files (``<point_code>/<prefix>-...csv``) as landed export lines,
    typed against the code list and areas in ``tables_dir``."""
    from wattcast.sources.files import export_rows_from_csv

    t = tables(spark, tables_dir)
    return export_rows_from_csv(spark, files_dir, t.source_types, t.grid_points)


def readings_from_files(spark: SparkSession, files_dir: str, tables_dir: str) -> DataFrame:
    """Readings (as ``ingest_export_rows``) straight from a folder of export files."""
    from wattcast.operators.readings import latest_readings

    t = tables(spark, tables_dir)
    rows = export_rows_from_files(spark, files_dir, tables_dir)
    return latest_readings(exports.typed_lines(rows, t.source_types))


def observations_from_files(spark: SparkSession, files_dir: str, glob: str = "*.txt") -> DataFrame:
    """Hourly station temperature straight from a folder of observation files."""
    from wattcast.sources.files import station_lines_from_files

    return stations.station_observations(station_lines_from_files(spark, files_dir, glob))
