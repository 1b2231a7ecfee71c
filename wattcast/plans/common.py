"""Shared inputs of the jobs: typed tables and the derived readings.

Every job takes ``(spark, tables_dir)``, pins the session to UTC and builds
one lazy plan from the landed tables; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattcast.operators.readings import latest_readings, merge_readings
from wattcast.session import prepare_session
from wattcast.sources.exports import typed_lines
from wattcast.sources.feed import feed_readings
from wattcast.sources.tables import Tables


def tables(spark: SparkSession, tables_dir: str) -> Tables:
    prepare_session(spark)
    return Tables(spark, tables_dir)


def export_lines(t: Tables) -> DataFrame:
    """Typed hourly providing lines of the four forecast sources."""
    return typed_lines(t.export_rows, t.source_types)


def export_readings(t: Tables) -> DataFrame:
    """One reading per area, source, kind and hour from the export lines."""
    return latest_readings(export_lines(t))


def merged_readings(t: Tables, hours: DataFrame | None = None) -> DataFrame:
    """Export readings merged with feed readings, newest stamp per key.

    With ``hours`` (``point_id``, ``time``) only those readings are made.
    """
    lines, updates = export_lines(t), feed_readings(t.feed_pages)
    if hours is not None:
        lines = lines.join(hours, ["point_id", "time"], "left_semi")
        updates = updates.join(hours, ["point_id", "time"], "left_semi")
    return merge_readings(latest_readings(lines), updates)
