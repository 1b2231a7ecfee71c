"""Choosing one reading per area, source, kind and hour.

Repeated lines (copies, year-boundary overlaps, corrections, re-fetches) are
reduced with ``max(struct(stamp, tie-breakers..., values...))`` grouped by
the reading key. Unlike a ``row_number`` window this aggregate combines rows
map-side before the shuffle, so a key that holds a large share of all lines
does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.sources.exports import READING_KEY, VALUE_COLUMN


def latest_readings(lines: DataFrame, with_count: bool = True) -> DataFrame:
    """One row per reading key from typed export lines with a time.

    The line with the latest ``loaded_at`` wins, ties to the greatest
    ``file_name`` and then ``line_no``. ``n_lines`` counts every line of the key.
    """
    aggs = [
        F.max(
            F.struct("loaded_at", "file_name", "line_no", "volume", "emissionfactor")
        ).alias("w")
    ]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_lines"))
    out = (
        lines.where(F.col("time").isNotNull())
        .groupBy(*READING_KEY)
        .agg(*aggs)
        .select(
            *READING_KEY,
            "w.volume",
            "w.emissionfactor",
            "w.loaded_at",
            "w.file_name",
            *(["n_lines"] if with_count else []),
        )
    )
    return out


def readings_as_of(lines: DataFrame, known_at) -> DataFrame:
    """The readings table as it was known at ``known_at`` (an instant)."""
    known = lines.where(F.col("loaded_at") <= F.lit(known_at).cast("timestamp"))
    return latest_readings(known, with_count=False).drop("file_name")


def merge_readings(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge feed readings into export readings, newest stamp per key.

    ``history`` carries ``loaded_at``, ``updates`` carries ``fetched_at`` and
    ``start_date``. The later stamp wins and the export wins ties; among feed
    versions with the same stamp the later request window wins. The merge is a
    max over a total order, so it is idempotent and independent of the order
    in which update batches are applied.
    """
    h = history.select(
        *READING_KEY,
        F.col("loaded_at").alias("stamp"),
        F.lit(1).alias("prio"),
        F.lit(None).cast("date").alias("start_date"),
        "volume",
        "emissionfactor",
    )
    u = updates.select(
        *READING_KEY,
        F.col("fetched_at").alias("stamp"),
        F.lit(0).alias("prio"),
        "start_date",
        "volume",
        "emissionfactor",
    )
    return merge_stamped(h.unionByName(u))


def merge_stamped(versions: DataFrame) -> DataFrame:
    """Newest version per key from ``(key, stamp, prio, start_date, values)`` rows."""
    return (
        versions.groupBy(*READING_KEY)
        .agg(
            F.max(
                F.struct("stamp", "prio", "start_date", "volume", "emissionfactor")
            ).alias("w")
        )
        .select(
            *READING_KEY,
            "w.volume",
            "w.emissionfactor",
            F.col("w.stamp").alias("updated_at"),
            F.when(F.col("w.prio") == 1, F.lit("export"))
            .otherwise(F.lit("feed"))
            .alias("origin"),
        )
    )


def wide_actuals(readings: DataFrame) -> DataFrame:
    """Actual readings side by side per area and hour.

    Readings are unique per key, so each ``max`` picks the single value of its
    source; the aggregate combines map-side.
    """
    r = readings.where(~F.col("is_forecast"))
    src = F.col("source")
    return r.groupBy(F.col("point_id").alias("item_id"), "time").agg(
        F.max(F.when(src == "mix", F.col("volume"))).alias("total_volume"),
        F.max(F.when(src == "mix", F.col("emissionfactor"))).alias("emissionfactor"),
        *[
            F.max(F.when(src == s, F.col("volume"))).alias(c)
            for s, c in VALUE_COLUMN.items()
        ],
    )


def wide_forecasts(readings: DataFrame) -> DataFrame:
    """Forecast renewable readings side by side per area and hour."""
    r = readings.where(F.col("is_forecast"))
    src = F.col("source")
    return r.groupBy(F.col("point_id").alias("item_id"), "time").agg(
        *[
            F.max(F.when(src == s, F.col("volume"))).alias(c)
            for s, c in VALUE_COLUMN.items()
        ],
    )
