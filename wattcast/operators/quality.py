"""Data-quality reports over export lines and readings.

All reports are two-level aggregations: lines are first reduced per reading
key (combining map-side), then per series. No report sorts a series as a
whole except ``coverage_gaps``, whose window runs over readings that are
already unique per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcast.functions.columns import hours_between, plus_hours
from wattcast.sources.exports import READING_KEY, RENEWABLE_SOURCES

SERIES_KEY = ["point_id", "source", "is_forecast"]


def quality_report(lines: DataFrame) -> DataFrame:
    """Per area, source and kind: lines, bad times, empty volumes, repeated
    and missing hours. ``lines`` are typed export lines (NULL time = bad)."""
    per_hour = lines.groupBy(*SERIES_KEY, "time").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("volume").isNull(), 1)).alias("n_null"),
    )
    has_time = F.col("time").isNotNull()
    agg = per_hour.groupBy(*SERIES_KEY).agg(
        F.sum("n").alias("n_lines"),
        F.sum(F.when(~has_time, F.col("n")).otherwise(0)).alias("n_bad_time"),
        F.sum("n_null").alias("n_null_volume"),
        F.count(F.when(has_time, 1)).alias("n_hours"),
        F.count(F.when(has_time & (F.col("n") > 1), 1)).alias("n_repeated_hours"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    span = hours_between("last_time", "first_time") + 1
    missing = F.coalesce(span - F.col("n_hours"), F.lit(0))
    return agg.select(
        *SERIES_KEY,
        F.col("n_lines").cast("long"),
        F.col("n_bad_time").cast("long"),
        F.col("n_null_volume").cast("long"),
        F.col("n_hours").cast("long"),
        F.col("n_repeated_hours").cast("long"),
        missing.cast("long").alias("n_missing_hours"),
        "first_time",
        "last_time",
    )


def coverage_gaps(readings: DataFrame) -> DataFrame:
    """Every run of missing hours between the first and last present hour of
    each area's actual series per source. Present means a non-NULL volume."""
    present = readings.where(
        ~F.col("is_forecast") & F.col("volume").isNotNull()
    ).select("point_id", "source", "time")
    w = Window.partitionBy("point_id", "source").orderBy("time")
    nxt = present.withColumn("next_time", F.lead("time").over(w))
    gap = hours_between("next_time", "time") - 1
    return nxt.where(gap > 0).select(
        "point_id",
        "source",
        plus_hours("time", 1).alias("gap_start"),
        plus_hours("next_time", -1).alias("gap_end"),
        gap.cast("long").alias("n_hours"),
    )


def duplicate_conflicts(lines: DataFrame) -> DataFrame:
    """Hours reported more than once with disagreeing values.

    Versions are distinct ``(volume, emissionfactor)`` pairs with NULL equal
    to NULL (grouping treats NULLs as equal).
    """
    timed = lines.where(F.col("time").isNotNull())
    versions = timed.groupBy(*READING_KEY, "volume", "emissionfactor").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    per_key = versions.groupBy(*READING_KEY).agg(
        F.sum("n").alias("n_lines"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("volume").alias("min_volume"),
        F.max("volume").alias("max_volume"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
    return per_key.where(F.col("n_versions") >= 2).select(
        *READING_KEY,
        F.col("n_lines").cast("long"),
        F.col("n_versions").cast("long"),
        "min_volume",
        "max_volume",
        "first_loaded_at",
        "last_loaded_at",
    )


def late_revisions(lines: DataFrame, late_days: int = 45) -> DataFrame:
    """Readings whose final value landed more than ``late_days`` after the
    hour ended, and whether that landing changed the first value."""
    timed = lines.where(F.col("time").isNotNull())
    version = F.struct("loaded_at", "file_name", "line_no", "volume", "emissionfactor")
    per_key = timed.groupBy(*READING_KEY).agg(
        F.max(version).alias("last"), F.min(version).alias("first")
    )
    hour_end = plus_hours("time", 1)
    final_at = F.col("last.loaded_at")
    limit = F.timestamp_add("DAY", F.lit(late_days), hour_end).cast("timestamp")
    changed = ~(
        F.col("last.volume").eqNullSafe(F.col("first.volume"))
        & F.col("last.emissionfactor").eqNullSafe(F.col("first.emissionfactor"))
    )
    return per_key.where(final_at > limit).select(
        *READING_KEY,
        final_at.alias("loaded_at"),
        hours_between(final_at, hour_end).alias("lateness_hours"),
        changed.alias("changed"),
    )


def reconcile(export: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare feed and export readings key by key, counted per series.

    Volumes agree within 0.5 kWh and factors within 1e-9; NULL equals NULL
    and NULL against a value differs.
    """
    e = export.select(
        *READING_KEY,
        F.lit(1).alias("in_e"),
        F.lit(0).alias("in_f"),
        F.col("volume").alias("ve"),
        F.col("emissionfactor").alias("fe"),
        F.lit(None).cast("double").alias("vf"),
        F.lit(None).cast("double").alias("ff"),
    )
    f = feed.select(
        *READING_KEY,
        F.lit(0).alias("in_e"),
        F.lit(1).alias("in_f"),
        F.lit(None).cast("double").alias("ve"),
        F.lit(None).cast("double").alias("fe"),
        F.col("volume").alias("vf"),
        F.col("emissionfactor").alias("ff"),
    )
    per_key = e.unionByName(f).groupBy(*READING_KEY).agg(
        F.max("in_e").alias("in_e"),
        F.max("in_f").alias("in_f"),
        F.max("ve").alias("ve"),
        F.max("fe").alias("fe"),
        F.max("vf").alias("vf"),
        F.max("ff").alias("ff"),
    )

    def differs(a, b, tol):
        a, b = F.col(a), F.col(b)
        return F.when(a.isNull() & b.isNull(), False).when(
            a.isNull() | b.isNull(), True
        ).otherwise(F.abs(a - b) > tol)

    both = (F.col("in_e") == 1) & (F.col("in_f") == 1)
    differ = both & (differs("ve", "vf", 0.5) | differs("fe", "ff", 1e-9))
    return per_key.groupBy(*SERIES_KEY).agg(
        F.count(F.when((F.col("in_e") == 1) & (F.col("in_f") == 0), 1)).alias(
            "only_export"
        ),
        F.count(F.when((F.col("in_e") == 0) & (F.col("in_f") == 1), 1)).alias(
            "only_feed"
        ),
        F.count(F.when(both, 1)).alias("both"),
        F.count(F.when(differ, 1)).alias("differ"),
        F.max(F.when(both, F.abs(F.col("ve") - F.col("vf")))).alias(
            "max_abs_volume_diff"
        ),
    )


def provider_accuracy(readings: DataFrame) -> DataFrame:
    """How well published renewable forecasts matched actual production."""
    r = readings.where(F.col("source").isin(*RENEWABLE_SOURCES)).where(
        F.col("volume").isNotNull()
    )
    key = ["point_id", "source", "time"]
    fc = r.where(F.col("is_forecast")).select(*key, F.col("volume").alias("f"))
    ac = r.where(~F.col("is_forecast")).select(*key, F.col("volume").alias("a"))
    pairs = fc.join(ac, key)
    err = F.col("f") - F.col("a")
    agg = pairs.groupBy("point_id", "source").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
        F.sum(F.abs(err)).alias("_abs"),
        F.sum(F.abs("a")).alias("_den"),
    )
    return agg.select(
        "point_id",
        "source",
        "n_hours",
        "mae",
        "bias",
        F.when(F.col("_den") != 0, F.col("_abs") / F.col("_den")).alias("wape"),
    )


def approx_distinct_hours(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hours per series (mergeable sketch,
    so a hot series is combined map-side)."""
    return (
        lines.where(F.col("time").isNotNull())
        .groupBy(*SERIES_KEY)
        .agg(F.approx_count_distinct("time", rsd).cast("double").alias("hours_estimate"))
    )
