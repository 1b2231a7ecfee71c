"""Per-series operators on the hourly grid.

Each series is keyed by ``item_id`` and holds at most one row per hour after
regularising, so a window partitioned by ``item_id`` sorts at most the number
of hours in the series' span, whatever the number of landed lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcast.functions.columns import hour_grid
from wattcast.session import cut_lineage

KEY = "item_id"


def series_bounds(df: DataFrame, key: str = KEY) -> DataFrame:
    """First and last time per series."""
    return df.groupBy(key).agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )


def hourly_grid(bounds: DataFrame, start: str, end_inclusive: str, key: str = KEY):
    """One row per whole hour from ``start`` to ``end_inclusive`` per key."""
    return bounds.select(
        key, F.explode(hour_grid(F.col(start), F.col(end_inclusive))).alias("time")
    )


def complete_grid(df: DataFrame, key: str = KEY) -> DataFrame:
    """``df`` on every hour from each series' first to last time; new hours
    carry NULLs."""
    grid = hourly_grid(series_bounds(df, key), "first_time", "last_time", key)
    return grid.join(df, [key, "time"], "left")


def regularize(df: DataFrame, value_cols: list[str], key: str = KEY) -> DataFrame:
    """One row per hour from first to last hour per series.

    Each value is the mean of the non-NULL values at that hour (NULL if none);
    ``n_rows`` counts the input rows at the hour, 0 on gaps. The hours are
    stored once, as both the grid and its values are made from them.
    """
    per_hour = cut_lineage(df.groupBy(key, "time").agg(
        *[F.avg(c).alias(c) for c in value_cols], F.count(F.lit(1)).alias("n_rows")
    ))
    grid = hourly_grid(series_bounds(per_hour, key), "first_time", "last_time", key)
    return grid.join(per_hour, [key, "time"], "left").select(
        key,
        "time",
        *value_cols,
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
    )


def fill_forward_back(df: DataFrame, value_cols: list[str], key: str = KEY) -> DataFrame:
    """Fill NULLs with the latest earlier value, then leading NULLs with the
    first value, per series and column. All columns share one sort."""
    running = (
        Window.partitionBy(key)
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    whole = (
        Window.partitionBy(key)
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    out = df
    for c in value_cols:
        out = out.withColumn(
            c,
            F.coalesce(
                F.last(c, ignorenulls=True).over(running),
                F.first(c, ignorenulls=True).over(whole),
            ),
        )
    return out


def fill_missing(df: DataFrame, value_cols: list[str], key: str = KEY) -> DataFrame:
    """``fill_forward_back`` plus ``emissionfactor_filled`` marking hours whose
    factor was missing before filling."""
    marked = df.withColumn("emissionfactor_filled", F.col("emissionfactor").isNull())
    return fill_forward_back(marked, value_cols, key)


def holdout_split(df: DataFrame, n_test: int = 168, key: str = KEY) -> DataFrame:
    """Label each series' latest ``n_test`` rows 'test' and earlier rows
    'train'; rows are counted, not hours, as the training rows are."""
    w = Window.partitionBy(key).orderBy(F.col("time").desc())
    rn = F.row_number().over(w)
    return df.select(
        key,
        "time",
        F.when(rn <= n_test, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def filled_history(training: DataFrame, value: str = "emissionfactor") -> DataFrame:
    """Each series' target on its complete grid from first to last time,
    filled forward then leading gaps backward.

    Returns ``(item_id, time, t, y)`` with ``t`` the 1-based hour index, plus
    ``first_time`` and ``last_time``. Series without any value have no rows.

    A filled value at hour ``h`` only uses hours up to ``h`` except for the
    leading back-fill, which takes the series' first value; for a cutoff ``c``
    after that first value, filled history before ``c`` therefore equals
    filling the history truncated at ``c``. Backtests reuse this one table.
    """
    bounds = series_bounds(training)
    grid = hourly_grid(bounds, "first_time", "last_time").join(bounds, KEY)
    values = training.select(KEY, "time", F.col(value).alias("y"))
    filled = fill_forward_back(grid.join(values, [KEY, "time"], "left"), ["y"])
    t = (
        F.unix_seconds(F.col("time").cast("timestamp"))
        - F.unix_seconds(F.col("first_time").cast("timestamp"))
    ) / 3600 + 1
    return filled.where(F.col("y").isNotNull()).select(
        KEY, "time", t.cast("long").alias("t"), "y", "first_time", "last_time"
    )


def first_value_times(training: DataFrame, value: str = "emissionfactor") -> DataFrame:
    """Per series: first and last time, and the first time with a value."""
    return training.groupBy(KEY).agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.min(F.when(F.col(value).isNotNull(), F.col("time"))).alias("first_value_time"),
    )
