"""Aligning sources on the hour.

Two flavours exist. ``outer_align`` follows the file-based layout: a chain of
full outer joins on ``(item_id, time)`` where repeated hours multiply rows, so
every line survives. ``training_table`` works on readings that are already
unique per key and pivots them with one grouped aggregate instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.functions.columns import is_weekend, renewable_totals
from wattcast.operators.readings import wide_actuals

KEY = ["item_id", "time"]

TRAINING_COLUMNS = [
    "item_id",
    "time",
    "total_volume",
    "emissionfactor",
    "volume_sun",
    "volume_land_wind",
    "volume_sea_wind",
    "air_temperature",
    "weekend",
    "volume_wind",
    "volume_green",
]


def outer_align(frames: list[DataFrame]) -> DataFrame:
    """Full outer join of per-source frames keyed by ``(item_id, time)``.

    Joining on column names merges the keys, so a row exists for every hour
    present in any source; a source without the hour contributes NULLs.
    """
    return reduce(lambda a, b: a.join(b, KEY, "full"), frames)


def with_features(df: DataFrame) -> DataFrame:
    """Weekend flag and renewable totals, the features training and
    forecasting share."""
    return renewable_totals(df.withColumn("weekend", is_weekend("time")))


def training_table(
    readings: DataFrame, observations: DataFrame, grid_points: DataFrame
) -> DataFrame:
    """Hourly training rows per area: aligned actuals, station temperature,
    weekend flag and green totals.

    Temperature comes from the area's observation station; areas missing from
    ``grid_points`` keep a NULL temperature.
    """
    return with_temperature(wide_actuals(readings), observations, grid_points)


def with_temperature(wide: DataFrame, observations: DataFrame, grid_points: DataFrame) -> DataFrame:
    """Add the area's station temperature, the weekend flag and green totals to hourly values."""
    stations = grid_points.select(
        F.col("point_id").alias("item_id"), "station_id"
    ).dropDuplicates(["item_id"])
    obs = observations.select("station_id", "time", "air_temperature")
    joined = wide.join(stations, "item_id", "left").join(
        obs, ["station_id", "time"], "left"
    )
    return with_features(joined).select(*TRAINING_COLUMNS)
