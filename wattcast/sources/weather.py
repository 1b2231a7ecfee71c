"""Weather-model responses landed as value blocks.

A block holds one variable of one model run for one location: a dense array
of values, value ``i`` belonging to ``start_s + i * interval_s`` (epoch
seconds, UTC) on the end-exclusive range ``[start_s, end_s)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.functions.columns import nan_to_null, ntz_from_epoch

# The model run and variable the forecast uses for air temperature.
TEMPERATURE_MODEL = "seamless-a"
TEMPERATURE_VARIABLE = "temperature_2m"

SERIES = ["location_id", "model", "variable"]


def length_agrees(blocks_col_prefix: str = "") -> F.Column:
    """True when the value count equals the number of intervals in the bounds."""
    p = blocks_col_prefix
    return F.size(F.col(f"{p}block_values")).cast("double") == (
        (F.col(f"{p}end_s") - F.col(f"{p}start_s")).cast("double")
        / F.col(f"{p}interval_s")
    )


def valid_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.where(length_agrees())


def quarantined_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks whose length disagrees with their bounds."""
    return blocks.where(~length_agrees()).withColumn(
        "reason", F.lit("length disagrees with bounds")
    )


def expand_blocks(blocks: DataFrame, keep=("issued_at", "block_id")) -> DataFrame:
    """One row per value: ``(series..., time, value, keep...)``; NaN becomes NULL.

    ``posexplode`` stays inside the scan stage; no shuffle.
    """
    b = blocks.select(
        *SERIES,
        *keep,
        "start_s",
        "end_s",
        "interval_s",
        F.posexplode("block_values").alias("pos", "raw"),
    )
    t = F.col("start_s") + F.col("pos") * F.col("interval_s")
    return b.where(t < F.col("end_s")).select(
        *SERIES,
        ntz_from_epoch(t).alias("time"),
        nan_to_null(F.col("raw").cast("double")).alias("value"),
        *keep,
    )


def hourly_weather(blocks: DataFrame) -> DataFrame:
    """One value per location, model, variable and hour.

    Where blocks overlap, the latest issue wins, ties to the greatest block id.
    """
    values = expand_blocks(valid_blocks(blocks))
    return (
        values.groupBy(*SERIES, "time")
        .agg(F.max(F.struct("issued_at", "block_id", "value")).alias("w"))
        .select(*SERIES, "time", "w.value", "w.issued_at")
    )


def temperature_blocks(blocks: DataFrame) -> DataFrame:
    """Valid air-temperature blocks of the model run the forecast uses."""
    return valid_blocks(
        blocks.where(
            (F.col("model") == TEMPERATURE_MODEL)
            & (F.col("variable") == TEMPERATURE_VARIABLE)
        )
    )
