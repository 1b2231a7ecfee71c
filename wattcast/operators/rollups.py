"""Aggregate views of readings and training rows.

Every aggregate here is algebraic or a mergeable sketch, so Spark combines
rows map-side before shuffling: the hot market zone costs no more than a
normal one. Top-k uses ``row_number() <= k``, which Spark plans as a
``WindowGroupLimit`` that also trims each group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcast.functions.columns import epoch_seconds_ntz
from wattcast.sources.weather import expand_blocks


def with_zone(rows: DataFrame, grid_points: DataFrame, key: str = "item_id") -> DataFrame:
    """Attach the market zone of each area; areas without a match are left out."""
    zones = grid_points.select(F.col("point_id").alias(key), "zone").dropDuplicates([key])
    return rows.join(zones, key)


def zone_hourly(training_rows: DataFrame, grid_points: DataFrame) -> DataFrame:
    """Hourly totals per zone and the production-weighted emission factor."""
    rows = with_zone(training_rows, grid_points)
    both = F.col("total_volume").isNotNull() & F.col("emissionfactor").isNotNull()
    agg = rows.groupBy("zone", "time").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sum("total_volume").alias("total_volume"),
        F.sum("volume_green").alias("green_volume"),
        F.sum(F.when(both, F.col("total_volume") * F.col("emissionfactor"))).alias("_num"),
        F.sum(F.when(both, F.col("total_volume"))).alias("_den"),
    )
    return agg.select(
        "zone",
        "time",
        "n_points",
        "total_volume",
        "green_volume",
        F.when(F.col("_den") != 0, F.col("_num") / F.col("_den")).alias("emissionfactor"),
    )


def daily_emissions(readings: DataFrame) -> DataFrame:
    """Emitted CO2, production and average intensity per area and UTC day."""
    mix = readings.where(
        ~F.col("is_forecast")
        & (F.col("source") == "mix")
        & F.col("volume").isNotNull()
        & F.col("emissionfactor").isNotNull()
    )
    agg = mix.groupBy("point_id", F.to_date("time").alias("utc_day")).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.sum("volume").alias("volume_kwh"),
        F.sum(F.col("volume") * F.col("emissionfactor")).alias("emissions_kg"),
    )
    return agg.withColumn(
        "intensity",
        F.when(F.col("volume_kwh") != 0, F.col("emissions_kg") / F.col("volume_kwh")),
    )


def green_profile(training_rows: DataFrame, grid_points: DataFrame) -> DataFrame:
    """Mean green share of production by zone, hour of day and weekend."""
    rows = with_zone(training_rows, grid_points).where(
        F.col("volume_green").isNotNull() & (F.col("total_volume") > 0)
    )
    return rows.groupBy(
        "zone", F.hour("time").alias("hour_of_day"), "weekend"
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("volume_green") / F.col("total_volume")).alias("green_share"),
    )


def lowest_k(df: DataFrame, group: list[str], value: str, k: int = 5) -> DataFrame:
    """The ``k`` rows with the lowest ``value`` per group, ties to the earlier
    time, numbered ``rank_no`` 1..k."""
    w = Window.partitionBy(*group).orderBy(F.col(value).asc(), F.col("time").asc())
    return df.withColumn("rank_no", F.row_number().over(w)).where(
        F.col("rank_no") <= k
    )


def cleanest_hours(readings: DataFrame, k: int = 5) -> DataFrame:
    """Per area and ISO week (Monday start), the hours with the lowest actual
    emission factor."""
    mix = readings.where(
        ~F.col("is_forecast")
        & (F.col("source") == "mix")
        & F.col("emissionfactor").isNotNull()
    ).select(
        "point_id",
        F.to_date(F.date_trunc("week", "time")).alias("week_start"),
        "time",
        "emissionfactor",
    )
    return lowest_k(mix, ["point_id", "week_start"], "emissionfactor", k).select(
        "point_id", "week_start", F.col("rank_no").cast("int"), "time", "emissionfactor"
    )


def volume_percentiles(
    readings: DataFrame, grid_points: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of actual production per zone
    and source (rank error about ``1 / accuracy``)."""
    r = readings.where(~F.col("is_forecast") & F.col("volume").isNotNull())
    rows = with_zone(r, grid_points, key="point_id")
    agg = rows.groupBy("zone", "source").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("volume", [0.5, 0.9], accuracy).alias("p"),
    )
    return agg.select("zone", "source", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"))


def weather_skill(
    temperature_blocks: DataFrame,
    observations: DataFrame,
    grid_points: DataFrame,
    runup_days: int = 28,
    lead_days: int = 10,
) -> DataFrame:
    """Model temperature error against station observations by lead day.

    A block's run date is ``start_s + runup_days``; lead day ``d`` holds the
    values ``d`` whole days after it. Blocks landed twice (same location,
    model, variable, issue and start) count once.
    """
    ident = ["location_id", "model", "variable", "issued_at", "start_s"]
    once = temperature_blocks.groupBy(*ident).agg(F.max("block_id").alias("block_id"))
    blocks = temperature_blocks.join(once, ident + ["block_id"])
    values = expand_blocks(blocks, keep=("start_s",))
    run = F.col("start_s") + runup_days * 86400
    lead = F.floor((epoch_seconds_ntz("time") - run) / 86400).cast("int")
    values = values.select(
        "location_id", "time", lead.alias("lead_day"), F.col("value").alias("model_t")
    ).where(F.col("lead_day").between(0, lead_days - 1) & F.col("model_t").isNotNull())
    pairs = grid_points.select("location_id", "station_id").distinct()
    obs = observations.where(F.col("air_temperature").isNotNull()).select(
        "station_id", "time", F.col("air_temperature").alias("obs_t")
    )
    matched = values.join(pairs, "location_id").join(obs, ["station_id", "time"])
    err = F.col("model_t") - F.col("obs_t")
    return matched.groupBy("location_id", "station_id", "lead_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
    )

