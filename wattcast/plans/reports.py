"""Quality, reconciliation and aggregate report jobs ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattcast.operators import quality, rollups
from wattcast.plans.common import export_lines, export_readings, tables
from wattcast.plans.training import training_rows
from wattcast.sources.feed import feed_readings
from wattcast.sources.stations import station_observations
from wattcast.sources.weather import temperature_blocks


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area, source and kind: lines, bad times, empty volumes, repeated
    and missing hours."""
    return quality.quality_report(export_lines(tables(spark, tables_dir)))


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing hours inside each area's actual series per source."""
    return quality.coverage_gaps(export_readings(tables(spark, tables_dir)))


def duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours reported more than once with disagreeing values."""
    return quality.duplicate_conflicts(export_lines(tables(spark, tables_dir)))


def late_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose final value landed more than 45 days after the hour."""
    return quality.late_revisions(export_lines(tables(spark, tables_dir)), 45)


def feed_export_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of feed and export readings per area, source and kind."""
    t = tables(spark, tables_dir)
    return quality.reconcile(export_readings(t), feed_readings(t.feed_pages))


def provider_forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of published renewable forecasts against actual production."""
    return quality.provider_accuracy(export_readings(tables(spark, tables_dir)))


def approx_distinct_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct hours per area, source and kind (HyperLogLog++)."""
    return quality.approx_distinct_hours(export_lines(tables(spark, tables_dir)))


def zone_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly production, green production and weighted factor per zone."""
    t = tables(spark, tables_dir)
    return rollups.zone_hourly(training_rows(t), t.grid_points)


def daily_emissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emitted CO2, production and intensity per area and UTC day."""
    return rollups.daily_emissions(export_readings(tables(spark, tables_dir)))


def hourly_green_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean green share by zone, hour of day and weekend."""
    t = tables(spark, tables_dir)
    return rollups.green_profile(training_rows(t), t.grid_points)


def cleanest_hours_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area and week, the five hours with the lowest emission factor."""
    return rollups.cleanest_hours(export_readings(tables(spark, tables_dir)), 5)


def approx_volume_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of production per zone and source."""
    t = tables(spark, tables_dir)
    return rollups.volume_percentiles(export_readings(t), t.grid_points)


def weather_forecast_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model temperature error against observations by lead day."""
    t = tables(spark, tables_dir)
    return rollups.weather_skill(
        temperature_blocks(t.weather_blocks),
        station_observations(t.station_lines),
        t.grid_points,
    )
