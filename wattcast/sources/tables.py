"""Explicit schemas for the landed input tables and a typed reader.

Reading with a declared schema keeps column types stable when files of a
table disagree, and lets the Parquet scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wattcast.sinks.tables import is_folder

SOURCE_TYPES = T.StructType(
    [
        T.StructField("type_code", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("file_prefix", T.StringType()),
        T.StructField("renewable", T.BooleanType()),
    ]
)

GRID_POINTS = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("point_code", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("sun_capacity_kw", T.DoubleType()),
        T.StructField("wind_capacity_kw", T.DoubleType()),
        T.StructField("sea_capacity_kw", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
    ]
)

EXPORT_ROWS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("point_id", T.LongType()),
        T.StructField("zone", T.StringType()),
        T.StructField("type_code", T.IntegerType()),
        T.StructField("granularity", T.IntegerType()),
        T.StructField("activity", T.IntegerType()),
        T.StructField("classification", T.IntegerType()),
        T.StructField("capacity_kw", T.DoubleType()),
        T.StructField("volume_kwh", T.DoubleType()),
        T.StructField("percentage", T.DoubleType()),
        T.StructField("emissionfactor", T.DoubleType()),
        T.StructField("validfrom", T.StringType()),
        T.StructField("validto", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("remark", T.StringType()),
    ]
)

FEED_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("point_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("is_forecast", T.BooleanType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

STATION_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

WEATHER_BLOCKS = T.StructType(
    [
        T.StructField("block_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("model", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("issued_at", T.TimestampType()),
        T.StructField("start_s", T.LongType()),
        T.StructField("end_s", T.LongType()),
        T.StructField("interval_s", T.IntegerType()),
        T.StructField("block_values", T.ArrayType(T.FloatType())),
    ]
)

FORECAST_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("point_id", T.LongType()),
        T.StructField("as_of", T.TimestampType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("horizon_hours", T.IntegerType()),
        T.StructField("runup_days", T.IntegerType()),
    ]
)

SCHEMAS = {
    "source_types": SOURCE_TYPES,
    "grid_points": GRID_POINTS,
    "export_rows": EXPORT_ROWS,
    "feed_pages": FEED_PAGES,
    "station_lines": STATION_LINES,
    "weather_blocks": WEATHER_BLOCKS,
    "forecast_requests": FORECAST_REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def landing_folder(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern to stream a table from, be it a folder of files or one file."""
    table = f"{tables_dir}/{name}.parquet"
    return (table, "*.parquet") if is_folder(spark, table) else (tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the landed tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)
