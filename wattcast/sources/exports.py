"""Landed CSV export lines: typing, source selection and file-name scans.

One row of ``export_rows`` is one line of an export file. The production type
comes as a numeric code; ``source_types`` maps it to a source name and to the
name stem of that type's files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.functions.columns import nan_to_null, parse_utc_time

# The four series the forecast uses: total mix (production and emission
# factor) and the three renewable productions.
FORECAST_SOURCES = ("mix", "sun", "land-wind", "sea-wind")
RENEWABLE_SOURCES = ("sun", "land-wind", "sea-wind")

# Request codes of the export and feed services.
HOURLY = 5  # granularity: one value per hour
PROVIDING = 1  # activity: production (as opposed to consumption)
ACTUAL = 2  # classification of measured values
FORECAST = 1  # classification of forecast values

# Wide-column name per source.
VALUE_COLUMN = {
    "sun": "volume_sun",
    "land-wind": "volume_land_wind",
    "sea-wind": "volume_sea_wind",
}

READING_KEY = ["point_id", "source", "is_forecast", "time"]


def file_base_name(c: str = "file_name") -> Column:
    """File name without its folder."""
    return F.substring_index(F.col(c), "/", -1)


def source_codes(source_types: DataFrame, sources=FORECAST_SOURCES) -> DataFrame:
    """Code-list rows of the wanted sources.

    The code list holds one row per production type (a handful of rows), so it
    is always broadcast.
    """
    return F.broadcast(
        source_types.where(F.col("source").isin(*sources)).select(
            "type_code", "source", "file_prefix"
        )
    )


def typed_lines(export_rows: DataFrame, source_types: DataFrame) -> DataFrame:
    """Hourly providing lines of the four forecast sources, typed.

    ``time`` is NULL when the line's time text is missing or in an unknown
    layout; NaN volumes and factors become NULL. The raw time text is kept for
    quarantine reports.
    """
    lines = export_rows.where(
        (F.col("granularity") == HOURLY) & (F.col("activity") == PROVIDING)
    ).join(source_codes(source_types), "type_code")
    return lines.select(
        "point_id",
        "source",
        (F.col("classification") == FORECAST).alias("is_forecast"),
        parse_utc_time("validfrom").alias("time"),
        nan_to_null("volume_kwh").alias("volume"),
        F.when(F.col("source") == "mix", nan_to_null("emissionfactor"))
        .cast("double")
        .alias("emissionfactor"),
        "loaded_at",
        "file_name",
        "line_no",
        "validfrom",
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines without a usable time, with the reason."""
    return lines.where(F.col("time").isNull()).withColumn(
        "reason",
        F.when(F.col("validfrom").isNull(), F.lit("missing time")).otherwise(
            F.lit("unparseable time")
        ),
    )


def select_series(
    export_rows: DataFrame,
    source_types: DataFrame,
    source: str = "sea-wind",
    is_forecast: bool = False,
) -> DataFrame:
    """Export lines of one production type and kind, hourly and providing.

    Every kept line is returned as landed, repeats included.
    """
    code = source_types.where(F.col("source") == F.lit(source)).select("type_code")
    return (
        export_rows.where(
            (F.col("classification") == (FORECAST if is_forecast else ACTUAL))
            & (F.col("granularity") == HOURLY)
            & (F.col("activity") == PROVIDING)
        )
        .join(F.broadcast(code), "type_code")
        .select(
            "file_name",
            "line_no",
            "point_id",
            "type_code",
            "classification",
            "validfrom",
            "volume_kwh",
            "emissionfactor",
            "loaded_at",
        )
    )


def _scan_by_file_pattern(
    export_rows: DataFrame, source_types: DataFrame, source: str, stem_pattern: str
) -> DataFrame:
    """Lines of files whose base name is ``<prefix><stem_pattern>``.

    The prefix is cut off the name with the pattern and compared for
    equality, so ``wind-...`` never matches ``seawind-...``.
    """
    prefix = source_types.where(F.col("source") == F.lit(source)).select(
        F.col("file_prefix").alias("_prefix")
    )
    name_prefix = F.regexp_extract(file_base_name(), f"^(.+){stem_pattern}$", 1)
    lines = export_rows.withColumn("_prefix", name_prefix).join(
        F.broadcast(prefix), "_prefix"
    )
    ef = nan_to_null("emissionfactor") if source == "mix" else F.lit(None)
    return lines.select(
        "point_id",
        "file_name",
        "line_no",
        parse_utc_time("validfrom").alias("time"),
        nan_to_null("volume_kwh").alias("volume"),
        ef.cast("double").alias("emissionfactor"),
    ).where(F.col("time").isNotNull())


def scan_series_files(
    export_rows: DataFrame, source_types: DataFrame, source: str = "land-wind"
) -> DataFrame:
    """All lines of one source's yearly history files, repeats included.

    History files are named ``<prefix>-<yyyy>-hourly.csv``; correction,
    forecast and daily files do not match.
    """
    return _scan_by_file_pattern(
        export_rows, source_types, source, r"-[0-9]{4}-hourly\.csv"
    )


def scan_forecast_files(
    export_rows: DataFrame, source_types: DataFrame, source: str
) -> DataFrame:
    """All lines of one source's weekly forecast files
    (``<prefix>-hourly-forecast-<yyyymmdd>.csv``)."""
    return _scan_by_file_pattern(
        export_rows, source_types, source, r"-hourly-forecast-[0-9]{8}\.csv"
    )


def forecast_file_lines(export_rows: DataFrame, source_types: DataFrame) -> DataFrame:
    """Lines of the weekly forecast files of sun and both winds, with the run date in the file's name.

    Files whose eight digits are no date are left out. ``time`` is NULL where
    the line has none that can be read.
    """
    pattern = r"^(.+)-hourly-forecast-([0-9]{8})\.csv$"
    name = file_base_name()
    prefixes = source_types.where(F.col("source").isin(*VALUE_COLUMN)).select("source", F.col("file_prefix").alias("_prefix"))
    digits = F.nullif(F.regexp_extract(name, pattern, 2), F.lit(""))
    lines = export_rows.select(
        "*",
        F.regexp_extract(name, pattern, 1).alias("_prefix"),
        F.to_date(F.try_to_timestamp(digits, F.lit("yyyyMMdd"))).alias("run_date"),
    )
    return lines.where(F.col("run_date").isNotNull()).join(F.broadcast(prefixes), "_prefix").select(
        "point_id",
        "source",
        "run_date",
        parse_utc_time("validfrom").alias("time"),
        nan_to_null("volume_kwh").alias("volume"),
        "loaded_at",
        "file_name",
        "line_no",
    )
