"""Station observation text files, landed one row per line.

A file has a ``#`` preamble of varying length, a ``#`` header naming the
comma-separated columns, then space-padded data rows. ``HH`` is the hour
*ending*: hour 1 covers 00:00-01:00 and hour 24 covers 23:00-24:00 of the
same date, so the hour start is the date plus ``HH - 1`` hours. ``T`` is in
tenths of a degree Celsius.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.functions.columns import plus_hours

HEADER_COLUMNS = ("STN", "YYYYMMDD", "HH", "T")

_FILE = ["station_id", "file_name"]


def _fields(line_col):
    return F.transform(F.split(line_col, ","), lambda x: F.trim(x))


def file_headers(station_lines: DataFrame) -> DataFrame:
    """Per file, the header line and the positions of the date, hour and
    temperature columns.

    The header is found by its column names, not by a fixed line count. A
    preamble line that mentions a column name in prose has one field holding
    the whole sentence and does not qualify.
    """
    hdr = station_lines.where(F.col("line").startswith("#")).select(
        *_FILE,
        "line_no",
        _fields(F.expr("substring(line, 2)")).alias("fields"),
    )
    for name in HEADER_COLUMNS:
        hdr = hdr.where(F.array_contains("fields", name))
    return hdr.groupBy(*_FILE).agg(
        F.min(
            F.struct(
                F.col("line_no").alias("header_line"),
                F.array_position("fields", "YYYYMMDD").cast("int").alias("pos_date"),
                F.array_position("fields", "HH").cast("int").alias("pos_hour"),
                F.array_position("fields", "T").cast("int").alias("pos_temp"),
            )
        ).alias("h")
    ).select(*_FILE, "h.*")


def parsed_observations(station_lines: DataFrame) -> DataFrame:
    """Every data line of every file, parsed; ``time`` NULL marks a bad line.

    Data lines are the non-blank lines after the file's first header.
    """
    headers = file_headers(station_lines)
    data = station_lines.where(F.trim("line") != "").join(headers, _FILE)
    data = data.where(F.col("line_no") > F.col("header_line"))
    f = _fields(F.col("line"))
    date_text = F.get(f, F.col("pos_date") - 1)
    hour = F.get(f, F.col("pos_hour") - 1).try_cast("int")
    temp_text = F.get(f, F.col("pos_temp") - 1)
    day = F.when(
        date_text.rlike(r"^\d{8}$"), F.try_to_timestamp(date_text, F.lit("yyyyMMdd"))
    ).cast("timestamp_ntz")
    time = F.when(hour.between(1, 24), plus_hours(day, hour - 1))
    temp = F.when(temp_text != "", temp_text.try_cast("double") / 10)
    return data.select(
        "station_id",
        "file_name",
        "line_no",
        "line",
        time.alias("time"),
        temp.alias("air_temperature"),
    )


def station_observations(station_lines: DataFrame) -> DataFrame:
    """Hourly air temperature per station.

    Overlapping files repeat hours; the file with the greatest name wins.
    """
    obs = parsed_observations(station_lines).where(F.col("time").isNotNull())
    return (
        obs.groupBy("station_id", "time")
        .agg(F.max(F.struct("file_name", "line_no", "air_temperature")).alias("w"))
        .select("station_id", "time", "w.air_temperature")
    )


def quarantined_station_lines(station_lines: DataFrame) -> DataFrame:
    """Data lines whose date or hour does not parse, or whose hour is outside 1..24."""
    return (
        parsed_observations(station_lines)
        .where(F.col("time").isNull())
        .select(
            "station_id",
            "file_name",
            "line_no",
            "line",
            F.lit("unparseable date or hour").alias("reason"),
        )
    )
