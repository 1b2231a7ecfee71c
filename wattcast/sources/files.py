"""Reading export CSV files and station text files from a folder.

These sources turn files on disk into the landed-line tables the jobs read
(``export_rows`` and ``station_lines``), so every job runs unchanged on raw
files.

Export files hold one area-year (at most 8,784 hourly lines) and are read
whole (``wholetext``), so that a file's header is at hand for all its lines.
They may order their columns differently from year to year: every file's
columns are bound by the names in its own header line, never by position.
Quoted fields may hold commas. Station files grow with their archive and are
read in parts by several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattcast.functions.columns import nan_to_null, parse_utc_time
from wattcast.session import cut_lineage
from wattcast.sources.exports import FORECAST_SOURCES
from wattcast.sources.tables import EXPORT_ROWS

# Header names of the columns the jobs use.
TIME_HEADER = "validfrom (UTC)"
VOLUME_HEADER = "volume (kWh)"
FACTOR_HEADER = "emissionfactor (kg CO2/kWh)"

# File kinds by base name: <prefix>-<yyyy>-hourly.csv (actuals),
# <prefix>-<yyyy>-hourly-rev<n>.csv (corrections),
# <prefix>-hourly-forecast-<yyyymmdd>.csv (forecasts), <prefix>-<yyyy>-daily.csv.
_KINDS = [
    (r"^(.+)-[0-9]{4}-hourly(-rev[0-9]+)?\.csv$", 2, 5),
    (r"^(.+)-hourly-forecast-[0-9]{8}\.csv$", 1, 5),
    (r"^(.+)-[0-9]{4}-daily\.csv$", 2, 6),
]


def file_lines(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """``(file_name, line_no, line, modified_at)`` for every line of every file.

    A long file is read by several tasks. Each part of it knows where it
    begins in the file, so lines are counted per part and numbered on from the
    parts before it.
    """
    raw = (
        spark.read.format("text")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("part"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.monotonically_increasing_id().alias("at"),
            F.col("value").alias("line"),
        )
    )
    raw = cut_lineage(raw)  # ``at`` must be the same when lines are counted and numbered
    parts = raw.groupBy("file_name", "part").agg(F.min("at").alias("first_at"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    number = F.col("at") - F.col("first_at") + F.col("before") + 1
    return raw.join(parts, ["file_name", "part"]).select("file_name", number.cast("int").alias("line_no"), "line", "modified_at")


# A comma outside double quotes separates fields.
_FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _fields(line) -> F.Column:
    """CSV fields of a line: split on commas outside quotes, then unquote.

    Most lines have no quotes, and each of their commas separates fields.
    """
    raw = F.split(line, _FIELD_SEPARATOR)
    unquoted = F.transform(
        raw,
        lambda x: F.regexp_replace(
            F.regexp_replace(F.trim(x), r'^"(.*)"$', "$1"), '""', '"'
        ),
    )
    return F.when(F.contains(line, F.lit('"')), unquoted).otherwise(F.transform(F.split(line, ","), lambda x: F.trim(x)))


def export_rows_from_csv(
    spark: SparkSession,
    path: str,
    source_types: DataFrame,
    grid_points: DataFrame,
) -> DataFrame:
    """Export CSV files under ``path`` as ``export_rows``.

    The file's folder name is the area's ``point_code``; the base name gives
    the production type (by ``file_prefix``), the kind and the granularity.
    ``loaded_at`` is the file's modification time. Per-file attributes (header
    positions, type, area) are resolved on the one row per file before its
    lines are exploded, so no join or shuffle ever touches the lines.
    """
    raw = (
        spark.read.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("loaded_at"),
            F.split(F.regexp_replace(F.col("value"), "\\r?\\n$", ""), "\\r?\\n").alias(
                "lines"
            ),
        )
    )
    base = F.substring_index("file_name", "/", -1)
    folder = F.substring_index(F.substring_index("file_name", "/", -2), "/", 1)
    kind = None
    for pattern, classification, granularity in _KINDS:
        hit = F.regexp_like(base, F.lit(pattern))
        prefix = F.regexp_extract(base, pattern, 1)
        this = F.struct(prefix.alias("prefix"), F.lit(classification).alias("classification"),
                        F.lit(granularity).alias("granularity"))
        kind = F.when(hit, this) if kind is None else kind.when(hit, this)
    header = F.transform(_fields(F.col("lines")[0]), lambda x: F.trim(x))
    files = raw.select(
        "file_name",
        "loaded_at",
        "lines",
        folder.alias("point_code"),
        kind.alias("kind"),
        header.alias("header"),
    ).select(
        "file_name",
        "loaded_at",
        "lines",
        "point_code",
        F.col("kind.prefix").alias("file_prefix"),
        F.col("kind.classification").alias("classification"),
        F.col("kind.granularity").alias("granularity"),
        F.array_position("header", TIME_HEADER).cast("int").alias("p_time"),
        F.array_position("header", VOLUME_HEADER).cast("int").alias("p_volume"),
        F.array_position("header", FACTOR_HEADER).cast("int").alias("p_factor"),
    )
    # the code list is a handful of rows
    files = files.join(
        F.broadcast(source_types.select("file_prefix", "type_code")), "file_prefix"
    ).join(grid_points.select("point_code", "point_id", "zone"), "point_code")
    data = files.select(
        "*", F.posexplode("lines").alias("pos", "line")
    ).drop("lines").where((F.col("pos") >= 1) & (F.trim("line") != ""))
    f = _fields(F.col("line"))

    def at(pos):
        return F.when(pos > 0, F.get(f, pos - 1))

    row = data.select(
        "file_name",
        (F.col("pos") + 1).alias("line_no"),
        "point_id",
        "zone",
        "type_code",
        "granularity",
        F.lit(1).alias("activity"),
        "classification",
        F.lit(None).cast("double").alias("capacity_kw"),
        at(F.col("p_volume")).try_cast("double").alias("volume_kwh"),
        F.lit(None).cast("double").alias("percentage"),
        at(F.col("p_factor")).try_cast("double").alias("emissionfactor"),
        F.nullif(at(F.col("p_time")), F.lit("")).alias("validfrom"),
        F.lit(None).cast("string").alias("validto"),
        "loaded_at",
        F.lit(None).cast("string").alias("remark"),
    )
    return row.select(*[F.col(f.name).cast(f.dataType) for f in EXPORT_ROWS.fields])


def raw_series_files(spark: SparkSession, path: str, source_types: DataFrame) -> DataFrame:
    """One row per CSV file in ``<area id>/`` folders under ``path``, and why it can't be used, if so.

    Yearly files of the four forecast sources (``<prefix>-<yyyy>-hourly.csv``)
    have no ``reason``; corrections, forecasts, daily totals and other
    production types do, as does a file without the columns it needs.
    """
    name, folder = F.substring_index("file_name", "/", -1), F.substring_index(F.substring_index("file_name", "/", -2), "/", 1)
    yearly = F.regexp_extract(name, r"^(.+)-[0-9]{4}-hourly\.csv$", 1)

    def found(kind: str, text) -> DataFrame:
        reader = spark.read.format(kind).option("wholetext", "true").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
        return reader.load(path).select(F.col("_metadata.file_path").alias("file_name"), text.cast("string").alias("text"))

    # There may be very many other files; they are listed, but not opened.
    raw = found("text", F.col("value")).where(yearly != "").unionByName(found("binaryFile", F.lit(None)).where(yearly == ""))
    header = _fields(F.regexp_replace(F.substring_index("text", "\n", 1), "^\ufeff|\r$", ""))
    prefixes = source_types.where(F.col("source").isin(*FORECAST_SOURCES)).select("source", F.col("file_prefix").alias("prefix"))
    files = raw.select(
        "file_name",
        "text",
        folder.try_cast("long").alias("item_id"),
        yearly.alias("prefix"),
        *[F.array_position(header, x).cast("int").alias(p) for p, x in (("p_time", TIME_HEADER), ("p_volume", VOLUME_HEADER), ("p_factor", FACTOR_HEADER))],
    ).join(F.broadcast(prefixes), "prefix", "left")
    reason = (
        F.when(F.col("prefix") == "", "not a yearly file of hourly values")
        .when(F.col("source").isNull(), "production type that is not forecast from")
        .when(F.col("item_id").isNull(), "folder is not named by an area id")
        .when((F.col("p_time") == 0) | (F.col("p_volume") == 0) | ((F.col("source") == "mix") & (F.col("p_factor") == 0)), "column missing")
    )
    return files.withColumn("reason", reason)


def raw_series_lines(files: DataFrame) -> DataFrame:
    """``(item_id, source, time, volume, emissionfactor)`` for every line with a time of the usable files."""
    text = F.split(F.regexp_replace("text", "\\r?\\n$", ""), "\\r?\\n")
    usable = files.where("prefix != '' and reason is null").select("item_id", "source", "p_time", "p_volume", "p_factor", text.alias("lines"))
    lines = usable.select("item_id", "source", "p_time", "p_volume", "p_factor", F.explode(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0)))).alias("line"))
    fields = lines.withColumn("f", _fields(F.col("line")))
    number = lambda place: nan_to_null(F.get("f", F.col(place) - 1).try_cast("double"))
    return fields.select(
        "item_id",
        "source",
        parse_utc_time(F.get("f", F.col("p_time") - 1)).alias("time"),
        number("p_volume").alias("volume"),
        F.when(F.col("source") == "mix", number("p_factor")).alias("emissionfactor"),
    ).where("time is not null")


def station_lines_from_files(
    spark: SparkSession, path: str, glob: str = "*.txt", by_folder: bool = False
) -> DataFrame:
    """Station observation files under ``path`` as ``station_lines``.

    The station number is the first ``_<digits>_`` group of the file name, or
    with ``by_folder`` the name of the folder that the file is in.
    """
    lines = file_lines(spark, path, glob)
    base = F.substring_index("file_name", "/", -1)
    folder = F.substring_index(F.substring_index("file_name", "/", -2), "/", 1)
    station = folder.try_cast("long") if by_folder else F.regexp_extract(base, r"_([0-9]+)_", 1).cast("long")
    return lines.select(
        F.xxhash64("file_name", "line_no").alias("line_id"),
        station.alias("station_id"),
        base.alias("file_name"),
        "line_no",
        "line",
    )
