"""Paged JSON feed responses, landed one row per fetched page.

A request window ``(point_id, source, is_forecast, start_date, end_date)`` is
answered in pages of at most 200 records; each 200 body lists its records in
``hydra:member`` and links the last page in ``hydra:view.hydra:last``
(``...&page=<n>``). Pages may land several times (errors first, retries,
duplicates).

Repeated landings of a page are reduced with a grouped ``max(struct(...))``
that combines map-side; window-level checks then run as window functions
over at most one row per page of the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattcast.functions.columns import parse_utc_time
from wattcast.sources.exports import VALUE_COLUMN

WINDOW = ["point_id", "source", "is_forecast", "start_date", "end_date"]
FETCH = ["point_id", "is_forecast", "start_date", "end_date"]
OK = 200

# Volumes and factors are read as text: the feed quotes numbers at times, and
# a quoted number read straight into a double would silently become NULL.
MEMBER = T.StructType(
    [
        T.StructField("point", T.LongType()),
        T.StructField("type", T.IntegerType()),
        T.StructField("classification", T.IntegerType()),
        T.StructField("validfrom", T.StringType()),
        T.StructField("volume", T.StringType()),
        T.StructField("emissionfactor", T.StringType()),
    ]
)
BODY = T.StructType(
    [
        T.StructField("hydra:member", T.ArrayType(MEMBER)),
        T.StructField(
            "hydra:view",
            T.StructType([T.StructField("hydra:last", T.StringType())]),
        ),
    ]
)


def page_count(last_link) -> F.Column:
    """Number after ``&page=`` in the last-page link; 1 when there is no link."""
    n = F.substring_index(last_link, "&page=", -1).try_cast("int")
    return F.coalesce(F.when(last_link.isNotNull(), n), F.lit(1))


def spread_pages(pages: DataFrame) -> DataFrame:
    """Deal pages out evenly before they are decoded.

    Decoded pages are sorted to find the latest landing. A file may hold very
    many pages that only one task can read; that task must not sort them all.
    Up to 200 parts are written as they come, without being held in memory.
    """
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pages.repartition(min(parts, 200), "page_id")


def parsed_pages(feed_pages: DataFrame) -> DataFrame:
    """Status-200 landings with their decoded records and page count."""
    ok = spread_pages(feed_pages.where(F.col("status") == OK))
    body = F.from_json("body", BODY)
    return ok.select(
        "page_id",
        *WINDOW,
        "page",
        "fetched_at",
        body.getField("hydra:member").alias("members"),
        page_count(body.getField("hydra:view").getField("hydra:last")).alias(
            "n_pages"
        ),
    )


def _bad_volume(m) -> F.Column:
    return m.getField("volume").isNull() | m.getField("volume").try_cast(
        "double"
    ).isNull()


def latest_landings(pages: DataFrame, window=WINDOW) -> DataFrame:
    """One row per window page: its latest landing (``w``, ties to the greater
    page id) and the largest page count any landing gave (``n_page_max``).

    ``pages`` has one row per landing, as a grouped ``max(struct(...))``
    combines map-side, so a page landed very many times never sorts in one task.
    Landings may be reduced in any order and in several steps (``landed_again``).
    """
    return pages.groupBy(*window, "page").agg(
        F.max(F.struct("fetched_at", "page_id", "members", "bad")).alias("w"),
        F.max("n_pages").alias("n_page_max"),
    )


def decoded_landings(feed_pages: DataFrame) -> DataFrame:
    """Status-200 landings; ``bad`` marks those with a record that lacks a numeric volume."""
    return parsed_pages(feed_pages).withColumn("bad", F.exists("members", _bad_volume))


def landed_again(known: DataFrame, landed: DataFrame) -> DataFrame:
    """Reduce two tables of ``latest_landings`` to one."""
    return known.unionByName(landed).groupBy(*WINDOW, "page").agg(
        F.max("w").alias("w"), F.max("n_page_max").alias("n_page_max")
    )


def window_pages(feed_pages: DataFrame, window=WINDOW) -> DataFrame:
    """The chosen landing of each page, with window-level status."""
    return with_window_status(latest_landings(decoded_landings(feed_pages), window), window)


def with_window_status(per_page: DataFrame, window=WINDOW) -> DataFrame:
    """Add what holds for whole windows to the rows of ``latest_landings``.

    The window-level checks see at most one row per page. Columns added:
    ``n_pages`` (largest page count among the
    window's 200 bodies), ``complete`` (every page 1..n present) and
    ``has_bad_volume`` (some record of the window lacks a numeric volume).
    """
    by_window = Window.partitionBy(*window)
    chosen = per_page.select(
        *window,
        "page",
        F.col("w.fetched_at").alias("fetched_at"),
        F.col("w.page_id").alias("page_id"),
        F.col("w.members").alias("members"),
        F.col("w.bad").alias("bad"),
        F.max("n_page_max").over(by_window).alias("n_window"),
    )
    in_range = F.col("page").between(1, F.col("n_window"))
    chosen = chosen.withColumn(
        "_pages_found", F.count(F.when(in_range, 1)).over(by_window)
    ).withColumn("_bad_any", F.max(F.col("bad").cast("int")).over(by_window))
    return chosen.select(
        "page_id",
        *WINDOW,
        "page",
        "fetched_at",
        "members",
        F.col("n_window").alias("n_pages"),
        (F.col("_pages_found") == F.col("n_window")).alias("complete"),
        (F.col("_bad_any") == 1).alias("has_bad_volume"),
    )


def window_status(feed_pages: DataFrame) -> DataFrame:
    """One row per window with a 200 landing: page count, completeness, quarantine."""
    return (
        window_pages(feed_pages)
        .groupBy(*WINDOW)
        .agg(
            F.max("n_pages").alias("n_pages"),
            F.count(F.lit(1)).alias("pages_landed"),
            F.bool_and("complete").alias("complete"),
            F.bool_or("has_bad_volume").alias("quarantined"),
        )
    )


def page_records(pages: DataFrame) -> DataFrame:
    """Explode chosen pages into typed records inside their window's date range.

    Times are converted to UTC using their offset; volumes may be JSON numbers
    or quoted numbers; the factor is kept for the mix only.
    """
    rec = pages.select(
        *WINDOW,
        "page",
        "fetched_at",
        F.posexplode("members").alias("pos", "m"),
    )
    time = parse_utc_time(F.col("m.validfrom"))
    start = F.col("start_date").cast("timestamp_ntz")
    end = F.col("end_date").cast("timestamp_ntz")
    return rec.select(
        *WINDOW,
        "page",
        "pos",
        "fetched_at",
        time.alias("time"),
        F.col("m.volume").try_cast("double").alias("volume"),
        F.when(F.col("source") == "mix", F.col("m.emissionfactor").try_cast("double"))
        .cast("double")
        .alias("emissionfactor"),
    ).where((F.col("time") >= start) & (F.col("time") < end))


def feed_records(feed_pages: DataFrame) -> DataFrame:
    """Records of complete, unquarantined windows (before any cross-window choice)."""
    return usable_records(window_pages(feed_pages))


def usable_records(pages: DataFrame) -> DataFrame:
    """Records of the complete, unquarantined windows among ``window_pages``."""
    return page_records(pages.where(F.col("complete") & ~F.col("has_bad_volume")))


def feed_readings(feed_pages: DataFrame) -> DataFrame:
    """One reading per area, source, kind and hour from the feed."""
    return newest_records(feed_records(feed_pages))


def newest_records(rec: DataFrame) -> DataFrame:
    """Across windows the reading fetched last wins, ties to the later window start."""
    return (
        rec.groupBy("point_id", "source", "is_forecast", "time")
        .agg(
            F.max(
                F.struct(
                    "fetched_at",
                    "start_date",
                    "page",
                    "pos",
                    "volume",
                    "emissionfactor",
                )
            ).alias("w")
        )
        .select(
            "point_id",
            "source",
            "is_forecast",
            "time",
            "w.volume",
            "w.emissionfactor",
            "w.fetched_at",
            "w.start_date",
        )
    )


def incomplete_windows(feed_pages: DataFrame) -> DataFrame:
    """Windows missing a page, or never landed with status 200."""
    status = window_status(feed_pages)
    landed = feed_pages.select(*WINDOW).distinct()
    return landed.join(status, WINDOW, "left").where(
        F.col("complete").isNull() | ~F.col("complete")
    )


def page_manifest(feed_pages: DataFrame) -> DataFrame:
    """Expected pages per window and whether each has a usable landing.

    ``n`` is the largest page count among the window's 200 bodies, 1 when it
    has none. ``attempts`` counts landings of any status.
    """
    n_of_body = F.when(
        F.col("status") == OK,
        page_count(
            F.get_json_object("body", "$['hydra:view']['hydra:last']")
        ),
    )
    per_page = feed_pages.groupBy(*WINDOW, "page").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or(F.col("status") == OK).alias("landed"),
        F.max(n_of_body).alias("n_body"),
    )
    windows = per_page.groupBy(*WINDOW).agg(
        F.coalesce(F.max("n_body"), F.lit(1)).alias("n")
    )
    expected = windows.select(
        *WINDOW, F.explode(F.sequence(F.lit(1), F.col("n"))).alias("page")
    )
    return expected.join(per_page.drop("n_body"), WINDOW + ["page"], "left").select(
        *WINDOW,
        "page",
        F.coalesce("landed", F.lit(False)).alias("landed"),
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
    )


def aligned_fetches(feed_pages: DataFrame):
    """Sources of each fetch side by side on the union of their hours.

    A fetch is a window without its source. Returns ``(rows, rejected)``:
    fetches where a source has two records for one hour give no rows and are
    listed in ``rejected``.
    """
    pages = window_pages(feed_pages)
    rec = page_records(pages.where(~F.col("has_bad_volume")))
    per_source = rec.groupBy(*FETCH, "source", "time").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("volume").alias("volume"),
        F.max("emissionfactor").alias("emissionfactor"),
    )
    src = F.col("source")
    per_hour = per_source.groupBy(*FETCH, "time").agg(
        F.max(F.when(src == "mix", F.col("volume"))).alias("total_volume"),
        F.max(F.when(src == "mix", F.col("emissionfactor"))).alias("emissionfactor"),
        *[
            F.max(F.when(src == s, F.col("volume"))).alias(c)
            for s, c in VALUE_COLUMN.items()
        ],
        (F.max("_n") > 1).alias("_repeat"),
    )
    by_fetch = Window.partitionBy(*FETCH)
    flagged = per_hour.withColumn(
        "_fetch_repeats", F.max(F.col("_repeat").cast("int")).over(by_fetch)
    )
    rows = flagged.where(F.col("_fetch_repeats") == 0).select(
        "point_id",
        "is_forecast",
        "start_date",
        "time",
        "total_volume",
        "emissionfactor",
        "volume_sun",
        "volume_land_wind",
        "volume_sea_wind",
    )
    rejected = (
        flagged.where(F.col("_repeat")).select(*FETCH).distinct()
    )
    return rows, rejected
