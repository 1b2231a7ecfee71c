"""Fetching a paged feed in parallel and landing the raw page bodies.

A forecast request needs the actual readings of four sources over its run-up
before the run date and the forecast readings of three sources over its
horizon from it. Each (area, source, kind, window) is answered in pages.

Fetching is two Spark stages of ``mapInPandas``: first page 1 of every
window, then, from each page-1 body's last-page link, pages ``2..n``. Rows
are spread over tasks before each stage, so fetches run in parallel across
the cluster rather than in a driver loop. Every attempt is landed, failures
included; a page is retried up to ``max_attempts`` times until it returns 200.
Each stage's pages are written before they are used, so none is asked for again.

The fetch function is injected: ``fetch(point_id, source, is_forecast,
start_date, end_date, page, attempt) -> (status, body)``. It must be
picklable; an HTTP client belongs in it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattcast.functions.shipping import ship_by_value
from wattcast.operators.requests import chosen_requests
from wattcast.session import cut_lineage
from wattcast.sources.exports import FORECAST_SOURCES, RENEWABLE_SOURCES
from wattcast.sources.feed import BODY, OK, WINDOW, page_count

ship_by_value(__name__)

LANDED = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("is_forecast", T.BooleanType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

Fetch = Callable[[int, str, bool, dt.date, dt.date, int, int], tuple[int, str]]


def needed_windows(requests: DataFrame) -> DataFrame:
    """The feed windows each chosen request needs: ``request_id`` and the window."""
    point = F.col("item_id").alias("point_id")
    actual = requests.select(
        "request_id",
        point,
        F.explode(F.array(*[F.lit(s) for s in FORECAST_SOURCES])).alias("source"),
        F.lit(False).alias("is_forecast"),
        F.date_sub("run_date", F.col("runup_days")).alias("start_date"),
        F.col("run_date").alias("end_date"),
    )
    future = requests.select(
        "request_id",
        point,
        F.explode(F.array(*[F.lit(s) for s in RENEWABLE_SOURCES])).alias("source"),
        F.lit(True).alias("is_forecast"),
        F.col("run_date").alias("start_date"),
        F.date_add("run_date", F.ceil(F.col("horizon_hours") / 24).cast("int")).alias("end_date"),
    )
    return actual.unionByName(future)


def request_windows(forecast_requests: DataFrame) -> DataFrame:
    """Distinct feed windows the chosen requests need."""
    return needed_windows(chosen_requests(forecast_requests)).drop("request_id").distinct()


# Answers that a task holds before it hands them on.
ANSWERS_HELD = 100


def _fetcher(fetch: Fetch, max_attempts: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [f.name for f in LANDED.fields]
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                for attempt in range(1, max_attempts + 1):
                    status, body = fetch(
                        r.point_id, r.source, bool(r.is_forecast), r.start_date,
                        r.end_date, int(r.page), attempt,
                    )
                    rows.append(
                        (r.point_id, r.source, bool(r.is_forecast), r.start_date,
                         r.end_date, int(r.page), attempt, int(status),
                         pd.Timestamp.now(tz="UTC"), body)
                    )
                    if status == OK:
                        break
                if len(rows) >= ANSWERS_HELD:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    return run


def fetch_windows(
    windows: DataFrame, fetch: Fetch, max_attempts: int = 3, parallelism: int | None = None
) -> DataFrame:
    """Land every page of every window: one row per attempt, as in the landed feed table.

    ``page_id`` is a hash of the window, page and attempt, and the time of fetching.
    """
    spark = windows.sparkSession
    n = parallelism or spark.sparkContext.defaultParallelism
    first = windows.select(*WINDOW, F.lit(1).alias("page")).repartition(n)
    landed1 = cut_lineage(first.mapInPandas(_fetcher(fetch, max_attempts), LANDED))
    ok1 = landed1.where(F.col("status") == OK).select(
        *WINDOW,
        page_count(F.from_json("body", BODY).getField("hydra:view").getField("hydra:last")).alias(
            "n"
        ),
    )
    rest = ok1.where(F.col("n") >= 2).select(
        *WINDOW, F.explode(F.sequence(F.lit(2), F.col("n"))).alias("page")
    ).repartition(n)
    landed2 = cut_lineage(rest.mapInPandas(_fetcher(fetch, max_attempts), LANDED))
    page_id = F.xxhash64(*WINDOW, "page", "attempt", "fetched_at").alias("page_id")
    return landed1.unionByName(landed2).select(page_id, "*")
