"""Fetch what each forecast request needs and build the tables a forecast starts from.

Unlike the jobs over landed pages, which use whatever has arrived, a request
either gets all its inputs or fails with a reason, so that no forecast is made
from half an answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.functions.columns import plus_hours
from wattcast.operators.align import with_features
from wattcast.operators.requests import chosen_requests, request_temperature
from wattcast.session import cut_lineage
from wattcast.sources.exports import VALUE_COLUMN
from wattcast.sources.feed import WINDOW, page_records, window_pages
from wattcast.sources.feed_fetch import Fetch, fetch_windows, needed_windows

# A page is asked for this often before its request is given up.
MAX_ATTEMPTS = 5
INPUT_COLUMNS = [
    "request_id", "item_id", "run_date", "is_forecast", "time", "total_volume", "emissionfactor",
    "volume_sun", "volume_land_wind", "volume_sea_wind", "air_temperature", "weekend", "volume_wind", "volume_green",
]


def window_faults(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Answered windows with the ``fault`` that makes them unusable, or NULL."""
    state = pages.groupBy(*WINDOW).agg(F.bool_and("complete").alias("complete"), F.bool_or("has_bad_volume").alias("bad"))
    repeated = records.groupBy(*WINDOW, "time").count().where("count > 1").select(*WINDOW, F.lit(True).alias("repeated")).distinct()
    fault = (
        F.when(~F.col("complete"), "a page was never answered")
        .when(F.col("bad"), "a volume is missing or no number")
        .when(F.col("repeated"), "an hour is given twice")
    )
    return state.join(repeated, WINDOW, "left").select(*WINDOW, F.lit(True).alias("answered"), fault.alias("fault"))


def fetched_inputs(
    forecast_requests: DataFrame, fetch: Fetch, temperature_blocks: DataFrame, grid_points: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Run-up and future hours of every request that got all it needs, and the failed requests with their reasons.

    ``is_forecast`` tells future hours from the run-up. An hour has a row if
    any source has a record for it.
    """
    requests = cut_lineage(chosen_requests(forecast_requests))
    needs = needed_windows(requests)
    pages = cut_lineage(window_pages(fetch_windows(needs.drop("request_id").distinct(), fetch, MAX_ATTEMPTS)))
    records = page_records(pages)
    checked = needs.join(window_faults(pages, records), WINDOW, "left")
    fault = F.when(F.col("answered").isNull(), "a page was never answered").otherwise(F.col("fault"))
    failed = cut_lineage(
        checked.withColumn("fault", fault).where("fault is not null").groupBy("request_id").agg(F.array_sort(F.collect_set("fault")).alias("reasons"))
    )
    good = requests.join(failed, "request_id", "left_anti")
    hours = needs.join(good.select("request_id", "item_id", "run_date", "run_start", "horizon_hours"), "request_id")
    # Spark sizes what was fetched by the list of windows and would broadcast it.
    hours = hours.join(records.hint("merge"), WINDOW)
    # The last day of a window may reach beyond the horizon.
    hours = hours.where(~F.col("is_forecast") | (F.col("time") < plus_hours("run_start", F.col("horizon_hours"))))
    value = lambda source, column: F.max(F.when(F.col("source") == source, F.col(column)))
    wide = hours.groupBy("request_id", "item_id", "run_date", "is_forecast", "time").agg(
        value("mix", "volume").alias("total_volume"),
        value("mix", "emissionfactor").alias("emissionfactor"),
        *[value(s, "volume").alias(c) for s, c in VALUE_COLUMN.items()],
    )
    temperature = request_temperature(good, temperature_blocks, grid_points)
    rows = with_features(wide.join(temperature, ["request_id", "time"], "left")).select(*INPUT_COLUMNS)
    return rows, requests.select("request_id", "item_id", "run_date").join(failed, "request_id")


def land_forecast_inputs(
    forecast_requests: DataFrame, fetch: Fetch, temperature_blocks: DataFrame, grid_points: DataFrame, out_dir: str
) -> DataFrame:
    """Write the inputs to ``out_dir/inputs`` and the failed requests to ``out_dir/failed``; returns the written inputs."""
    rows, failed = fetched_inputs(forecast_requests, fetch, temperature_blocks, grid_points)
    rows.write.parquet(f"{out_dir}/inputs")
    failed.write.parquet(f"{out_dir}/failed")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{out_dir}/inputs")
