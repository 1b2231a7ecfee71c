"""Landing jobs against their reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from tests.frames import assert_same_rows, duck
from wattcast.plans import ingest, ingest_sql

CASES = {
    "ingest_export_rows": ingest_sql.INGEST_EXPORT_ROWS,
    "readings_as_of": ingest_sql.READINGS_AS_OF,
    "filter_time_range": ingest_sql.FILTER_TIME_RANGE,
    "select_series": ingest_sql.SELECT_SERIES,
    "scan_series_files": ingest_sql.SCAN_SERIES_FILES,
    "ingest_station_lines": ingest_sql.INGEST_STATION_LINES,
    "ingest_weather_blocks": ingest_sql.INGEST_WEATHER_BLOCKS,
    "weather_window": ingest_sql.WEATHER_WINDOW,
    "feed_page_manifest": ingest_sql.FEED_PAGE_MANIFEST,
    "ingest_feed_pages": ingest_sql.INGEST_FEED_PAGES,
    "upsert_feed_readings": ingest_sql.UPSERT_FEED_READINGS,
    "align_feed_sources": ingest_sql.ALIGN_FEED_SOURCES,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    got = getattr(ingest, name)(spark, tables_dir)
    assert_same_rows(got, duck(CASES[name], tables_dir))


def test_window_report_lists_windows_without_a_200_landing(spark, data_root):
    from pyspark.sql import functions as F

    tables_dir = f"{data_root}/sf0.1"
    pages = spark.read.parquet(f"{tables_dir}/feed_pages.parquet")
    window = ["point_id", "source", "is_forecast", "start_date", "end_date"]
    never_ok = pages.groupBy(*window).agg(F.max((F.col("status") == 200).cast("int")).alias("ok"))
    never_ok = never_ok.where(F.col("ok") == 0).select(*window)
    report = ingest.feed_window_report(spark, tables_dir)
    missing = never_ok.join(report.where(~F.col("complete")), window, "left_anti")
    assert missing.count() == 0
