"""Hand-built rows for the edge cases of each decoder and operator.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Row
from pyspark.sql import functions as F

from wattcast.functions.columns import parse_utc_time
from wattcast.operators import series
from wattcast.operators.align import outer_align
from wattcast.operators.readings import latest_readings, merge_readings
from wattcast.session import use_utc
from wattcast.sources import exports, feed, stations, weather
from wattcast.sources.tables import (
    EXPORT_ROWS,
    FEED_PAGES,
    SOURCE_TYPES,
    STATION_LINES,
    WEATHER_BLOCKS,
)

T0 = dt.datetime(2024, 1, 6)
UTC = dt.timezone.utc


def _codes(spark):
    return spark.createDataFrame(
        [(27, "mix", "mix", False), (2, "sun", "solar", True), (1, "land-wind", "wind", True),
         (17, "sea-wind", "seawind", True), (40, "biomass", "biomass", True)],
        SOURCE_TYPES,
    )


def _export(spark, rows):
    full = []
    for r in rows:
        d = dict(file_name=None, line_no=1, point_id=1, zone="Z", type_code=27, granularity=5,
                 activity=1, classification=2, capacity_kw=None, volume_kwh=1.0, percentage=None,
                 emissionfactor=0.3, validfrom="2024-01-06 00:00:00", validto=None,
                 loaded_at=dt.datetime(2024, 2, 1, tzinfo=UTC), remark=None)
        d.update(r)
        full.append(Row(**{f.name: d[f.name] for f in EXPORT_ROWS.fields}))
    return spark.createDataFrame(full, EXPORT_ROWS)


def test_time_layouts(spark):
    use_utc(spark)
    df = spark.createDataFrame(
        [("2024-01-06 05:00:00",), ("2024-03-31T02:00:00+01:00",), ("2024-01-06T01:00:00Z",),
         ("06/01/2024 10:00",), (None,), ("2024-02-30 00:00:00",), ("2024-01-06 5:00:00",)],
        "v string",
    )
    got = [r[0] for r in df.select(parse_utc_time("v")).collect()]
    assert got == [
        dt.datetime(2024, 1, 6, 5), dt.datetime(2024, 3, 31, 1), dt.datetime(2024, 1, 6, 1),
        None, None, None, None,
    ]


def test_latest_line_wins_and_counts_repeats(spark):
    use_utc(spark)
    later = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = _export(spark, [
        dict(file_name="a/mix-2024-hourly.csv", line_no=2, volume_kwh=10.0),
        dict(file_name="a/mix-2024-hourly.csv", line_no=2, volume_kwh=10.0),
        dict(file_name="a/mix-2024-hourly-rev1.csv", line_no=5, volume_kwh=12.0, loaded_at=later),
        dict(file_name="a/mix-2024-hourly.csv", line_no=3, volume_kwh=float("nan"),
             emissionfactor=float("nan"), validfrom="2024-01-06 01:00:00"),
        dict(file_name="a/mix-2024-hourly.csv", line_no=4, validfrom="bad"),
        dict(file_name="a/gas-2024-hourly.csv", line_no=1, type_code=41),
        dict(file_name="a/solar-2024-daily.csv", line_no=1, type_code=2, granularity=6),
    ])
    lines = exports.typed_lines(rows, _codes(spark))
    got = {(r.time.hour): r for r in latest_readings(lines).collect()}
    assert got[0].volume == 12.0 and got[0].n_lines == 3
    assert got[1].volume is None and got[1].emissionfactor is None
    q = exports.quarantined_lines(lines).collect()
    assert [r.reason for r in q] == ["unparseable time"]


def test_file_patterns_do_not_mix_wind_and_seawind(spark):
    use_utc(spark)
    rows = _export(spark, [
        dict(file_name="p/wind-2024-hourly.csv", type_code=1),
        dict(file_name="p/seawind-2024-hourly.csv", type_code=17),
        dict(file_name="p/wind-2024-hourly-rev1.csv", type_code=1),
        dict(file_name="p/wind-hourly-forecast-20240106.csv", type_code=1, classification=1),
    ])
    hist = exports.scan_series_files(rows, _codes(spark), "land-wind").collect()
    assert [r.file_name for r in hist] == ["p/wind-2024-hourly.csv"]
    assert hist[0].emissionfactor is None
    fc = exports.scan_forecast_files(rows, _codes(spark), "land-wind").collect()
    assert [r.file_name for r in fc] == ["p/wind-hourly-forecast-20240106.csv"]


def test_station_header_found_by_names(spark):
    use_utc(spark)
    text = [
        "# preamble, with commas, YYYYMMDD, HH",
        "# YYYYMMDD = date of the record",
        "# STN,YYYYMMDD,   HH,   DD,    T",
        "",
        "  260,20240106,    1,  200,  -15",
        "  260,20240106,   24,  210,     ",
        "  260,20240229,    3,  210,   12",
        "  260,20240106,   25,  210,   12",
        "  260,2024016,    2,  210,   12",
        "",
    ]
    rows = [Row(line_id=i, station_id=260, file_name="f.txt", line_no=i + 1, line=t)
            for i, t in enumerate(text)]
    df = spark.createDataFrame(rows, STATION_LINES)
    got = sorted(stations.station_observations(df).collect())
    assert [(r.time, r.air_temperature) for r in got] == [
        (dt.datetime(2024, 1, 6, 0), -1.5),
        (dt.datetime(2024, 1, 6, 23), None),
        (dt.datetime(2024, 2, 29, 2), 1.2),
    ]
    assert stations.quarantined_station_lines(df).count() == 2


def test_weather_blocks(spark):
    use_utc(spark)
    issued = dt.datetime(2024, 1, 5, tzinfo=UTC)
    rows = [
        Row(block_id=1, location_id=7, latitude=0.0, longitude=0.0, model="m", variable="v",
            issued_at=issued, start_s=1704499200, end_s=1704510000, interval_s=3600,
            block_values=[1.5, 2.0, float("nan")]),
        Row(block_id=2, location_id=7, latitude=0.0, longitude=0.0, model="m", variable="v",
            issued_at=issued, start_s=1704499200, end_s=1704499200, interval_s=3600,
            block_values=[]),
        Row(block_id=3, location_id=7, latitude=0.0, longitude=0.0, model="m", variable="v",
            issued_at=issued, start_s=1704499200, end_s=1704510000, interval_s=3600,
            block_values=[9.0]),
    ]
    df = spark.createDataFrame(rows, WEATHER_BLOCKS)
    got = sorted(weather.hourly_weather(df).collect(), key=lambda r: r.time)
    assert [(r.time.hour, r.value) for r in got] == [(0, 1.5), (1, 2.0), (2, None)]
    assert [r.block_id for r in weather.quarantined_blocks(df).collect()] == [3]


def _page(members, last=None):
    body = {"hydra:member": members}
    if last is not None:
        body["hydra:view"] = {"hydra:last": f"/x?type=27&page={last}"}
    return json.dumps(body)


def test_feed_pages(spark):
    use_utc(spark)
    start, end = dt.date(2024, 1, 6), dt.date(2024, 1, 7)
    t = lambda i: dt.datetime(2024, 1, 6, 1, 0, i, tzinfo=UTC)
    m = lambda vf, vol, ef=0.3: {"validfrom": vf, "volume": vol, "emissionfactor": ef}
    base = dict(point_id=1, source="mix", is_forecast=False, start_date=start, end_date=end)
    rows = [
        Row(page_id=1, **base, page=1, status=429, fetched_at=t(0), body='{"code":429}'),
        Row(page_id=2, **base, page=1, status=200, fetched_at=t(1),
            body=_page([m("2024-01-06T00:00:00+00:00", 11500000),
                        m("2024-01-06T02:00:00+01:00", "11200000", None)], last=2)),
        Row(page_id=3, **base, page=2, status=200, fetched_at=t(2),
            body=_page([m("2024-01-07T00:00:00+00:00", 5)], last=2)),
        # a second window of another source lacks its page 2
        Row(page_id=4, **{**base, "source": "sun"}, page=1, status=200, fetched_at=t(3),
            body=_page([m("2024-01-06T00:00:00+00:00", 1)], last=2)),
        # a third window holds a null volume and is quarantined
        Row(page_id=5, **{**base, "source": "land-wind"}, page=1, status=200, fetched_at=t(4),
            body=_page([m("2024-01-06T00:00:00+00:00", None)])),
        # an empty single page without a last-page link
        Row(page_id=6, **{**base, "source": "sea-wind"}, page=1, status=200, fetched_at=t(5),
            body=_page([])),
    ]
    df = spark.createDataFrame(rows, FEED_PAGES)
    got = sorted(feed.feed_readings(df).collect(), key=lambda r: r.time)
    assert [(r.source, r.time, r.volume, r.emissionfactor) for r in got] == [
        ("mix", dt.datetime(2024, 1, 6, 0), 11500000.0, 0.3),
        ("mix", dt.datetime(2024, 1, 6, 1), 11200000.0, None),
    ]
    status = {r.source: r for r in feed.window_status(df).collect()}
    assert status["sun"].complete is False
    assert status["land-wind"].quarantined is True
    assert status["sea-wind"].complete is True and status["sea-wind"].n_pages == 1
    manifest = {(r.source, r.page): (r.landed, r.attempts) for r in feed.page_manifest(df).collect()}
    assert manifest[("mix", 1)] == (True, 2)
    assert manifest[("sun", 2)] == (False, 0)


def test_merge_prefers_later_stamp_and_export_on_ties(spark):
    use_utc(spark)
    stamp = dt.datetime(2024, 2, 1, tzinfo=UTC)
    key = dict(point_id=1, source="mix", is_forecast=False)
    hist = spark.createDataFrame(
        [Row(**key, time=T0, volume=1.0, emissionfactor=0.1, loaded_at=stamp),
         Row(**key, time=T0 + dt.timedelta(hours=1), volume=2.0, emissionfactor=0.2, loaded_at=stamp)],
        "point_id bigint, source string, is_forecast boolean, time timestamp_ntz, volume double, "
        "emissionfactor double, loaded_at timestamp",
    )
    upd = spark.createDataFrame(
        [Row(**key, time=T0, volume=9.0, emissionfactor=None, fetched_at=stamp, start_date=dt.date(2024, 1, 1)),
         Row(**key, time=T0 + dt.timedelta(hours=1), volume=8.0, emissionfactor=None,
             fetched_at=stamp + dt.timedelta(seconds=1), start_date=dt.date(2024, 1, 1))],
        "point_id bigint, source string, is_forecast boolean, time timestamp_ntz, volume double, "
        "emissionfactor double, fetched_at timestamp, start_date date",
    )
    got = sorted(merge_readings(hist, upd).collect(), key=lambda r: r.time)
    assert [(r.volume, r.emissionfactor, r.origin) for r in got] == [
        (1.0, 0.1, "export"), (8.0, None, "feed")
    ]
    again = merge_readings(hist, upd.unionByName(upd)).collect()
    assert sorted(again) == sorted(got)


def test_outer_align_multiplies_repeated_hours(spark):
    a = spark.createDataFrame([(1, T0, 1.0), (1, T0, 2.0)], "item_id long, time timestamp_ntz, a double")
    b = spark.createDataFrame([(1, T0, 5.0), (1, T0 + dt.timedelta(hours=1), 6.0)],
                              "item_id long, time timestamp_ntz, b double")
    rows = outer_align([a, b]).collect()
    assert len(rows) == 3
    assert sorted((r.a, r.b) for r in rows if r.time == T0) == [(1.0, 5.0), (2.0, 5.0)]


def test_regularize_and_fill(spark):
    h = lambda i: T0 + dt.timedelta(hours=i)
    df = spark.createDataFrame(
        [(1, h(0), None), (1, h(0), None), (1, h(2), 4.0), (1, h(2), 6.0), (1, h(4), 1.0)],
        "item_id long, time timestamp_ntz, emissionfactor double",
    )
    reg = sorted(series.regularize(df, ["emissionfactor"]).collect(), key=lambda r: r.time)
    assert [(r.emissionfactor, r.n_rows) for r in reg] == [
        (None, 2), (None, 0), (5.0, 2), (None, 0), (1.0, 1)
    ]
    filled = series.fill_missing(series.regularize(df, ["emissionfactor"]), ["emissionfactor"])
    got = sorted(filled.collect(), key=lambda r: r.time)
    assert [(r.emissionfactor, r.emissionfactor_filled) for r in got] == [
        (5.0, True), (5.0, True), (5.0, False), (5.0, True), (1.0, False)
    ]


def test_holdout_counts_rows_not_hours(spark):
    h = lambda i: T0 + dt.timedelta(hours=i)
    rows = [(1, h(i)) for i in range(0, 400, 2)] + [(2, h(i)) for i in range(100)]
    df = spark.createDataFrame(rows, "item_id long, time timestamp_ntz")
    split = series.holdout_split(df, 168).groupBy("item_id", "split").count().collect()
    got = {(r.item_id, r.split): r["count"] for r in split}
    assert got == {(1, "test"): 168, (1, "train"): 32, (2, "test"): 100}


def test_filter_time_range_is_half_open(spark, sf001):
    from wattcast.plans.ingest import filter_time_range

    got = filter_time_range(spark, sf001).agg(F.min("time"), F.max("time")).first()
    assert got[0] >= dt.datetime(2024, 12, 24)
    assert got[1] < dt.datetime(2024, 12, 31)


def test_pages_of_one_file_are_decoded_by_several_tasks(spark):
    """A file may hold very many pages that only one task can read; the bodies are made up."""
    pages = spark.range(64).coalesce(1).selectExpr(
        "id as page_id", "1L as point_id", "'sun' as source", "false as is_forecast", "date'2024-01-01' as start_date",
        "date'2024-01-02' as end_date", "int(id) as page", "200 as status", "timestamp'2024-01-03' as fetched_at", "'{\"hydra:member\": []}' as body",
    )
    found = feed.parsed_pages(pages)
    sizes = found.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 1
    assert sum(r["count"] for r in sizes) == 64
