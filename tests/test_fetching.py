"""Inputs of forecast requests from a made-up feed with faults of every kind."""

from __future__ import annotations

import datetime as dt
import json

from wattcast.functions.shipping import ship_by_value
from wattcast.plans.fetching import fetched_inputs, land_forecast_inputs
from wattcast.session import prepare_session
from wattcast.sources.tables import FORECAST_REQUESTS, GRID_POINTS, WEATHER_BLOCKS

ship_by_value(__name__)

DAY = dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc)


def feed(point_id, source, is_forecast, start_date, end_date, page, attempt):
    """Two hours a page, two pages for the mix; areas 2 to 4 have one fault each, and area 1 fails at first."""
    if attempt < 3 and point_id == 1 and source == "mix" and page == 2:
        return 503, "busy"
    if point_id == 2 and source == "sun" and is_forecast:
        return 500, "broken"
    hours = [start_date + dt.timedelta(0), start_date + dt.timedelta(0)]
    times = [f"{hours[k]} {2 * (page - 1) + k:02d}:00:00" for k in range(2)]
    if point_id == 4 and source == "land-wind":
        times[1] = times[0]
    volume = None if point_id == 3 and source == "sea-wind" else "7"
    members = [{"validfrom": t, "volume": volume if k else 5, "emissionfactor": 0.5} for k, t in enumerate(times)]
    last = {"hydra:view": {"hydra:last": "/x?a=1&page=2"}} if source == "mix" else {}
    return 200, json.dumps({"hydra:member": members} | last)


def made_up_requests(spark):
    asked = {"as_of": DAY, "requested_at": DAY, "horizon_hours": 30, "runup_days": 1}
    rows = [tuple({"request_id": 10 * k, "point_id": k, **asked}[f.name] for f in FORECAST_REQUESTS.fields) for k in range(1, 5)]
    return spark.createDataFrame(rows, FORECAST_REQUESTS)


def test_fetched_records_are_not_broadcast(spark, scratch_dir, capsys):
    """They grow with what the feed returns, and would pass through Spark's driver."""
    prepare_session(spark)
    empty = [spark.createDataFrame([], x) for x in (WEATHER_BLOCKS, GRID_POINTS)]
    # Files have a known size; tables made here have none and are never broadcast.
    made_up_requests(spark).write.parquet(f"{scratch_dir}/requests")
    fetched_inputs(spark.read.parquet(f"{scratch_dir}/requests"), feed, *empty)[0].explain()
    joins = [x for x in capsys.readouterr().out.splitlines() if "Join" in x and "end_date" in x]
    assert joins and all("SortMergeJoin" in x for x in joins)


def test_requests_get_all_inputs_or_a_reason(spark, scratch_dir):
    prepare_session(spark)
    empty = [spark.createDataFrame([], x) for x in (WEATHER_BLOCKS, GRID_POINTS)]
    found = land_forecast_inputs(made_up_requests(spark), feed, *empty, scratch_dir).collect()
    values = {(r["request_id"], r["is_forecast"], r["time"]): (r["total_volume"], r["emissionfactor"], r["volume_green"]) for r in found}
    before, start = dt.datetime(2024, 3, 9), dt.datetime(2024, 3, 10)
    hour = dt.timedelta(hours=1)
    assert values == {
        (10, False, before): (5.0, 0.5, 15.0),
        (10, False, before + hour): (7.0, 0.5, 21.0),
        (10, False, before + 2 * hour): (5.0, 0.5, None),
        (10, False, before + 3 * hour): (7.0, 0.5, None),
        (10, True, start): (None, None, 15.0),
        (10, True, start + hour): (None, None, 21.0),
    }
    failed = {r["request_id"]: r["reasons"] for r in spark.read.parquet(f"{scratch_dir}/failed").collect()}
    assert failed == {20: ["a page was never answered"], 30: ["a volume is missing or no number"], 40: ["an hour is given twice"]}
