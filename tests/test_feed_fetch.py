"""Fetching the paged feed: which windows are asked for, and how often."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from pathlib import Path

from wattcast.sources.feed_fetch import fetch_windows, request_windows


def test_each_page_is_fetched_once(spark, scratch_dir):
    calls = Path(scratch_dir) / f"calls-{uuid.uuid4().hex}"
    calls.mkdir()

    def fetch(point_id, source, is_forecast, start_date, end_date, page, attempt):
        (calls / f"{point_id}-{page}-{attempt}-{uuid.uuid4().hex}").touch()
        # Made up for the test: page 2 of point 1 fails at first.
        if (point_id, page, attempt) == (1, 2, 1):
            return 503, ""
        return 200, json.dumps({"hydra:member": [], "hydra:view": {"hydra:last": "/api/hourly-series?point=1&page=3"}})

    day = dt.date(2024, 1, 1)
    windows = spark.createDataFrame(
        [(1, "solar", False, day, day), (2, "solar", False, day, day)],
        "point_id long, source string, is_forecast boolean, start_date date, end_date date",
    )
    landed = fetch_windows(windows, fetch)
    assert landed.count() == 7
    got = sorted((r.point_id, r.page, r.attempt, r.status) for r in landed.collect())
    assert got == [(1, 1, 1, 200), (1, 2, 1, 503), (1, 2, 2, 200), (1, 3, 1, 200), (2, 1, 1, 200), (2, 2, 1, 200), (2, 3, 1, 200)]
    assert len(list(calls.iterdir())) == 7


def test_windows_follow_the_request(spark):
    requests = spark.createDataFrame(
        [(1, 7, dt.datetime(2024, 3, 10, 6), dt.datetime(2024, 3, 10, 7), 30, 400)],
        "request_id long, point_id long, as_of timestamp, requested_at timestamp, horizon_hours int, runup_days int",
    )
    found = {(r.is_forecast, r.start_date, r.end_date) for r in request_windows(requests).collect()}
    run = dt.date(2024, 3, 10)
    assert found == {(False, run - dt.timedelta(400), run), (True, run, dt.date(2024, 3, 12))}
