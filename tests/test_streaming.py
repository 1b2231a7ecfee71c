"""Streaming jobs end equal to their batch counterparts, in any batching."""

from __future__ import annotations

import datetime as dt
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from wattcast.functions.columns import plus_hours
from wattcast.operators.readings import latest_readings, wide_actuals
from wattcast.operators.rollups import zone_hourly
from wattcast.functions.columns import renewable_totals
from wattcast.plans import ingest
from wattcast.plans.common import tables
from wattcast.sources.exports import typed_lines
from wattcast.sources.feed import feed_readings
from wattcast.sources.tables import FEED_PAGES
from wattcast.streaming.exports import (
    ingest_export_stream,
    stale_series_stream,
    zone_totals_stream,
)
from wattcast.streaming.feed import feed_upsert_stream
from wattcast.streaming.scoring import score_stream


def split_table(src: str, out_dir: str, n: int, order_by: str, descending: bool) -> list[str]:
    """Write ``src`` as ``n`` files in arrival order; returns their paths."""
    t = pq.read_table(src)
    idx = pc.sort_indices(t, sort_keys=[(order_by, "descending" if descending else "ascending")])
    t = t.take(idx)
    os.makedirs(out_dir, exist_ok=True)
    bounds = np.linspace(0, t.num_rows, n + 1).astype(int)
    paths = []
    for i in range(n):
        p = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]), p)
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(p)
    return paths


def _readings_cols(df):
    return df.select(
        "point_id", "source", "is_forecast", "time", "volume", "emissionfactor",
        "loaded_at", "file_name", "n_lines",
    )


def test_export_stream_equals_batch_in_reverse_arrival(spark, sf001, scratch_dir):
    src = f"{scratch_dir}/landing"
    split_table(f"{sf001}/export_rows.parquet", src, 5, "loaded_at", descending=True)
    got = ingest_export_stream(spark, src, sf001, f"{scratch_dir}/run", 1)
    assert_same_rows(_readings_cols(got), ingest.ingest_export_rows(spark, sf001).toPandas())


def test_export_stream_resumes_after_stop(spark, sf001, scratch_dir):
    staged = f"{scratch_dir}/staged"
    paths = split_table(f"{sf001}/export_rows.parquet", staged, 6, "file_name", descending=False)
    src = f"{scratch_dir}/landing"
    os.makedirs(src)
    root = f"{scratch_dir}/run"
    for p in paths[:3]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    ingest_export_stream(spark, src, sf001, root, 2)
    for p in paths[3:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    got = ingest_export_stream(spark, src, sf001, root, 2)
    assert_same_rows(_readings_cols(got), ingest.ingest_export_rows(spark, sf001).toPandas())
    q = spark.read.parquet(f"{root}/quarantine")
    batch_q = ingest.export_quarantine(spark, sf001)
    assert q.count() == batch_q.count()


def test_zone_totals_stream(spark, sf001, scratch_dir):
    src = f"{scratch_dir}/landing"
    split_table(f"{sf001}/export_rows.parquet", src, 4, "loaded_at", descending=True)
    got = zone_totals_stream(spark, src, sf001, f"{scratch_dir}/run", 60, 1)
    t = tables(spark, sf001)
    lines = typed_lines(t.export_rows, t.source_types)
    limit = F.timestamp_add("DAY", F.lit(60), plus_hours("time", 1)).cast("timestamp")
    kept = lines.where(~(F.col("time").isNotNull() & (F.col("loaded_at") > limit)))
    rows = renewable_totals(wide_actuals(latest_readings(kept)))
    expected = zone_hourly(rows, t.grid_points)
    assert_same_rows(got.select(*expected.columns), expected.toPandas())


def test_stale_series_stream(spark, sf001, scratch_dir):
    src = f"{scratch_dir}/landing"
    split_table(f"{sf001}/export_rows.parquet", src, 3, "loaded_at", descending=False)
    got = stale_series_stream(spark, src, sf001, f"{scratch_dir}/run", 48, 1)
    r = ingest.ingest_export_rows(spark, sf001).where(~F.col("is_forecast")).toPandas()
    last = r.groupby(["point_id", "source"])["time"].max().reset_index(name="last_time")
    top = last["last_time"].max()
    stale = last[last["last_time"] < top - np.timedelta64(48, "h")].copy()
    stale["hours_behind"] = ((top - stale["last_time"]) / np.timedelta64(1, "h")).astype("int64")
    assert_same_rows(got, stale)


def test_feed_stream_equals_batch_merge(spark, sf001, scratch_dir):
    src = f"{scratch_dir}/landing"
    split_table(f"{sf001}/feed_pages.parquet", src, 7, "fetched_at", descending=False)
    got = feed_upsert_stream(spark, src, sf001, f"{scratch_dir}/run", 1)
    assert_same_rows(got, ingest.upsert_feed_readings(spark, sf001).toPandas())


def feed_page(page_id, day, hour, volumes, pages=None, page=1, start=1):
    """A made-up landing of one page: hourly volumes from 2 January 2024 on."""
    members = [{"point": 1, "type": 2, "validfrom": f"2024-01-02 {k:02d}:00:00", "volume": v} for k, v in volumes.items()]
    body = {"hydra:member": members} | ({"hydra:view": {"hydra:last": f"/x?a=1&page={pages}"}} if pages else {})
    window = (1, "sun", False, dt.date(2024, 1, start), dt.date(2024, 1, 8))
    return (page_id, *window, page, 200, dt.datetime(2024, 2, day, hour, tzinfo=dt.timezone.utc), json.dumps(body))


@pytest.mark.parametrize("case", ["turns bad", "turns bad and good again", "fewer pages later", "more pages later"])
def test_feed_stream_follows_windows_that_change(spark, sf0001, scratch_dir, case):
    """Landings that come one by one give what the batch merge gives for all of them."""
    older = feed_page(1, 1, 0, {0: 5, 1: 6}, start=2)
    good, bad = feed_page(2, 2, 0, {0: 7, 1: 8}), feed_page(3, 3, 0, {0: None, 1: 8})
    landings = {
        "turns bad": [older, good, bad],
        "turns bad and good again": [older, good, bad, feed_page(4, 4, 0, {1: 9})],
        "fewer pages later": [older, feed_page(2, 2, 0, {0: 7}, pages=2), feed_page(3, 3, 0, {0: 7})],
        "more pages later": [older, good, feed_page(3, 3, 0, {0: 7}, pages=2), feed_page(4, 4, 0, {1: 9}, pages=2, page=2)],
    }[case]
    for k in range(1, len(landings) + 1):
        spark.createDataFrame(landings[k - 1 : k], FEED_PAGES).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        got = feed_upsert_stream(spark, f"{scratch_dir}/landing", sf0001, f"{scratch_dir}/run", 1).where("origin = 'feed'")
        expected = feed_readings(spark.createDataFrame(landings[:k], FEED_PAGES))
        assert_same_rows(got.select("time", "volume"), expected.select("time", "volume").toPandas())


def test_corrected_actual_replaces_its_error(spark, scratch_dir):
    """Made-up forecasts of two hours, one of which gets its actual twice."""
    hour = dt.datetime(2024, 1, 1)
    rows = [(1, 2, hour.date(), hour + dt.timedelta(hours=k), 0.5) for k in range(2)]
    spark.createDataFrame(rows, "request_id long, item_id long, run_date date, time timestamp_ntz, mean double").write.parquet(f"{scratch_dir}/fc")
    for k, actual in ((0, 0.9), (1, 0.6), (0, 0.7)):
        row = [(2, hour + dt.timedelta(hours=k), actual)]
        spark.createDataFrame(row, "item_id long, time timestamp_ntz, actual double").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/actuals")
        score = score_stream(spark, f"{scratch_dir}/fc", f"{scratch_dir}/actuals", f"{scratch_dir}/run", 1).first()
    assert score["n_hours"] == 2 and abs(score["mae"] - 0.15) < 1e-9


def test_split_helper_keeps_rows(sf001, scratch_dir):
    paths = split_table(f"{sf001}/feed_pages.parquet", f"{scratch_dir}/x", 3, "fetched_at", False)
    total = sum(pq.read_metadata(p).num_rows for p in paths)
    assert total == pq.read_metadata(f"{sf001}/feed_pages.parquet").num_rows
    assert isinstance(pa.__version__, str)


def test_snapshot_rewrites_only_touched_partitions(spark, scratch_dir):
    import datetime as dt
    import glob

    from wattcast.streaming.snapshots import SnapshotTable, month_of

    schema = "k bigint, time timestamp_ntz, v double"
    jan, feb = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)
    table = SnapshotTable(spark, f"{scratch_dir}/snap", ["k", "time"], month_of("time"))
    table.write_version(spark.createDataFrame([(1, jan, 1.0), (2, feb, 2.0)], schema), 0)
    update = spark.createDataFrame([(2, feb, 3.0), (3, feb, 4.0)], schema)
    table.upsert(update, 1)
    table.upsert(update, 1)  # a replayed batch changes nothing
    got = sorted(tuple(r) for r in table.read().collect())
    assert got == [(1, jan, 1.0), (2, feb, 3.0), (3, feb, 4.0)]
    written = sorted(p.rsplit("=", 1)[1] for p in glob.glob(f"{scratch_dir}/snap/v_*1_*/_part=*"))
    assert written == ["202402", "202402"]


def test_export_streams_keep_no_growing_state(spark, sf0001, scratch_dir):
    """Spark would hold every reading in memory and save it again with each batch."""
    source = f"{scratch_dir}/landing"
    split_table(f"{sf0001}/export_rows.parquet", source, 2, "loaded_at", descending=True)
    for name, stream in (("readings", ingest_export_stream), ("totals", lambda *a: zone_totals_stream(*a[:4], 60, a[4]))):
        root = f"{scratch_dir}/{name}"
        assert stream(spark, source, sf0001, root, 1).count() > 0
        assert os.path.isdir(f"{root}/_checkpoints/readings") and not os.path.exists(f"{root}/_checkpoints/readings/state")
