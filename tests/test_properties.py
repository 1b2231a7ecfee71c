"""Properties: row order and file layout do not matter, areas do not affect
each other in per-area models, and later actuals never change a forecast."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from wattcast.operators import baselines
from wattcast.plans import ingest, models, training

OTHER_TABLES = [
    "source_types", "grid_points", "feed_pages", "station_lines", "weather_blocks",
    "forecast_requests",
]


def tables_copy(src: str, dst: str, export_rows: pa.Table) -> str:
    """A tables folder with ``export_rows`` replaced and the rest linked."""
    os.makedirs(dst, exist_ok=True)
    for name in OTHER_TABLES:
        os.symlink(f"{src}/{name}.parquet", f"{dst}/{name}.parquet")
    pq.write_table(export_rows, f"{dst}/export_rows.parquet", row_group_size=997)
    return dst


def test_row_order_and_layout_do_not_matter(spark, sf001, scratch_dir):
    t = pq.read_table(f"{sf001}/export_rows.parquet")
    order = np.random.default_rng(7).permutation(t.num_rows)
    shuffled = tables_copy(sf001, f"{scratch_dir}/shuffled", t.take(pa.array(order)))
    for job in (ingest.ingest_export_rows, training.build_training_table):
        assert_same_rows(job(spark, shuffled), job(spark, sf001).toPandas())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        got = models.forecast_seasonal_naive(spark, shuffled)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(got, models.forecast_seasonal_naive(spark, sf001).toPandas())


def test_areas_do_not_affect_each_other(spark, sf001, scratch_dir):
    t = pq.read_table(f"{sf001}/export_rows.parquet")
    points = sorted(set(t.column("point_id").to_pylist()))
    keep = points[::2]
    subset = t.filter(pc.is_in(t.column("point_id"), value_set=pa.array(keep)))
    part = tables_copy(sf001, f"{scratch_dir}/subset", subset)
    for job in (models.forecast_seasonal_naive, models.forecast_ets, models.forecast_theta,
                models.fit_theta_alpha):
        full = job(spark, sf001).where(F.col("item_id").isin(keep))
        assert_same_rows(job(spark, part), full.toPandas(), rtol=1e-9)


def test_later_actuals_do_not_change_backtest_forecasts(spark, sf001, scratch_dir):
    t = pq.read_table(f"{sf001}/export_rows.parquet")
    inp = models.inputs(spark, sf001)
    folds = baselines.fold_cutoffs(inp.bounds, 3, 168)
    first_cut = {r.item_id: r.cutoff for r in folds.where("fold = 3").collect()}
    # raise every emission factor at or after each area's earliest cutoff
    df = t.to_pandas()
    times = df["validfrom"].str.slice(0, 19).str.replace("T", " ")
    when = np.array([first_cut.get(p) for p in df["point_id"]], dtype="datetime64[us]")
    stamp = pd.to_datetime(times, format="%Y-%m-%d %H:%M:%S", errors="coerce").to_numpy(
        dtype="datetime64[us]"
    )
    late = (~np.isnat(when)) & (~np.isnat(stamp)) & (stamp >= when)
    df.loc[late, "emissionfactor"] = df.loc[late, "emissionfactor"] + 0.5
    changed = tables_copy(sf001, f"{scratch_dir}/later", pa.Table.from_pandas(df, schema=t.schema))

    def fold_forecasts(tables_dir):
        # fold 3 is the fold whose cutoff precedes every changed hour
        i = models.inputs(spark, tables_dir)
        errors = baselines.backtest_errors(i.history, i.training, i.bounds)
        return errors.where("fold = 3").select("item_id", "model", "fold", "time", "forecast")

    assert late.sum() > 0
    assert_same_rows(fold_forecasts(changed), fold_forecasts(sf001).toPandas())
