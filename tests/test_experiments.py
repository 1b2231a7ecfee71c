"""Experiments on training the forecaster against models fitted one by one with NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests import brute
from tests.frames import assert_same_rows, duck
from wattcast.plans import experiments, training, training_sql

H = pd.Timedelta(hours=1)
HOURS = [f"h{h}" for h in range(1, 24)]
DIRECT = ["volume_green", "weekend", "air_temperature", "ef_lag168", *HOURS]


def model_frame(rows: pd.DataFrame) -> pd.DataFrame:
    hours = {f"h{h}": (rows["time"].dt.hour == h).astype(float) for h in range(1, 24)}
    return rows.assign(weekend=rows["weekend"].astype(float), **hours)


def design(rows: pd.DataFrame, columns: list[str]) -> np.ndarray:
    return np.column_stack([np.ones(len(rows)), rows[columns].to_numpy(float)])


def fitted(rows: pd.DataFrame, columns: list[str]) -> np.ndarray:
    return np.linalg.lstsq(design(rows, columns), rows["emissionfactor"].to_numpy(float), rcond=None)[0]


@pytest.fixture(scope="module")
def tables(data_root):
    """The folder, its training table with the factor a week earlier, and the past runs."""
    tables_dir = f"{data_root}/sf0.01"
    rows, runs = (duck(x, tables_dir) for x in (training_sql.BUILD_TRAINING_TABLE, training_sql.FORECAST_INPUT_TRAINING_SET))
    rows["time"], runs["time"], runs["run_date"] = (pd.to_datetime(x) for x in (rows["time"], runs["time"], runs["run_date"]))
    earlier = rows[["item_id", "time", "emissionfactor"]].assign(time=rows["time"] + 168 * H)
    return tables_dir, model_frame(rows.merge(earlier.rename(columns={"emissionfactor": "ef_lag168"}), "left", ["item_id", "time"])), runs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_past_runs_match_reference_sql(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    assert_same_rows(training.forecast_input_training_set(spark, tables_dir), duck(training_sql.FORECAST_INPUT_TRAINING_SET, tables_dir))


def test_model_age(spark, tables):
    tables_dir, rows, _ = tables
    rows = rows.dropna(subset=["emissionfactor", *DIRECT])
    week = rows["time"].dt.normalize() - pd.to_timedelta(rows["time"].dt.weekday, unit="D")
    expected = []
    for until in pd.date_range(week.min(), week.max(), freq="7D"):
        known = rows[rows["time"] < until]
        if len(known) < 168:
            continue
        beta = fitted(known, DIRECT)
        for scored, part in rows[week >= until].groupby(week):
            e = design(part, DIRECT) @ beta - part["emissionfactor"]
            expected.append((until.date(), scored.date(), (scored - until).days // 7, len(part), e.abs().mean(), e.mean()))
    columns = ["trained_until", "scored_week", "age_weeks", "n_hours", "mae", "bias"]
    assert len(expected) > 100
    assert_same_rows(experiments.forecaster_age_backtest(spark, tables_dir), pd.DataFrame(expected, columns=columns), rtol=1e-5, atol=1e-7)


def test_covariate_sets(spark, tables):
    tables_dir, rows, _ = tables
    shared, parts = ["weekend", "ef_lag168", *HOURS], ["volume_sun", "volume_land_wind", "volume_sea_wind"]
    sets = {"green": ["volume_green"], "parts": parts, "green+temperature": ["volume_green", "air_temperature"], "parts+temperature": [*parts, "air_temperature"]}
    folds = brute.folds(rows)
    rows = rows.dropna(subset=["emissionfactor", *shared, "volume_green", *parts, "air_temperature"])
    expected = []
    for fold in (1, 2, 3):
        cutoff = rows["item_id"].map({item: c for item, found in folds.items() for k, c in found if k == fold})
        before, inside = rows[rows["time"] < cutoff], rows[(rows["time"] >= cutoff) & (rows["time"] < cutoff + 168 * H)]
        for name, own in sets.items():
            e = (design(inside, [*shared, *own]) @ fitted(before, [*shared, *own]) - inside["emissionfactor"]).abs()
            expected.append((name, fold, len(inside), e.mean(), e.sum() / inside["emissionfactor"].abs().sum()))
    columns = ["covariates", "fold", "n_hours", "mae", "wape"]
    assert_same_rows(experiments.compare_covariate_sets(spark, tables_dir), pd.DataFrame(expected, columns=columns), rtol=1e-5, atol=1e-7)


def test_training_inputs(spark, tables):
    tables_dir, rows, runs = tables
    measured = rows[["item_id", "time", "volume_green", "air_temperature"]]
    both = model_frame(runs.merge(measured, on=["item_id", "time"], suffixes=("", "_measured"))).dropna()
    swapped = both.assign(volume_green=both["volume_green_measured"], air_temperature=both["air_temperature_measured"])
    expected = []
    for month, part in both.groupby(both["run_date"].dt.to_period("M").dt.start_time):
        before = both["time"] < month
        if before.sum() < 168:
            continue
        models = [fitted(x[before], DIRECT) for x in (swapped, both)]
        for day, hours in part.groupby(part["lead_hour"] // 24):
            errors = [(design(hours, DIRECT) @ beta - hours["emissionfactor"]).abs().mean() for beta in models]
            expected.append((month.date(), day, len(hours), *errors))
    columns = ["month", "lead_day", "n_hours", "mae_measured", "mae_forecast"]
    assert len(expected) > 10
    assert_same_rows(experiments.compare_training_inputs(spark, tables_dir), pd.DataFrame(expected, columns=columns), rtol=1e-5, atol=1e-7)


def test_later_landings_leave_past_runs_alone(spark, data_root, scratch_dir):
    """Forecast lines and model runs that land after a run date change none of its rows."""
    source = f"{data_root}/sf0.001"
    names = ("export_rows", "source_types", "weather_blocks", "grid_points", "station_lines")
    frames = {name: spark.read.parquet(f"{source}/{name}.parquet") for name in names}
    before = training.forecast_input_training_set(spark, source).toPandas()
    late = frames["export_rows"].where("classification = 1").selectExpr(
        "* except (volume_kwh, loaded_at, line_no)", "volume_kwh * 2 as volume_kwh", "loaded_at + interval 90 days as loaded_at", "line_no + 1000 as line_no"
    )
    frames["export_rows"] = frames["export_rows"].unionByName(late)
    for name, frame in frames.items():
        frame.write.parquet(f"{scratch_dir}/{name}.parquet")
    assert len(before) > 0
    assert_same_rows(training.forecast_input_training_set(spark, scratch_dir), before)


def test_too_few_rows_for_any_model(spark, sf0001):
    assert experiments.compare_training_inputs(spark, sf0001).count() == 0
