"""The saved forecaster: held-out accuracy, exact round trip and publishing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wattcast.operators.forecaster import Forecaster, ForecastSpec
from wattcast.plans import forecasting, models
from wattcast.plans.common import tables


def test_forecaster_beats_seasonal_naive_on_held_out_week(spark, sf001):
    scores = forecasting.holdout_validation(spark, sf001).toPandas()
    assert len(scores) > 0
    assert (scores["n_hours"] > 0).all()
    total = (scores["mae"] * scores["n_hours"]).sum() / scores["n_hours"].sum()
    naive = (scores["naive_mae"] * scores["n_hours"]).sum() / scores["n_hours"].sum()
    assert total < naive


def test_saved_model_predicts_exactly_as_before(spark, sf001):
    rows = forecasting.model_roundtrip(spark, sf001)
    assert rows.count() > 0
    assert rows.where(~F.col("same")).count() == 0


def test_train_forecaster_reports_every_coefficient(spark, sf001):
    coef = forecasting.train_forecaster(spark, sf001).collect()
    assert [r.term for r in coef][:5] == [
        "intercept", "volume_green", "weekend_num", "air_temperature", "ef_lag168"
    ]
    assert len(coef) == 28


def test_published_quantiles_are_ordered_and_cover_every_hour(spark, sf001):
    out = forecasting.publish_forecast(spark, sf001).toPandas()
    q = out[[f"q{i}0" for i in range(1, 10)]].to_numpy()
    assert (q[:, 1:] >= q[:, :-1] - 1e-12).all()
    per_request = out.groupby("request_id").size()
    assert (per_request == 168).all() and len(per_request) > 0


def test_boosted_trees_forecast_final_week(spark, sf001):
    fc = models.forecast_boosted_trees(spark, sf001)
    direct = models.forecast_direct(spark, sf001)
    assert fc.count() > 0
    assert fc.join(direct, ["item_id", "time"], "left_anti").count() == 0
    lo, hi = fc.agg(F.min("mean"), F.max("mean")).first()
    assert 0 <= lo <= hi < 2


def test_best_model_is_chosen_and_can_be_excluded(spark, sf001, scratch_dir):
    ranked = forecasting.rank_forecasters(spark, sf001).toPandas()
    assert ranked["loss"].is_monotonic_increasing and ranked["best"].tolist() == [True] + [False] * 4
    winner, second = ranked["model"][:2]
    saved = Forecaster.load(spark, ranked["model_path"][0])
    assert list(saved.losses) == ranked["model"].tolist()

    other, marked = forecasting.fit_forecaster(tables(spark, sf001), ForecastSpec(excluded=(winner,)))
    assert winner not in other.losses and next(iter(other.losses)) == second
    made_by = {r["model"] for r in forecasting.held_out_forecast(other, marked).select("model").distinct().collect()}
    assert winner not in made_by and second in made_by
    with pytest.raises(ValueError):
        ForecastSpec(excluded=("no such model",)).models


def test_error_quantiles_by_lead_cover_the_held_out_week(spark, sf001):
    found = forecasting.calibrate_forecaster(spark, sf001).toPandas().sort_values("lead_hour")
    assert found["lead_hour"].tolist() == list(range(168))
    q = found[[f"q{i}0" for i in range(1, 10)]].to_numpy()
    assert (q[:, 1:] >= q[:, :-1]).all() and (found["n_errors"] > 0).all()
    coverage = (found["coverage"] * found["n_held_out"]).sum() / found["n_held_out"].sum()
    assert 0.6 < coverage < 0.95
