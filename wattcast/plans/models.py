"""Forecasting and backtesting jobs ``(spark, tables_dir)``.

All jobs start from the hourly training table. The filled history and the
per-series bounds are derived once per plan; folds reuse the same filled
history (see ``series.filled_history``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.operators import (
    baselines,
    evaluate,
    features,
    regression,
    rollups,
    series,
    smoothing,
)
from wattcast.functions.columns import hours_between
from wattcast.operators.baselines import BASELINE_SEASONS, KEY
from wattcast.operators.candidates import local_forecasts
from wattcast.plans.common import tables
from wattcast.plans.training import training_rows
from wattcast.session import cut_lineage, new_run_dir
from wattcast.sinks.tables import write_partitioned

HORIZON = 168
N_FOLDS = 3


class Inputs:
    """Training rows, per-series bounds and filled history of one job.

    Every model job reads the training table and the filled history several
    times (bounds, folds, actuals, one forecast per model); both are written
    once to the shared checkpoint folder so the raw lines are scanned once.
    They hold one row per area and hour, far fewer than the landed lines.
    """

    def __init__(self, training: DataFrame):
        self.training = cut_lineage(training)
        self.bounds = series.first_value_times(self.training)

    @cached_property
    def history(self) -> DataFrame:
        return cut_lineage(series.filled_history(self.training))


def inputs(spark: SparkSession, tables_dir: str) -> Inputs:
    return Inputs(training_rows(tables(spark, tables_dir)))


def _final(inp: Inputs) -> DataFrame:
    return baselines.final_cutoffs(inp.bounds)


def _folds(inp: Inputs) -> DataFrame:
    return baselines.fold_cutoffs(inp.bounds, N_FOLDS, HORIZON)


# ---------------------------------------------------------------- baselines


def forecast_seasonal_naive(spark: SparkSession, tables_dir: str, m: int = 24) -> DataFrame:
    """Next 168 hours per area repeating the last ``m`` filled hours."""
    inp = inputs(spark, tables_dir)
    return baselines.seasonal_naive(inp.history, _final(inp), m, HORIZON)


def zone_forecast_rollup(spark: SparkSession, tables_dir: str, m: int = 24) -> DataFrame:
    """Next-week emission-factor forecast per market zone.

    Each area's emission factor and total production are forecast with the
    seasonal-naive rule (season ``m``) from the same cutoff; per zone and hour
    the factor is the production-weighted mean over areas with both
    forecasts, as the measured zone factor is. Areas missing from
    ``grid_points`` are left out.
    """
    t = tables(spark, tables_dir)
    inp = Inputs(training_rows(t))
    cutoffs = _final(inp)
    volume_bounds = series.first_value_times(inp.training, "total_volume")
    volume_cutoffs = baselines.final_cutoffs(volume_bounds).select(
        KEY, "first_time", "first_value_time"
    )
    ef = baselines.seasonal_naive(inp.history, cutoffs, m, HORIZON)
    volume_history = cut_lineage(series.filled_history(inp.training, "total_volume"))
    vol = baselines.seasonal_naive(
        volume_history,
        cutoffs.drop("first_value_time").join(volume_cutoffs.drop("first_time"), KEY),
        m,
        HORIZON,
    ).withColumnRenamed("mean", "volume")
    rows = rollups.with_zone(ef.join(vol, [KEY, "time"]), t.grid_points)
    agg = rows.groupBy("zone", "time").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sum("volume").alias("total_volume"),
        F.sum(F.col("volume") * F.col("mean")).alias("_num"),
    )
    return agg.select(
        "zone",
        "time",
        "n_points",
        "total_volume",
        F.when(F.col("total_volume") != 0, F.col("_num") / F.col("total_volume")).alias(
            "emissionfactor"
        ),
    )


def backtest_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation windows of three folds per area with their actual values."""
    inp = inputs(spark, tables_dir)
    return baselines.validation_actuals(inp.training, _folds(inp), HORIZON).select(
        KEY, F.col("fold").cast("int"), "cutoff", "time", "actual"
    )


def _series_scores(inp: Inputs, models=BASELINE_SEASONS) -> DataFrame:
    errors = baselines.backtest_errors(
        inp.history, inp.training, inp.bounds, models, N_FOLDS, HORIZON
    )
    scales = baselines.fold_scales(inp.history, _folds(inp), 24)
    return baselines.per_series_scores(errors, scales)


def rolling_origin_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area, baseline model and fold: scored hours, MAE and MASE."""
    s = _series_scores(inputs(spark, tables_dir))
    return s.select(
        KEY, "model", F.col("fold").cast("int"), "n_hours", "mae", "mase"
    )


def score_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per baseline model and fold: scored hours, WAPE and mean MASE."""
    return baselines.model_fold_scores(_series_scores(inputs(spark, tables_dir)))


def rank_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline models ranked by mean MASE over folds."""
    return baselines.rank_by_loss(score_forecasts(spark, tables_dir)).select(
        "model", "loss", "rank_no", "best"
    )


def best_baseline_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area, the baseline with the lowest mean backtest MAE."""
    return baselines.best_model_per_series(_series_scores(inputs(spark, tables_dir)))


def _residuals(inp: Inputs, folds: DataFrame | None = None) -> DataFrame:
    """Seasonal-24 backtest residuals ``(item_id, fold, time, actual, forecast, e)``."""
    return baselines.backtest_errors(
        inp.history, inp.training, inp.bounds, {"seasonal_24": 24}, N_FOLDS, HORIZON
    )


def backtest_error_by_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute error and bias of each baseline model by lead hour
    (1 = the first hour after the cutoff) over all areas and folds: how
    forecast quality decays with the horizon."""
    inp = inputs(spark, tables_dir)
    errors = baselines.backtest_errors(
        inp.history, inp.training, inp.bounds, BASELINE_SEASONS, N_FOLDS, HORIZON
    )
    cutoffs = _folds(inp).select(KEY, "fold", "cutoff")
    lead = (hours_between("time", "cutoff") + 1).cast("int")
    return (
        errors.join(cutoffs, [KEY, "fold"])
        .groupBy("model", lead.alias("lead_hour"))
        .agg(
            F.count(F.lit(1)).alias("n_hours"),
            F.avg(F.abs("e")).alias("mae"),
            F.avg("e").alias("bias"),
        )
    )


def forecast_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal-naive forecast with residual quantiles 0.1..0.9 per area."""
    inp = inputs(spark, tables_dir)
    mean = baselines.seasonal_naive(inp.history, _final(inp), 24, HORIZON)
    q = evaluate.residual_quantiles(_residuals(inp))
    return evaluate.with_quantiles(mean, q)


def approx_residual_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate residual quantiles per area and level, with exact counts."""
    return evaluate.approx_residual_quantiles(_residuals(inputs(spark, tables_dir)))


def interval_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibration on the latest fold of intervals built from older folds."""
    res = _residuals(inputs(spark, tables_dir))
    q = evaluate.residual_quantiles(res.where(F.col("fold") >= 2))
    return evaluate.interval_scores(res.where(F.col("fold") == 1), q)


# ---------------------------------------------------------------- smoothing


def _series_final(inp: Inputs) -> DataFrame:
    return inp.history.select(KEY, "t", "y")


def forecast_ets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Additive damped-trend ETS with a daily season at fixed parameters."""
    inp = inputs(spark, tables_dir)
    return smoothing.ets_forecast(_series_final(inp), _final(inp), [KEY], HORIZON)


def forecast_theta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Theta method on seasonally adjusted values."""
    inp = inputs(spark, tables_dir)
    return smoothing.theta_forecast(_series_final(inp), _final(inp), [KEY], HORIZON)


def fit_ets_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area, ETS parameters from a grid by in-sample one-step error."""
    return smoothing.fit_ets(_series_final(inputs(spark, tables_dir)))


def fit_theta_alpha(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area, the Theta smoothing weight by in-sample one-step error."""
    return smoothing.fit_theta(_series_final(inputs(spark, tables_dir)))


# ---------------------------------------------------------------- regression


def lag_calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar fields, scaling and horizon lags on each area's hourly grid."""
    inp = inputs(spark, tables_dir)
    return features.lag_calendar(inp.training, HORIZON)


def _feature_rows(inp: Inputs) -> DataFrame:
    """Grid rows with lags and known covariates; fitting reads them in several
    passes, so they are materialised once."""
    lags = features.lag_calendar(inp.training, HORIZON)
    known = inp.training.select(KEY, "time", "volume_green", "weekend", "air_temperature")
    return cut_lineage(lags.join(known, [KEY, "time"], "left"))


def forecast_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled linear model of each area's final week from known covariates,
    hour of day and the one-week lag."""
    return regression.direct_forecast(_feature_rows(inputs(spark, tables_dir)), HORIZON)


def forecast_recursive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled one-step linear model rolled out over each area's final week."""
    inp = inputs(spark, tables_dir)
    grid = series.complete_grid(inp.training)
    return regression.recursive_forecast(grid, HORIZON)


def forecast_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted trees across areas for each area's final week."""
    return regression.boosted_trees_forecast(
        _feature_rows(inputs(spark, tables_dir)), HORIZON
    )


# ---------------------------------------------------------------- ensemble

ENSEMBLE_MODELS = ["ets", "naive", "seasonal_168", "seasonal_24", "theta"]


def _candidate_forecasts(
    inp: Inputs, cutoffs: DataFrame, group: list[str], models: list[str], how: str = "inner"
) -> DataFrame:
    """Forecasts of the candidates, one column per model.

    An inner join keeps hours that all of them forecast, a full one every hour.
    """
    frames = local_forecasts(inp.history, cutoffs, group, models, HORIZON)
    out = None
    for name in models:
        f = frames[name].withColumnRenamed("mean", name)
        out = f if out is None else out.join(f, [*group, "time"], how)
    return out


def ensemble_weights(inp: Inputs, rounds: int = 10) -> dict[str, float]:
    folds = _folds(inp)
    actual = baselines.validation_actuals(inp.training, folds, HORIZON).where(
        F.col("actual").isNotNull()
    )
    cands = _candidate_forecasts(inp, folds, [KEY, "fold"], ENSEMBLE_MODELS)
    scored = actual.join(cands, [KEY, "fold", "time"])
    return evaluate.greedy_ensemble(scored, ENSEMBLE_MODELS, rounds)


def ensemble_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ensemble weights chosen by greedy forward selection on backtest folds.

    Also writes each area's next-168-hour ensemble forecast to a new run folder.
    """
    inp = inputs(spark, tables_dir)
    weights = ensemble_weights(inp)
    publish_ensemble_forecast(inp, weights, new_run_dir(spark, "ensemble"))
    rows = [(m, float(w)) for m, w in sorted(weights.items())]
    return spark.createDataFrame(rows, "model string, weight double")


def publish_ensemble_forecast(inp: Inputs, weights: dict[str, float], out_dir: str) -> DataFrame:
    """Write each area's next-168-hour forecast; returns the written rows.

    It is the weighted mean of the chosen candidates that have a forecast for
    the area, so a short history leaves out candidates, not the area.
    """
    spark = inp.training.sparkSession
    chosen = {m: w for m, w in weights.items() if w > 0}
    cands = _candidate_forecasts(inp, _final(inp), [KEY], sorted(chosen), "full")
    total = sum(F.when(F.col(m).isNotNull(), w).otherwise(0.0) for m, w in chosen.items())
    value = sum(F.coalesce(F.col(m), F.lit(0.0)) * w for m, w in chosen.items())
    out = cands.select(KEY, "time", (value / total).alias("mean"))
    write_partitioned(out, out_dir, [KEY], single_file=True, order=["time"])
    return spark.read.schema(out.schema).parquet(out_dir).select(*out.columns)


def ensemble_next_week_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's next 168 hours as the weighted mean of the candidates chosen on backtests."""
    inp = inputs(spark, tables_dir)
    return publish_ensemble_forecast(inp, ensemble_weights(inp), new_run_dir(spark, "ensemble"))
