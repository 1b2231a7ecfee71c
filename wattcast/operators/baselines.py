"""Seasonal-naive forecasts, backtest folds and their scores.

All baselines read one table, the filled history ``(item_id, time, t, y)``
from ``series.filled_history``. A forecast with cutoff ``c`` and season ``m``
repeats the last season before ``c``: hour ``c + k`` takes the filled value
at ``c - m + (k mod m)``. That is an equi-join of a generated horizon grid
with the history on ``(item_id, time)``; no series is collected anywhere.

Folds cut validation windows of one horizon back from each series' end:
fold ``k`` has cutoff ``c_k = L + 1h - k * horizon``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcast.functions.columns import hours_between, plus_hours

KEY = "item_id"

# Baseline models: name -> season length in hours (1 is the naive forecast).
BASELINE_SEASONS = {"naive": 1, "seasonal_24": 24, "seasonal_168": 168}


def final_cutoffs(bounds: DataFrame) -> DataFrame:
    """Cutoff after each series' last hour: ``(item_id, cutoff, first_time,
    first_value_time)``."""
    return bounds.select(
        KEY,
        plus_hours("last_time", 1).alias("cutoff"),
        "first_time",
        "first_value_time",
    )


def fold_cutoffs(bounds: DataFrame, n_folds: int = 3, horizon: int = 168) -> DataFrame:
    """``(item_id, fold, cutoff, ...)`` for folds with at least one horizon of
    grid hours before their cutoff."""
    folds = bounds.select(
        KEY,
        "first_time",
        "first_value_time",
        "last_time",
        F.explode(F.sequence(F.lit(1), F.lit(n_folds))).alias("fold"),
    )
    cutoff = F.timestamp_add(
        "HOUR", 1 - F.col("fold") * horizon, F.col("last_time")
    )
    folds = folds.withColumn("cutoff", cutoff)
    return folds.where(hours_between("cutoff", "first_time") >= horizon).select(
        KEY, "fold", "cutoff", "first_time", "first_value_time"
    )


def horizon_hours(cutoffs: DataFrame, horizon: int, keep: list[str]) -> DataFrame:
    """One row per cutoff and step ``k = 0..horizon-1`` with ``time = cutoff + k``."""
    return cutoffs.select(
        *keep,
        "cutoff",
        F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("k"),
    ).withColumn("time", plus_hours("cutoff", F.col("k")))


def seasonal_naive(
    history: DataFrame,
    cutoffs: DataFrame,
    m: int,
    horizon: int = 168,
    group: list[str] | None = None,
) -> DataFrame:
    """Repeat the last ``m`` filled hours before each cutoff over ``horizon``.

    ``cutoffs`` carries ``first_time`` and ``first_value_time``; a cutoff with
    fewer than ``m`` grid hours before it, or no value before it, gives no rows.
    Returns ``(group..., time, mean)``.
    """
    group = group or [KEY]
    ok = cutoffs.where(
        (hours_between("cutoff", "first_time") >= m)
        & (F.col("first_value_time") < F.col("cutoff"))
    )
    steps = horizon_hours(ok, horizon, group)
    src = F.timestamp_add("HOUR", F.pmod(F.col("k"), F.lit(m)) - m, F.col("cutoff"))
    steps = steps.withColumn("src_time", src)
    hist = history.select(KEY, F.col("time").alias("src_time"), F.col("y").alias("mean"))
    return steps.join(hist, [KEY, "src_time"]).select(*group, "time", "mean")


def validation_actuals(
    training: DataFrame, folds: DataFrame, horizon: int = 168
) -> DataFrame:
    """Every grid hour of every fold's validation window with its actual
    emission factor (NULL where absent)."""
    steps = horizon_hours(folds, horizon, [KEY, "fold"])
    actual = training.select(KEY, "time", F.col("emissionfactor").alias("actual"))
    return steps.join(actual, [KEY, "time"], "left").select(
        KEY, "fold", "cutoff", "time", "actual"
    )


def fold_scales(
    history: DataFrame, folds: DataFrame, season: int = 24
) -> DataFrame:
    """MASE scale per fold: mean ``|y_t - y_{t-season}|`` over the filled
    history before the fold's cutoff.

    The lagged difference is computed once per series; each fold then averages
    the differences before its cutoff (an equi-join on ``item_id`` with a
    cutoff filter, at most ``n_folds`` times the history).
    """
    w = Window.partitionBy(KEY).orderBy("time")
    diffs = history.select(
        KEY,
        "time",
        F.abs(F.col("y") - F.lag("y", season).over(w)).alias("d"),
    ).where(F.col("d").isNotNull())
    per_fold = diffs.join(folds.select(KEY, "fold", "cutoff"), KEY).where(
        F.col("time") < F.col("cutoff")
    )
    scales = per_fold.groupBy(KEY, "fold").agg(F.avg("d").alias("scale"))
    return folds.select(KEY, "fold").join(scales, [KEY, "fold"], "left")


def backtest_errors(
    history: DataFrame,
    training: DataFrame,
    bounds: DataFrame,
    models: dict[str, int] = BASELINE_SEASONS,
    n_folds: int = 3,
    horizon: int = 168,
) -> DataFrame:
    """Scored validation hours of every baseline model and fold:
    ``(item_id, model, fold, time, actual, forecast, e)``."""
    folds = fold_cutoffs(bounds, n_folds, horizon)
    actual = validation_actuals(training, folds, horizon).where(
        F.col("actual").isNotNull()
    )
    out = None
    for name, m in models.items():
        fc = seasonal_naive(history, folds, m, horizon, group=[KEY, "fold"])
        fc = fc.withColumn("model", F.lit(name))
        out = fc if out is None else out.unionByName(fc)
    scored = actual.join(out, [KEY, "fold", "time"])
    return scored.select(
        KEY,
        "model",
        "fold",
        "time",
        "actual",
        F.col("mean").alias("forecast"),
        (F.col("actual") - F.col("mean")).alias("e"),
    )


def per_series_scores(errors: DataFrame, scales: DataFrame) -> DataFrame:
    """``(item_id, model, fold, n_hours, mae, mase, sum_abs_e, sum_abs_y)``."""
    agg = errors.groupBy(KEY, "model", "fold").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.avg(F.abs("e")).alias("mae"),
        F.sum(F.abs("e")).alias("sum_abs_e"),
        F.sum(F.abs("actual")).alias("sum_abs_y"),
    )
    s = agg.join(scales, [KEY, "fold"], "left")
    mase = F.when(F.col("scale") > 0, F.col("mae") / F.col("scale"))
    return s.select(
        KEY,
        "model",
        "fold",
        "n_hours",
        "mae",
        mase.alias("mase"),
        "sum_abs_e",
        "sum_abs_y",
    )


def model_fold_scores(series_scores: DataFrame) -> DataFrame:
    """Per model and fold: scored hours, WAPE over all series, mean MASE."""
    agg = series_scores.groupBy("model", "fold").agg(
        F.sum("n_hours").alias("n_hours"),
        F.sum("sum_abs_e").alias("_e"),
        F.sum("sum_abs_y").alias("_y"),
        F.avg("mase").alias("mase"),
    )
    return agg.select(
        "model",
        F.col("fold").cast("int"),
        F.col("n_hours").cast("long"),
        F.when(F.col("_y") != 0, F.col("_e") / F.col("_y")).alias("wape"),
        "mase",
    )


def rank_by_loss(scores: DataFrame, loss_col: str = "mase") -> DataFrame:
    """Rank models by mean loss over folds (NULL losses last, ties by name)."""
    loss = scores.groupBy("model").agg(F.avg(loss_col).alias("loss"))
    w = Window.orderBy(F.col("loss").asc_nulls_last(), F.col("model").asc())
    ranked = loss.withColumn("rank_no", F.row_number().over(w).cast("int"))
    return ranked.withColumn("best", F.col("rank_no") == 1)


def best_model_per_series(series_scores: DataFrame) -> DataFrame:
    """Per series, the model with the lowest mean MAE over folds (ties by name)."""
    loss = series_scores.groupBy(KEY, "model").agg(
        F.avg("mae").alias("loss"), F.count(F.lit(1)).alias("n_folds")
    )
    w = Window.partitionBy(KEY).orderBy(F.col("loss").asc(), F.col("model").asc())
    return (
        loss.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(KEY, "model", "loss", "n_folds")
    )
