"""Exponential smoothing (additive, damped trend, daily season) and Theta.

Input series are ``(group..., t, y)`` with ``t = 1..n`` the hour index of the
filled history before the cutoff and ``time`` the matching hour.

Theta has a closed form: the seasonal indices are grouped means, the trend is
``regr_slope`` and the smoothed level after ``n`` steps is a geometrically
weighted sum, so it runs as plain aggregations in the JVM.

The ETS recursion and the grid searches over smoothing parameters have no
closed form. They run per series in ``groupBy(...).applyInPandas``: one series
(at most one row per hour of its span) is one pandas frame, and the search
over the parameter grid is vectorised with NumPy across all combinations at
once.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattcast.functions.columns import plus_hours
from wattcast.functions.shipping import ship_by_value

ship_by_value(__name__)

SEASON = 24

# Fixed parameters of the forecast and the grid searched when fitting.
ETS_DEFAULT = {"alpha": 0.2, "beta": 0.05, "gamma": 0.1, "phi": 0.98}
ETS_GRID = {
    "alpha": [0.05, 0.1, 0.2, 0.3, 0.5],
    "beta": [0.01, 0.05, 0.1],
    "gamma": [0.05, 0.1, 0.2],
    "phi": [0.9, 0.98],
}
THETA_ALPHA = 0.5
THETA_GRID = [round(0.05 * i, 2) for i in range(1, 20)]


# ---------------------------------------------------------------- ETS


def ets_states(y: np.ndarray, alpha, beta, gamma, phi, m: int = SEASON):
    """Run the recursion for one or many parameter sets at once.

    Parameters may be scalars or equal-length arrays. Returns the final level,
    trend, seasonal array ``s[1..n]`` (index 0 unused; shape ``(n + 1, k)``)
    and the in-sample sum of squared one-step errors.
    """
    alpha, beta, gamma, phi = (np.atleast_1d(np.asarray(p, float)) for p in (alpha, beta, gamma, phi))
    k = alpha.shape[0]
    n = len(y)
    s = np.zeros((n + 1, k))
    level = np.full(k, y[:m].mean())
    trend = np.zeros(k)
    s[1 : m + 1] = (y[:m] - y[:m].mean())[:, None]
    sse = np.zeros(k)
    for t in range(m + 1, n + 1):
        yt = y[t - 1]
        damped = phi * trend
        pred = level + damped + s[t - m]
        sse += (yt - pred) ** 2
        new_level = alpha * (yt - s[t - m]) + (1 - alpha) * (level + damped)
        trend = beta * (new_level - level) + (1 - beta) * damped
        s[t] = gamma * (yt - level - damped) + (1 - gamma) * s[t - m]
        level = new_level
    return level, trend, s, sse


def ets_final_state(y: np.ndarray, alpha: float, beta: float, gamma: float, phi: float,
                    m: int = SEASON):
    """The recursion for one parameter set with plain floats (much cheaper per
    step than one-element arrays). Returns level, trend and seasonal list
    ``s[1..n]`` (index 0 unused)."""
    values = y.tolist()
    n = len(values)
    level = sum(values[:m]) / m
    trend = 0.0
    s = [0.0] + [v - level for v in values[:m]] + [0.0] * (n - m)
    for t in range(m + 1, n + 1):
        yt = values[t - 1]
        damped = phi * trend
        prev_season = s[t - m]
        new_level = alpha * (yt - prev_season) + (1 - alpha) * (level + damped)
        trend = beta * (new_level - level) + (1 - beta) * damped
        s[t] = gamma * (yt - level - damped) + (1 - gamma) * prev_season
        level = new_level
    return level, trend, s


def ets_path(y: np.ndarray, horizon: int, alpha, beta, gamma, phi, m: int = SEASON):
    """Forecasts for steps ``h = 1..horizon`` after the last value."""
    n = len(y)
    level, trend, s = ets_final_state(y, alpha, beta, gamma, phi, m)
    h = np.arange(1, horizon + 1)
    damp = np.cumsum(phi ** h)
    j = n - np.mod(-h, m)
    return level + trend * damp + np.asarray(s)[j]


def _ets_forecast_fn(group: list[str], horizon: int, params: dict, m: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        y = pdf["y"].to_numpy(float)
        if len(y) < 2 * m:
            return pd.DataFrame(
                {**{g: pdf[g].iloc[:0] for g in group},
                 "step": pd.Series([], dtype="int64"), "mean": pd.Series([], dtype="float64")}
            )
        path = ets_path(y, horizon, **params, m=m)
        out = pd.DataFrame({"step": np.arange(1, horizon + 1), "mean": path})
        for g in group:
            out[g] = pdf[g].iloc[0]
        return out[[*group, "step", "mean"]]

    return fn


def ets_forecast(
    series: DataFrame,
    cutoffs: DataFrame,
    group: list[str],
    horizon: int = 168,
    params: dict | None = None,
    m: int = SEASON,
) -> DataFrame:
    """ETS forecasts ``(group..., time, mean)``; step ``h`` is ``cutoff + h - 1``.

    Series with fewer than ``2 m`` values give no rows.
    """
    params = params or ETS_DEFAULT
    schema = T.StructType(
        [*(series.schema[g] for g in group), T.StructField("step", T.LongType()),
         T.StructField("mean", T.DoubleType())]
    )
    out = (
        series.select(*group, "t", "y")
        .groupBy(*group)
        .applyInPandas(_ets_forecast_fn(group, horizon, params, m), schema)
    )
    return out.join(cutoffs.select(*group, "cutoff"), group).select(
        *group, plus_hours("cutoff", F.col("step") - 1).alias("time"), "mean"
    )


def _ets_fit_fn(key: str, m: int):
    combos = list(itertools.product(*ETS_GRID.values()))
    grid = np.array(combos)

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        y = pdf["y"].to_numpy(float)
        if len(y) < 2 * m:
            return pd.DataFrame(
                {key: pdf[key].iloc[:0],
                 **{c: pd.Series([], dtype="float64") for c in ("alpha", "beta", "gamma", "phi", "sse")}}
            )
        _, _, _, sse = ets_states(y, grid[:, 0], grid[:, 1], grid[:, 2], grid[:, 3], m)
        # ties go to the smaller alpha, then beta, gamma, phi: the grid is in
        # that lexicographic order and argmin returns the first minimum
        best = int(np.argmin(sse))
        a, b, g, p = combos[best]
        return pd.DataFrame(
            {key: [pdf[key].iloc[0]], "alpha": [a], "beta": [b], "gamma": [g],
             "phi": [p], "sse": [float(sse[best])]}
        )

    return fn


def fit_ets(series: DataFrame, key: str = "item_id", m: int = SEASON) -> DataFrame:
    """Per series, the grid parameters with the least in-sample squared
    one-step error."""
    schema = T.StructType(
        [series.schema[key]]
        + [T.StructField(c, T.DoubleType()) for c in ("alpha", "beta", "gamma", "phi", "sse")]
    )
    return series.select(key, "t", "y").groupBy(key).applyInPandas(
        _ets_fit_fn(key, m), schema
    )


# ---------------------------------------------------------------- Theta


def theta_adjusted(series: DataFrame, group: list[str], m: int = SEASON):
    """Seasonally adjusted values ``x_t`` and the seasonal indices.

    ``s_j`` is the mean of ``y_t`` over ``t mod m = j`` minus the series mean.
    Returns ``(adjusted, season)`` with ``adjusted = (group..., t, y, x, n)``
    and ``season = (group..., j, s)``.
    """
    stats = series.groupBy(*group).agg(
        F.avg("y").alias("ybar"), F.max("t").alias("n")
    )
    phase = F.pmod(F.col("t"), F.lit(m))
    season = (
        series.groupBy(*group, phase.alias("j"))
        .agg(F.avg("y").alias("sm"))
        .join(stats, group)
        .select(*group, "j", (F.col("sm") - F.col("ybar")).alias("s"), "n")
    )
    adjusted = series.withColumn("j", phase).join(season, [*group, "j"]).select(
        *group, "t", "y", (F.col("y") - F.col("s")).alias("x"), "n"
    )
    return adjusted, season


def theta_forecast(
    series: DataFrame,
    cutoffs: DataFrame,
    group: list[str],
    horizon: int = 168,
    alpha: float = THETA_ALPHA,
    m: int = SEASON,
) -> DataFrame:
    """Theta forecasts ``(group..., time, mean)`` as aggregations.

    Level after ``n`` steps of ``l_t = a x_t + (1 - a) l_{t-1}`` from
    ``l_1 = x_1`` is ``sum_t w_t x_t`` with ``w_1 = (1 - a)^(n-1)`` and
    ``w_t = a (1 - a)^(n-t)``.
    """
    adjusted, season = theta_adjusted(series, group, m)
    a = float(alpha)
    decay = F.pow(F.lit(1 - a), F.col("n") - F.col("t"))
    weight = F.when(F.col("t") == 1, decay).otherwise(F.lit(a) * decay)
    fit = adjusted.groupBy(*group).agg(
        F.max("n").alias("n"),
        F.regr_slope("x", "t").alias("b"),
        F.sum(weight * F.col("x")).alias("level"),
    ).where(F.col("n") >= 2 * m)
    steps = fit.select(
        *group, "n", "b", "level",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"),
    )
    trend_term = (F.col("b") / 2) * (
        (F.col("h") - 1) + 1 / a - F.pow(F.lit(1 - a), F.col("n")) / a
    )
    steps = steps.withColumn("j", F.pmod(F.col("n") + F.col("h"), F.lit(m)))
    out = steps.join(season.drop("n"), [*group, "j"]).join(
        cutoffs.select(*group, "cutoff"), group
    )
    return out.select(
        *group,
        plus_hours("cutoff", F.col("h") - 1).alias("time"),
        (F.col("level") + trend_term + F.col("s")).alias("mean"),
    )


def _theta_fit_fn(key: str):
    alphas = np.array(THETA_GRID)

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf.sort_values("t")["x"].to_numpy(float)
        level = np.full(len(alphas), x[0])
        sse = np.zeros(len(alphas))
        for xt in x[1:]:
            sse += (xt - level) ** 2
            level = alphas * xt + (1 - alphas) * level
        best = int(np.argmin(sse))  # first minimum: the smaller alpha wins ties
        return pd.DataFrame(
            {key: [pdf[key].iloc[0]], "alpha": [float(alphas[best])], "sse": [float(sse[best])]}
        )

    return fn


def fit_theta(series: DataFrame, key: str = "item_id", m: int = SEASON) -> DataFrame:
    """Per series, the Theta smoothing weight with the least in-sample squared
    one-step error on the adjusted values."""
    adjusted, _ = theta_adjusted(series, [key], m)
    adjusted = adjusted.where(F.col("n") >= 2 * m)
    schema = T.StructType(
        [series.schema[key], T.StructField("alpha", T.DoubleType()),
         T.StructField("sse", T.DoubleType())]
    )
    return adjusted.select(key, "t", "x").groupBy(key).applyInPandas(
        _theta_fit_fn(key), schema
    )
