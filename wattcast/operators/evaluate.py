"""Quantile forecasts from backtest residuals, calibration and ensembles.

Residual quantiles use the exact ``percentile`` aggregate (linear
interpolation between order statistics) per series: a series has at most
``n_folds * horizon`` residuals. ``percentile_approx`` gives the sketch-based
version with a stated rank error for populations too large to hold exactly.

Ensemble selection is greedy forward selection with replacement. Each round
is one aggregation over the cached table of scored backtest hours that
returns one loss per candidate; the driver keeps only the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.session import cut_lineage

KEY = "item_id"
QUANTILES = [round(0.1 * i, 1) for i in range(1, 10)]
QUANTILE_COLUMNS = [f"q{int(round(q * 100))}" for q in QUANTILES]


def residual_quantiles(errors: DataFrame, group: list[str] | None = None) -> DataFrame:
    """``(group..., r)`` with ``r`` the array of residual quantiles 0.1..0.9."""
    group = group or [KEY]
    return errors.groupBy(*group).agg(
        F.percentile("e", QUANTILES).alias("r"), F.count(F.lit(1)).alias("n")
    )


def with_quantiles(forecast: DataFrame, quantiles: DataFrame) -> DataFrame:
    """Add ``q10..q90 = mean + r_q``; NULL for series without residuals."""
    j = forecast.join(quantiles.select(KEY, "r"), KEY, "left")
    return j.select(
        KEY,
        "time",
        "mean",
        *[(F.col("mean") + F.col("r")[i]).alias(c) for i, c in enumerate(QUANTILE_COLUMNS)],
    )


def approx_residual_quantiles(errors: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per series and quantile level, an approximate residual quantile
    (rank error at most ``N / accuracy``) and the exact count ``n``."""
    agg = errors.groupBy(KEY).agg(
        F.percentile_approx("e", QUANTILES, accuracy).alias("r"),
        F.count(F.lit(1)).alias("n"),
    )
    levels = F.array(*[F.lit(q) for q in QUANTILES])
    return agg.select(
        KEY,
        F.posexplode(levels).alias("i", "q"),
        "r",
        "n",
    ).select(KEY, "q", F.col("r")[F.col("i")].alias("residual"), "n")


def pinball(y, qhat, q: float):
    diff = y - qhat
    return F.greatest(F.lit(q) * diff, F.lit(q - 1) * diff)


def interval_scores(fold_forecast: DataFrame, quantiles: DataFrame) -> DataFrame:
    """Coverage of [q10, q90] and weighted quantile loss per series.

    ``fold_forecast`` holds scored hours ``(item_id, time, actual, forecast)``;
    ``quantiles`` holds residual quantiles ``(item_id, r)``; series without
    residuals are left out.
    """
    j = fold_forecast.join(quantiles.select(KEY, "r"), KEY)
    y = F.col("actual")
    qcols = {q: F.col("forecast") + F.col("r")[i] for i, q in enumerate(QUANTILES)}
    inside = (qcols[0.1] <= y) & (y <= qcols[0.9])
    agg = j.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.avg(inside.cast("double")).alias("coverage"),
        F.sum(F.abs(y)).alias("_den"),
        *[F.sum(pinball(y, qcols[q], q)).alias(f"_p{i}") for i, q in enumerate(QUANTILES)],
    )
    wql = sum(F.col(f"_p{i}") for i in range(len(QUANTILES))) * 2 / len(QUANTILES)
    return agg.select(
        KEY,
        "n_hours",
        "coverage",
        F.when(F.col("_den") != 0, wql / F.col("_den")).alias("wql"),
    )


def greedy_ensemble(scored: DataFrame, models: list[str], rounds: int = 10) -> dict[str, float]:
    """Weights by greedy forward selection with replacement.

    ``scored`` has one column per model with its forecast and ``actual``; in
    each round the candidate whose addition gives the lowest sum of absolute
    errors of the plain mean of the bag is added (ties to the lowest name).
    """
    table = cut_lineage(scored.select("actual", *models))
    counts = {m: 0 for m in models}
    for k in range(rounds):
        bag = sum((F.lit(float(c)) * F.col(m) for m, c in counts.items() if c), F.lit(0.0))
        losses = table.agg(
            *[
                F.sum(F.abs(F.col("actual") - (bag + F.col(m)) / (k + 1))).alias(m)
                for m in models
            ]
        ).first()
        best = min(models, key=lambda m: (losses[m] if losses[m] is not None else float("inf"), m))
        counts[best] += 1
    return {m: c / rounds for m, c in counts.items()}
