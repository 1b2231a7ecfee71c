"""The saved forecaster: several models ranked on backtests, stored, loaded and applied as one.

Candidates are a linear model over all areas ("direct": green production,
weekend, air temperature, hour of day and the factor one week earlier) and
models of an area's own past: exponential smoothing, Theta and the last day or
week repeated. Each forecasts the final weeks of the training rows from what
was known before them. The model with the lowest mean scaled error forecasts
every hour it can; an hour that it can't, such as one without covariates,
goes to the next in rank.

Quantiles come from the errors of those backtest forecasts at the same lead
hour, added to the mean, so they never cross.

A stored forecaster is a folder with ``spec.json`` (one line of JSON text with
the specification, the ranking and the linear model's weights) and ``errors``
(Parquet, error quantiles by lead hour). Both are written and read through
Spark, so any shared file system works. Models of an area's own past hold no
state: they are run on the history given with each forecast.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.functions.columns import hours_between
from wattcast.operators import baselines, evaluate, pooled, series
from wattcast.operators.candidates import known_history, local_forecasts
from wattcast.operators.regression import DIRECT_FEATURES, complete_cases, model_rows, with_indicators
from wattcast.session import cut_lineage

KEY = "item_id"
DIRECT, WEEK_AGO = "direct", "seasonal_168"
CANDIDATES = (DIRECT, "ets", WEEK_AGO, "seasonal_24", "theta")
TERMS = ["intercept", *DIRECT_FEATURES]


@dataclass(frozen=True)
class ForecastSpec:
    """What the forecaster predicts, from which columns, and which candidates it may use."""

    target: str = "emissionfactor"
    known_covariates: tuple = ("volume_green", "weekend", "air_temperature")
    horizon: int = 168
    freq: str = "1h"
    n_folds: int = 3
    candidates: tuple = CANDIDATES
    excluded: tuple = ()

    @property
    def models(self) -> list[str]:
        unknown = {*self.candidates, *self.excluded} - {*CANDIDATES}
        left = [x for x in self.candidates if x not in self.excluded]
        if unknown or not left:
            raise ValueError(f"unknown models: {sorted(unknown)}" if unknown else "every model is excluded")
        return left


def linear_forecast(future: DataFrame, week_ago: DataFrame, group: list[str], mean: Column) -> DataFrame:
    """``(group..., time, mean)`` for hours with every feature; the lag is the week before the cutoff, repeated."""
    lag = week_ago.select(*group, "time", F.col("mean").alias("ef_lag168"))
    rows = with_indicators(future.join(lag, [*group, "time"])).withColumn("intercept", F.lit(1.0))
    return complete_cases(rows, TERMS).select(*group, "time", mean.alias("mean"))


def weighted(weights: dict[str, float]) -> Column:
    return sum((F.lit(w) * F.col(x) for x, w in weights.items()), F.lit(0.0))


def by_rank(forecasts: dict[str, DataFrame], ranking: list[str], group: list[str]) -> DataFrame:
    """``(group..., time, model, mean)`` of the first model in rank that has a forecast for the hour."""
    every = None
    for rank, name in enumerate(ranking):
        if name in forecasts:
            rows = forecasts[name].select(*group, "time", F.struct(F.lit(rank).alias("rank"), F.lit(name).alias("model"), "mean").alias("w"))
            every = rows if every is None else every.unionAll(rows)
    best = every.where("w.mean is not null").groupBy(*group, "time").agg(F.min("w").alias("w"))
    return best.select(*group, "time", "w.model", "w.mean")


class Forecaster:
    def __init__(self, spec: ForecastSpec, losses: dict[str, float | None], weights: dict[str, float], errors: DataFrame):
        """``losses`` holds the candidates' backtest errors, best first; ``weights`` those of the linear model."""
        self.spec, self.losses, self.weights, self.errors = spec, losses, weights, errors

    # ------------------------------------------------------------ fitting

    @classmethod
    def fit(cls, rows: DataFrame, spec: ForecastSpec = ForecastSpec()) -> Forecaster:
        """Rank the candidates on the final weeks of ``rows`` (hourly training rows) and fit the linear one on all."""
        models, group = spec.models, [KEY, "fold"]
        bounds = series.first_value_times(rows)
        history = cut_lineage(series.filled_history(rows))
        folds = cut_lineage(baselines.fold_cutoffs(bounds, spec.n_folds, spec.horizon))
        forecasts = local_forecasts(history, folds, group, [x for x in models if x != DIRECT], spec.horizon)
        weights: dict[str, float] = {}
        if DIRECT in models:
            by_fold = cls._fold_weights(rows, folds)
            weights = by_fold.pop(0, {})
            if by_fold:
                week_ago = forecasts.get(WEEK_AGO)
                if week_ago is None:
                    week_ago = local_forecasts(history, folds, group, [WEEK_AGO], spec.horizon)[WEEK_AGO]
                hours = baselines.horizon_hours(folds, spec.horizon, group).select(*group, "time")
                future = hours.join(rows.select(KEY, "time", *spec.known_covariates), [KEY, "time"])
                mean = F.coalesce(*[F.when(F.col("fold") == fold, weighted(w)) for fold, w in by_fold.items()])
                forecasts[DIRECT] = linear_forecast(future, week_ago, group, mean)

        actual = baselines.validation_actuals(rows, folds, spec.horizon).where("actual is not null")
        scored = None
        for name, forecast in forecasts.items():
            found = actual.join(forecast, [*group, "time"]).select("*", F.lit(name).alias("model"), (F.col("actual") - F.col("mean")).alias("e"))
            scored = found if scored is None else scored.unionByName(found)
        scored = cut_lineage(scored)
        scores = baselines.per_series_scores(scored, baselines.fold_scales(history, folds))
        ranked = baselines.rank_by_loss(baselines.model_fold_scores(scores)).orderBy("rank_no").collect()
        losses = {r["model"]: r["loss"] for r in ranked} | {x: None for x in models if x not in {r["model"] for r in ranked}}

        rank = F.create_map(*[F.lit(x) for pair in zip(losses, range(len(losses))) for x in pair])
        best = scored.groupBy(*group, "cutoff", "time").agg(F.min(F.struct(rank[F.col("model")].alias("rank"), "e")).alias("w"))
        best = best.select(hours_between("time", "cutoff").cast("int").alias("lead_hour"), "w.e")
        return cls(spec, losses, weights, cut_lineage(evaluate.residual_quantiles(best, ["lead_hour"])))

    @staticmethod
    def _fold_weights(rows: DataFrame, folds: DataFrame) -> dict[int, dict[str, float]]:
        """The linear model's weights for each fold, from rows before its cutoff, and for all rows as fold 0."""
        columns = [*TERMS, "emissionfactor"]
        known = complete_cases(model_rows(rows), columns).select(KEY, "time", *columns)
        before = known.join(folds.select(KEY, "fold", "cutoff"), KEY).where("time < cutoff")
        every = known.select(F.lit(0).alias("fold"), *columns).unionByName(before.select("fold", *columns))
        sums = pooled.product_sums(every, "fold", columns)
        return {k: dict(zip(TERMS, pooled.coefficients(x, columns, TERMS, "emissionfactor").tolist(), strict=True)) for k, x in sums.items()}

    # ------------------------------------------------------------ storage

    def save(self, path: str) -> None:
        text = json.dumps({"spec": asdict(self.spec), "losses": self.losses, "weights": self.weights})
        spark = self.errors.sparkSession
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/spec.json")
        self.errors.write.mode("overwrite").parquet(f"{path}/errors")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forecaster:
        raw = json.loads(spark.read.text(f"{path}/spec.json").first()["value"])
        spec = ForecastSpec(**{k: tuple(v) if isinstance(v, list) else v for k, v in raw["spec"].items()})
        return cls(spec, raw["losses"], raw["weights"], spark.read.parquet(f"{path}/errors"))

    # ------------------------------------------------------------ predicting

    def predict(self, future: DataFrame, rows: DataFrame, cutoffs: DataFrame, horizon: int | None = None) -> DataFrame:
        """``item_id``, ``time``, ``model``, ``mean`` and quantiles for each row of ``future`` that a model can forecast.

        ``future`` has ``item_id``, ``time`` and the known covariates, ``rows``
        past values (``item_id``, ``time``, ``emissionfactor``) and ``cutoffs``
        the hour at which each series' forecast begins. ``item_id`` may name
        anything that has one past, such as a request. Leads beyond those
        backtested take the quantiles of the last.
        """
        horizon = horizon or self.spec.horizon
        history, starts = known_history(rows, cutoffs)
        history, starts = cut_lineage(history), cut_lineage(starts)
        forecasts = local_forecasts(history, starts, [KEY], [x for x in self.losses if x != DIRECT], horizon)
        if self.weights:
            week_ago = forecasts.get(WEEK_AGO)
            if week_ago is None:
                week_ago = local_forecasts(history, starts, [KEY], [WEEK_AGO], horizon)[WEEK_AGO]
            forecasts[DIRECT] = linear_forecast(future, week_ago, [KEY], weighted(self.weights))
        best = by_rank(forecasts, list(self.losses), [KEY])
        lead = F.least(hours_between("time", "cutoff"), F.lit(self.spec.horizon - 1)).cast("int")
        hours = future.select(KEY, "time").join(cutoffs.select(KEY, "cutoff"), KEY).select(KEY, "time", lead.alias("lead_hour"))
        found = hours.join(best, [KEY, "time"]).join(F.broadcast(self.errors.select("lead_hour", "r")), "lead_hour", "left")
        quantiles = [(F.col("mean") + F.col("r")[i]).alias(c) for i, c in enumerate(evaluate.QUANTILE_COLUMNS)]
        return found.select(KEY, "time", "model", "mean", *quantiles)
