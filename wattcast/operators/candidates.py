"""Forecasters that need nothing but a series' own past, run side by side from the same cutoffs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.functions.columns import plus_hours
from wattcast.operators import baselines, series, smoothing
from wattcast.operators.baselines import BASELINE_SEASONS, KEY


def local_forecasts(
    history: DataFrame, cutoffs: DataFrame, group: list[str], models: list[str], horizon: int = 168
) -> dict[str, DataFrame]:
    """``(group..., time, mean)`` of each model named ``ets``, ``theta`` or like a seasonal baseline.

    ``history`` is the filled history of ``series.filled_history``; what lies
    after a cutoff is not used.
    """
    known = history.join(cutoffs.select(*group, "cutoff"), KEY).where(F.col("time") < F.col("cutoff")).select(*group, "t", "y")
    smooth = {"ets": smoothing.ets_forecast, "theta": smoothing.theta_forecast}
    return {
        name: smooth[name](known, cutoffs, group, horizon)
        if name in smooth
        else baselines.seasonal_naive(history, cutoffs, BASELINE_SEASONS[name], horizon, group=group)
        for name in models
    }


def known_history(rows: DataFrame, cutoffs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each series' filled history up to the hour before its cutoff, and the cutoffs that forecasts start from.

    ``cutoffs`` has ``cutoff`` and, where the history is to begin at a given
    hour even if that has no value, ``start``.
    """
    past = rows.join(cutoffs.select(KEY, "cutoff"), KEY).where(F.col("time") < F.col("cutoff")).select(KEY, "time", "emissionfactor")
    ends = [plus_hours("cutoff", -1), *([F.col("start")] if "start" in cutoffs.columns else [])]
    for end in ends:
        past = past.unionByName(cutoffs.select(KEY, end.alias("time"), F.lit(None).cast("double").alias("emissionfactor")))
    past = past.groupBy(KEY, "time").agg(F.max("emissionfactor").alias("emissionfactor"))
    bounds = series.first_value_times(past).drop("last_time")
    return series.filled_history(past), cutoffs.select(KEY, "cutoff").join(bounds, KEY)
