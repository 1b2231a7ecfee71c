"""Experiments on how to train the forecaster: how often, on which covariates, on which inputs.

Each compares many linear models of the forecaster's kind, all fitted from
sums of products that one pass over the rows gives (``operators/pooled.py``).
"""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.functions.columns import plus_hours
from wattcast.operators import baselines, pooled, series
from wattcast.operators.regression import DIRECT_FEATURES, HOUR_INDICATORS, complete_cases, model_rows, with_indicators
from wattcast.plans.common import tables
from wattcast.plans.training import forecast_input_training_set, training_rows
from wattcast.session import cut_lineage

KEY = "item_id"
TARGET = "emissionfactor"
HORIZON, N_FOLDS = 168, 3
TERMS = ["intercept", *DIRECT_FEATURES]
WEEK = dt.timedelta(days=7)

GREEN, PARTS = ["volume_green"], ["volume_sun", "volume_land_wind", "volume_sea_wind"]
COVARIATE_SETS = {
    "green": GREEN,
    "parts": PARTS,
    "green+temperature": [*GREEN, "air_temperature"],
    "parts+temperature": [*PARTS, "air_temperature"],
}


def forecaster_age_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of a model trained until each Monday in each later week, by its age in weeks.

    A model knows the rows before its Monday only; the first has a week's worth of them at least.
    """
    training = cut_lineage(training_rows(tables(spark, tables_dir)))  # read for the hours, their grid and its bounds
    rows = complete_cases(model_rows(training), [TARGET, *TERMS])
    monday = F.date_sub(F.to_date("time"), F.weekday("time"))
    rows = cut_lineage(rows.select(monday.alias("scored_week"), *TERMS, TARGET))
    columns = [*TERMS, TARGET]
    sums = pooled.product_sums(rows, "scored_week", columns)
    models = {}
    if sums:
        weeks = [min(sums) + k * WEEK for k in range((max(sums) - min(sums)) // WEEK + 1)]
        # A week without rows adds nothing, but a model is trained on its Monday too.
        totals = accumulate(sums.get(week, 0) for week in weeks)
        for until, total in zip(weeks[1:], totals):
            if total[0, 0] >= HORIZON:  # the intercept's product counts the rows
                models[until] = pooled.coefficients(total, columns, TERMS, TARGET)
    by_week = {week: {str(until): m for until, m in models.items() if until <= week} for week in sums}
    errors = pooled.error_sums(rows, "scored_week", TERMS, TARGET, by_week)
    return errors.select(
        F.to_date("model").alias("trained_until"),
        "scored_week",
        F.expr("int(datediff(scored_week, date(model)) div 7)").alias("age_weeks"),
        "n_hours",
        (F.col("abs_error") / F.col("n_hours")).alias("mae"),
        (F.col("error") / F.col("n_hours")).alias("bias"),
    )


def compare_covariate_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest error with total green production or its parts, with and without temperature.

    All sets are fitted and scored on the same hours, those with every covariate.
    """
    training = cut_lineage(training_rows(tables(spark, tables_dir)))
    folds = baselines.fold_cutoffs(series.first_value_times(training), N_FOLDS, HORIZON)
    shared = ["intercept", "weekend_num", "ef_lag168", *HOUR_INDICATORS]
    terms = [*shared, *GREEN, *PARTS, "air_temperature"]
    columns = [*terms, TARGET]
    rows = complete_cases(model_rows(training), columns)
    # The few folds of an area go with each of its rows.
    rows = rows.join(folds.select(KEY, "fold", "cutoff"), KEY).where(F.col("time") < plus_hours("cutoff", HORIZON))
    rows = cut_lineage(rows.select("fold", (F.col("time") < F.col("cutoff")).alias("before"), *columns))
    sums = pooled.product_sums(rows.where("before"), "fold", columns)
    models = {}
    for fold, total in sums.items():
        for name, covariates in COVARIATE_SETS.items():
            own = [*shared, *covariates]
            found = dict(zip(own, pooled.coefficients(total, columns, own, TARGET), strict=True))
            models.setdefault(fold, {})[name] = pooled.weights(found, terms)
    errors = pooled.error_sums(rows.where("not before"), "fold", terms, TARGET, models)
    return errors.select(
        F.col("model").alias("covariates"),
        F.col("fold").cast("int").alias("fold"),
        "n_hours",
        (F.col("abs_error") / F.col("n_hours")).alias("mae"),
        F.when(F.col("abs_actual") != 0, F.col("abs_error") / F.col("abs_actual")).alias("wape"),
    )


def compare_training_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error by month and lead day of a model trained on measured inputs and of one trained on forecast inputs.

    Both predict from forecast inputs. Each month's models know the hours before it only.
    """
    runs = forecast_input_training_set(spark, tables_dir)
    measured = training_rows(tables(spark, tables_dir)).select(
        KEY, "time", F.col("volume_green").alias("measured_green"), F.col("air_temperature").alias("measured_temperature")
    )
    rows = with_indicators(runs.join(measured, [KEY, "time"])).withColumn("intercept", F.lit(1.0))
    columns = [*TERMS, "measured_green", "measured_temperature", TARGET]
    month = lambda column: F.trunc(F.to_date(column), "month")
    rows = cut_lineage(complete_cases(rows, columns).select(
        month("time").alias("month"), month("run_date").alias("run_month"),
        F.floor(F.col("lead_hour") / 24).cast("int").alias("lead_day"), *columns,
    ))
    sums = pooled.product_sums(rows, "month", columns)
    inputs = {"forecast": TERMS, "measured": [{"volume_green": "measured_green", "air_temperature": "measured_temperature"}.get(x, x) for x in TERMS]}
    models = {}
    for first in [r["run_month"] for r in rows.select("run_month").distinct().collect()]:  # one date a month
        total = sum((x for when, x in sums.items() if when < first), 0)
        if not isinstance(total, int) and total[0, 0] >= HORIZON:
            models[first] = {name: pooled.coefficients(total, columns, own, TARGET) for name, own in inputs.items()}
    # A month's rows are scored apart for each lead day.
    keyed = rows.withColumn("place", F.concat_ws(" ", "run_month", "lead_day"))
    by_place = {f"{first} {day}": m for first, m in models.items() for day in range(HORIZON // 24)}
    errors = pooled.error_sums(keyed, "place", TERMS, TARGET, by_place)
    mae = lambda name: F.max(F.when(F.col("model") == name, F.col("abs_error") / F.col("n_hours")))
    place = F.split("place", " ")
    return errors.groupBy(F.to_date(place[0]).alias("month"), place[1].cast("int").alias("lead_day")).agg(
        F.max("n_hours").alias("n_hours"), mae("measured").alias("mae_measured"), mae("forecast").alias("mae_forecast")
    )
