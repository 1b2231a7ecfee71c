"""End-to-end jobs: train and save the forecaster, validate it on the held-out
week, check a save/load round trip, and publish forecasts for requests.

Training builds the hourly training table, holds out each area's last 168
rows, fits on the rest with the known covariates, and saves the model for
later forecast runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.functions.columns import hours_between
from wattcast.operators import evaluate, series
from wattcast.operators.forecaster import Forecaster, ForecastSpec
from wattcast.operators.requests import chosen_requests
from wattcast.plans.common import tables
from wattcast.plans.requests import RequestInputs
from wattcast.plans.training import training_rows
from wattcast.session import cut_lineage, new_run_dir
from wattcast.sinks.tables import write_partitioned
from wattcast.sources.tables import Tables

KEY = "item_id"
HOLDOUT_ROWS = 168


def _split_rows(t: Tables, before: dt.date | None = None) -> DataFrame:
    """Training rows with ``split``: each area's last rows are its test. ``before`` leaves out later hours."""
    training = training_rows(t)
    if before is not None:
        training = training.where(F.col("time") < F.lit(before).cast("timestamp_ntz"))
    # fitting and predicting both read these rows; materialise them once
    return cut_lineage(training.join(series.holdout_split(training, HOLDOUT_ROWS), [KEY, "time"]))


def fit_forecaster(
    t: Tables, spec: ForecastSpec = ForecastSpec(), before: dt.date | None = None
) -> tuple[Forecaster, DataFrame]:
    """The forecaster fitted on all but each area's last week, and the rows with their split."""
    marked = _split_rows(t, before)
    return Forecaster.fit(marked.where("split = 'train'").drop("split"), spec), marked


def train_and_save(
    spark: SparkSession,
    tables_dir: str,
    model_dir: str,
    before: dt.date | None = None,
    spec: ForecastSpec = ForecastSpec(),
) -> Forecaster:
    """Fit on all areas' training rows except the held-out week and save.

    With ``before`` the model knows nothing of that date and later."""
    model, _ = fit_forecaster(tables(spark, tables_dir), spec, before)
    model.save(model_dir)
    return model


def train_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the forecaster; returns its linear model's weights and its location."""
    model_dir = new_run_dir(spark, "forecaster")
    model = train_and_save(spark, tables_dir, model_dir)
    return spark.createDataFrame(
        [(term, value, model_dir) for term, value in model.weights.items()],
        "term string, coefficient double, model_path string",
    )


def rank_forecasters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the forecaster; returns its candidates by backtest error (mean MASE), best first."""
    model_dir = new_run_dir(spark, "forecaster")
    model = train_and_save(spark, tables_dir, model_dir)
    return spark.createDataFrame(
        [(name, loss, rank, rank == 1, model_dir) for rank, (name, loss) in enumerate(model.losses.items(), 1)],
        "model string, loss double, rank_no int, best boolean, model_path string",
    )


def held_out_forecast(model: Forecaster, marked: DataFrame) -> DataFrame:
    """The forecast of each area's held-out rows, made at the first of them, with ``cutoff`` and the actual factor."""
    test = marked.where("split = 'test'")
    cutoffs = test.groupBy(KEY).agg(F.min("time").alias("cutoff"))
    # Gaps among the held-out rows make their span longer than a week.
    span = test.join(cutoffs, KEY).agg(F.max(hours_between("time", "cutoff"))).first()[0]
    forecast = model.predict(test, marked.where("split = 'train'"), cutoffs, max(span or 0, HOLDOUT_ROWS - 1) + 1)
    return forecast.join(test.select(KEY, "time", "emissionfactor"), [KEY, "time"]).join(cutoffs, KEY)


def _week_ago(marked: DataFrame) -> DataFrame:
    """The last training week repeated over the held-out rows, as ``naive``."""
    test = marked.where("split = 'test'")
    cutoffs = test.groupBy(KEY).agg(F.min("time").alias("cutoff"))
    history = series.filled_history(marked.where("split = 'train'"))
    steps = test.select(KEY, "time").join(cutoffs, KEY)
    source = F.timestamp_add("HOUR", F.pmod(hours_between("time", "cutoff"), F.lit(168)) - 168, F.col("cutoff"))
    past = history.select(KEY, F.col("time").alias("src_time"), F.col("y").alias("naive"))
    return steps.withColumn("src_time", source).join(past, [KEY, "src_time"], "left").select(KEY, "time", "naive")


def holdout_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the forecaster on each area's held-out final rows.

    Returns per area the scored hours, MAE, WAPE and the MAE of the
    seasonal-naive forecast from the same cutoff, with the skill
    ``1 - mae / naive_mae``.
    """
    model, marked = fit_forecaster(tables(spark, tables_dir))
    scored = held_out_forecast(model, marked).join(_week_ago(marked), [KEY, "time"])
    scored = scored.where(F.col("emissionfactor").isNotNull())
    e = F.col("emissionfactor") - F.col("mean")
    naive_e = F.col("emissionfactor") - F.col("naive")
    agg = scored.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(F.abs(e)).alias("_e"),
        F.sum(F.abs("emissionfactor")).alias("_y"),
        F.avg(F.abs(naive_e)).alias("naive_mae"),
    )
    return agg.select(
        KEY,
        "n_hours",
        "mae",
        F.when(F.col("_y") != 0, F.col("_e") / F.col("_y")).alias("wape"),
        "naive_mae",
        F.when(F.col("naive_mae") > 0, 1 - F.col("mae") / F.col("naive_mae")).alias("skill"),
    )


def calibrate_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error quantiles of the saved forecaster by lead hour, and the share of the held-out week they cover.

    The quantiles come from backtests within the training rows and are stored
    with the forecaster. ``coverage`` is the share of held-out hours whose
    error lies between the lowest and the highest of them.
    """
    model, marked = fit_forecaster(tables(spark, tables_dir))
    path = new_run_dir(spark, "forecaster")
    model.save(path)
    errors = Forecaster.load(spark, path).errors
    held_out = held_out_forecast(model, marked).where(F.col("emissionfactor").isNotNull())
    lead = hours_between("time", "cutoff").cast("int")
    held_out = held_out.select(lead.alias("lead_hour"), (F.col("emissionfactor") - F.col("mean")).alias("e"))
    low, high = F.col("r")[0], F.col("r")[len(evaluate.QUANTILES) - 1]
    covered = held_out.join(F.broadcast(errors), "lead_hour").groupBy("lead_hour").agg(
        F.count(F.lit(1)).alias("n_held_out"), F.avg(((F.col("e") >= low) & (F.col("e") <= high)).cast("double")).alias("coverage")
    )
    return errors.join(covered, "lead_hour", "left").select(
        "lead_hour",
        F.col("n").alias("n_errors"),
        *[F.col("r")[i].alias(c) for i, c in enumerate(evaluate.QUANTILE_COLUMNS)],
        F.coalesce("n_held_out", F.lit(0)).alias("n_held_out"),
        "coverage",
    )


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save, load in a fresh object and predict the held-out rows with
    both; ``same`` is true where the loaded model reproduces every column."""
    model, marked = fit_forecaster(tables(spark, tables_dir))
    path = new_run_dir(spark, "forecaster")
    model.save(path)
    a, b = (held_out_forecast(x, marked).drop("cutoff", "emissionfactor") for x in (model, Forecaster.load(spark, path)))
    cols = [c for c in a.columns if c not in (KEY, "time")]
    j = a.join(
        b.select(KEY, "time", *[F.col(c).alias(f"loaded_{c}") for c in cols]),
        [KEY, "time"],
        "full",
    )
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"loaded_{c}"))
    return j.select(
        KEY, "time", F.col("mean"), F.col("loaded_mean"), same.alias("same")
    )


def forecast_requests_with_model(
    model: Forecaster, requests: DataFrame, runup: DataFrame, future: DataFrame
) -> DataFrame:
    """Mean and quantiles for every request hour: covariates from the
    request's forecast readings and weather, the past from its run-up."""
    request = lambda rows: rows.drop(KEY).withColumnRenamed("request_id", KEY)
    start = F.timestamp_add("HOUR", -24 * F.col("runup_days"), F.col("run_start"))
    cutoffs = request(requests).select(KEY, F.col("run_start").alias("cutoff"), start.alias("start"))
    horizon = requests.agg(F.max("horizon_hours")).first()[0]
    found = model.predict(request(future), request(runup), cutoffs, horizon).withColumnRenamed(KEY, "request_id")
    return found.join(requests.select("request_id", KEY, "run_date"), "request_id").select(
        "request_id", KEY, "run_date", *found.columns[1:]
    )


def publish_run(
    spark: SparkSession, tables_dir: str, model_dir: str, run_date: dt.date, out_dir: str
) -> DataFrame:
    """Forecast one run date with the model saved in ``model_dir``.

    Publishes forecast with quantiles, run-up and covariates per area for the
    requests of that date, replacing an earlier run of it. Returns the forecast.
    """
    t = tables(spark, tables_dir)
    chosen = cut_lineage(chosen_requests(t.forecast_requests).where(F.col("run_date") == F.lit(run_date)))
    run = RequestInputs(t, chosen)
    # Both are published and forecast from.
    runup, future = cut_lineage(run.runup()), cut_lineage(run.future())
    forecast = forecast_requests_with_model(Forecaster.load(spark, model_dir), chosen, runup, future)
    for name, rows in (("prediction", forecast), ("runup", runup), ("covariates", future)):
        write_partitioned(rows, f"{out_dir}/{name}", [KEY, "run_date"], single_file=True, order=["time"])
    written = spark.read.schema(forecast.schema).parquet(f"{out_dir}/prediction")
    return written.where(F.col("run_date") == F.lit(run_date)).select(*forecast.columns)


def publish_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest requested run: a model trained on hours before its date, saved, loaded and applied."""
    requests = chosen_requests(tables(spark, tables_dir).forecast_requests)
    run_date = requests.agg(F.max("run_date")).first()[0]
    root = new_run_dir(spark, "publish")
    train_and_save(spark, tables_dir, f"{root}/model", before=run_date)
    return publish_run(spark, tables_dir, f"{root}/model", run_date, root)
