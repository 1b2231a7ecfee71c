"""Training-table jobs: alignment, regular grids, filling and the holdout.

``training_rows`` is the hourly table every model job starts from: actual
readings of the four sources side by side, the area's station temperature,
the weekend flag and the renewable totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.operators import align, past_runs, series
from wattcast.plans.common import export_readings, tables
from wattcast.session import cut_lineage, new_run_dir, prepare_session
from wattcast.sinks.tables import read_back, write_partitioned
from wattcast.sources import exports
from wattcast.sources.files import raw_series_files, raw_series_lines, station_lines_from_files
from wattcast.sources.stations import station_observations
from wattcast.sources.tables import Tables
from wattcast.sources.weather import temperature_blocks

VALUE_COLUMNS = [
    "total_volume",
    "emissionfactor",
    "volume_sun",
    "volume_land_wind",
    "volume_sea_wind",
]


def training_rows(t: Tables) -> DataFrame:
    return align.training_table(
        export_readings(t), station_observations(t.station_lines), t.grid_points
    )


def build_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly training rows per area, written partitioned by area to a new run
    folder; returns the written table."""
    out = new_run_dir(spark, "training")
    land_training_table(spark, tables_dir, out)
    return read_back(spark, out, training_rows(tables(spark, tables_dir)))


def land_training_table(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the training table partitioned by area."""
    write_partitioned(
        training_rows(tables(spark, tables_dir)), out_dir, ["item_id"], single_file=True
    )


def _history_file_frames(t: Tables) -> DataFrame:
    def frame(source, columns):
        lines = exports.scan_series_files(t.export_rows, t.source_types, source)
        return lines.selectExpr("point_id AS item_id", "time", *columns)

    return align.outer_align(
        [
            frame("mix", ["volume AS total_volume", "emissionfactor"]),
            frame("sun", ["volume AS volume_sun"]),
            frame("land-wind", ["volume AS volume_land_wind"]),
            frame("sea-wind", ["volume AS volume_sea_wind"]),
        ]
    )


def align_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four history sources of each area joined on the hour with full
    outer joins; repeated hours multiply rows, as merging the files does."""
    return _history_file_frames(tables(spark, tables_dir)).select(
        "item_id", "time", *VALUE_COLUMNS
    )


def align_forecast_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's sun, land-wind and sea-wind forecast files joined on the hour."""
    t = tables(spark, tables_dir)

    def frame(source, column):
        lines = exports.scan_forecast_files(t.export_rows, t.source_types, source)
        return lines.selectExpr("point_id AS item_id", "time", f"volume AS {column}")

    return align.outer_align(
        [
            frame("sun", "volume_sun"),
            frame("land-wind", "volume_land_wind"),
            frame("sea-wind", "volume_sea_wind"),
        ]
    ).select("item_id", "time", "volume_sun", "volume_land_wind", "volume_sea_wind")


def regularize_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned history on one row per hour, repeats averaged, gaps empty."""
    return series.regularize(align_history(spark, tables_dir), VALUE_COLUMNS)


def training_table_from_folder(
    spark: SparkSession, folder: str, source_types: DataFrame, grid_points: DataFrame, out_dir: str
) -> DataFrame:
    """Build the training table from raw files as they are downloaded.

    ``folder`` holds export CSV files in ``<area id>/`` and station text files
    in ``<station id>/`` folders. Each area gets every hour from its first to
    its last; repeated lines are averaged. The table is written to
    ``out_dir/table``, and the CSV files left out, with the reason, to
    ``out_dir/left_out``. Returns the written table.
    """
    prepare_session(spark)
    files = raw_series_files(spark, folder, source_types)
    source = F.col("source")
    lines = raw_series_lines(files).select(
        "item_id",
        "time",
        F.when(source == "mix", F.col("volume")).alias("total_volume"),
        "emissionfactor",
        *[F.when(source == s, F.col("volume")).alias(c) for s, c in exports.VALUE_COLUMN.items()],
    )
    hours = series.regularize(lines, VALUE_COLUMNS)
    observed = station_observations(station_lines_from_files(spark, folder, by_folder=True))
    table = align.with_temperature(hours, observed, grid_points)
    table.write.parquet(f"{out_dir}/table")
    files.where("reason is not null").select("file_name", "reason").write.parquet(f"{out_dir}/left_out")
    return spark.read.schema(table.schema).parquet(f"{out_dir}/table")


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular series filled forward, then leading gaps backward."""
    reg = regularize_series(spark, tables_dir).drop("n_rows")
    return series.fill_missing(reg, VALUE_COLUMNS).select(
        "item_id", "time", *VALUE_COLUMNS, "emissionfactor_filled"
    )


def forecast_input_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past runs with the covariates known at their date and the emission factor that followed.

    The forecaster predicts from forecast production and weather; these rows
    let it train on the same. What landed after a run date changes none of its rows.
    """
    t = tables(spark, tables_dir)
    mix = export_readings(t).where("source = 'mix' and not is_forecast and emissionfactor is not null")
    factors = cut_lineage(mix.select(F.col("point_id").alias("item_id"), "time", "emissionfactor"))
    return past_runs.run_rows(t.export_rows, t.source_types, temperature_blocks(t.weather_blocks), t.grid_points, factors)


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's last 168 training rows marked 'test', the rest 'train'."""
    return series.holdout_split(training_rows(tables(spark, tables_dir)), 168)
