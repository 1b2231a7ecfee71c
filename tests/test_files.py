"""File sources: export CSVs and station text files read back into landed tables."""

from __future__ import annotations

import csv
import math
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from wattcast.plans import training
from wattcast.session import use_utc
from wattcast.sources.files import export_rows_from_csv, file_lines, station_lines_from_files
from wattcast.sources.stations import station_observations
from wattcast.sources.tables import read_table

ORDERS = [
    ["validfrom (UTC)", "volume (kWh)", "unused", "emissionfactor (kg CO2/kWh)"],
    ["emissionfactor (kg CO2/kWh)", "unused", "volume (kWh)", "validfrom (UTC)"],
]


def _text(v):
    if v is None:
        return ""
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return repr(v) if isinstance(v, float) else str(v)


def write_export_files(tables_dir: str, out_dir: str) -> None:
    """One CSV per landed file, one line per landed line (copies once);
    every other file orders its columns differently."""
    t = pq.read_table(f"{tables_dir}/export_rows.parquet").to_pandas()
    t = t.drop_duplicates(["file_name", "line_no"]).sort_values(["file_name", "line_no"])
    for i, (name, g) in enumerate(t.groupby("file_name")):
        header = ORDERS[i % 2]
        path = os.path.join(out_dir, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            w = csv.writer(fh)
            w.writerow(header)
            for r in g.itertuples(index=False):
                values = {
                    "validfrom (UTC)": _text(r.validfrom),
                    "volume (kWh)": _text(r.volume_kwh),
                    "emissionfactor (kg CO2/kWh)": _text(r.emissionfactor),
                    "unused": "a, quoted field",
                }
                w.writerow([values[h] for h in header])


def test_export_csv_files_read_back(spark, sf001, scratch_dir):
    use_utc(spark)
    write_export_files(sf001, scratch_dir)
    got = export_rows_from_csv(
        spark, scratch_dir, read_table(spark, sf001, "source_types"),
        read_table(spark, sf001, "grid_points"),
    )
    cols = ["point_id", "zone", "type_code", "granularity", "classification", "validfrom",
            "volume_kwh", "emissionfactor"]
    landed = read_table(spark, sf001, "export_rows").dropDuplicates(["file_name", "line_no"])
    assert_same_rows(
        got.withColumn("base", F.substring_index("file_name", "/", -1)).select("base", *cols),
        landed.withColumn("base", F.substring_index("file_name", "/", -1))
        .select("base", *cols)
        .toPandas(),
    )


def test_station_files_read_back(spark, sf001, scratch_dir):
    use_utc(spark)
    t = pq.read_table(f"{sf001}/station_lines.parquet").to_pandas().sort_values(
        ["file_name", "line_no"]
    )
    for name, g in t.groupby("file_name"):
        with open(os.path.join(scratch_dir, name), "w") as fh:
            fh.write("\n".join(g["line"]) + "\n")
    got = station_lines_from_files(spark, scratch_dir)
    landed = read_table(spark, sf001, "station_lines")
    cols = ["station_id", "file_name", "line_no", "line"]
    assert_same_rows(got.select(*cols), landed.select(*cols).toPandas())
    assert_same_rows(
        station_observations(got), station_observations(landed).toPandas()
    )


def test_long_file_is_numbered_across_parts(spark, scratch_dir):
    """Files read in many parts keep their line numbers, whatever the lengths of their lines."""
    texts = {f"{k}.txt": [f"line {k} {n} " + "x" * (n % 97) for n in range(900 * (k + 1))] for k in range(3)}
    for name, lines in texts.items():
        with open(os.path.join(scratch_dir, name), "w") as fh:
            fh.write("\n".join(lines) + "\n" * (name != "1.txt"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        found = file_lines(spark, scratch_dir).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["file_name"].rsplit("/", 1)[1], r["line_no"], r["line"]) for r in found) == [
        (name, n, line) for name, lines in texts.items() for n, line in enumerate(lines, 1)
    ]


def test_training_table_from_raw_folder(spark, scratch_dir):
    """Made-up files: columns in any order, repeated lines, an unknown area, and files to be left out."""
    files = {
        "7/mix-2024-hourly.csv": "emissionfactor (kg CO2/kWh),validfrom (UTC),volume (kWh)\n0.5,2024-01-06 00:00:00,10\n0.3,2024-01-06 00:00:00,30\n,2024-01-06 02:00:00,NaN\n",
        "7/solar-2024-hourly.csv": '"volume (kWh)",other,"validfrom (UTC)"\n4,"a, b",2024-01-06T01:00:00+00:00\n5,c,no time\n',
        "7/wind-2024-hourly.csv": "validfrom (UTC),volume (kWh)\n2024-01-06 01:00:00,1\n",
        "7/seawind-2024-hourly.csv": "validfrom (UTC),volume (kWh)\n2024-01-06 01:00:00,2\n",
        "8/wind-2024-hourly.csv": "validfrom (UTC),volume (kWh)\n2024-01-06 01:00:00,9\n",
        "7/solar-2024-daily.csv": "validfrom (UTC),volume (kWh)\n2024-01-06 00:00:00,99\n",
        "7/gas-2024-hourly.csv": "validfrom (UTC),volume (kWh)\n2024-01-06 00:00:00,99\n",
        "7/wind-2023-hourly.csv": "validfrom (UTC),amount\n2023-01-06 00:00:00,99\n",
        "north/wind-2024-hourly.csv": "validfrom (UTC),volume (kWh)\n2024-01-06 00:00:00,99\n",
        "3/obs.txt": "# made up\n# STN,YYYYMMDD,   HH,    T\n\n  3,20240106,    2,   15\n",
    }
    for name, text in files.items():
        path = os.path.join(scratch_dir, "raw", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(text)
    types = spark.createDataFrame([(27, "mix", "mix"), (2, "sun", "solar"), (1, "land-wind", "wind"), (17, "sea-wind", "seawind"), (35, "gas", "gas")], "type_code int, source string, file_prefix string")
    points = spark.createDataFrame([(7, 3)], "point_id long, station_id long")
    table = training.training_table_from_folder(spark, f"{scratch_dir}/raw", types, points, f"{scratch_dir}/out")
    rows = {(r["item_id"], r["time"].hour): tuple(r)[2:] for r in table.collect()}
    assert rows == {
        (7, 0): (20.0, 0.4, None, None, None, None, True, None, None),
        (7, 1): (None, None, 4.0, 1.0, 2.0, 1.5, True, 3.0, 7.0),
        (7, 2): (None, None, None, None, None, None, True, None, None),
        (8, 1): (None, None, None, 9.0, None, None, True, None, None),
    }
    left_out = {"/".join(r["file_name"].split("/")[-2:]): r["reason"] for r in spark.read.parquet(f"{scratch_dir}/out/left_out").collect()}
    assert set(left_out) == {"7/solar-2024-daily.csv", "7/gas-2024-hourly.csv", "7/wind-2023-hourly.csv", "north/wind-2024-hourly.csv"}
    assert left_out["7/wind-2023-hourly.csv"] == "column missing"
