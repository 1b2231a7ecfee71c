"""Reference SQL (DuckDB dialect) for the training-table jobs, used by the tests."""

from wattcast.plans.ingest_sql import (
    INGEST_EXPORT_ROWS,
    INGEST_STATION_LINES,
    PARSE_VALIDFROM,
    WEATHER_VALUES,
    scan_history_files,
)

BUILD_TRAINING_TABLE = f"""
WITH r AS ({INGEST_EXPORT_ROWS}),
wide AS (
  SELECT point_id AS item_id, time,
         max(CASE WHEN source = 'mix' THEN volume END) AS total_volume,
         max(CASE WHEN source = 'mix' THEN emissionfactor END) AS emissionfactor,
         max(CASE WHEN source = 'sun' THEN volume END) AS volume_sun,
         max(CASE WHEN source = 'land-wind' THEN volume END) AS volume_land_wind,
         max(CASE WHEN source = 'sea-wind' THEN volume END) AS volume_sea_wind
  FROM r WHERE NOT is_forecast GROUP BY ALL),
obs AS ({INGEST_STATION_LINES})
SELECT w.item_id, w.time, w.total_volume, w.emissionfactor, w.volume_sun,
       w.volume_land_wind, w.volume_sea_wind, o.air_temperature,
       isodow(w.time) >= 6 AS weekend,
       w.volume_land_wind + w.volume_sea_wind AS volume_wind,
       w.volume_sun + (w.volume_land_wind + w.volume_sea_wind) AS volume_green
FROM wide w
LEFT JOIN grid_points g ON g.point_id = w.item_id
LEFT JOIN obs o ON o.station_id = g.station_id AND o.time = w.time
"""

ALIGN_HISTORY = f"""
WITH mix AS (SELECT point_id AS item_id, time, volume AS total_volume, emissionfactor
             FROM ({scan_history_files('mix')})),
sun AS (SELECT point_id AS item_id, time, volume AS volume_sun
        FROM ({scan_history_files('sun')})),
land AS (SELECT point_id AS item_id, time, volume AS volume_land_wind
         FROM ({scan_history_files('land-wind')})),
sea AS (SELECT point_id AS item_id, time, volume AS volume_sea_wind
        FROM ({scan_history_files('sea-wind')}))
SELECT item_id, time, total_volume, emissionfactor, volume_sun, volume_land_wind,
       volume_sea_wind
FROM mix FULL JOIN sun USING (item_id, time)
         FULL JOIN land USING (item_id, time)
         FULL JOIN sea USING (item_id, time)
"""

REGULARIZE_SERIES = f"""
WITH a AS ({ALIGN_HISTORY}),
h AS (
  SELECT item_id, time, avg(total_volume) AS total_volume,
         avg(emissionfactor) AS emissionfactor, avg(volume_sun) AS volume_sun,
         avg(volume_land_wind) AS volume_land_wind, avg(volume_sea_wind) AS volume_sea_wind,
         count(*) AS n_rows
  FROM a GROUP BY ALL),
b AS (SELECT item_id, min(time) AS lo, max(time) AS hi FROM h GROUP BY ALL),
g AS (SELECT item_id, unnest(range(lo, hi + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS time FROM b)
SELECT g.item_id, g.time, h.total_volume, h.emissionfactor, h.volume_sun,
       h.volume_land_wind, h.volume_sea_wind, coalesce(h.n_rows, 0) AS n_rows
FROM g LEFT JOIN h USING (item_id, time)
"""


def _fill(c: str) -> str:
    return (
        f"coalesce(last_value({c} IGNORE NULLS) OVER (PARTITION BY item_id ORDER BY time "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
        f"first_value({c} IGNORE NULLS) OVER (PARTITION BY item_id ORDER BY time "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS {c}"
    )


FILL_MISSING = f"""
SELECT item_id, time, {_fill('total_volume')}, {_fill('emissionfactor')},
       {_fill('volume_sun')}, {_fill('volume_land_wind')}, {_fill('volume_sea_wind')},
       emissionfactor IS NULL AS emissionfactor_filled
FROM ({REGULARIZE_SERIES})
"""

HOLDOUT_SPLIT = f"""
SELECT item_id, time,
       CASE WHEN row_number() OVER (PARTITION BY item_id ORDER BY time DESC) <= 168
            THEN 'test' ELSE 'train' END AS split
FROM ({BUILD_TRAINING_TABLE})
"""

FORECAST_INPUT_TRAINING_SET = rf"""
WITH actual AS (
  SELECT point_id AS item_id, time, emissionfactor FROM ({INGEST_EXPORT_ROWS})
  WHERE source = 'mix' AND NOT is_forecast AND emissionfactor IS NOT NULL),
files AS (
  SELECT e.*, {PARSE_VALIDFROM} AS time,
         regexp_extract(file_name, '([^/]+)-hourly-forecast-([0-9]{{8}})\.csv$', ['prefix', 'day']) AS part
  FROM export_rows e),
lines AS (
  SELECT f.point_id AS item_id, CAST(try_strptime(f.part.day, '%Y%m%d') AS DATE) AS run_date, s.source, f.time,
         CASE WHEN isnan(f.volume_kwh) THEN NULL ELSE f.volume_kwh END AS volume, f.loaded_at, f.file_name, f.line_no
  FROM files f JOIN source_types s ON s.file_prefix = f.part.prefix
  WHERE s.source IN ('sun', 'land-wind', 'sea-wind')),
runs AS (SELECT DISTINCT item_id, run_date FROM lines WHERE run_date IS NOT NULL),
newest AS (
  SELECT * FROM lines WHERE time IS NOT NULL AND loaded_at <= timezone('UTC', CAST(run_date AS TIMESTAMP))
  QUALIFY row_number() OVER (PARTITION BY item_id, run_date, source, time
                             ORDER BY loaded_at DESC, file_name DESC, line_no DESC) = 1),
volumes AS (
  SELECT item_id, run_date, time, max(volume) FILTER (source = 'sun') AS sun,
         max(volume) FILTER (source = 'land-wind') AS land, max(volume) FILTER (source = 'sea-wind') AS sea
  FROM newest GROUP BY ALL),
hours AS (
  SELECT r.item_id, r.run_date, r.run_date + k * INTERVAL 1 HOUR AS time, CAST(k AS INTEGER) AS lead_hour
  FROM runs r, range(168) t(k)),
temperature AS (
  SELECT h.item_id, h.run_date, h.time, v.value
  FROM hours h JOIN grid_points g ON g.point_id = h.item_id
  JOIN ({WEATHER_VALUES}) v ON v.location_id = g.location_id AND v.time = h.time
   AND v.issued_at <= timezone('UTC', CAST(h.run_date AS TIMESTAMP))
  WHERE v.model = 'seamless-a' AND v.variable = 'temperature_2m'
  QUALIFY row_number() OVER (PARTITION BY h.item_id, h.run_date, h.time ORDER BY v.issued_at DESC, v.block_id DESC) = 1)
SELECT h.item_id, h.run_date, h.time, h.lead_hour, v.sun + (v.land + v.sea) AS volume_green,
       t.value AS air_temperature, isodow(h.time) >= 6 AS weekend,
       b.emissionfactor AS ef_lag168, a.emissionfactor
FROM hours h JOIN actual a ON a.item_id = h.item_id AND a.time = h.time
LEFT JOIN volumes v ON v.item_id = h.item_id AND v.run_date = h.run_date AND v.time = h.time
LEFT JOIN temperature t ON t.item_id = h.item_id AND t.run_date = h.run_date AND t.time = h.time
LEFT JOIN actual b ON b.item_id = h.item_id AND b.time = h.time - INTERVAL 168 HOUR
"""
