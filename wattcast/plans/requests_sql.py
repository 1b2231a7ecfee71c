"""Reference SQL (DuckDB dialect) for the request-driven jobs, used by the tests."""

from wattcast.plans.ingest_sql import UPSERT_FEED_READINGS, WEATHER_VALUES

CHOSEN_REQUESTS = """
SELECT request_id, point_id AS item_id, run_date, as_of, horizon_hours, runup_days,
       CAST(run_date AS TIMESTAMP) AS run_start
FROM (
  SELECT *, CAST(timezone('UTC', as_of) AS DATE) AS run_date,
         row_number() OVER (PARTITION BY point_id, CAST(timezone('UTC', as_of) AS DATE)
                            ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM forecast_requests)
WHERE rn = 1
"""

REQUEST_TEMPERATURE = f"""
SELECT request_id, time, value AS air_temperature FROM (
  SELECT r.request_id, v.time, v.value,
         row_number() OVER (PARTITION BY r.request_id, v.time
                            ORDER BY v.issued_at DESC, v.block_id DESC) AS rn
  FROM ({CHOSEN_REQUESTS}) r
  JOIN grid_points g ON g.point_id = r.item_id
  JOIN ({WEATHER_VALUES}) v ON v.location_id = g.location_id AND v.issued_at <= r.as_of
  WHERE v.model = 'seamless-a' AND v.variable = 'temperature_2m'
    AND v.time >= r.run_start - r.runup_days * INTERVAL 1 DAY
    AND v.time < r.run_start + r.horizon_hours * INTERVAL 1 HOUR)
WHERE rn = 1
"""

MERGED_WIDE = f"""
SELECT point_id AS item_id, time, is_forecast,
       max(CASE WHEN source = 'mix' THEN volume END) AS total_volume,
       max(CASE WHEN source = 'mix' THEN emissionfactor END) AS emissionfactor,
       max(CASE WHEN source = 'sun' THEN volume END) AS volume_sun,
       max(CASE WHEN source = 'land-wind' THEN volume END) AS volume_land_wind,
       max(CASE WHEN source = 'sea-wind' THEN volume END) AS volume_sea_wind
FROM ({UPSERT_FEED_READINGS}) GROUP BY ALL
"""

BUILD_RUNUP_TABLE = f"""
WITH r AS ({CHOSEN_REQUESTS}),
h AS (
  SELECT request_id, item_id, run_date,
         unnest(range(run_start - runup_days * INTERVAL 1 DAY, run_start, INTERVAL 1 HOUR)) AS time
  FROM r),
w AS (SELECT * FROM ({MERGED_WIDE}) WHERE NOT is_forecast),
tmp AS ({REQUEST_TEMPERATURE})
SELECT h.request_id, h.item_id, h.run_date, h.time, w.total_volume, w.emissionfactor,
       w.volume_sun, w.volume_land_wind, w.volume_sea_wind, tmp.air_temperature,
       isodow(h.time) >= 6 AS weekend,
       w.volume_land_wind + w.volume_sea_wind AS volume_wind,
       w.volume_sun + (w.volume_land_wind + w.volume_sea_wind) AS volume_green
FROM h JOIN w ON w.item_id = h.item_id AND w.time = h.time
LEFT JOIN tmp ON tmp.request_id = h.request_id AND tmp.time = h.time
"""

BUILD_FUTURE_COVARIATES = f"""
WITH r AS ({CHOSEN_REQUESTS}),
h AS (
  SELECT request_id, item_id, run_date,
         unnest(range(run_start, run_start + horizon_hours * INTERVAL 1 HOUR,
                      INTERVAL 1 HOUR)) AS time
  FROM r),
w AS (SELECT * FROM ({MERGED_WIDE}) WHERE is_forecast),
tmp AS ({REQUEST_TEMPERATURE}),
j AS (
  SELECT h.request_id, h.item_id, h.run_date, h.time, w.volume_sun, w.volume_land_wind,
         w.volume_sea_wind, tmp.air_temperature, isodow(h.time) >= 6 AS weekend,
         w.volume_land_wind + w.volume_sea_wind AS volume_wind,
         w.volume_sun + (w.volume_land_wind + w.volume_sea_wind) AS volume_green
  FROM h LEFT JOIN w ON w.item_id = h.item_id AND w.time = h.time
  LEFT JOIN tmp ON tmp.request_id = h.request_id AND tmp.time = h.time)
SELECT *, volume_green IS NULL OR air_temperature IS NULL AS missing FROM j
"""

REQUEST_READINESS = f"""
WITH r AS ({CHOSEN_REQUESTS}),
ru AS (SELECT request_id, count(*) AS n FROM ({BUILD_RUNUP_TABLE})
       WHERE emissionfactor IS NOT NULL GROUP BY ALL),
fc AS (SELECT request_id, count(*) AS n FROM ({BUILD_FUTURE_COVARIATES})
       WHERE NOT missing GROUP BY ALL)
SELECT r.request_id, r.item_id, r.run_date, coalesce(ru.n, 0) AS runup_hours,
       coalesce(fc.n, 0) AS covariate_hours,
       coalesce(ru.n, 0) >= 168 AND coalesce(fc.n, 0) = r.horizon_hours AS ready
FROM r LEFT JOIN ru USING (request_id) LEFT JOIN fc USING (request_id)
"""

BACKFILL_BASELINE_FORECASTS = f"""
WITH r AS ({CHOSEN_REQUESTS}),
g AS (
  SELECT request_id, item_id, run_date, run_start,
         unnest(range(run_start - runup_days * INTERVAL 1 DAY, run_start, INTERVAL 1 HOUR)) AS time
  FROM r),
ru AS (SELECT request_id, time, emissionfactor FROM ({BUILD_RUNUP_TABLE})),
f AS (
  SELECT g.request_id, g.time,
         coalesce(last_value(ru.emissionfactor IGNORE NULLS) OVER w1,
                  first_value(ru.emissionfactor IGNORE NULLS) OVER w2) AS v
  FROM g LEFT JOIN ru USING (request_id, time)
  WINDOW w1 AS (PARTITION BY g.request_id ORDER BY g.time
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w2 AS (PARTITION BY g.request_id ORDER BY g.time
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
k AS (
  SELECT request_id, item_id, run_date, run_start,
         unnest(range(0, horizon_hours)) AS k
  FROM r)
SELECT k.request_id, k.item_id, k.run_date, k.run_start + k.k * INTERVAL 1 HOUR AS time,
       f.v AS mean
FROM k JOIN f ON f.request_id = k.request_id
 AND f.time = k.run_start - INTERVAL 168 HOUR + (k.k % 168) * INTERVAL 1 HOUR
WHERE f.v IS NOT NULL
"""

FORECAST_CLEANEST_HOURS = f"""
SELECT request_id, item_id, CAST(rank_no AS INTEGER) AS rank_no, time, mean FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY mean, time) AS rank_no
  FROM ({BACKFILL_BASELINE_FORECASTS}))
WHERE rank_no <= 5
"""

WRITE_FORECAST_CSV = f"""
SELECT item_id, run_date, strftime(time, '%Y-%m-%d %H:%M:%S') AS time_text, mean
FROM ({BACKFILL_BASELINE_FORECASTS})
"""

FORECAST_ALL_AREAS_AS_OF = f"""
WITH m AS (
  SELECT point_id AS item_id, time, emissionfactor FROM ({UPSERT_FEED_READINGS})
  WHERE NOT is_forecast AND source = 'mix' AND emissionfactor IS NOT NULL
    AND time >= TIMESTAMP '2024-11-03 00:00:00' AND time < TIMESTAMP '2024-12-01 00:00:00'),
items AS (SELECT DISTINCT item_id FROM m),
g AS (
  SELECT item_id, unnest(range(TIMESTAMP '2024-11-03 00:00:00',
                               TIMESTAMP '2024-12-01 00:00:00', INTERVAL 1 HOUR)) AS time
  FROM items),
f AS (
  SELECT g.item_id, g.time,
         coalesce(last_value(m.emissionfactor IGNORE NULLS) OVER w1,
                  first_value(m.emissionfactor IGNORE NULLS) OVER w2) AS v
  FROM g LEFT JOIN m USING (item_id, time)
  WINDOW w1 AS (PARTITION BY g.item_id ORDER BY g.time
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w2 AS (PARTITION BY g.item_id ORDER BY g.time
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
k AS (SELECT item_id, unnest(range(0, 168)) AS k FROM items)
SELECT k.item_id, TIMESTAMP '2024-12-01 00:00:00' + k.k * INTERVAL 1 HOUR AS time, f.v AS mean
FROM k JOIN f ON f.item_id = k.item_id
 AND f.time = TIMESTAMP '2024-12-01 00:00:00' - INTERVAL 168 HOUR + k.k * INTERVAL 1 HOUR
"""
