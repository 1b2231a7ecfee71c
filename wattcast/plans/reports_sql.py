"""Reference SQL (DuckDB dialect) for the report jobs, used by the tests."""

from wattcast.plans.ingest_sql import (
    EXPORT_LINES,
    INGEST_EXPORT_ROWS,
    INGEST_FEED_PAGES,
    INGEST_STATION_LINES,
    WEATHER_VALUES,
)
from wattcast.plans.training_sql import BUILD_TRAINING_TABLE

DATA_QUALITY_REPORT = f"""
WITH l AS ({EXPORT_LINES}),
h AS (
  SELECT point_id, source, is_forecast, time, count(*) AS n,
         count(*) FILTER (WHERE volume IS NULL) AS nn
  FROM l GROUP BY ALL)
SELECT point_id, source, is_forecast, sum(n) AS n_lines,
       coalesce(sum(n) FILTER (WHERE time IS NULL), 0) AS n_bad_time,
       sum(nn) AS n_null_volume,
       count(time) AS n_hours,
       count(*) FILTER (WHERE time IS NOT NULL AND n > 1) AS n_repeated_hours,
       coalesce(CAST(date_diff('hour', min(time), max(time)) AS BIGINT) + 1 - count(time), 0)
         AS n_missing_hours,
       min(time) AS first_time, max(time) AS last_time
FROM h GROUP BY ALL
"""

COVERAGE_GAPS = f"""
WITH p AS (
  SELECT point_id, source, time,
         lead(time) OVER (PARTITION BY point_id, source ORDER BY time) AS nxt
  FROM ({INGEST_EXPORT_ROWS}) WHERE NOT is_forecast AND volume IS NOT NULL)
SELECT point_id, source, time + INTERVAL 1 HOUR AS gap_start,
       nxt - INTERVAL 1 HOUR AS gap_end, date_diff('hour', time, nxt) - 1 AS n_hours
FROM p WHERE date_diff('hour', time, nxt) > 1
"""

DUPLICATE_CONFLICTS = f"""
WITH l AS (SELECT * FROM ({EXPORT_LINES}) WHERE time IS NOT NULL)
SELECT point_id, source, is_forecast, time, count(*) AS n_lines,
       count(DISTINCT (coalesce(CAST(volume AS VARCHAR), '<null>'),
                       coalesce(CAST(emissionfactor AS VARCHAR), '<null>'))) AS n_versions,
       min(volume) AS min_volume, max(volume) AS max_volume,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM l GROUP BY ALL
HAVING count(DISTINCT (coalesce(CAST(volume AS VARCHAR), '<null>'),
                       coalesce(CAST(emissionfactor AS VARCHAR), '<null>'))) >= 2
"""

LATE_REVISIONS = f"""
WITH l AS (SELECT * FROM ({EXPORT_LINES}) WHERE time IS NOT NULL),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY point_id, source, is_forecast, time
                       ORDER BY loaded_at DESC, file_name DESC, line_no DESC) AS rl,
    row_number() OVER (PARTITION BY point_id, source, is_forecast, time
                       ORDER BY loaded_at, file_name, line_no) AS rf
  FROM l),
fin AS (SELECT * FROM r WHERE rl = 1),
fst AS (SELECT * FROM r WHERE rf = 1)
SELECT fin.point_id, fin.source, fin.is_forecast, fin.time, fin.loaded_at,
       CAST(floor((epoch(fin.loaded_at) - epoch(fin.time + INTERVAL 1 HOUR)) / 3600) AS BIGINT)
         AS lateness_hours,
       NOT (fin.volume IS NOT DISTINCT FROM fst.volume
            AND fin.emissionfactor IS NOT DISTINCT FROM fst.emissionfactor) AS changed
FROM fin JOIN fst USING (point_id, source, is_forecast, time)
WHERE epoch(fin.loaded_at) > epoch(fin.time + INTERVAL 1 HOUR + INTERVAL 45 DAY)
"""

DAILY_EMISSIONS = f"""
SELECT point_id, CAST(time AS DATE) AS utc_day, count(*) AS n_hours,
       sum(volume) AS volume_kwh, sum(volume * emissionfactor) AS emissions_kg,
       CASE WHEN sum(volume) <> 0 THEN sum(volume * emissionfactor) / sum(volume) END
         AS intensity
FROM ({INGEST_EXPORT_ROWS})
WHERE NOT is_forecast AND source = 'mix' AND volume IS NOT NULL
  AND emissionfactor IS NOT NULL
GROUP BY ALL
"""

ZONE_HOURLY_ROLLUP = f"""
SELECT g.zone, t.time, count(*) AS n_points, sum(t.total_volume) AS total_volume,
       sum(t.volume_green) AS green_volume,
       CASE WHEN sum(t.total_volume) FILTER (WHERE t.emissionfactor IS NOT NULL) <> 0
            THEN sum(t.total_volume * t.emissionfactor)
                 / sum(t.total_volume) FILTER (WHERE t.emissionfactor IS NOT NULL)
       END AS emissionfactor
FROM ({BUILD_TRAINING_TABLE}) t JOIN grid_points g ON g.point_id = t.item_id
GROUP BY ALL
"""

HOURLY_GREEN_PROFILE = f"""
SELECT g.zone, CAST(hour(t.time) AS INTEGER) AS hour_of_day, t.weekend,
       count(*) AS n_rows, avg(t.volume_green / t.total_volume) AS green_share
FROM ({BUILD_TRAINING_TABLE}) t JOIN grid_points g ON g.point_id = t.item_id
WHERE t.volume_green IS NOT NULL AND t.total_volume > 0
GROUP BY ALL
"""

CLEANEST_HOURS_TOPK = f"""
SELECT point_id, week_start, CAST(rank_no AS INTEGER) AS rank_no, time, emissionfactor
FROM (
  SELECT point_id, CAST(date_trunc('week', time) AS DATE) AS week_start, time,
         emissionfactor,
         row_number() OVER (PARTITION BY point_id, date_trunc('week', time)
                            ORDER BY emissionfactor, time) AS rank_no
  FROM ({INGEST_EXPORT_ROWS})
  WHERE NOT is_forecast AND source = 'mix' AND emissionfactor IS NOT NULL)
WHERE rank_no <= 5
"""

PROVIDER_FORECAST_ACCURACY = f"""
WITH r AS (SELECT * FROM ({INGEST_EXPORT_ROWS})
           WHERE source IN ('sun', 'land-wind', 'sea-wind') AND volume IS NOT NULL),
p AS (
  SELECT f.point_id, f.source, f.volume - a.volume AS e, a.volume AS a
  FROM r f JOIN r a ON f.point_id = a.point_id AND f.source = a.source
   AND f.time = a.time AND f.is_forecast AND NOT a.is_forecast)
SELECT point_id, source, count(*) AS n_hours, avg(abs(e)) AS mae, avg(e) AS bias,
       CASE WHEN sum(abs(a)) <> 0 THEN sum(abs(e)) / sum(abs(a)) END AS wape
FROM p GROUP BY ALL
"""

FEED_EXPORT_RECONCILIATION = f"""
WITH e AS ({INGEST_EXPORT_ROWS}), f AS ({INGEST_FEED_PAGES}),
j AS (
  SELECT coalesce(e.point_id, f.point_id) AS point_id,
         coalesce(e.source, f.source) AS source,
         coalesce(e.is_forecast, f.is_forecast) AS is_forecast,
         e.point_id IS NOT NULL AS in_e, f.point_id IS NOT NULL AS in_f,
         e.volume AS ve, f.volume AS vf, e.emissionfactor AS fe, f.emissionfactor AS ff
  FROM e FULL JOIN f ON e.point_id = f.point_id AND e.source = f.source
   AND e.is_forecast = f.is_forecast AND e.time = f.time)
SELECT point_id, source, is_forecast,
       count(*) FILTER (WHERE in_e AND NOT in_f) AS only_export,
       count(*) FILTER (WHERE in_f AND NOT in_e) AS only_feed,
       count(*) FILTER (WHERE in_e AND in_f) AS both,
       count(*) FILTER (WHERE in_e AND in_f AND (
         (CASE WHEN ve IS NULL AND vf IS NULL THEN false
               WHEN ve IS NULL OR vf IS NULL THEN true ELSE abs(ve - vf) > 0.5 END)
         OR (CASE WHEN fe IS NULL AND ff IS NULL THEN false
                  WHEN fe IS NULL OR ff IS NULL THEN true ELSE abs(fe - ff) > 1e-9 END)))
         AS differ,
       max(abs(ve - vf)) FILTER (WHERE in_e AND in_f) AS max_abs_volume_diff
FROM j GROUP BY ALL
"""

WEATHER_FORECAST_SKILL = f"""
WITH b AS (
  SELECT * FROM weather_blocks
  WHERE model = 'seamless-a' AND variable = 'temperature_2m'
    AND block_id IN (SELECT max(block_id) FROM weather_blocks
                     GROUP BY location_id, model, variable, issued_at, start_s)),
v AS (
  SELECT v.location_id, v.time, v.value,
         CAST(floor((epoch(v.time) - (w.start_s + 28 * 86400)) / 86400) AS INTEGER) AS lead_day
  FROM ({WEATHER_VALUES}) v JOIN b w ON w.block_id = v.block_id),
o AS ({INGEST_STATION_LINES}),
pairs AS (SELECT DISTINCT location_id, station_id FROM grid_points)
SELECT p.location_id, p.station_id, v.lead_day, count(*) AS n,
       avg(abs(v.value - o.air_temperature)) AS mae, avg(v.value - o.air_temperature) AS bias
FROM v JOIN pairs p USING (location_id)
JOIN o ON o.station_id = p.station_id AND o.time = v.time
WHERE v.lead_day BETWEEN 0 AND 9 AND v.value IS NOT NULL AND o.air_temperature IS NOT NULL
GROUP BY ALL
"""
