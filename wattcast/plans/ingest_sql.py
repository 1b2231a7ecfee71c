"""Reference SQL (DuckDB dialect) for the landing jobs, used by the tests.

Each constant states in plain SQL what the matching job in ``ingest.py``
returns, over views named like the landed tables.
"""

# Export time text -> UTC timestamp; other layouts give NULL.
PARSE_VALIDFROM = r"""
CASE
  WHEN regexp_matches(validfrom, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
    THEN try_strptime(validfrom, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_matches(validfrom, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$')
    THEN timezone('UTC', try_strptime(validfrom, '%Y-%m-%dT%H:%M:%S%z'))
END
"""

EXPORT_LINES = f"""
SELECT e.point_id, s.source, e.classification = 1 AS is_forecast,
       {PARSE_VALIDFROM} AS time,
       CASE WHEN isnan(e.volume_kwh) THEN NULL ELSE e.volume_kwh END AS volume,
       CASE WHEN s.source = 'mix' AND NOT isnan(e.emissionfactor)
            THEN e.emissionfactor END AS emissionfactor,
       e.loaded_at, e.file_name, e.line_no, e.validfrom
FROM export_rows e JOIN source_types s ON e.type_code = s.type_code
WHERE e.granularity = 5 AND e.activity = 1
  AND s.source IN ('mix', 'sun', 'land-wind', 'sea-wind')
"""

INGEST_EXPORT_ROWS = f"""
WITH lines AS ({EXPORT_LINES}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY point_id, source, is_forecast, time
                               ORDER BY loaded_at DESC, file_name DESC, line_no DESC) AS rn,
            count(*) OVER (PARTITION BY point_id, source, is_forecast, time) AS n_lines
  FROM lines WHERE time IS NOT NULL)
SELECT point_id, source, is_forecast, time, volume, emissionfactor, loaded_at,
       file_name, n_lines
FROM ranked WHERE rn = 1
"""

READINGS_AS_OF = f"""
WITH lines AS ({EXPORT_LINES}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY point_id, source, is_forecast, time
                               ORDER BY loaded_at DESC, file_name DESC, line_no DESC) AS rn
  FROM lines
  WHERE time IS NOT NULL AND loaded_at <= TIMESTAMPTZ '2024-10-01 00:00:00+00')
SELECT point_id, source, is_forecast, time, volume, emissionfactor, loaded_at
FROM ranked WHERE rn = 1
"""

FILTER_TIME_RANGE = f"""
SELECT point_id, source, is_forecast, time, volume, emissionfactor
FROM ({INGEST_EXPORT_ROWS})
WHERE time >= TIMESTAMP '2024-12-24 00:00:00' AND time < TIMESTAMP '2024-12-31 00:00:00'
"""

SELECT_SERIES = """
SELECT e.file_name, e.line_no, e.point_id, e.type_code, e.classification, e.validfrom,
       e.volume_kwh, e.emissionfactor, e.loaded_at
FROM export_rows e JOIN source_types s ON e.type_code = s.type_code
WHERE s.source = 'sea-wind' AND e.classification = 2 AND e.granularity = 5
  AND e.activity = 1
"""


def _scan_files(source: str, stem: str) -> str:
    ef = (
        "CASE WHEN isnan(e.emissionfactor) THEN NULL ELSE e.emissionfactor END"
        if source == "mix"
        else "CAST(NULL AS DOUBLE)"
    )
    return f"""
SELECT point_id, file_name, line_no, time, volume, emissionfactor FROM (
  SELECT e.point_id, e.file_name, e.line_no, {PARSE_VALIDFROM} AS time,
         CASE WHEN isnan(e.volume_kwh) THEN NULL ELSE e.volume_kwh END AS volume,
         {ef} AS emissionfactor
  FROM export_rows e, source_types s
  WHERE s.source = '{source}'
    AND regexp_full_match(regexp_extract(e.file_name, '[^/]*$'),
                          s.file_prefix || '{stem}'))
WHERE time IS NOT NULL
"""


def scan_history_files(source: str) -> str:
    return _scan_files(source, r"-[0-9]{4}-hourly\.csv")


def scan_forecast_files(source: str) -> str:
    return _scan_files(source, r"-hourly-forecast-[0-9]{8}\.csv")


SCAN_SERIES_FILES = scan_history_files("land-wind")

INGEST_STATION_LINES = r"""
WITH hdr AS (
  SELECT station_id, file_name, line_no,
         list_transform(string_split(substr(line, 2), ','), lambda x: trim(x)) AS f
  FROM station_lines WHERE starts_with(line, '#')),
headers AS (
  SELECT station_id, file_name, max(line_no) AS header_line,
         arg_max(list_position(f, 'YYYYMMDD'), line_no) AS pd,
         arg_max(list_position(f, 'HH'), line_no) AS ph,
         arg_max(list_position(f, 'T'), line_no) AS pt
  FROM hdr
  WHERE list_contains(f, 'STN') AND list_contains(f, 'YYYYMMDD')
    AND list_contains(f, 'HH') AND list_contains(f, 'T')
  GROUP BY ALL),
data AS (
  SELECT l.station_id, l.file_name, l.line_no,
         list_transform(string_split(l.line, ','), lambda x: trim(x)) AS f, h.pd, h.ph, h.pt
  FROM station_lines l JOIN headers h USING (station_id, file_name)
  WHERE l.line_no > h.header_line AND trim(l.line) <> '' AND NOT starts_with(l.line, '#')),
parsed AS (
  SELECT station_id, file_name, line_no,
         CASE WHEN regexp_full_match(f[pd], '\d{8}') THEN try_strptime(f[pd], '%Y%m%d') END AS day,
         TRY_CAST(f[ph] AS INTEGER) AS hh,
         CASE WHEN f[pt] <> '' THEN TRY_CAST(f[pt] AS DOUBLE) / 10 END AS air_temperature
  FROM data),
good AS (
  SELECT station_id, file_name, line_no, day + (hh - 1) * INTERVAL 1 HOUR AS time,
         air_temperature
  FROM parsed WHERE day IS NOT NULL AND hh BETWEEN 1 AND 24)
SELECT station_id, time, air_temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, time
                               ORDER BY file_name DESC, line_no DESC) AS rn FROM good)
WHERE rn = 1
"""

WEATHER_VALUES = """
SELECT b.location_id, b.model, b.variable, b.issued_at, b.block_id,
       make_timestamp((b.start_s + (i - 1) * b.interval_s) * 1000000) AS time,
       CASE WHEN isnan(b.block_values[i]) THEN NULL
            ELSE CAST(b.block_values[i] AS DOUBLE) END AS value
FROM weather_blocks b, range(1, len(b.block_values) + 1) r(i)
WHERE len(b.block_values) = (b.end_s - b.start_s) / b.interval_s
  AND b.start_s + (i - 1) * b.interval_s < b.end_s
"""

INGEST_WEATHER_BLOCKS = f"""
SELECT location_id, model, variable, time, value, issued_at FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id, model, variable, time
                               ORDER BY issued_at DESC, block_id DESC) AS rn
  FROM ({WEATHER_VALUES}))
WHERE rn = 1
"""

WEATHER_WINDOW = f"""
WITH chosen AS (
  SELECT location_id, block_id FROM (
    SELECT b.location_id, b.block_id,
           row_number() OVER (PARTITION BY b.location_id
                              ORDER BY b.issued_at DESC, b.block_id DESC) AS rn
    FROM weather_blocks b
    WHERE b.model = 'seamless-a' AND b.variable = 'temperature_2m'
      AND b.issued_at <= TIMESTAMPTZ '2024-12-20 00:00:00+00'
      AND len(b.block_values) = (b.end_s - b.start_s) / b.interval_s
      AND b.location_id IN (SELECT location_id FROM grid_points))
  WHERE rn = 1)
SELECT v.location_id, v.time, v.value AS air_temperature, v.block_id
FROM ({WEATHER_VALUES}) v JOIN chosen USING (location_id, block_id)
WHERE v.time >= TIMESTAMP '2024-11-22 00:00:00' AND v.time < TIMESTAMP '2024-12-30 00:00:00'
"""

FEED_PAGE_MANIFEST = r"""
WITH pages AS (
  SELECT point_id, source, is_forecast, start_date, end_date, page, status,
         CASE WHEN status = 200 THEN coalesce(
           TRY_CAST(string_split(json_extract_string(body, '$."hydra:view"."hydra:last"'),
                                 '&page=')[-1] AS INTEGER), 1) END AS n_body
  FROM feed_pages),
win AS (
  SELECT point_id, source, is_forecast, start_date, end_date,
         coalesce(max(n_body), 1) AS n
  FROM pages GROUP BY ALL),
per_page AS (
  SELECT point_id, source, is_forecast, start_date, end_date, page,
         bool_or(status = 200) AS landed, count(*) AS attempts
  FROM pages GROUP BY ALL)
SELECT w.point_id, w.source, w.is_forecast, w.start_date, w.end_date,
       CAST(g.page AS INTEGER) AS page,
       coalesce(p.landed, false) AS landed, coalesce(p.attempts, 0) AS attempts
FROM win w, range(1, w.n + 1) g(page)
LEFT JOIN per_page p
  ON p.point_id = w.point_id AND p.source = w.source AND p.is_forecast = w.is_forecast
 AND p.start_date = w.start_date AND p.end_date = w.end_date AND p.page = g.page
"""

FEED_WINDOW_PAGES = r"""
WITH ok AS (
  SELECT page_id, point_id, source, is_forecast, start_date, end_date, page, fetched_at,
         body,
         coalesce(TRY_CAST(string_split(
             json_extract_string(body, '$."hydra:view"."hydra:last"'), '&page=')[-1]
           AS INTEGER), 1) AS n_body
  FROM feed_pages WHERE status = 200),
win AS (
  SELECT point_id, source, is_forecast, start_date, end_date, max(n_body) AS n
  FROM ok GROUP BY ALL),
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY point_id, source, is_forecast, start_date, end_date, page
      ORDER BY fetched_at DESC, page_id DESC) AS rn FROM ok)
  WHERE rn = 1),
recs AS (
  SELECT c.point_id, c.source, c.is_forecast, c.start_date, c.end_date, c.page,
         c.fetched_at, m.i AS pos,
         json_extract_string(c.body, '$."hydra:member"[' || (m.i - 1) || '].validfrom') AS vf,
         json_extract_string(c.body, '$."hydra:member"[' || (m.i - 1) || '].volume') AS vol,
         json_extract_string(c.body, '$."hydra:member"[' || (m.i - 1) || '].emissionfactor') AS ef
  FROM chosen c,
       range(1, CAST(coalesce(json_array_length(c.body, '$."hydra:member"'), 0) AS BIGINT) + 1) m(i)),
wstat AS (
  SELECT w.point_id, w.source, w.is_forecast, w.start_date, w.end_date, w.n,
         (SELECT count(*) FROM chosen c
           WHERE c.point_id = w.point_id AND c.source = w.source
             AND c.is_forecast = w.is_forecast AND c.start_date = w.start_date
             AND c.end_date = w.end_date AND c.page BETWEEN 1 AND w.n) = w.n AS complete,
         coalesce((SELECT bool_or(r.vol IS NULL OR TRY_CAST(r.vol AS DOUBLE) IS NULL)
            FROM recs r
           WHERE r.point_id = w.point_id AND r.source = w.source
             AND r.is_forecast = w.is_forecast AND r.start_date = w.start_date
             AND r.end_date = w.end_date), false) AS bad
  FROM win w)
SELECT r.point_id, r.source, r.is_forecast, r.start_date, r.end_date, r.page, r.pos,
       r.fetched_at, timezone('UTC', try_strptime(r.vf, '%Y-%m-%dT%H:%M:%S%z')) AS time,
       TRY_CAST(r.vol AS DOUBLE) AS volume,
       CASE WHEN r.source = 'mix' THEN TRY_CAST(r.ef AS DOUBLE) END AS emissionfactor,
       s.complete, s.bad
FROM recs r JOIN wstat s USING (point_id, source, is_forecast, start_date, end_date)
"""

INGEST_FEED_PAGES = f"""
WITH r AS (
  SELECT * FROM ({FEED_WINDOW_PAGES})
  WHERE complete AND NOT bad
    AND time >= CAST(start_date AS TIMESTAMP) AND time < CAST(end_date AS TIMESTAMP))
SELECT point_id, source, is_forecast, time, volume, emissionfactor, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY point_id, source, is_forecast, time
                               ORDER BY fetched_at DESC, start_date DESC, page DESC,
                                        pos DESC) AS rn FROM r)
WHERE rn = 1
"""

UPSERT_FEED_READINGS = f"""
WITH v AS (
  SELECT point_id, source, is_forecast, time, volume, emissionfactor,
         loaded_at AS stamp, 1 AS prio FROM ({INGEST_EXPORT_ROWS})
  UNION ALL
  SELECT point_id, source, is_forecast, time, volume, emissionfactor,
         fetched_at AS stamp, 0 AS prio FROM ({INGEST_FEED_PAGES}))
SELECT point_id, source, is_forecast, time, volume, emissionfactor, stamp AS updated_at,
       CASE WHEN prio = 1 THEN 'export' ELSE 'feed' END AS origin FROM (
  SELECT *, row_number() OVER (PARTITION BY point_id, source, is_forecast, time
                               ORDER BY stamp DESC, prio DESC) AS rn FROM v)
WHERE rn = 1
"""

ALIGN_FEED_SOURCES = f"""
WITH r AS (
  SELECT * FROM ({FEED_WINDOW_PAGES})
  WHERE NOT bad
    AND time >= CAST(start_date AS TIMESTAMP) AND time < CAST(end_date AS TIMESTAMP)),
per AS (
  SELECT point_id, is_forecast, start_date, end_date, time,
         max(CASE WHEN source = 'mix' THEN volume END) AS total_volume,
         max(CASE WHEN source = 'mix' THEN emissionfactor END) AS emissionfactor,
         max(CASE WHEN source = 'sun' THEN volume END) AS volume_sun,
         max(CASE WHEN source = 'land-wind' THEN volume END) AS volume_land_wind,
         max(CASE WHEN source = 'sea-wind' THEN volume END) AS volume_sea_wind,
         count(*) > count(DISTINCT source) AS rep
  FROM r GROUP BY ALL),
bad_fetch AS (
  SELECT DISTINCT point_id, is_forecast, start_date, end_date FROM per WHERE rep)
SELECT point_id, is_forecast, start_date, time, total_volume, emissionfactor, volume_sun,
       volume_land_wind, volume_sea_wind
FROM per p
WHERE NOT EXISTS (SELECT 1 FROM bad_fetch b
                  WHERE b.point_id = p.point_id AND b.is_forecast = p.is_forecast
                    AND b.start_date = p.start_date AND b.end_date = p.end_date)
"""
