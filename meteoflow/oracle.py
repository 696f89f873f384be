"""DuckDB statements of what some queries return, over views named after the
tables (raw_observations, poll_attempts, locations, curated_target). Tests
compare the Spark queries with them; they also state the semantics in plain SQL.
"""

from __future__ import annotations

# Kelvin to Celsius, rounded half away from zero to two decimals.
TO_CELSIUS_SQL = """
SELECT DISTINCT seq,
       round(r."main"."temp" - 273.15, 2)       AS temp_c,
       round(r."main".feels_like - 273.15, 2)  AS feels_like_c,
       round(r."main".temp_min - 273.15, 2)    AS temp_min_c,
       round(r."main".temp_max - 273.15, 2)    AS temp_max_c
FROM raw_observations r
"""

# Degrees to one of eight compass labels; sectors include their lower bound.
COMPASS_POINT_SQL = """
SELECT DISTINCT seq, r.wind.deg AS deg,
  CASE WHEN r.wind.deg IS NULL THEN 'Unknown'
       WHEN r.wind.deg < 22.5 OR r.wind.deg >= 337.5 THEN 'N'
       WHEN r.wind.deg < 67.5 THEN 'NE'
       WHEN r.wind.deg < 112.5 THEN 'E'
       WHEN r.wind.deg < 157.5 THEN 'SE'
       WHEN r.wind.deg < 202.5 THEN 'S'
       WHEN r.wind.deg < 247.5 THEN 'SW'
       WHEN r.wind.deg < 292.5 THEN 'W'
       ELSE 'NW' END AS card
FROM raw_observations r
"""

# Epoch seconds as the Buenos Aires wall clock.
LOCAL_OBSERVATION_TIME_SQL = """
SELECT DISTINCT seq,
  timezone('America/Argentina/Buenos_Aires', to_timestamp(dt))                AS date_time,
  timezone('America/Argentina/Buenos_Aires', to_timestamp(r.sys.sunrise))     AS sunrise_ts,
  timezone('America/Argentina/Buenos_Aires', to_timestamp(r.sys.sunset))      AS sunset_ts
FROM raw_observations r
"""

# The first element of the conditions list.
PRIMARY_CONDITION_SQL = """
SELECT DISTINCT seq,
  r.weather[1].main AS weather_main,
  r.weather[1].description AS weather_description,
  CAST(len(r.weather) AS INTEGER) AS condition_count
FROM raw_observations r
"""

SCAN_LOCATIONS_SQL = "SELECT location_id, province, city, lat, lon FROM locations"

NAME_COLLISIONS_SQL = """
SELECT name, list_sort(list(DISTINCT id)) AS ids, count(*) AS rows
FROM raw_observations
WHERE name IS NOT NULL AND id IS NOT NULL
GROUP BY name
HAVING count(DISTINCT id) >= 2
"""

TARGET_VALUE_AUDIT_SQL = """
SELECT id, date_time, violations FROM (
  SELECT id, date_time, list_sort(list_filter([
      CASE WHEN wind_direction_card IS NULL
             OR wind_direction_card NOT IN ('N','NE','E','SE','S','SW','W','NW','Unknown') THEN 'card' END,
      CASE WHEN humidity_percent NOT BETWEEN 0 AND 100 THEN 'humidity' END,
      CASE WHEN cloudiness_percent NOT BETWEEN 0 AND 100 THEN 'clouds' END,
      CASE WHEN temp_min_celsius > temp_max_celsius THEN 'temp_order' END,
      CASE WHEN sunrise_ts >= sunset_ts THEN 'sun_order' END
  ], lambda x: x IS NOT NULL)) AS violations
  FROM curated_target)
WHERE len(violations) > 0
"""

STATEMENTS = {
    "to_celsius": TO_CELSIUS_SQL,
    "compass_point": COMPASS_POINT_SQL,
    "local_observation_time": LOCAL_OBSERVATION_TIME_SQL,
    "primary_condition": PRIMARY_CONDITION_SQL,
    "scan_locations": SCAN_LOCATIONS_SQL,
    "name_collisions": NAME_COLLISIONS_SQL,
    "target_value_audit": TARGET_VALUE_AUDIT_SQL,
}

# The 45-minute gap rule as a recursive walk over each name's rows in arrival
# order, carrying the last kept time; the kept arrivals.
KEPT_ARRIVALS_SQL = """
WITH RECURSIVE d AS (
  SELECT DISTINCT seq, name, dt FROM raw_observations WHERE dt IS NOT NULL
), n AS (
  SELECT seq, name, dt, row_number() OVER (PARTITION BY name ORDER BY seq) AS rn FROM d
), walk AS (
  SELECT name, rn, seq, dt, dt AS hw, TRUE AS kept FROM n WHERE rn = 1
  UNION ALL
  SELECT n.name, n.rn, n.seq, n.dt,
         CASE WHEN n.dt - walk.hw >= 2700 THEN n.dt ELSE walk.hw END,
         n.dt - walk.hw >= 2700
  FROM walk JOIN n ON n.name IS NOT DISTINCT FROM walk.name AND n.rn = walk.rn + 1
)
SELECT seq FROM walk WHERE kept
"""

MIN_GAP_FILTER_SQL = f"""
SELECT DISTINCT r.* FROM raw_observations r
WHERE r.seq IN ({KEPT_ARRIVALS_SQL})
"""

# The curated rows: gap-filtered raw rows flattened to 22 columns.
CURATED_ROWS_SQL = f"""
SELECT id, name AS city_name, province, r.sys.country AS country,
  r.coord.lat AS latitude, r.coord.lon AS longitude,
  round(r."main"."temp" - 273.15, 2) AS temperature_celsius,
  round(r."main".feels_like - 273.15, 2) AS feels_like_celsius,
  round(r."main".temp_min - 273.15, 2) AS temp_min_celsius,
  round(r."main".temp_max - 273.15, 2) AS temp_max_celsius,
  CAST(r."main".humidity AS INTEGER) AS humidity_percent,
  CAST(r."main".pressure AS INTEGER) AS pressure_hpa,
  r.wind.speed AS wind_speed_mps,
  CAST(r.wind.deg AS INTEGER) AS wind_direction_deg,
  CASE WHEN r.wind.deg IS NULL THEN 'Unknown'
       WHEN r.wind.deg < 22.5 OR r.wind.deg >= 337.5 THEN 'N'
       WHEN r.wind.deg < 67.5 THEN 'NE' WHEN r.wind.deg < 112.5 THEN 'E'
       WHEN r.wind.deg < 157.5 THEN 'SE' WHEN r.wind.deg < 202.5 THEN 'S'
       WHEN r.wind.deg < 247.5 THEN 'SW' WHEN r.wind.deg < 292.5 THEN 'W'
       ELSE 'NW' END AS wind_direction_card,
  CAST(r.clouds."all" AS INTEGER) AS cloudiness_percent,
  r.weather[1].main AS weather_main,
  r.weather[1].description AS weather_description,
  CAST(r.visibility AS INTEGER) AS visibility_meters,
  timezone('America/Argentina/Buenos_Aires', to_timestamp(r.sys.sunrise)) AS sunrise_ts,
  timezone('America/Argentina/Buenos_Aires', to_timestamp(r.sys.sunset)) AS sunset_ts,
  timezone('America/Argentina/Buenos_Aires', to_timestamp(r.dt)) AS date_time
FROM ({MIN_GAP_FILTER_SQL}) r
"""

DAILY_CITY_WEATHER_SQL = f"""
SELECT id, CAST(date_time AS DATE) AS day, count(*) AS obs,
  min(temperature_celsius) AS min_temp, max(temperature_celsius) AS max_temp,
  avg(temperature_celsius) AS avg_temp
FROM ({CURATED_ROWS_SQL}) c
WHERE id IS NOT NULL AND date_time IS NOT NULL
GROUP BY ALL
"""

DAILY_COVERAGE_SQL = f"""
SELECT id, CAST(date_time AS DATE) AS day, CAST(count(DISTINCT hour(date_time)) AS INTEGER) AS hours,
  count(DISTINCT hour(date_time)) / 24.0 AS completeness
FROM ({CURATED_ROWS_SQL}) c
WHERE id IS NOT NULL AND date_time IS NOT NULL
GROUP BY ALL
"""

STATEMENTS.update(
    {
        "min_gap_filter": MIN_GAP_FILTER_SQL,
        "curate_observations": CURATED_ROWS_SQL,
        "daily_city_weather": DAILY_CITY_WEATHER_SQL,
        "daily_coverage": DAILY_COVERAGE_SQL,
    }
)
