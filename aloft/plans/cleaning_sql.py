"""Reference SQL (DuckDB dialect) for the cleaning path, over tables registered under their names.

Each constant states what one job returns in plain relational terms, without the physical
choices of the Spark version (broadcasts, partial aggregates, stage tables). Tests run them
next to the jobs and compare the results row by row.
"""

# Airports of the in-scope countries: the text \N is NULL, zones the engine does not know are NULL.
AIRPORTS_CTE = r"""
airports AS (
  SELECT airport_id,
         nullif(name, '\N') AS name, nullif(city, '\N') AS city, nullif(country, '\N') AS country,
         nullif(iata, '\N') AS iata, nullif(icao, '\N') AS icao, latitude, longitude, altitude,
         nullif(utc_offset, '\N') AS utc_offset, nullif(dst, '\N') AS dst,
         CASE WHEN tz_database IN (SELECT name FROM pg_timezone_names()) THEN tz_database END AS tz,
         nullif(type, '\N') AS type
  FROM airport_codes
  WHERE country IN ('United States', 'Puerto Rico', 'Virgin Islands')
)"""

LOOKUP_CTE = AIRPORTS_CTE + r""",
station_rows AS (
  SELECT DISTINCT station_id, neighbor_call, distance_to_neighbor
  FROM stations WHERE distance_to_neighbor IS NOT NULL
),
ranked_stations AS (
  SELECT a.icao, a.iata, s.station_id, s.distance_to_neighbor, a.country, a.utc_offset, a.tz,
         row_number() OVER (PARTITION BY a.icao ORDER BY s.distance_to_neighbor, s.station_id) AS rn
  FROM airports a JOIN station_rows s ON s.neighbor_call = a.icao
),
lookup AS (
  SELECT icao, iata, station_id, distance_to_neighbor, country, utc_offset, tz
  FROM ranked_stations WHERE rn = 1
),
zones AS (
  SELECT iata, icao, tz FROM (
    SELECT iata, icao, tz, row_number() OVER (PARTITION BY iata ORDER BY icao) AS rn
    FROM lookup WHERE iata IS NOT NULL
  ) WHERE rn = 1
)"""

CLEAN_COLUMN_LIST = (
    "YEAR, QUARTER, MONTH, DAY_OF_MONTH, DAY_OF_WEEK, FL_DATE, OP_UNIQUE_CARRIER, OP_CARRIER_AIRLINE_ID, "
    "OP_CARRIER, TAIL_NUM, ORIGIN, DEST, CRS_DEP_TIME, CRS_ARR_TIME, ARR_DELAY, DEP_DEL15, CRS_ELAPSED_TIME, "
    "DISTANCE, DISTANCE_GROUP"
)

CLEAN_FLIGHTS_CTE = LOOKUP_CTE + f""",
labelled AS (
  SELECT DISTINCT {CLEAN_COLUMN_LIST}
  FROM flights WHERE DEP_DEL15 IS NOT NULL AND CANCELLED = 0
),
local_times AS (
  SELECT l.*, zo.tz AS origin_tz, zd.tz AS dest_tz,
         CAST(substr(FL_DATE, 1, 10) AS DATE) + to_hours(CAST(CRS_DEP_TIME // 100 AS BIGINT)) AS dep_local,
         CAST(substr(FL_DATE, 1, 10) AS DATE) + to_hours(CAST(CRS_ARR_TIME // 100 AS BIGINT)) AS arr_local0
  FROM labelled l
  LEFT JOIN zones zo ON l.ORIGIN = zo.iata
  LEFT JOIN zones zd ON l.DEST = zd.iata
),
utc_times AS (
  SELECT *,
         timezone('UTC', timezone(origin_tz, dep_local)) AS dep_utc,
         timezone('UTC', timezone(dest_tz, arr_local0)) AS arr_utc0
  FROM local_times
),
clean_flights AS (
  SELECT {CLEAN_COLUMN_LIST}, origin_tz, dest_tz, dep_utc,
         CASE WHEN arr_utc0 < dep_utc
              THEN timezone('UTC', timezone(dest_tz, arr_local0 + INTERVAL 1 DAY)) ELSE arr_utc0 END AS arr_utc,
         dep_utc - INTERVAL 2 HOUR AS cutoff_utc
  FROM utc_times
  WHERE dep_utc IS NOT NULL AND arr_utc0 IS NOT NULL
)"""


def lenient_double_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST({col} AS DOUBLE) END"


def lenient_int_sql(col: str) -> str:
    return f"CAST(trunc({lenient_double_sql(col)}) AS INTEGER)"


WEATHER_DOUBLE_NAMES = [
    "ELEVATION", "HourlyAltimeterSetting", "HourlyPrecipitation", "HourlySeaLevelPressure",
    "HourlyStationPressure", "HourlyVisibility",
]
WEATHER_INT_NAMES = [
    "HourlyDewPointTemperature", "HourlyDryBulbTemperature", "HourlyWetBulbTemperature",
    "HourlyRelativeHumidity", "HourlyWindDirection", "HourlyWindSpeed", "HourlyWindGustSpeed",
]
WEATHER_TEXT_NAMES = ["HourlyPresentWeatherType", "HourlySkyConditions"]
_RAW_MEASURES = WEATHER_DOUBLE_NAMES + WEATHER_INT_NAMES + WEATHER_TEXT_NAMES
_CASTS = ", ".join(
    [f"{lenient_double_sql(c)} AS {c}" for c in WEATHER_DOUBLE_NAMES]
    + [f"{lenient_int_sql(c)} AS {c}" for c in WEATHER_INT_NAMES]
    + WEATHER_TEXT_NAMES
)
_LATEST_ORDER = ", ".join(["DATE DESC"] + [f"{c} DESC NULLS LAST" for c in _RAW_MEASURES])

HOURLY_WEATHER_CTE = LOOKUP_CTE + f""",
routine AS (
  SELECT DISTINCT w.STATION, w.DATE, {", ".join("w." + c for c in _RAW_MEASURES)}, s.icao, s.iata, s.tz
  FROM weather w JOIN lookup s ON w.STATION = s.station_id
  WHERE w.REPORT_TYPE = 'FM-15' AND s.tz IS NOT NULL
),
bucketed AS (
  SELECT *, timezone('UTC', timezone(tz,
           date_trunc('hour', CAST(try_strptime(DATE, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP)) + INTERVAL 1 HOUR
         )) AS bucket_utc
  FROM routine
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY icao, bucket_utc ORDER BY {_LATEST_ORDER}) AS rn
  FROM bucketed WHERE bucket_utc IS NOT NULL
),
hourly_weather AS (
  SELECT icao, iata, STATION AS station_id, bucket_utc, {_CASTS}
  FROM latest WHERE rn = 1
)"""

_WEATHER_OUT = ", ".join(["h.station_id"] + [f"h.{c}" for c in _RAW_MEASURES])


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


AIRPORT_CODES_CLEAN_SQL = _with(AIRPORTS_CTE) + """
SELECT airport_id, name, city, country, iata, icao, latitude, longitude, altitude,
       CAST(utc_offset AS DOUBLE) AS utc_offset, dst, tz, type
FROM airports"""

AIRPORT_STATION_LOOKUP_SQL = _with(LOOKUP_CTE) + """
SELECT * FROM lookup"""

CLEAN_FLIGHTS_SQL = _with(CLEAN_FLIGHTS_CTE) + """
SELECT * FROM clean_flights"""

HOURLY_WEATHER_SQL = _with(HOURLY_WEATHER_CTE) + """
SELECT * FROM hourly_weather"""

# Clean flights and hourly weather share the lookup; the weather part is appended after the
# flight part so each common table is defined once.
_HOURLY_AFTER_CLEAN = HOURLY_WEATHER_CTE[len(LOOKUP_CTE):]

JOINED_DATASET_CTE = CLEAN_FLIGHTS_CTE + _HOURLY_AFTER_CLEAN + f""",
origin_weather AS (
  SELECT h.* FROM hourly_weather h JOIN zones z ON h.icao = z.icao
),
joined AS (
  SELECT f.*, {_WEATHER_OUT.replace("h.", "w.")},
         CASE WHEN f.YEAR < 2021 THEN 'train' ELSE 'test' END AS split
  FROM clean_flights f
  LEFT JOIN origin_weather w ON w.iata = f.ORIGIN AND w.bucket_utc = f.cutoff_utc
)"""

BUILD_JOINED_DATASET_SQL = _with(JOINED_DATASET_CTE) + """
SELECT * FROM joined"""

WEATHER_CASTS_SQL = "SELECT STATION, DATE, REPORT_TYPE, " + ", ".join(
    [f"{lenient_double_sql(c)} AS {c}" for c in WEATHER_DOUBLE_NAMES + ["HourlyPressureChange"]]
    + [f"{lenient_int_sql(c)} AS {c}" for c in WEATHER_INT_NAMES + ["HourlyPressureTendency"]]
) + " FROM weather"

FLIGHT_TIMES_UTC_SQL = _with(LOOKUP_CTE) + """,
local_times AS (
  SELECT f.FL_DATE, f.CRS_DEP_TIME, f.CRS_ARR_TIME, f.ORIGIN, f.DEST, zo.tz AS origin_tz, zd.tz AS dest_tz,
         CAST(substr(FL_DATE, 1, 10) AS DATE) + to_hours(CAST(CRS_DEP_TIME // 100 AS BIGINT)) AS dep_local,
         CAST(substr(FL_DATE, 1, 10) AS DATE) + to_hours(CAST(CRS_ARR_TIME // 100 AS BIGINT)) AS arr_local0
  FROM flights f
  LEFT JOIN zones zo ON f.ORIGIN = zo.iata
  LEFT JOIN zones zd ON f.DEST = zd.iata
),
utc_times AS (
  SELECT *, timezone('UTC', timezone(origin_tz, dep_local)) AS dep_utc,
         timezone('UTC', timezone(dest_tz, arr_local0)) AS arr_utc0
  FROM local_times
),
shifted AS (
  SELECT *, CASE WHEN arr_utc0 < dep_utc THEN arr_local0 + INTERVAL 1 DAY ELSE arr_local0 END AS arr_local
  FROM utc_times
)
SELECT FL_DATE, CRS_DEP_TIME, CRS_ARR_TIME, ORIGIN, DEST, dep_local, arr_local, dep_utc,
       timezone('UTC', timezone(dest_tz, arr_local)) AS arr_utc, dep_utc - INTERVAL 2 HOUR AS cutoff_utc
FROM shifted"""

STAGE_ROW_COUNTS_SQL = _with(JOINED_DATASET_CTE) + """
SELECT 'flights_raw' AS stage, count(*) AS n_rows, 43 AS n_columns FROM flights
UNION ALL SELECT 'flights_labelled', count(*), 43 FROM flights WHERE DEP_DEL15 IS NOT NULL AND CANCELLED = 0
UNION ALL SELECT 'flights_clean', count(*), 24 FROM clean_flights
UNION ALL SELECT 'weather_raw', count(*), 22 FROM weather
UNION ALL SELECT 'weather_routine', count(*), 22 FROM weather
  WHERE REPORT_TYPE = 'FM-15' AND STATION IN (SELECT station_id FROM lookup)
UNION ALL SELECT 'weather_hourly', count(*), 19 FROM hourly_weather
UNION ALL SELECT 'joined', count(*), 41 FROM joined
UNION ALL SELECT 'train', count(*), 41 FROM joined WHERE split = 'train'
UNION ALL SELECT 'test', count(*), 41 FROM joined WHERE split = 'test'"""
