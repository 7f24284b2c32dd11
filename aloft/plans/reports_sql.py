"""Reference SQL (DuckDB dialect) for the exploration reports."""

from aloft.plans.cleaning_sql import (
    CLEAN_FLIGHTS_CTE,
    HOURLY_WEATHER_CTE,
    JOINED_DATASET_CTE,
    LOOKUP_CTE,
    WEATHER_DOUBLE_NAMES,
    WEATHER_INT_NAMES,
)


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


FLIGHTS_FOR_YEARS_SQL = "SELECT * FROM flights WHERE YEAR IN (2020, 2021)"

AIRPORT_UNIVERSE_SQL = """
SELECT DISTINCT airport FROM (
  SELECT ORIGIN AS airport FROM flights WHERE DEP_DEL15 IS NOT NULL AND CANCELLED = 0
  UNION ALL
  SELECT DEST FROM flights WHERE DEP_DEL15 IS NOT NULL AND CANCELLED = 0
)"""

AIRPORTS_WITHOUT_STATION_SQL = _with(LOOKUP_CTE) + f"""
SELECT airport FROM ({AIRPORT_UNIVERSE_SQL}) u
WHERE airport NOT IN (SELECT iata FROM lookup WHERE iata IS NOT NULL)"""

STATION_MAP_POINTS_SQL = """
SELECT neighbor_call, station_id, neighbor_name, neighbor_state, neighbor_lat, neighbor_lon, distance_to_neighbor
FROM (
  SELECT *, row_number() OVER (PARTITION BY neighbor_call
                               ORDER BY distance_to_neighbor NULLS LAST, station_id, usaf, wban, lat, lon,
                                        neighbor_id, neighbor_name, neighbor_state NULLS LAST, neighbor_lat,
                                        neighbor_lon) AS rn
  FROM (SELECT DISTINCT * FROM stations)
) WHERE rn = 1"""

ROWS_PER_YEAR_SQL = "SELECT YEAR, count(*) AS n_rows FROM flights GROUP BY ROLLUP (YEAR)"

FLIGHT_STATUS_COUNTS_SQL = """
SELECT DEP_DEL15, CANCELLED, DIVERTED, count(*) AS n_rows FROM flights GROUP BY ALL"""

DISTINCT_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS n_distinct "
    f"FROM flights"
    for c in ["OP_UNIQUE_CARRIER", "TAIL_NUM", "ORIGIN", "DEST", "FL_DATE"]
)

LABEL_SHARE_BY_YEAR_SQL = _with(CLEAN_FLIGHTS_CTE) + """
SELECT YEAR, DEP_DEL15, count(*) AS n_rows, 100.0 * count(*) / (SELECT count(*) FROM clean_flights) AS percent
FROM clean_flights GROUP BY ALL"""


def _rate_sql(key_expr: str, key: str) -> str:
    return _with(CLEAN_FLIGHTS_CTE) + f"""
SELECT {key_expr} AS {key}, count(*) FILTER (WHERE DEP_DEL15 = 0) AS on_time,
       count(*) FILTER (WHERE DEP_DEL15 = 1) AS delayed, count(*) AS total,
       count(*) FILTER (WHERE DEP_DEL15 = 1) / count(*) AS rate
FROM clean_flights GROUP BY 1"""


DELAY_RATE_BY_CARRIER_SQL = _rate_sql("OP_UNIQUE_CARRIER", "OP_UNIQUE_CARRIER")
DELAY_RATE_BY_ORIGIN_SQL = _rate_sql("ORIGIN", "ORIGIN")
DELAY_RATE_BY_ROUTE_SQL = _rate_sql("ORIGIN || '_' || DEST", "route")

BUSIEST_ORIGINS_TOP20_SQL = _with(CLEAN_FLIGHTS_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY flights DESC, ORIGIN) AS INTEGER) AS rank, ORIGIN, flights
FROM (SELECT ORIGIN, count(*) AS flights FROM clean_flights GROUP BY 1)
ORDER BY flights DESC, ORIGIN LIMIT 20"""

DELAY_RATE_BUSIEST_ROUTES_SQL = _with(CLEAN_FLIGHTS_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY flights DESC, route) AS INTEGER) AS rank, route, flights, delayed,
       delayed / flights AS rate
FROM (SELECT ORIGIN || '_' || DEST AS route, count(*) AS flights,
             count(*) FILTER (WHERE DEP_DEL15 = 1) AS delayed FROM clean_flights GROUP BY 1)
ORDER BY flights DESC, route LIMIT 20"""


def _volume_sql(keys: str) -> str:
    return _with(CLEAN_FLIGHTS_CTE) + f"""
SELECT {keys}, count(*) AS flights, count(*) FILTER (WHERE DEP_DEL15 = 1) AS delayed,
       count(*) FILTER (WHERE DEP_DEL15 = 1) / count(*) AS rate
FROM clean_flights GROUP BY ALL"""


FLIGHTS_BY_CALENDAR_SQL = _volume_sql("MONTH, DAY_OF_WEEK")
FLIGHTS_BY_DISTANCE_GROUP_SQL = _volume_sql("DISTANCE_GROUP")

DAILY_AIRPORT_STATS_CTE = CLEAN_FLIGHTS_CTE + """,
roles AS (
  SELECT 'origin' AS role, ORIGIN AS airport, CAST(substr(FL_DATE, 1, 10) AS DATE) AS day, DEP_DEL15 FROM clean_flights
  UNION ALL
  SELECT 'dest', DEST, CAST(substr(FL_DATE, 1, 10) AS DATE), DEP_DEL15 FROM clean_flights
),
daily_airport_stats AS (
  SELECT role, airport, day, count(*) AS flight_per_day, sum(DEP_DEL15) AS delays_per_day,
         sum(DEP_DEL15) / count(*) AS percent_delayed
  FROM roles GROUP BY ALL
)"""

DAILY_AIRPORT_STATS_SQL = _with(DAILY_AIRPORT_STATS_CTE) + " SELECT * FROM daily_airport_stats"

HOLIDAY_FLAGS_SQL = _with(CLEAN_FLIGHTS_CTE) + """
SELECT d.day, CAST(CASE WHEN d.day IN (SELECT ds FROM holidays WHERE ds_upper IS NULL) THEN 1 ELSE 0 END AS INTEGER)
       AS holiday, d.flights
FROM (SELECT CAST(substr(FL_DATE, 1, 10) AS DATE) AS day, count(*) AS flights FROM clean_flights GROUP BY 1) d"""

CALENDAR_DAYS_SQL = """
SELECT holiday, day, CAST(min(day - ds) AS INTEGER) AS offset FROM (
  SELECT holiday, ds, unnest(generate_series(
           CASE WHEN ds_upper IS NULL THEN ds + lower_window ELSE ds END,
           CASE WHEN ds_upper IS NULL THEN ds + upper_window ELSE ds_upper END, INTERVAL 1 DAY))::DATE AS day
  FROM (SELECT DISTINCT * FROM holidays)
) GROUP BY ALL"""

RAIN_DELAY_BY_CARRIER_SQL = _with(JOINED_DATASET_CTE) + """
SELECT OP_UNIQUE_CARRIER, CAST(coalesce(contains(HourlyPresentWeatherType, 'RA'), false) AS INTEGER) AS rain,
       count(*) AS flights, count(*) FILTER (WHERE DEP_DEL15 = 1) AS delayed,
       count(*) FILTER (WHERE DEP_DEL15 = 1) / count(*) AS rate
FROM joined GROUP BY ALL"""

FLIGHT_TIME_RANGE_SQL = _with(JOINED_DATASET_CTE) + """
SELECT split, count(*) AS n_rows, min(dep_utc) AS first_dep_utc, max(dep_utc) AS last_dep_utc FROM joined GROUP BY 1"""

_FLAGS = [
    ("rain", "HourlyPresentWeatherType", "RA"), ("snow", "HourlyPresentWeatherType", "SN"),
    ("thunder", "HourlyPresentWeatherType", "TS"), ("fog", "HourlyPresentWeatherType", "FG"),
    ("mist", "HourlyPresentWeatherType", "BR"), ("freezing", "HourlyPresentWeatherType", "FZ"),
    ("blowing", "HourlyPresentWeatherType", "BL"), ("smoke", "HourlyPresentWeatherType", "FU"),
    ("drizzle", "HourlyPresentWeatherType", "DZ"), ("overcast", "HourlySkyConditions", "OVC"),
    ("broken", "HourlySkyConditions", "BKN"), ("scattered", "HourlySkyConditions", "SCT"),
]


def flag_sql(col: str, code: str) -> str:
    return f"CAST(coalesce(contains({col}, '{code}'), false) AS INTEGER)"


WEATHER_CODE_FLAGS_SQL = _with(HOURLY_WEATHER_CTE) + "\nSELECT icao, bucket_utc, " + ", ".join(
    f"{flag_sql(c, code)} AS {n}" for n, c, code in _FLAGS
) + (
    ", CAST(coalesce(contains(HourlySkyConditions, 'OVC') OR contains(HourlySkyConditions, 'BKN'), false)"
    " AS INTEGER) AS cloudy FROM hourly_weather"
)

_HOURLY_COLUMNS = ["icao", "iata", "station_id", "bucket_utc"] + WEATHER_DOUBLE_NAMES + WEATHER_INT_NAMES + [
    "HourlyPresentWeatherType", "HourlySkyConditions"]

NULL_PROFILE_HOURLY_WEATHER_SQL = _with(HOURLY_WEATHER_CTE) + "\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_share FROM hourly_weather"
    for c in _HOURLY_COLUMNS
)

_NUMERIC = WEATHER_DOUBLE_NAMES + WEATHER_INT_NAMES

WEATHER_NUMERIC_PROFILE_SQL = _with(HOURLY_WEATHER_CTE) + """,
long AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM hourly_weather" for c in _NUMERIC
) + """),
stats AS (
  SELECT column_name, count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_null,
         count(*) FILTER (WHERE v = 0) / count(*) AS zero_share, avg(v) AS mean, stddev_samp(v) AS stddev,
         min(v) AS min, max(v) AS max
  FROM long GROUP BY 1
),
binned AS (
  SELECT l.column_name,
         CASE WHEN s.max = s.min THEN 0 ELSE least(CAST(floor(10 * (l.v - s.min) / (s.max - s.min)) AS INTEGER), 9) END
           AS bin
  FROM long l JOIN stats s USING (column_name) WHERE l.v IS NOT NULL
),
hist AS (
  SELECT column_name, [""" + ", ".join(f"count(*) FILTER (WHERE bin = {i})" for i in range(10)) + """] AS histogram
  FROM binned GROUP BY 1
)
SELECT s.*, coalesce(h.histogram, [0, 0, 0, 0, 0, 0, 0, 0, 0, 0]) AS histogram
FROM stats s LEFT JOIN hist h USING (column_name)"""

CORRELATION_COLUMNS = [
    "DEP_DEL15", "DISTANCE", "CRS_ELAPSED_TIME", "ELEVATION", "HourlyAltimeterSetting",
    "HourlyDewPointTemperature", "HourlyDryBulbTemperature", "HourlyPrecipitation", "HourlyRelativeHumidity",
    "HourlySeaLevelPressure", "HourlyStationPressure", "HourlyVisibility", "HourlyWetBulbTemperature",
    "HourlyWindSpeed",
]

WEATHER_CORRELATION_MATRIX_SQL = _with(JOINED_DATASET_CTE) + """,
complete AS (
  SELECT """ + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in CORRELATION_COLUMNS) + """
  FROM joined WHERE split = 'train' AND """ + " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in CORRELATION_COLUMNS) + """
)
""" + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS n_rows, "
    f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 THEN "
    + ("1.0" if a == b else f"corr({a}, {b})")
    + " END AS r FROM complete"
    for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS
)

# The raw flight columns; the floating ones also count NaN values.
FLIGHT_COLUMNS = [
    ("YEAR", False), ("QUARTER", False), ("MONTH", False), ("DAY_OF_MONTH", False), ("DAY_OF_WEEK", False),
    ("FL_DATE", False), ("OP_UNIQUE_CARRIER", False), ("OP_CARRIER_AIRLINE_ID", False), ("OP_CARRIER", False),
    ("TAIL_NUM", False), ("OP_CARRIER_FL_NUM", False), ("ORIGIN_AIRPORT_ID", False), ("ORIGIN", False),
    ("ORIGIN_CITY_NAME", False), ("DEST_AIRPORT_ID", False), ("DEST", False), ("DEST_CITY_NAME", False),
    ("DEP_TIME_BLK", False), ("ARR_TIME_BLK", False), ("CRS_DEP_TIME", False), ("DEP_TIME", True),
    ("DEP_DELAY", True), ("DEP_DEL15", True), ("CRS_ARR_TIME", False), ("ARR_TIME", True), ("ARR_DELAY", True),
    ("CANCELLED", True), ("CANCELLATION_CODE", False), ("DIVERTED", True), ("CRS_ELAPSED_TIME", True),
    ("ACTUAL_ELAPSED_TIME", True), ("TAXI_OUT", True), ("WHEELS_OFF", True), ("AIR_TIME", True),
    ("WHEELS_ON", True), ("TAXI_IN", True), ("CARRIER_DELAY", True), ("WEATHER_DELAY", True), ("NAS_DELAY", True),
    ("SECURITY_DELAY", True), ("LATE_AIRCRAFT_DELAY", True), ("DISTANCE", True), ("DISTANCE_GROUP", False),
]

NULL_PROFILE_FLIGHTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    + (f"count(*) FILTER (WHERE isnan({c}))" if is_float else "CAST(0 AS BIGINT)")
    + " AS n_nan FROM flights"
    for c, is_float in FLIGHT_COLUMNS
)
