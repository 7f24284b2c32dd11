"""Reference SQL (DuckDB dialect) for the raw-row validation counts."""

from aloft.plans.cleaning_sql import lenient_double_sql

_MEASURES = [
    "ELEVATION", "HourlyAltimeterSetting", "HourlyPrecipitation", "HourlySeaLevelPressure", "HourlyStationPressure",
    "HourlyVisibility", "HourlyPressureChange", "HourlyDewPointTemperature", "HourlyDryBulbTemperature",
    "HourlyWetBulbTemperature", "HourlyRelativeHumidity", "HourlyWindDirection", "HourlyWindSpeed",
    "HourlyWindGustSpeed", "HourlyPressureTendency",
]


def _clock(c: str) -> str:
    return f"({c} < 0 OR {c} > 2400 OR {c} % 100 >= 60)"


def _code(c: str) -> str:
    return f"NOT coalesce(regexp_full_match({c}, '[A-Z]{{3}}'), false)"


def _binary(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} NOT IN (0, 1))"


_DAY = "try_strptime(substr(FL_DATE, 1, 10), '%Y-%m-%d')"
_DATE_OK = (f"(regexp_full_match(substr(FL_DATE, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {_DAY} IS NOT NULL "
            f"AND year({_DAY}) = YEAR AND month({_DAY}) = MONTH AND day({_DAY}) = DAY_OF_MONTH)")

VALIDATE_FLIGHT_ROWS_SQL = f"""
SELECT 'bad_date' AS rule, count(*) FILTER (WHERE NOT coalesce({_DATE_OK}, false)) AS n_failed FROM flights
UNION ALL SELECT 'bad_clock', count(*) FILTER (WHERE coalesce({_clock('CRS_DEP_TIME')} OR {_clock('CRS_ARR_TIME')}, true))
  FROM flights
UNION ALL SELECT 'bad_label', count(*) FILTER (WHERE {_binary('DEP_DEL15')}) FROM flights
UNION ALL SELECT 'bad_flag', count(*) FILTER (WHERE {_binary('CANCELLED')} OR {_binary('DIVERTED')}) FROM flights
UNION ALL SELECT 'bad_airport', count(*) FILTER (WHERE {_code('ORIGIN')} OR {_code('DEST')}
                                                      OR coalesce(ORIGIN = DEST, false)) FROM flights"""

_BAD_MEASURE = " OR ".join(f"({c} IS NOT NULL AND ({lenient_double_sql(c)}) IS NULL)" for c in _MEASURES)

VALIDATE_WEATHER_ROWS_SQL = f"""
SELECT 'bad_date' AS rule,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(DATE, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                                       AND try_strptime(DATE, '%Y-%m-%dT%H:%M:%S') IS NOT NULL, false)) AS n_failed
FROM weather
UNION ALL SELECT 'bad_station', count(*) FILTER (WHERE NOT coalesce(regexp_full_match(STATION, '[0-9]{{11}}'), false))
  FROM weather
UNION ALL SELECT 'bad_measure', count(*) FILTER (WHERE {_BAD_MEASURE}) FROM weather"""
