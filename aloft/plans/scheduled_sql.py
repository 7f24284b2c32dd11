"""Reference SQL (DuckDB dialect) for the features of scheduled flights."""

from aloft.plans.cleaning_sql import CLEAN_FLIGHTS_CTE, HOURLY_WEATHER_CTE, LOOKUP_CTE
from aloft.plans.features_sql import ROUTE_PAGERANK_CTE
from aloft.plans.reports_sql import DAILY_AIRPORT_STATS_CTE, flag_sql

_CTES = ROUTE_PAGERANK_CTE + DAILY_AIRPORT_STATS_CTE[len(CLEAN_FLIGHTS_CTE):] + HOURLY_WEATHER_CTE[len(LOOKUP_CTE):]

SCHEDULED_FLIGHT_FEATURES_SQL = f"""WITH {_CTES},
scheduled AS (
  SELECT DISTINCT day, MONTH, DAY_OF_MONTH, DAY_OF_WEEK, OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, TAIL_NUM, ORIGIN, DEST,
         CRS_DEP_TIME, CRS_ARR_TIME, DISTANCE, dep_utc, dep_utc - INTERVAL 2 HOUR AS cutoff_utc
  FROM (SELECT f.*, CAST(substr(FL_DATE, 1, 10) AS DATE) AS day,
               timezone('UTC', timezone(z.tz, CAST(substr(FL_DATE, 1, 10) AS DATE)
                 + to_hours(CAST(CRS_DEP_TIME // 100 AS BIGINT)))) AS dep_utc
        FROM flights f JOIN zones z ON f.ORIGIN = z.iata)
  WHERE dep_utc IS NOT NULL
),
flown AS (
  SELECT *, timezone('UTC', timezone(origin_tz, CAST(substr(FL_DATE, 1, 10) AS DATE)
           + to_minutes(CAST((CRS_DEP_TIME // 100) * 60 + CRS_DEP_TIME % 100 AS BIGINT)))) AS exact_dep,
         arr_utc + to_minutes(CAST(CRS_ARR_TIME % 100 AS BIGINT)) AS exact_arr
  FROM clean_flights
),
flown_hours AS (SELECT DISTINCT TAIL_NUM, dep_utc AS prev_dep FROM clean_flights WHERE TAIL_NUM IS NOT NULL),
handed_on AS (
  SELECT DISTINCT s.TAIL_NUM, s.ORIGIN, s.dep_utc
  FROM (SELECT s.TAIL_NUM, s.ORIGIN, s.dep_utc, s.cutoff_utc, h.prev_dep
        FROM scheduled s ASOF JOIN flown_hours h ON s.TAIL_NUM = h.TAIL_NUM AND s.dep_utc > h.prev_dep) s
  JOIN flown p ON p.TAIL_NUM = s.TAIL_NUM AND p.dep_utc = s.prev_dep AND p.DEST = s.ORIGIN AND p.DEP_DEL15 = 1
  WHERE epoch(p.exact_dep) + 900 <= epoch(s.cutoff_utc) AND s.dep_utc >= p.arr_utc
    AND floor((epoch(s.dep_utc) - epoch(p.arr_utc)) / 60)
        <= 90 + CASE WHEN epoch(p.exact_arr) + p.ARR_DELAY * 60 <= epoch(s.cutoff_utc) THEN p.ARR_DELAY ELSE 0 END
),
times AS (SELECT DISTINCT OP_UNIQUE_CARRIER, cutoff_utc FROM scheduled),
rates AS (
  SELECT t.OP_UNIQUE_CARRIER, t.cutoff_utc, avg(c.DEP_DEL15) AS rate
  FROM times t JOIN clean_flights c ON c.OP_UNIQUE_CARRIER = t.OP_UNIQUE_CARRIER
   AND c.cutoff_utc >= t.cutoff_utc - INTERVAL 27 HOUR AND c.cutoff_utc < t.cutoff_utc - INTERVAL 3 HOUR
  GROUP BY ALL
),
reports AS (SELECT h.* FROM hourly_weather h JOIN zones z ON h.icao = z.icao)
SELECT s.*, r.rate AS carrier_rate_known, CAST(h.dep_utc IS NOT NULL AS INTEGER) AS prev_flight_delayed_known,
       o.percent_delayed AS origin_percent_delayed, d.percent_delayed AS dest_percent_delayed, p.pagerank,
       CAST(s.day IN (SELECT ds FROM holidays WHERE ds_upper IS NULL) AS INTEGER) AS holiday,
       w.station_id, w.HourlyWindSpeed,
       {flag_sql("w.HourlyPresentWeatherType", "RA")} AS rain, {flag_sql("w.HourlyPresentWeatherType", "SN")} AS snow,
       {flag_sql("w.HourlyPresentWeatherType", "TS")} AS thunder, {flag_sql("w.HourlyPresentWeatherType", "BL")} AS blowing,
       greatest({flag_sql("w.HourlySkyConditions", "OVC")}, {flag_sql("w.HourlySkyConditions", "BKN")}) AS cloudy
FROM scheduled s
LEFT JOIN rates r ON r.OP_UNIQUE_CARRIER = s.OP_UNIQUE_CARRIER AND r.cutoff_utc = s.cutoff_utc
LEFT JOIN handed_on h ON h.TAIL_NUM = s.TAIL_NUM AND h.ORIGIN = s.ORIGIN AND h.dep_utc = s.dep_utc
LEFT JOIN daily_airport_stats o ON o.role = 'origin' AND o.airport = s.ORIGIN AND o.day = s.day - 2
LEFT JOIN daily_airport_stats d ON d.role = 'dest' AND d.airport = s.DEST AND d.day = s.day - 2
LEFT JOIN route_pagerank p ON p.airport = s.ORIGIN
LEFT JOIN reports w ON w.iata = s.ORIGIN AND w.bucket_utc = s.cutoff_utc"""
