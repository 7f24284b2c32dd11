"""Reference SQL (DuckDB dialect) for the feature jobs, computed row by row without the
pre-aggregation and partitioning choices of the Spark versions."""

from aloft.plans.cleaning_sql import CLEAN_FLIGHTS_CTE
from aloft.plans.reports_sql import DAILY_AIRPORT_STATS_CTE


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _carrier_rate_sql(gap: int, name: str) -> str:
    return _with(CLEAN_FLIGHTS_CTE) + f"""
SELECT YEAR, OP_UNIQUE_CARRIER, TAIL_NUM, ORIGIN, DEST, dep_utc, cutoff_utc, DEP_DEL15,
       avg(DEP_DEL15) OVER (PARTITION BY OP_UNIQUE_CARRIER ORDER BY epoch(cutoff_utc)
                            RANGE BETWEEN {86400 + gap} PRECEDING AND {gap + 1} PRECEDING) AS {name}
FROM clean_flights"""


CARRIER_TRAILING_RATE_SQL = _carrier_rate_sql(0, "carrier_rate_24h")
CARRIER_RATE_KNOWN_AT_CUTOFF_SQL = _carrier_rate_sql(3 * 3600, "carrier_rate_known")

CARRIER_DELAY_WEIGHTED_SHARE_SQL = f"""
SELECT OP_UNIQUE_CARRIER, count(*) AS n_rows,
       100.0 * coalesce(sum(carrier_rate_24h) FILTER (WHERE DEP_DEL15 = 1), 0) / count(*) AS share
FROM ({CARRIER_TRAILING_RATE_SQL}) WHERE YEAR < 2021 GROUP BY 1"""

PREVIOUS_LEG_CTE = CLEAN_FLIGHTS_CTE + """,
legs AS (
  SELECT *,
         lag(ORIGIN) OVER w AS prev_origin, lag(DEST) OVER w AS prev_dest, lag(cutoff_utc) OVER w AS prev_cutoff_utc,
         lag(DEP_DEL15) OVER w AS prev_dep_del15, lag(ARR_DELAY) OVER w AS prev_arr_delay,
         lag(arr_utc) OVER w AS prev_arr_utc, lag(1) OVER w AS has_prev,
         lag(timezone('UTC', timezone(origin_tz, CAST(substr(FL_DATE, 1, 10) AS DATE)
             + to_minutes(CAST((CRS_DEP_TIME // 100) * 60 + CRS_DEP_TIME % 100 AS BIGINT))))) OVER w AS prev_exact_dep,
         lag(arr_utc + to_minutes(CAST(CRS_ARR_TIME % 100 AS BIGINT))) OVER w AS prev_exact_arr
  FROM clean_flights WHERE TAIL_NUM IS NOT NULL
  WINDOW w AS (PARTITION BY TAIL_NUM ORDER BY dep_utc, arr_utc, ORIGIN, DEST)
),
all_legs AS (
  SELECT *, CAST(floor((epoch(dep_utc) - epoch(prev_arr_utc)) / 60) AS BIGINT) AS gap_minutes FROM legs
  UNION ALL BY NAME
  SELECT * FROM clean_flights WHERE TAIL_NUM IS NULL
)"""

PREVIOUS_LEG_JOB_SQL = _with(PREVIOUS_LEG_CTE) + """
SELECT TAIL_NUM, ORIGIN, DEST, dep_utc, cutoff_utc, DEP_DEL15, prev_origin, prev_dest, prev_cutoff_utc,
       prev_dep_del15, prev_arr_delay, gap_minutes,
       CAST(CASE WHEN has_prev = 1 AND prev_dep_del15 = 1 AND prev_dest = ORIGIN AND gap_minutes >= 0
                 AND gap_minutes <= coalesce(prev_arr_delay, 0) + 90 THEN 1 ELSE 0 END AS INTEGER) AS prev_flight_delayed
FROM all_legs"""

UPSTREAM_DELAY_FLAG_KNOWN_SQL = _with(PREVIOUS_LEG_CTE) + """
SELECT TAIL_NUM, ORIGIN, dep_utc, cutoff_utc,
       CAST(CASE WHEN has_prev = 1
                 AND (CASE WHEN epoch(prev_exact_dep) + 900 <= epoch(cutoff_utc) THEN prev_dep_del15 ELSE 0 END) = 1
                 AND prev_dest = ORIGIN AND gap_minutes >= 0
                 AND gap_minutes <= (CASE WHEN epoch(prev_exact_arr) + prev_arr_delay * 60 <= epoch(cutoff_utc)
                                          THEN prev_arr_delay ELSE 0 END) + 90
            THEN 1 ELSE 0 END AS INTEGER) AS prev_flight_delayed_known
FROM all_legs"""

PREV_LEG_LABEL_CORRELATION_SQL = f"""
SELECT count(*) AS n_rows,
       CASE WHEN stddev_samp(prev_flight_delayed) > 0 AND stddev_samp(DEP_DEL15) > 0
            THEN corr(prev_flight_delayed, DEP_DEL15) END AS pearson
FROM ({PREVIOUS_LEG_JOB_SQL})"""

DAILY_STATS_CTE = DAILY_AIRPORT_STATS_CTE + """,
daily_stats AS (
  SELECT f.ORIGIN, f.DEST, f.OP_UNIQUE_CARRIER, f.TAIL_NUM, CAST(substr(f.FL_DATE, 1, 10) AS DATE) AS day,
         f.dep_utc, f.DEP_DEL15,
         o.flight_per_day AS origin_flight_per_day, o.delays_per_day AS origin_delays_per_day,
         o.percent_delayed AS origin_percent_delayed,
         d.flight_per_day AS dest_flight_per_day, d.delays_per_day AS dest_delays_per_day,
         d.percent_delayed AS dest_percent_delayed
  FROM clean_flights f
  LEFT JOIN daily_airport_stats o
    ON o.role = 'origin' AND o.airport = f.ORIGIN AND o.day = CAST(substr(f.FL_DATE, 1, 10) AS DATE) - 2
  LEFT JOIN daily_airport_stats d
    ON d.role = 'dest' AND d.airport = f.DEST AND d.day = CAST(substr(f.FL_DATE, 1, 10) AS DATE) - 2
),
daily_series AS (
  SELECT DISTINCT ORIGIN, day AS ds, origin_percent_delayed AS y FROM daily_stats
)"""

DAILY_STATS_JOB_SQL = _with(DAILY_STATS_CTE) + " SELECT * FROM daily_stats"
DAILY_SERIES_SQL = _with(DAILY_STATS_CTE) + " SELECT * FROM daily_series"

SERIES_COVERAGE_SQL = _with(DAILY_STATS_CTE) + """
SELECT ORIGIN, count(*) FILTER (WHERE ds < DATE '2021-01-01') AS n_days,
       count(y) FILTER (WHERE ds < DATE '2021-01-01') AS n_points,
       CAST(CASE WHEN count(y) FILTER (WHERE ds < DATE '2021-01-01') >= 2 THEN 1 ELSE 0 END AS INTEGER) AS usable
FROM daily_series GROUP BY 1"""

ORIGIN_LAGGED_RATE_TOP20_SQL = _with(DAILY_STATS_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY share DESC, ORIGIN) AS INTEGER) AS rank, ORIGIN, n_rows, share FROM (
  SELECT ORIGIN, count(*) AS n_rows,
         100.0 * coalesce(sum(origin_percent_delayed) FILTER (WHERE DEP_DEL15 = 1), 0) / count(*) AS share
  FROM daily_stats WHERE day < DATE '2021-01-01' GROUP BY 1
) ORDER BY share DESC, ORIGIN LIMIT 20"""

ROUTE_GRAPH_CTE = CLEAN_FLIGHTS_CTE + """,
route_edges AS (
  SELECT ORIGIN, DEST, count(*) AS weight FROM clean_flights WHERE YEAR < 2021 GROUP BY ALL
),
graph_nodes AS (
  SELECT n.airport, CAST(coalesce(o.w, 0) AS BIGINT) AS out_weight,
         CAST(CASE WHEN coalesce(o.w, 0) = 0 THEN 1 ELSE 0 END AS INTEGER) AS dangling,
         1.0 / count(*) OVER () AS start
  FROM (SELECT ORIGIN AS airport FROM route_edges UNION SELECT DEST FROM route_edges) n
  LEFT JOIN (SELECT ORIGIN, sum(weight) AS w FROM route_edges GROUP BY 1) o ON o.ORIGIN = n.airport
)"""

ROUTE_EDGES_SQL = _with(ROUTE_GRAPH_CTE) + " SELECT * FROM route_edges"
GRAPH_NODES_SQL = _with(ROUTE_GRAPH_CTE) + " SELECT * FROM graph_nodes"


def _pagerank_steps(rounds: int = 20, alpha: float = 0.15) -> str:
    steps = ["pr0 AS MATERIALIZED (SELECT airport, start AS r FROM graph_nodes)"]
    for i in range(1, rounds + 1):
        p = f"pr{i - 1}"
        steps.append(f"""pr{i} AS MATERIALIZED (
  SELECT g.airport,
         {alpha} / (SELECT count(*) FROM graph_nodes)
         + {1 - alpha} * ((SELECT coalesce(sum(q.r), 0) FROM {p} q JOIN graph_nodes d USING (airport) WHERE d.dangling = 1)
                          / (SELECT count(*) FROM graph_nodes) + coalesce(c.inflow, 0)) AS r
  FROM graph_nodes g
  LEFT JOIN (SELECT e.DEST, sum(q.r * e.weight / s.out_weight) AS inflow
             FROM route_edges e JOIN {p} q ON q.airport = e.ORIGIN JOIN graph_nodes s ON s.airport = e.ORIGIN
             GROUP BY 1) c ON c.DEST = g.airport
)""")
    return ",\n".join(steps)


ROUTE_PAGERANK_CTE = ROUTE_GRAPH_CTE + ",\n" + _pagerank_steps() + """,
route_pagerank AS (
  SELECT g.airport, g.out_weight, p.r AS pagerank FROM graph_nodes g JOIN pr20 p USING (airport)
)"""

ROUTE_PAGERANK_JOB_SQL = _with(ROUTE_PAGERANK_CTE) + " SELECT * FROM route_pagerank"

PAGERANK_TOP40_SQL = _with(ROUTE_PAGERANK_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY pagerank DESC, airport) AS INTEGER) AS rank, airport, pagerank
FROM route_pagerank ORDER BY pagerank DESC, airport LIMIT 40"""
