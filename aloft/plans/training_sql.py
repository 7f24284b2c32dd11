"""Reference SQL (DuckDB dialect) for the training-data jobs."""

from aloft.plans.cleaning_sql import JOINED_DATASET_CTE
from aloft.plans.reports_sql import flag_sql

MEAN_FILLED = [
    "ELEVATION", "HourlyAltimeterSetting", "HourlySeaLevelPressure", "HourlyStationPressure", "HourlyVisibility",
    "HourlyDewPointTemperature", "HourlyDryBulbTemperature", "HourlyWetBulbTemperature", "HourlyRelativeHumidity",
    "HourlyWindDirection",
]
ZERO_FILLED = ["HourlyPrecipitation", "HourlyWindSpeed", "HourlyWindGustSpeed"]
WEATHER_NUMERIC = [
    "ELEVATION", "HourlyAltimeterSetting", "HourlyPrecipitation", "HourlySeaLevelPressure", "HourlyStationPressure",
    "HourlyVisibility", "HourlyDewPointTemperature", "HourlyDryBulbTemperature", "HourlyWetBulbTemperature",
    "HourlyRelativeHumidity", "HourlyWindDirection", "HourlyWindSpeed", "HourlyWindGustSpeed",
]
SCALED = ["DISTANCE", "CRS_ELAPSED_TIME"] + WEATHER_NUMERIC


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


IMPUTE_WEATHER_SQL = _with(JOINED_DATASET_CTE) + "\n" + " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, avg(CAST({c} AS DOUBLE)) FILTER (WHERE split = 'train') AS fill_value, "
     f"count(*) FILTER (WHERE split = 'train' AND {c} IS NULL) AS n_filled_train, "
     f"count(*) FILTER (WHERE split = 'test' AND {c} IS NULL) AS n_filled_test FROM joined" for c in MEAN_FILLED]
    + [f"SELECT '{c}', 0.0, count(*) FILTER (WHERE split = 'train' AND {c} IS NULL), "
       f"count(*) FILTER (WHERE split = 'test' AND {c} IS NULL) FROM joined" for c in ZERO_FILLED]
)

IMPUTED_CTE = JOINED_DATASET_CTE + """,
fill AS (SELECT """ + ", ".join(
    f"avg(CAST({c} AS DOUBLE)) FILTER (WHERE split = 'train') AS {c}" for c in MEAN_FILLED) + """ FROM joined),
imputed AS (
  SELECT j.split, j.DISTANCE, j.CRS_ELAPSED_TIME, """ + ", ".join(
    [f"coalesce(CAST(j.{c} AS DOUBLE), f.{c}) AS {c}" for c in MEAN_FILLED]
    + [f"coalesce(CAST(j.{c} AS DOUBLE), 0.0) AS {c}" for c in ZERO_FILLED]) + """
  FROM joined j, fill f
),
sds AS (SELECT """ + ", ".join(f"stddev_samp({c}) AS {c}" for c in SCALED) + """ FROM imputed WHERE split = 'train')"""

FEATURE_SCALING_SQL = _with(IMPUTED_CTE) + "\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT {c} FROM sds) AS train_stddev, "
    f"coalesce(CASE WHEN (SELECT {c} FROM sds) > 0 THEN avg(i.{c} / (SELECT {c} FROM sds)) ELSE 0.0 END, 0.0) "
    f"AS train_scaled_mean FROM imputed i WHERE split = 'train'"
    for c in SCALED
)

CARRIER_INDEX_CTE = JOINED_DATASET_CTE + """,
carriers AS (SELECT OP_CARRIER, count(*) FILTER (WHERE split = 'train') AS n_train FROM joined GROUP BY 1),
ranked AS (
  SELECT *, CASE WHEN n_train > 0 THEN row_number() OVER (ORDER BY n_train DESC, OP_CARRIER) - 1 END AS r FROM carriers
),
indexed AS (
  SELECT OP_CARRIER, n_train,
         CAST(coalesce(r, (SELECT count(*) FROM carriers WHERE n_train > 0)) AS DOUBLE) AS carrier_index,
         (SELECT count(*) FROM carriers WHERE n_train > 0) AS n
  FROM ranked
)"""

CARRIER_ENCODING_SQL = _with(CARRIER_INDEX_CTE) + """
SELECT OP_CARRIER, carrier_index,
       list_transform(range(n), lambda i: CASE WHEN i = carrier_index THEN 1.0 ELSE 0.0 END) AS one_hot, n_train
FROM indexed"""

BASELINE_FEATURE_VECTORS_SQL = _with(CARRIER_INDEX_CTE) + f"""
SELECT j.split, j.OP_CARRIER, j.TAIL_NUM, j.ORIGIN, j.dep_utc, j.DEP_DEL15 AS label,
       list_concat([CAST(j.MONTH AS DOUBLE), CAST(j.DAY_OF_MONTH AS DOUBLE), CAST(j.DAY_OF_WEEK AS DOUBLE),
                    CAST({flag_sql("j.HourlyPresentWeatherType", "SN")} AS DOUBLE),
                    CAST({flag_sql("j.HourlyPresentWeatherType", "TS")} AS DOUBLE),
                    CAST(coalesce(contains(j.HourlySkyConditions, 'OVC') OR contains(j.HourlySkyConditions, 'BKN'),
                                  false) AS DOUBLE)],
                   list_transform(range(x.n), lambda i: CASE WHEN i = x.carrier_index THEN 1.0 ELSE 0.0 END)) AS features
FROM joined j JOIN indexed x USING (OP_CARRIER)"""

CLASS_WEIGHTS_SQL = _with(JOINED_DATASET_CTE) + """
SELECT DEP_DEL15 AS label, count(*) AS n_rows,
       CASE WHEN DEP_DEL15 = 1 THEN 1 - p ELSE p END AS weight
FROM joined, (SELECT avg(CASE WHEN DEP_DEL15 = 1 THEN 1.0 ELSE 0.0 END) AS p FROM joined WHERE split = 'train')
WHERE split = 'train' GROUP BY DEP_DEL15, p"""

TIME_INDEX_CTE = JOINED_DATASET_CTE + """,
indexed AS (
  SELECT row_number() OVER (ORDER BY dep_utc, OP_UNIQUE_CARRIER, TAIL_NUM NULLS FIRST, ORIGIN, DEST, CRS_DEP_TIME,
                                     CRS_ARR_TIME) AS idx,
         dep_utc, OP_UNIQUE_CARRIER, TAIL_NUM, ORIGIN, DEST, CRS_DEP_TIME, CRS_ARR_TIME, DEP_DEL15
  FROM joined WHERE split = 'train'
),
sized AS (SELECT *, (SELECT count(*) FROM indexed) AS n FROM indexed),
folded AS (
  SELECT idx, CAST(floor((idx - 1) * 5 / n) AS INTEGER) AS fold, n FROM sized
),
bounded AS (
  SELECT idx, fold, ceil(fold * n / 5) AS start, ceil((fold + 1) * n / 5) - ceil(fold * n / 5) AS size FROM folded
)"""

TIME_INDEX_SQL = _with(TIME_INDEX_CTE) + " SELECT * FROM indexed"

BLOCKED_FOLDS_SQL = _with(TIME_INDEX_CTE) + """
SELECT idx, fold, CASE WHEN idx - 1 - start < floor(size * 800 / 1000) THEN 'train' ELSE 'val' END AS role
FROM bounded"""

EXPANDING_FOLDS_SQL = _with(JOINED_DATASET_CTE) + """,
train AS (SELECT YEAR FROM joined WHERE split = 'train'),
folds AS (
  SELECT unnest(range((SELECT min(YEAR) FROM train), (SELECT max(YEAR) FROM train))) AS fold
),
members AS (
  SELECT CAST(f.fold AS INTEGER) AS fold, CASE WHEN t.YEAR <= f.fold THEN 'train' ELSE 'val' END AS role, t.YEAR
  FROM folds f JOIN train t ON t.YEAR <= f.fold + 1
)
SELECT fold, role, count(*) AS n_rows, CAST(min(YEAR) AS INTEGER) AS first_year, CAST(max(YEAR) AS INTEGER) AS last_year
FROM members GROUP BY ALL"""
