"""Reference SQL (DuckDB dialect) for the ensemble jobs over saved model outputs."""

MODELS = ["logistic", "forest", "gbt", "mlp", "logistic_undersampled", "forest_undersampled", "gbt_undersampled",
          "mlp_undersampled"]
FULL = MODELS[:4]

_PIVOT = ", ".join(f"max(prediction) FILTER (WHERE model = '{m}') AS pred_{m}" for m in MODELS)
_ALL = " + ".join(f"pred_{m}" for m in MODELS)
_FULL = " + ".join(f"pred_{m}" for m in FULL)

ALIGNED_CTE = f"""
rows AS (SELECT DISTINCT * FROM model_outputs WHERE prediction IS NOT NULL),
aligned AS (
  SELECT row_id, max(label) AS label, {_PIVOT}
  FROM rows WHERE model IN ({", ".join(f"'{m}'" for m in MODELS)})
  GROUP BY row_id HAVING count(DISTINCT model) = {len(MODELS)}
),
voted AS (
  SELECT *, CAST({_ALL} AS INTEGER) AS votes_all, CAST({_FULL} AS INTEGER) AS votes_full,
         CASE WHEN {_ALL} >= 4 THEN 1.0 ELSE 0.0 END AS majority_all,
         CASE WHEN {_ALL} >= 1 THEN 1.0 ELSE 0.0 END AS any_all,
         CASE WHEN {_FULL} >= 2 THEN 1.0 ELSE 0.0 END AS majority_full,
         CASE WHEN {_FULL} >= 1 THEN 1.0 ELSE 0.0 END AS any_full
  FROM aligned
)"""

ALIGN_PREDICTIONS_SQL = f"WITH {ALIGNED_CTE} SELECT row_id, label, {', '.join('pred_' + m for m in MODELS)} FROM aligned"

VOTE_PREDICTIONS_SQL = f"""WITH {ALIGNED_CTE}
SELECT row_id, label, votes_all, votes_full, majority_all, any_all, majority_full, any_full FROM voted"""


def _scores(counts: str) -> str:
    return f"""
SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
          CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
FROM ({counts})"""


def _fbeta(inner: str, beta2: float, name: str) -> str:
    return f"""
SELECT *, CASE WHEN {beta2} * precision + recall > 0
               THEN {1 + beta2} * precision * recall / ({beta2} * precision + recall) ELSE 0.0 END AS {name}
FROM ({inner})"""


def _counts(source: str, keys: str) -> str:
    return f"""
SELECT {keys}, count(*) AS n_rows,
       count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (WHERE label <> 1 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND prediction <> 1) AS fn,
       count(*) FILTER (WHERE label <> 1 AND prediction <> 1) AS tn
FROM {source} GROUP BY ALL"""


_RULES = " UNION ALL ".join(
    f"SELECT '{subset}' AS subset, '{rule}' AS rule, label, {col} AS prediction FROM voted"
    for subset, rule, col in [("all", "majority", "majority_all"), ("all", "any", "any_all"),
                              ("full_data", "majority", "majority_full"), ("full_data", "any", "any_full")]
)

ENSEMBLE_JOB_SQL = f"""WITH {ALIGNED_CTE}, rules AS ({_RULES})
SELECT subset, rule, n_rows, tp, fp, fn, precision, recall, f05
FROM ({_fbeta(_scores(_counts("rules", "subset, rule")), 0.25, "f05")})"""

CONFUSION_COUNTS_SQL = """
SELECT model, label, prediction, count(*) AS n_rows FROM (SELECT DISTINCT * FROM model_outputs) GROUP BY ALL"""

CLASSIFICATION_METRICS_SQL = f"""
SELECT model, tp, fp, fn, tn, precision, recall, f05
FROM ({_fbeta(_scores(_counts("(SELECT DISTINCT * FROM model_outputs WHERE prediction IS NOT NULL)", "model")),
              0.25, "f05")})"""

_EXPERIMENTS = " UNION ALL ".join(
    [f"SELECT '{m}' AS experiment, label, pred_{m} AS prediction FROM voted" for m in MODELS]
    + [f"SELECT '{v}' AS experiment, label, {v} AS prediction FROM voted"
       for v in ["majority_all", "any_all", "majority_full", "any_full"]]
)

EXPERIMENT_TABLE_SQL = f"""WITH {ALIGNED_CTE}, experiments AS ({_EXPERIMENTS})
SELECT experiment, n_rows, precision, recall, f05
FROM ({_fbeta(_scores(_counts("experiments", "experiment")), 0.25, "f05")})"""

DECISION_THRESHOLDS_SQL = """
WITH scored AS (
  SELECT DISTINCT row_id, model, label, probability FROM model_outputs WHERE NOT isnan(probability)),
tried AS (
  SELECT model, probability AS threshold,
         sum(label = 1) OVER above AS tp, sum(label = 0) OVER above AS fp,
         sum(label = 1) OVER (PARTITION BY model) AS late, count(*) OVER (PARTITION BY model) AS n_rows
  FROM scored WINDOW above AS (PARTITION BY model ORDER BY probability DESC)),
best AS (
  SELECT DISTINCT *, CASE WHEN tp = 0 THEN 0 ELSE 5 * tp / (5 * tp + 4 * fp + late - tp) END AS f05 FROM tried
  QUALIFY row_number() OVER (PARTITION BY model ORDER BY f05 DESC, threshold DESC) = 1)
SELECT model, threshold, n_rows::BIGINT AS n_rows, tp::BIGINT AS tp, fp::BIGINT AS fp, (late - tp)::BIGINT AS fn,
       CASE WHEN tp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp = 0 THEN 0.0 ELSE tp / late END AS recall, f05::DOUBLE AS f05
FROM best
"""
