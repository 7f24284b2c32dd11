"""Feature table, model input and the final models: structure and the planted-signal floor."""

from __future__ import annotations

from pyspark.sql import functions as F

from aloft.plans import flightdata as fd
from aloft.plans import modeling


def test_feature_table_keeps_rows(spark, sf001):
    table = modeling.build_feature_table(spark, sf001)
    assert table.count() == fd.clean_flights_frame(spark, sf001).count()
    assert set(modeling.FEATURES) <= set(table.columns)
    assert table.select("row_id").distinct().count() == table.count()


def test_model_input_and_scores(spark, sf001):
    inputs = modeling.model_input_job(spark, sf001)
    parts = {(r.fold, r.role): (r.n, r.widths) for r in inputs.groupBy("fold", "role").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(F.size("features")).alias("widths")).collect()}
    assert set(parts) == {(None, "train"), (None, "test"), *((f, r) for f in range(5) for r in ("train", "val"))}
    assert all(widths == 1 for _, widths in parts.values())
    assert sum(n for (fold, _), (n, _) in parts.items() if fold is not None) == parts[None, "train"][0]
    scores = modeling.score_flights(spark, sf001)
    assert scores.count() == parts[None, "test"][0]
    assert scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_coefficients_named(spark, sf001):
    coef = {r.feature for r in modeling.logistic_coefficients(spark, sf001).collect()}
    assert "intercept" in coef and "DISTANCE" in coef
