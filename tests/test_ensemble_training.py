"""Ensemble and training-data jobs against reference SQL, and the sampling laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from aloft.plans import cleaning, cleaning_sql, ensemble, ensemble_sql, reports, reports_sql, training, training_sql
from aloft.plans import flightdata as fd
from tests.oracle import assert_same, duck

CASES = [
    (ensemble.ensemble_job, ensemble_sql.ENSEMBLE_JOB_SQL),
    (ensemble.align_predictions, ensemble_sql.ALIGN_PREDICTIONS_SQL),
    (ensemble.vote_predictions, ensemble_sql.VOTE_PREDICTIONS_SQL),
    (ensemble.confusion_counts, ensemble_sql.CONFUSION_COUNTS_SQL),
    (ensemble.classification_metrics, ensemble_sql.CLASSIFICATION_METRICS_SQL),
    (ensemble.experiment_table, ensemble_sql.EXPERIMENT_TABLE_SQL),
    (training.impute_weather, training_sql.IMPUTE_WEATHER_SQL),
    (training.carrier_encoding, training_sql.CARRIER_ENCODING_SQL),
    (training.baseline_feature_vectors, training_sql.BASELINE_FEATURE_VECTORS_SQL),
    (training.feature_scaling, training_sql.FEATURE_SCALING_SQL),
    (training.class_weights, training_sql.CLASS_WEIGHTS_SQL),
    (training.time_index, training_sql.TIME_INDEX_SQL),
    (training.blocked_folds, training_sql.BLOCKED_FOLDS_SQL),
    (training.expanding_folds, training_sql.EXPANDING_FOLDS_SQL),
    (cleaning.stage_row_counts, cleaning_sql.STAGE_ROW_COUNTS_SQL),
    (reports.null_profile_flights, reports_sql.NULL_PROFILE_FLIGHTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("fn,sql", CASES[:6], ids=[f.__name__ for f, _ in CASES[:6]])
def test_ensemble_on_odd_rows(spark, odd, fn, sql):
    assert_same(fn(spark, odd), duck(odd), sql)


def _class_counts(df):
    c = {r[0]: r[1] for r in df.groupBy("DEP_DEL15").count().collect()}
    return c.get(1.0, 0), c.get(0.0, 0)


def test_undersample_law(spark, sf001):
    train = fd.training_rows(fd.joined_frame(spark, sf001))
    pos, neg = _class_counts(train)
    out = training.undersample_negatives(spark, sf001)
    opos, oneg = _class_counts(out)
    assert opos == pos
    assert abs(oneg - pos) <= 4 * math.sqrt(pos) + 1
    assert out.count() == out.distinct().count()
    again = training.undersample_negatives(spark, sf001).repartition(3)
    assert out.exceptAll(again).count() == 0


def test_oversample_law(spark, sf001):
    train = fd.training_rows(fd.joined_frame(spark, sf001))
    pos, neg = _class_counts(train)
    out = training.oversample_positives(spark, sf001)
    opos, oneg = _class_counts(out)
    assert oneg == neg
    assert abs(opos - neg) <= 4 * math.sqrt(neg) + 1
    assert out.where(F.col("split") != "train").count() == 0


def test_random_baseline_law(spark, sf001):
    rows = training.random_baseline_job(spark, sf001).collect()
    assert sorted(r.split for r in rows) == ["fold_0", "fold_1", "fold_2", "fold_3", "fold_4", "test"]
    for r in rows:
        n, s = r.n_rows, r.positives / r.n_rows
        assert abs(r.predicted_positive - n / 2) <= 2 * math.sqrt(n)
        assert abs(r.recall - 0.5) <= 2 * math.sqrt(1 / r.positives)
        assert abs(r.precision - s) <= 4 * math.sqrt(s * (1 - s) / r.predicted_positive)
