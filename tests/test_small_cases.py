"""Small hand-worked cases: constant columns, extreme class ratios, time zones, searches, trees."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from aloft.operators import clean, profile
from aloft.plans import checks, ensemble, modeling
from aloft.plans import flightdata as fd


def test_constant_columns_have_no_correlation(spark):
    df = spark.createDataFrame([(float(i), 0.1, 2.0 * i + 1, 0.3) for i in range(50)], "x double, c double, y double, d double")
    r = df.agg(profile.pearson("x", "y").alias("xy"), profile.pearson("x", "c").alias("xc"), profile.pearson("c", "d").alias("cd")).first()
    assert r.xy == pytest.approx(1) and r.xc is None and r.cd is None
    matrix = {(m.col_a, m.col_b): m.r for m in profile.correlation_matrix(df, ["x", "c", "d"]).collect()}
    assert {k for k, v in matrix.items() if v is not None} == {("x", "x")}


def test_row_ids_do_not_depend_on_the_time_zone(spark):
    df = spark.createDataFrame([(1, 1_600_000_000)], "a int, s long").select("a", F.timestamp_seconds("s").alias("t"))
    before, ids = spark.conf.get("spark.sql.session.timeZone"), set()
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            ids.add(clean.with_row_id(df).first()["row_id"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(ids) == 1


def test_whole_number_measures_out_of_range_are_unreadable(spark):
    names = fd.RAW_WEATHER_DOUBLES + fd.RAW_WEATHER_INTS
    row = {c: "1" for c in names} | {"HourlyWindSpeed": "99999999999", "DATE": "x", "STATION": "x"}
    df = spark.createDataFrame([row], ", ".join(f"{c} string" for c in row))
    assert df.select(checks.weather_rules()["bad_measure"]).first()[0]


def test_tree_models_fit_scaled_one_hot_slots(spark):
    rng = random.Random(5)
    rows = [(str(i), "train", float(late := i % 3 == 0), rng.choice("ABC"), *[rng.random() + late for _ in modeling.FEATURES])
            for i in range(300)]
    columns = ", ".join(f"{c} double" for c in modeling.FEATURES)
    df = spark.createDataFrame(rows, f"row_id string, split string, {modeling.LABEL} double, OP_CARRIER string, {columns}")
    train, other = modeling.model_input(df, df.limit(100))
    assert "pagerank" in modeling.slot_names(train)
    far = df.withColumns({"DISTANCE": F.lit(1e6), "OP_CARRIER": F.lit("new")})
    assert modeling.model_input(df, far)[0].collect() == train.collect()  # other rows never shape the input
    forests = modeling.run_forests(train, other, [{"maxDepth": 4, "numTrees": n} for n in (5, 2)])
    boosted = modeling.run_boosted(train, other, [{"maxIter": 3}])
    linear = modeling.run_logistics(train, other, [
        {"threshold": t, "regParam": 0.01, "elasticNetParam": 0.5, "maxIter": n} for t in (0.5, 1.1) for n in (1, 30)])
    networks = modeling.run_networks(train, other, [
        {"hidden": [4], "solver": "l-bfgs", "blockSize": b, "maxIter": n} for b in (32, 64) for n in (30, 60)])
    assert min(forests + boosted + linear[1:2] + networks) > 0.9
    assert linear[2:] == [0.0, 0.0] and networks[:2] == networks[2:]
    chosen = modeling.fit_chosen("logistic", {"regParam": 0.01, "elasticNetParam": 0.5, "maxIter": 30}, train)
    assert modeling.scored(chosen, other).where("prediction = label").count() > 90


def test_threshold_of_a_worked_example(spark):
    rows = [(1, "m", 1.0, 0.9), (2, "m", 0.0, 0.8), (3, "m", 1.0, 0.7), (3, "m", 1.0, 0.7), (4, "m", 1.0, float("nan"))]
    r = ensemble.decision_thresholds_from(spark.createDataFrame(rows, "row_id long, model string, label double, probability double")).first()
    assert (r.threshold, r.n_rows, r.tp, r.fp, r.fn) == (0.9, 3, 1, 0, 1) and r.f05 == pytest.approx(5 / 6)
