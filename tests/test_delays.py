"""Delay cascades and the leakage scan on small rows that are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from aloft.operators.separation import feature_values, separation
from aloft.operators.windows import previous_values, running_total
from aloft.plans import delays
from aloft.plans import flightdata as fd


def test_separation_equals_pair_counts(spark):
    rng = random.Random(3)
    rows = [(float(rng.randint(0, 40)) if rng.random() > 0.1 else None, 5.0, float(rng.random() < 0.3)) for _ in range(400)]
    rows += [(float("nan"), 5.0, 1.0)]
    got = {r.feature: r for r in separation(feature_values(
        spark.createDataFrame(rows, "a double, same double, y double"), ["a", "same"], "y")).collect()}
    late = [a for a, _, y in rows if a is not None and a == a and y == 1]
    other = [a for a, _, y in rows if a is not None and a == a and y != 1]
    pairs = sum((x > z) + 0.5 * (x == z) for x in late for z in other)
    assert (got["a"].n_rows, got["a"].n_late) == (len(late) + len(other), len(late))
    assert abs(got["a"].auc - pairs / (len(late) * len(other))) < 1e-12
    assert got["same"].auc == 0.5


def test_separation_without_pairs(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0)], "a double, y double")
    assert separation(feature_values(df, ["a"], "y")).first().auc is None


def test_values_carry_over_from_span_to_span(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), t, rng.randint(0, 3)) for t in range(300)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    span = F.floor(F.col("t") / 20)
    got = {r.t: (r.p, r._has_prev) for r in previous_values(df, "k", ["t"], {"p": "v"}, span).collect()}
    totals = {r.t: r.s for r in running_total(df.where("k is not null"), "k", ["t"], span, "v", "s").collect()}
    last, total = {}, {}
    for k, t, v in rows:
        assert got[t] == ((last[k], 1) if k in last and k is not None else (None, None))
        last[k] = v
        total[k] = total.get(k, 0) + v
        assert k is None or totals[t] == total[k]
    assert len(got) == len(rows)


def leg(tail, hour, origin, dest, late):
    dep = dt.datetime(2020, 1, 31, 12) + dt.timedelta(hours=hour)
    return (tail, dep, dep + dt.timedelta(hours=1), dep - dt.timedelta(hours=2), origin, dest, late, 20.0 * late,
            "2020-01-31", 1200, 1300, "UTC", "UTC")


def test_cascades(spark):
    # One aircraft late, late, on time, late; two late legs without a tail number.
    rows = [leg("N1", 0, "A", "B", 1.0), leg("N1", 2, "B", "C", 1.0), leg("N1", 4, "C", "D", 0.0), leg("N1", 6, "D", "E", 1.0),
            leg(None, 0, "A", "B", 1.0), leg(None, 2, "B", "C", 1.0)]
    clean = spark.createDataFrame(rows, "TAIL_NUM string, dep_utc timestamp, arr_utc timestamp, cutoff_utc timestamp, "
                                  "ORIGIN string, DEST string, DEP_DEL15 double, ARR_DELAY double, FL_DATE string, "
                                  "CRS_DEP_TIME int, CRS_ARR_TIME int, origin_tz string, dest_tz string")
    got = sorted((r.TAIL_NUM or "", r.start_airport, r.end_airport, r.n_legs) for r in delays.delay_cascades_from(clean).collect())
    assert got == [("", "A", "B", 1), ("", "B", "C", 1), ("N1", "A", "C", 2), ("N1", "D", "E", 1)]


def test_every_late_leg_is_in_one_cascade(spark, sf001):
    legs = delays.delay_cascades(spark, sf001).agg(F.sum("n_legs")).first()[0]
    assert legs == fd.clean_flights_frame(spark, sf001).where("DEP_DEL15 = 1").count()


def test_leakage_scan_finds_the_delay_itself(spark, sf001):
    found = {r.feature: r for r in delays.feature_leakage_scan(spark, sf001).collect()}
    assert len(found) == 37
    assert found["DEP_DELAY"].auc > 0.99 and 0.3 < found["DAY_OF_MONTH"].auc < 0.7


def test_rows_move_without_copies_of_values(spark, capsys):
    df = spark.range(50).selectExpr("id % 5 k", "id t", "id v", "id u")
    span = F.floor(F.col("t") / 10)
    previous_values(df, "k", ["t"], {"p": "v", "q": "u", "r": F.col("v") + F.col("u")}, span).explain("formatted")
    plan = capsys.readouterr().out.split("\n\n")
    moved = [part for part in plan if ") Exchange" in part and "REPARTITION_BY_COL" in part]
    assert len(moved) == 1 and "Input [5]" in moved[0]  # the four columns and the span
