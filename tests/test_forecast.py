"""Forecasts recover a planted trend and season, and components sum to the prediction."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from aloft.operators.forecast import forecast_by_key
from aloft.plans import features


def test_planted_series_recovered(spark):
    # Made-up series: linear trend plus a weekly cycle, two keys.
    start = dt.date(2018, 1, 1)
    rows = []
    for key, slope in [("A", 0.001), ("B", -0.0005)]:
        for i in range(800):
            d = start + dt.timedelta(days=i)
            rows.append((key, d, 0.2 + slope * i + 0.05 * math.sin(2 * math.pi * i / 7)))
    series = spark.createDataFrame(rows, "ORIGIN string, ds date, y double")
    cal = spark.createDataFrame([("fest", dt.date(2018, 7, 4))], "holiday string, day date")
    fc = forecast_by_key(series, "ORIGIN", cal, "2020-01-01", horizon=30, ridge=1e-4)
    got = {(r.ORIGIN, r.ds): r for r in fc.collect()}
    for key, slope in [("A", 0.001), ("B", -0.0005)]:
        i = 745
        d = start + dt.timedelta(days=i)
        want = 0.2 + slope * i + 0.05 * math.sin(2 * math.pi * i / 7)
        assert abs(got[(key, d)].yhat - want) < 0.02
    bad = fc.where(F.abs(F.col("trend") + F.col("weekly") + F.col("yearly") + F.col("holidays") - F.col("yhat")) > 1e-9)
    assert bad.count() == 0


def test_airport_forecasts_match_coverage(spark, sf001):
    fc = features.forecast_by_airport(spark, sf001)
    usable = {r.ORIGIN for r in features.series_coverage(spark, sf001).where("usable = 1").collect()}
    fitted = {r.ORIGIN for r in fc.select("ORIGIN").distinct().collect()}
    assert fitted == usable
    if usable:
        assert fc.agg(F.max("ds")).first()[0] == dt.date(2021, 1, 1) + dt.timedelta(days=199)
        assert fc.where(F.col("yhat").isNull()).count() == 0
