"""Feature jobs against their reference SQL, plus the laws they promise."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aloft.operators.windows import time_index, trailing_rate
from aloft.plans import features, features_sql
from tests.oracle import assert_same, duck

CASES = [
    (features.carrier_trailing_rate, features_sql.CARRIER_TRAILING_RATE_SQL),
    (features.carrier_rate_known_at_cutoff, features_sql.CARRIER_RATE_KNOWN_AT_CUTOFF_SQL),
    (features.carrier_delay_weighted_share, features_sql.CARRIER_DELAY_WEIGHTED_SHARE_SQL),
    (features.previous_leg_job, features_sql.PREVIOUS_LEG_JOB_SQL),
    (features.upstream_delay_flag_known, features_sql.UPSTREAM_DELAY_FLAG_KNOWN_SQL),
    (features.prev_leg_label_correlation, features_sql.PREV_LEG_LABEL_CORRELATION_SQL),
    (features.daily_stats_job, features_sql.DAILY_STATS_JOB_SQL),
    (features.daily_series, features_sql.DAILY_SERIES_SQL),
    (features.series_coverage, features_sql.SERIES_COVERAGE_SQL),
    (features.origin_lagged_rate_top20, features_sql.ORIGIN_LAGGED_RATE_TOP20_SQL),
    (features.route_edges, features_sql.ROUTE_EDGES_SQL),
    (features.graph_nodes, features_sql.GRAPH_NODES_SQL),
    (features.route_pagerank_job, features_sql.ROUTE_PAGERANK_JOB_SQL),
    (features.pagerank_top40, features_sql.PAGERANK_TOP40_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_feature_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duck(sf001), sql)


def test_trailing_rate_example(spark):
    # Made-up carrier rows: (hour of cutoff, label).
    base = dt.datetime(2020, 1, 1)
    rows = [("X", base + dt.timedelta(hours=h), float(y)) for h, y in [(0, 1), (1, 0), (1, 1), (24, 0), (25, 0)]]
    df = spark.createDataFrame(rows, "c string, t timestamp, y double")
    got = sorted((r.t, r.rate) for r in trailing_rate(df, "c", "t", "y", "rate").collect())
    rates = [r for _, r in got]
    assert rates[0] is None and rates[1] == 1.0 and rates[2] == 1.0
    assert abs(rates[3] - 2 / 3) < 1e-12 and abs(rates[4] - 1 / 3) < 1e-12


def test_known_rate_ignores_unsettled_labels(spark, sf001):
    base = features.carrier_rate_known_at_cutoff(spark, sf001)
    latest = base.agg(F.max("cutoff_utc")).first()[0]
    horizon = latest - dt.timedelta(hours=3, seconds=1)
    # Flipping every label after the horizon must not change any rate.
    from aloft.plans import flightdata as fd

    clean = fd.clean_flights_frame(spark, sf001)
    flipped = clean.withColumn(
        "DEP_DEL15", F.when(F.col("cutoff_utc") > F.lit(horizon), 1.0 - F.col("DEP_DEL15")).otherwise(F.col("DEP_DEL15"))
    )
    a = features.carrier_trailing_rate_from(clean, features.SETTLED_GAP_SECONDS, "r").where(F.col("cutoff_utc") == F.lit(latest))
    b = features.carrier_trailing_rate_from(flipped, features.SETTLED_GAP_SECONDS, "r").where(F.col("cutoff_utc") == F.lit(latest))
    key = ["OP_UNIQUE_CARRIER", "TAIL_NUM", "ORIGIN", "DEST", "dep_utc"]
    assert sorted(a.select(*key, "r").collect()) == sorted(b.select(*key, "r").collect())


def test_time_index_gapless(spark):
    df = spark.range(0, 1000).select((F.col("id") % 37).alias("k"), F.col("id").alias("v"))
    out = time_index(df, [F.col("k"), F.col("v")], partitions=5)
    idx = sorted(r.idx for r in out.collect())
    assert idx == list(range(1, 1001))
    first = out.orderBy("idx").first()
    assert (first.k, first.v) == (0, 0)


def test_pagerank_sums_to_one_with_dangling(spark):
    from aloft.operators.graph import pagerank

    # Made-up graph: c and d have no outgoing edges.
    edges = spark.createDataFrame([("a", "b", 2), ("b", "a", 1), ("a", "c", 1), ("b", "d", 3)], "s string, d string, weight long")
    scores = {r.airport: r.pagerank for r in pagerank(edges, "s", "d").collect()}
    assert abs(sum(scores.values()) - 1.0) < 1e-9 and all(v > 0 for v in scores.values())


def test_pagerank_rounds_need_no_queries_of_their_own(spark, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame

    from aloft.operators.graph import pagerank

    edges, stored, checkpoint = spark.createDataFrame([("a", "b", 1), ("b", "a", 2)], "s string, d string, weight long"), [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda self, eager=True: stored.append(1) or checkpoint(self, eager))
    assert {r.pagerank for r in pagerank(edges, "s", "d", iterations=12).collect()} == {0.5}
    assert len(stored) < 12
