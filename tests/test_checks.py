"""Raw-row validation: rule counts against reference SQL, schema failures, quarantine."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aloft.plans import checks, checks_sql
from aloft.sources.tables import stage_path
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("fn,sql", [
    (checks.validate_flight_rows, checks_sql.VALIDATE_FLIGHT_ROWS_SQL),
    (checks.validate_weather_rows, checks_sql.VALIDATE_WEATHER_ROWS_SQL),
], ids=["flights", "weather"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rule_counts(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), duck(root), sql)


def test_schema_mismatch_fails_before_reading(spark):
    df = spark.createDataFrame([(1, "x")], "YEAR string, FL_DATE string")
    with pytest.raises(checks.SchemaMismatch):
        checks.require_schema(df, checks.FLIGHT_SCHEMA)


def test_quarantine_holds_breaking_rows(spark, odd):
    counts = {r.rule: r.n_failed for r in checks.validate_flight_rows(spark, odd).collect()}
    q = spark.read.parquet(stage_path(spark, odd, "quarantine_flights"))
    assert q.count() >= max(counts.values())
    assert q.where(F.size("broken_rules") == 0).count() == 0
