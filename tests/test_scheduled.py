"""Features of scheduled flights against their reference SQL, and the law that a flight's own outcome
never reaches its row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aloft.plans import flightdata as fd
from aloft.plans import scheduled, scheduled_sql
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_features_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    df = scheduled.scheduled_flight_features(spark, root)
    assert_same(df, duck(root), scheduled_sql.SCHEDULED_FLIGHT_FEATURES_SQL)


def test_own_outcome_never_counts(spark, sf0001):
    flights, lookup = fd.read(spark, sf0001, "flights"), fd.station_lookup_frame(spark, sf0001)
    hourly, holidays = fd.hourly_weather_frame(spark, sf0001, lookup), fd.read(spark, sf0001, "holidays")
    chosen = flights.where("DEP_DEL15 is not null and TAIL_NUM is not null").orderBy(F.xxhash64("TAIL_NUM", "FL_DATE")).first()
    own = F.lit(True)
    for c in ("FL_DATE", "TAIL_NUM", "CRS_DEP_TIME", "ORIGIN"):
        own &= F.col(c) == chosen[c]
    flipped = flights.withColumn("DEP_DEL15", F.when(own, 1 - F.col("DEP_DEL15")).otherwise(F.col("DEP_DEL15")))
    mine = F.col("TAIL_NUM").eqNullSafe(chosen["TAIL_NUM"]) & (F.col("day") == chosen["FL_DATE"][:10]) & (
        F.col("CRS_DEP_TIME") == chosen["CRS_DEP_TIME"]) & (F.col("ORIGIN") == chosen["ORIGIN"])
    rows = [scheduled.scheduled_features_from(x, fd.clean_flights_from(x, lookup), hourly, lookup, holidays).where(mine).collect()
            for x in (flights, flipped)]
    assert rows[0] == rows[1] and rows[0]
