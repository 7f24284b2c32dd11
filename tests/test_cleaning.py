"""The cleaning path against its reference SQL, plus the edge cases of clock and zone handling."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aloft.functions.casts import lenient_double, lenient_int
from aloft.plans import cleaning, cleaning_sql
from aloft.plans import flightdata as fd
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_airport_codes_clean(spark, sf001, con):
    assert_same(fd.airport_codes_clean_frame(spark, sf001), con, cleaning_sql.AIRPORT_CODES_CLEAN_SQL)


def test_station_lookup(spark, sf001, con):
    assert_same(cleaning.airport_station_lookup(spark, sf001), con, cleaning_sql.AIRPORT_STATION_LOOKUP_SQL)


def test_weather_casts(spark, sf001, con):
    assert_same(fd.weather_casts_frame(spark, sf001), con, cleaning_sql.WEATHER_CASTS_SQL)


def test_flight_times(spark, sf001, con):
    assert_same(fd.flight_times_frame(spark, sf001), con, cleaning_sql.FLIGHT_TIMES_UTC_SQL)


def test_clean_flights(spark, sf001, con):
    assert_same(cleaning.clean_flights(spark, sf001), con, cleaning_sql.CLEAN_FLIGHTS_SQL)


def test_hourly_weather(spark, sf001, con):
    assert_same(cleaning.hourly_weather(spark, sf001), con, cleaning_sql.HOURLY_WEATHER_SQL)


def test_joined_dataset(spark, sf001, con):
    joined = cleaning.build_joined_dataset(spark, sf001)
    assert_same(joined, con, cleaning_sql.BUILD_JOINED_DATASET_SQL)
    assert joined.count() == fd.clean_flights_frame(spark, sf001).count()


def test_lenient_casts(spark):
    # Made-up measure texts covering every kind of dirt a report can carry.
    texts = ["12", "12.5", "-3.7", "+4", ".5", "7.", "", "*", "M", "T", "VRB", "0.02s", " 1", "1e3", None, "12\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(lenient_double("t").alias("d"), lenient_int("t").alias("i")).collect()
    want_d = [12.0, 12.5, -3.7, 4.0, 0.5, 7.0] + [None] * 10
    want_i = [12, 12, -3, 4, 0, 7] + [None] * 10
    assert [r.d for r in got] == want_d
    assert [r.i for r in got] == want_i


def test_clock_edges(spark):
    # Made-up flights: midnight 2400, an overnight arrival, a skipped and a repeated local hour.
    rows = [
        ("2021-01-10", 1000, 1200, "America/New_York", "America/New_York"),
        ("2021-01-10", 2400, 130, "America/New_York", "America/New_York"),
        ("2021-01-10 00:00:00", 2330, 45, "America/New_York", "America/Chicago"),
        ("2021-03-14", 230, 400, "America/New_York", "America/New_York"),
        ("2021-11-07", 130, 300, "America/New_York", "America/New_York"),
        ("2021-01-10", 5, 959, None, "America/New_York"),
    ]
    df = spark.createDataFrame(rows, "FL_DATE string, CRS_DEP_TIME int, CRS_ARR_TIME int, origin_tz string, dest_tz string")
    t = fd.flight_time_columns()
    out = df.select(*[t[c].alias(c) for c in ["dep_local", "dep_utc", "arr_utc", "cutoff_utc"]]).collect()
    u = dt.datetime
    assert out[0].dep_utc == u(2021, 1, 10, 15) and out[0].arr_utc == u(2021, 1, 10, 17)
    assert out[0].cutoff_utc == u(2021, 1, 10, 13)
    assert out[1].dep_local == u(2021, 1, 11, 0) and out[1].dep_utc == u(2021, 1, 11, 5)
    assert out[1].arr_utc == u(2021, 1, 11, 6)
    assert out[2].dep_utc == u(2021, 1, 11, 4) and out[2].arr_utc == u(2021, 1, 11, 6)
    assert out[3].dep_utc == u(2021, 3, 14, 7)
    assert out[4].dep_utc == u(2021, 11, 7, 5)
    assert out[5].dep_local == u(2021, 1, 10, 0) and out[5].dep_utc is None and out[5].cutoff_utc is None


def test_invalid_zone_is_null(spark, sf001):
    codes = fd.airports_in_scope(spark, sf001)
    bad = codes.where(F.col("tz_database").isNotNull() & F.col("tz").isNull()).count()
    assert bad >= 1
