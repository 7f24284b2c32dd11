"""Exploration reports against their reference SQL at sf0.01, and on the odd-rows tables."""

from __future__ import annotations

import pytest

from aloft.plans import reports, reports_sql
from tests.oracle import assert_same, duck

CASES = [
    (reports.flights_for_years, reports_sql.FLIGHTS_FOR_YEARS_SQL),
    (reports.airport_universe, reports_sql.AIRPORT_UNIVERSE_SQL),
    (reports.airports_without_station, reports_sql.AIRPORTS_WITHOUT_STATION_SQL),
    (reports.station_map_points, reports_sql.STATION_MAP_POINTS_SQL),
    (reports.rows_per_year, reports_sql.ROWS_PER_YEAR_SQL),
    (reports.flight_status_counts, reports_sql.FLIGHT_STATUS_COUNTS_SQL),
    (reports.distinct_value_counts, reports_sql.DISTINCT_VALUE_COUNTS_SQL),
    (reports.label_share_by_year, reports_sql.LABEL_SHARE_BY_YEAR_SQL),
    (reports.delay_rate_by_carrier, reports_sql.DELAY_RATE_BY_CARRIER_SQL),
    (reports.delay_rate_by_origin, reports_sql.DELAY_RATE_BY_ORIGIN_SQL),
    (reports.delay_rate_by_route, reports_sql.DELAY_RATE_BY_ROUTE_SQL),
    (reports.busiest_origins_top20, reports_sql.BUSIEST_ORIGINS_TOP20_SQL),
    (reports.delay_rate_busiest_routes, reports_sql.DELAY_RATE_BUSIEST_ROUTES_SQL),
    (reports.flights_by_calendar, reports_sql.FLIGHTS_BY_CALENDAR_SQL),
    (reports.flights_by_distance_group, reports_sql.FLIGHTS_BY_DISTANCE_GROUP_SQL),
    (reports.daily_airport_stats, reports_sql.DAILY_AIRPORT_STATS_SQL),
    (reports.holiday_flags, reports_sql.HOLIDAY_FLAGS_SQL),
    (reports.calendar_days, reports_sql.CALENDAR_DAYS_SQL),
    (reports.rain_delay_by_carrier, reports_sql.RAIN_DELAY_BY_CARRIER_SQL),
    (reports.flight_time_range, reports_sql.FLIGHT_TIME_RANGE_SQL),
    (reports.weather_code_flags, reports_sql.WEATHER_CODE_FLAGS_SQL),
    (reports.null_profile_hourly_weather, reports_sql.NULL_PROFILE_HOURLY_WEATHER_SQL),
    (reports.weather_numeric_profile, reports_sql.WEATHER_NUMERIC_PROFILE_SQL),
    (reports.weather_correlation_matrix, reports_sql.WEATHER_CORRELATION_MATRIX_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_report_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("fn,sql", CASES[:12], ids=[f.__name__ for f, _ in CASES[:12]])
def test_report_on_odd_rows(spark, odd, fn, sql):
    assert_same(fn(spark, odd), duck(odd), sql)


def test_flight_row_ids_stable(spark, sf001):
    a = reports.flight_row_ids(spark, sf001)
    b = reports.flight_row_ids(spark, sf001).repartition(7)
    assert a.count() == a.select("row_id").distinct().count()
    assert a.select("row_id").exceptAll(b.select("row_id")).count() == 0
