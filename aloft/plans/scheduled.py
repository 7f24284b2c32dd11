"""Features of scheduled flights at decision time, whether or not their outcome is known yet.

Outcomes are read from past flights only, through joins on times that lie before a flight's cutoff,
so a flight's own label never reaches its row and flights without one get the same features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.functions.timeops import clock_minute, day_from_text, shift_seconds
from aloft.operators import graph
from aloft.operators.joins import join_lagged
from aloft.operators.windows import latest_before, trailing_rate, upstream_delay_flag
from aloft.plans import features
from aloft.plans import flightdata as fd
from aloft.plans.reports import daily_airport_stats_from, holiday_days, weather_flag_columns
from aloft.sources.tables import bounded_broadcast, scratch_table

SCHEDULE_COLUMNS = ["day", "MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "TAIL_NUM",
                    "ORIGIN", "DEST", "CRS_DEP_TIME", "CRS_ARR_TIME", "DISTANCE", "dep_utc", "cutoff_utc"]
KNOWN_FLAGS = ["rain", "snow", "thunder", "blowing", "cloudy"]


def scheduled_flights(flights: DataFrame, lookup: DataFrame, bound_rows: int | None = None) -> DataFrame:
    """Distinct flights of the schedule with their departure and cutoff in UTC, cancelled and
    unlabelled ones too. Flights from airports without a known zone are left out."""
    times = fd.flight_time_columns()
    rows = fd.attach_zones(flights, lookup, bound_rows=bound_rows).withColumns(
        {"day": day_from_text("FL_DATE"), "dep_utc": times["dep_utc"], "cutoff_utc": times["cutoff_utc"]})
    return rows.where("dep_utc is not null and cutoff_utc is not null").select(*SCHEDULE_COLUMNS).distinct()


def late_legs(clean: DataFrame) -> DataFrame:
    """Legs that left late, keyed by aircraft, departure and the airport where they ended, with what
    decides when their delay was known. Legs alike in all of this count once."""
    exact_dep = fd.flight_time_columns(grain="minute")["dep_utc"]
    exact_arr = shift_seconds("arr_utc", clock_minute("CRS_ARR_TIME") * 60)
    return clean.where("DEP_DEL15 = 1 and TAIL_NUM is not null").select(
        "TAIL_NUM", F.col("dep_utc").alias("prev_dep_utc"), F.col("DEST").alias("ORIGIN"),
        F.unix_seconds("arr_utc").alias("prev_arr"), F.unix_seconds(exact_dep).alias("prev_exact_dep"),
        F.unix_seconds(exact_arr).alias("prev_exact_arr"), F.col("ARR_DELAY").alias("prev_arr_delay")).distinct()


def delay_handed_on() -> Column:
    """1 if a late leg's delay is known at the cutoff and the turnaround is too short to absorb it."""
    cutoff, delay = F.unix_seconds("cutoff_utc"), F.col("prev_arr_delay")
    known_label = F.when(F.col("prev_exact_dep") + 15 * 60 <= cutoff, 1.0).otherwise(0.0)
    known_delay = F.when(F.col("prev_exact_arr") + delay * 60 <= cutoff, delay).otherwise(0.0)
    gap = F.floor((F.unix_seconds("dep_utc") - F.col("prev_arr")) / 60)
    return upstream_delay_flag(F.lit(1), known_label, F.col("ORIGIN"), F.col("ORIGIN"), gap, known_delay)


def with_previous_delay(scheduled: DataFrame, clean: DataFrame) -> DataFrame:
    """``scheduled`` with ``prev_flight_delayed_known``: whether one of the aircraft's latest flown legs
    before this flight hands on a delay known at the cutoff. Legs of the same hour all count."""
    asked = scheduled.select("TAIL_NUM", "ORIGIN", "dep_utc", "cutoff_utc").where("TAIL_NUM is not null").distinct()
    last = latest_before(asked.select("TAIL_NUM", "dep_utc"), clean.select("TAIL_NUM", "dep_utc"),
                         "TAIL_NUM", "dep_utc", features.leg_span(), "prev_dep_utc")
    legs = asked.join(last, ["TAIL_NUM", "dep_utc"]).join(late_legs(clean), ["TAIL_NUM", "prev_dep_utc", "ORIGIN"])
    delayed = legs.where(delay_handed_on() == 1).select(
        "TAIL_NUM", "ORIGIN", "dep_utc", F.lit(1).alias("prev_flight_delayed_known")).distinct()
    return scheduled.join(delayed, ["TAIL_NUM", "ORIGIN", "dep_utc"], "left").fillna({"prev_flight_delayed_known": 0})


def scheduled_features_from(
    flights: DataFrame, clean: DataFrame, hourly: DataFrame, lookup: DataFrame, holidays: DataFrame,
    bound_rows: int | None = None,
) -> DataFrame:
    """Features of the schedule in ``flights``, from the outcomes in ``clean`` and hourly weather."""
    clean = scratch_table(clean, "past-flights")
    daily = scratch_table(daily_airport_stats_from(clean), "daily-stats")
    scores = features.route_pagerank_frame(clean)

    scheduled = scratch_table(scheduled_flights(flights, lookup, bound_rows), "scheduled-flights")
    rated = trailing_rate(scheduled, "OP_UNIQUE_CARRIER", "cutoff_utc", "DEP_DEL15", "carrier_rate_known",
                          features.DAY_SECONDS, features.SETTLED_GAP_SECONDS, events=clean, lookup_rows=fd.LOOKUP_ROWS)
    f = with_previous_delay(rated, clean)
    for prefix, role, col in [("origin_", "origin", "ORIGIN"), ("dest_", "dest", "DEST")]:
        side = bounded_broadcast(features.daily_by_role(daily, role), fd.LOOKUP_ROWS)
        f = join_lagged(f, side, col, "day", "airport", "day", ["percent_delayed"], prefix, features.LAG_DAYS)
    f = graph.attach_node_score(f, scores, "ORIGIN", "airport", "pagerank")
    named = holiday_days(holidays).withColumn("holiday", F.lit(1))
    f = f.join(bounded_broadcast(named, fd.LOOKUP_ROWS), "day", "left").fillna({"holiday": 0})
    flags = weather_flag_columns()
    reports = fd.reports_at_cutoff(hourly, lookup, bound_rows).select(
        F.col("_iata").alias("ORIGIN"), F.col("_bucket").alias("cutoff_utc"), "station_id", "HourlyWindSpeed",
        *[flags[k].alias(k) for k in KNOWN_FLAGS])
    f = f.join(reports, ["ORIGIN", "cutoff_utc"], "left").fillna(0, KNOWN_FLAGS)
    return f.select(*SCHEDULE_COLUMNS, "carrier_rate_known", "prev_flight_delayed_known", "origin_percent_delayed",
                    "dest_percent_delayed", "pagerank", "holiday", "station_id", "HourlyWindSpeed", *KNOWN_FLAGS)


def scheduled_flight_features(spark: SparkSession, root: str) -> DataFrame:
    """Every scheduled flight with what is known two hours before departure, ready for scoring."""
    lookup, bound = fd.station_lookup_frame(spark, root), fd.lookup_bound(spark, root)
    return scheduled_features_from(
        fd.read(spark, root, "flights"), fd.clean_flights_frame(spark, root), fd.hourly_weather_frame(spark, root, lookup),
        lookup, fd.read(spark, root, "holidays"), bound)
