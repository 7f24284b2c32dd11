"""Exploration reports over raw, clean and joined flights and the hourly weather.

Every report is a lazy plan over the cleaning frames, so Catalyst prunes each one down to the
columns it reads and pushes its filters into the Parquet scans. None writes anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.functions.codes import SKY_CODES, WEATHER_CODES, any_flag, code_flag
from aloft.functions.timeops import day_from_text, pair_key
from aloft.operators import profile
from aloft.operators.clean import dedupe_by_key, with_row_id
from aloft.operators.joins import unmatched_keys
from aloft.plans import flightdata as fd
from aloft.sources.tables import read_partitions, table


def flights_for_years(spark: SparkSession, root: str, years: tuple[int, ...] = (2020, 2021)) -> DataFrame:
    """Flight rows of the chosen years only, every column, repeats kept.

    On a ``YEAR=…`` layout this prunes whole folders; on a flat file it is a row-group filter
    at the scan.
    """
    return read_partitions(spark, table(root, "flights"), "YEAR", list(years))


def airport_universe(spark: SparkSession, root: str) -> DataFrame:
    """Every airport code used by labelled, uncancelled flights, as origin or destination."""
    return profile.key_universe(fd.labelled_flights(spark, root), ["ORIGIN", "DEST"], "airport")


def airports_without_station(spark: SparkSession, root: str) -> DataFrame:
    """Airports used by flights with no station in the lookup; their flights get no times."""
    lookup = fd.station_lookup_frame(spark, root).where(F.col("iata").isNotNull())
    codes = lookup.select(F.col("iata").alias("airport"))
    return unmatched_keys(airport_universe(spark, root), codes, "airport")


def station_map_points(spark: SparkSession, root: str) -> DataFrame:
    """One located row per neighbouring airport of the station table (nearest station first)."""
    cols = ["neighbor_call", "station_id", "neighbor_name", "neighbor_state", "neighbor_lat", "neighbor_lon",
            "distance_to_neighbor"]
    stations = fd.read(spark, root, "stations").dropDuplicates()
    order = [F.col("distance_to_neighbor").asc_nulls_last(), F.col("station_id").asc(),
             *[F.col(c).asc_nulls_last() for c in stations.columns if c not in ("distance_to_neighbor", "station_id")]]
    return dedupe_by_key(stations, ["neighbor_call"], order).select(*cols)


def flight_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Clean flights with a row id that depends only on the row's own values."""
    clean = fd.clean_flights_frame(spark, root)
    return with_row_id(clean, fd.CLEAN_FLIGHT_COLUMNS)


def rows_per_year(spark: SparkSession, root: str) -> DataFrame:
    return profile.partition_counts(fd.read(spark, root, "flights"), "YEAR")


def flight_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.group_counts(fd.read(spark, root, "flights"), ["DEP_DEL15", "CANCELLED", "DIVERTED"])


def distinct_value_counts(spark: SparkSession, root: str) -> DataFrame:
    cols = ["OP_UNIQUE_CARRIER", "TAIL_NUM", "ORIGIN", "DEST", "FL_DATE"]
    return profile.distinct_counts(fd.read(spark, root, "flights"), cols)


def null_profile_flights(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_profile(fd.read(spark, root, "flights"))


def label_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    return profile.share_of_total(fd.clean_flights_frame(spark, root), ["YEAR", "DEP_DEL15"])


def delay_rate_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    return profile.rate_by_group(fd.clean_flights_frame(spark, root), ["OP_UNIQUE_CARRIER"])


def delay_rate_by_origin(spark: SparkSession, root: str) -> DataFrame:
    return profile.rate_by_group(fd.clean_flights_frame(spark, root), ["ORIGIN"])


def with_route(df: DataFrame) -> DataFrame:
    return df.withColumn("route", pair_key("ORIGIN", "DEST"))


def delay_rate_by_route(spark: SparkSession, root: str) -> DataFrame:
    return profile.rate_by_group(with_route(fd.clean_flights_frame(spark, root)), ["route"])


def busiest_origins_top20(spark: SparkSession, root: str) -> DataFrame:
    counts = profile.group_counts(fd.clean_flights_frame(spark, root), ["ORIGIN"], "flights")
    return profile.top_k(counts, "flights", 20, ["ORIGIN"]).select("rank", "ORIGIN", "flights")


def delay_rate_busiest_routes(spark: SparkSession, root: str) -> DataFrame:
    rates = profile.volume_and_rate(with_route(fd.clean_flights_frame(spark, root)), ["route"])
    return profile.top_k(rates, "flights", 20, ["route"]).select("rank", "route", "flights", "delayed", "rate")


def flights_by_calendar(spark: SparkSession, root: str) -> DataFrame:
    return profile.volume_and_rate(fd.clean_flights_frame(spark, root), ["MONTH", "DAY_OF_WEEK"])


def flights_by_distance_group(spark: SparkSession, root: str) -> DataFrame:
    return profile.volume_and_rate(fd.clean_flights_frame(spark, root), ["DISTANCE_GROUP"])


def daily_airport_stats_from(clean: DataFrame) -> DataFrame:
    """Flights, delays and their share per (role, airport, local day).

    Each flight contributes one row per role; the grouped aggregate combines map-side, so the
    shuffle carries at most one partial row per task and (role, airport, day).
    """
    roles = clean.select(
        day_from_text("FL_DATE").alias("day"),
        "DEP_DEL15",
        F.explode(F.array(
            F.struct(F.lit("origin").alias("role"), F.col("ORIGIN").alias("airport")),
            F.struct(F.lit("dest").alias("role"), F.col("DEST").alias("airport")),
        )).alias("_r"),
    ).select("_r.role", "_r.airport", "day", "DEP_DEL15")
    return roles.groupBy("role", "airport", "day").agg(
        F.count(F.lit(1)).alias("flight_per_day"), F.sum("DEP_DEL15").alias("delays_per_day")
    ).withColumn("percent_delayed", F.col("delays_per_day") / F.col("flight_per_day"))


def daily_airport_stats(spark: SparkSession, root: str) -> DataFrame:
    return daily_airport_stats_from(fd.clean_flights_frame(spark, root))


def holiday_days(holidays: DataFrame) -> DataFrame:
    """Distinct named single days of the calendar (entries without a range end)."""
    return holidays.where(F.col("ds_upper").isNull()).select(F.col("ds").alias("day")).distinct()


def holiday_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct flight day: whether it is a named holiday, and its clean flights.

    Days are compared as dates. The calendar is a bounded lookup and is broadcast.
    """
    days = fd.clean_flights_frame(spark, root).groupBy(day_from_text("FL_DATE").alias("day")).agg(
        F.count(F.lit(1)).alias("flights")
    )
    named = F.broadcast(holiday_days(fd.read(spark, root, "holidays")).withColumn("_h", F.lit(1)))
    return days.join(named, "day", "left").select(
        "day", F.coalesce(F.col("_h"), F.lit(0)).cast("int").alias("holiday"), "flights"
    )


def calendar_days_from(holidays: DataFrame) -> DataFrame:
    """(holiday, day, offset): every day each calendar entry covers, once per holiday and day.

    An entry without a range end covers ds + lower_window to ds + upper_window; a range covers
    ds to ds_upper. Where entries of one holiday overlap, the day keeps its smallest offset.
    """
    start = F.when(F.col("ds_upper").isNull(), F.date_add("ds", F.col("lower_window"))).otherwise(F.col("ds"))
    end = F.when(F.col("ds_upper").isNull(), F.date_add("ds", F.col("upper_window"))).otherwise(F.col("ds_upper"))
    days = holidays.dropDuplicates().select(
        "holiday", "ds", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    return days.groupBy("holiday", "day").agg(F.min(F.datediff("day", "ds")).cast("int").alias("offset"))


def calendar_days(spark: SparkSession, root: str) -> DataFrame:
    return calendar_days_from(fd.read(spark, root, "holidays"))


def rain_delay_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier, flights and delay rate with and without rain in the report before the cutoff."""
    joined = fd.joined_frame(spark, root).withColumn("rain", code_flag("HourlyPresentWeatherType", "RA"))
    return profile.volume_and_rate(joined, ["OP_UNIQUE_CARRIER", "rain"])


def flight_time_range(spark: SparkSession, root: str) -> DataFrame:
    joined = fd.joined_frame(spark, root)
    return joined.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("dep_utc").alias("first_dep_utc"), F.max("dep_utc").alias("last_dep_utc")
    )


def weather_flag_columns(weather_type: str = "HourlyPresentWeatherType", sky: str = "HourlySkyConditions") -> dict:
    """The 0/1 weather and sky flags as expressions, plus ``cloudy`` (overcast or broken)."""
    flags = {name: code_flag(weather_type, code) for name, code in WEATHER_CODES.items()}
    flags.update({name: code_flag(sky, code) for name, code in SKY_CODES.items()})
    flags["cloudy"] = any_flag(flags["overcast"], flags["broken"]).cast("int")
    return flags


def weather_code_flags(spark: SparkSession, root: str) -> DataFrame:
    hourly = fd.hourly_weather_frame(spark, root)
    flags = weather_flag_columns()
    return hourly.select("icao", "bucket_utc", *[v.alias(k) for k, v in flags.items()])


def null_profile_hourly_weather(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_share(fd.hourly_weather_frame(spark, root))


def weather_numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.numeric_profile(fd.hourly_weather_frame(spark, root), fd.WEATHER_NUMERIC)


# Label, distance and weather measures whose pairwise correlations are profiled.
CORRELATION_COLUMNS = [
    "DEP_DEL15", "DISTANCE", "CRS_ELAPSED_TIME", "ELEVATION", "HourlyAltimeterSetting",
    "HourlyDewPointTemperature", "HourlyDryBulbTemperature", "HourlyPrecipitation", "HourlyRelativeHumidity",
    "HourlySeaLevelPressure", "HourlyStationPressure", "HourlyVisibility", "HourlyWetBulbTemperature",
    "HourlyWindSpeed",
]


def weather_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    train = fd.training_rows(fd.joined_frame(spark, root))
    return profile.correlation_matrix(train, CORRELATION_COLUMNS)
