"""Keep the joined flights and weather up to date as drops of either arrive, in any order.

A drop is first cleaned and stored, by month: its flights, and its latest report of each airport
and hour. The join is then redone for the months that new drops touch, and no others, because a
flight and its report always share the hour and so the month. A flight whose weather arrives later
gains it, and a later report replaces the one it beats.

Every step can be repeated. A drop that arrives again replaces its own files, months are always
joined from all stored drops, and a drop counts as done only after its months are written. So a run
that was stopped anywhere is simply started again, with the drop it stopped at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.plans import flightdata as fd
from aloft.sources.tables import path_exists


FLIGHT_SCHEMA = (
    "YEAR int, QUARTER int, MONTH int, DAY_OF_MONTH int, DAY_OF_WEEK int, FL_DATE string, OP_UNIQUE_CARRIER string, "
    "OP_CARRIER_AIRLINE_ID int, OP_CARRIER string, TAIL_NUM string, ORIGIN string, DEST string, CRS_DEP_TIME int, "
    "CRS_ARR_TIME int, ARR_DELAY double, DEP_DEL15 double, CRS_ELAPSED_TIME double, DISTANCE double, DISTANCE_GROUP int, "
    "origin_tz string, dest_tz string, dep_utc timestamp, arr_utc timestamp, cutoff_utc timestamp")
REPORT_SCHEMA = "icao string, bucket_utc timestamp, DATE string, iata string, station_id string, " + ", ".join(
    f"{c} string" for c in fd.WEATHER_COLUMNS)


def period_of(time: str) -> Column:
    """Year and month of a time, such as 202101."""
    return F.year(time) * 100 + F.month(time)


def receive(spark: SparkSession, target: str, drop_id: int, lookup: DataFrame, flights: DataFrame | None = None,
            weather: DataFrame | None = None, bound_rows: int | None = None) -> None:
    """Store a drop of raw ``flights`` and ``weather`` rows below ``target``; either may be missing."""
    if flights is not None:
        rows = fd.clean_flights_from(flights, lookup, bound_rows).withColumn("period", period_of("cutoff_utc"))
        rows.write.mode("overwrite").partitionBy("period").parquet(f"{target}/flights/drop={drop_id}")
    if weather is not None:
        reports = fd.latest_reports(weather, lookup, bound_rows).withColumn("period", period_of("bucket_utc"))
        reports.write.mode("overwrite").partitionBy("period").parquet(f"{target}/weather/drop={drop_id}")


def stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all drops at ``path`` with their ``drop`` and ``period``; none before the first drop."""
    schema += ", drop int, period int"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def refresh_joined(spark: SparkSession, target: str, lookup: DataFrame, bound_rows: int | None = None) -> None:
    """Join anew the months of all drops that were stored since the last completed refresh."""
    flights = stored(spark, f"{target}/flights", FLIGHT_SCHEMA)
    weather = stored(spark, f"{target}/weather", REPORT_SCHEMA)
    parts = [x.select("drop", "period", F.lit(kind).alias("kind")) for kind, x in (("flights", flights), ("weather", weather))]
    received, done = parts[0].union(parts[1]).distinct(), f"{target}/done"
    if path_exists(spark, done):
        received = received.join(spark.read.parquet(done), ["drop", "period", "kind"], "left_anti")
    new = [tuple(r) for r in received.select("drop", "period", "kind").collect()]  # a row for each month of a new drop
    if not new:
        return
    touched = F.col("period").isin(sorted({period for _, period, _ in new}))
    # Repeats of a flight meet where its weather does, so rows move once for both steps.
    own = flights.where(touched).select(*fd.CLEAN_FLIGHT_COLUMNS).repartition("ORIGIN", "cutoff_utc").distinct()
    hourly = fd.with_measures(fd.later_reports(weather.where(touched)))
    joined = fd.join_weather(own, hourly, lookup, bound_rows).withColumn("period", period_of("cutoff_utc"))
    joined.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("split", "period").parquet(
        f"{target}/joined")
    spark.createDataFrame(new, "drop int, period int, kind string").coalesce(1).write.mode("append").parquet(done)


def read_joined(spark: SparkSession, target: str, split: str | None = None) -> DataFrame:
    """The joined rows, both tables together or only ``train`` or ``test``."""
    weather = ", ".join(f"{c} {t}" for names, t in (
        (fd.WEATHER_DOUBLES, "double"), (fd.WEATHER_INTS, "int"), (fd.WEATHER_TEXTS, "string")) for c in names)
    schema = f"{FLIGHT_SCHEMA}, station_id string, {weather}, split string, period int"
    rows = spark.read.schema(schema).parquet(f"{target}/joined").select(*fd.JOINED_COLUMNS)
    return rows if split is None else rows.where(F.col("split") == split)
