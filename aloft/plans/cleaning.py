"""Cleaning and join jobs: raw flights, weather, stations and airports to joined train and test.

Each job writes its result as a stage table under the cluster's shared checkpoint folder and
returns a DataFrame that reads the written table back, so later jobs start from storage and a
lost executor never forces a recomputation of the whole lineage. A rerun over the same inputs
replaces the earlier stage tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.operators import profile
from aloft.plans import flightdata as fd
from aloft.sources.tables import stage_path, write_stage


def airport_station_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each in-scope airport with its nearest weather station, IATA code and time zone.

    Written as a small stage table that the flight and weather cleaning both reuse.
    """
    return write_stage(fd.station_lookup_frame(spark, root), stage_path(spark, root, "airport_station_lookup"))


def clean_flights(spark: SparkSession, root: str, lookup: DataFrame | None = None) -> DataFrame:
    """Labelled, uncancelled, de-duplicated flights with UTC departure, arrival and cutoff."""
    lookup = lookup if lookup is not None else airport_station_lookup(spark, root)
    cf = fd.clean_flights_from(fd.read(spark, root, "flights"), lookup, fd.lookup_bound(spark, root))
    return write_stage(cf.sortWithinPartitions("dep_utc"), stage_path(spark, root, "clean_flights"))


def hourly_weather(spark: SparkSession, root: str, lookup: DataFrame | None = None) -> DataFrame:
    """One routine report per airport and UTC hour bucket, measures cast to numbers."""
    lookup = lookup if lookup is not None else airport_station_lookup(spark, root)
    hw = fd.hourly_weather_from(fd.read(spark, root, "weather"), lookup, fd.lookup_bound(spark, root))
    return write_stage(hw, stage_path(spark, root, "hourly_weather"))


def joined_path(spark: SparkSession, root: str) -> str:
    """Folder of the joined table; ``split=train`` and ``split=test`` below it are the
    training and holdout tables."""
    return stage_path(spark, root, "joined")


def build_joined_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Clean flights joined to the origin's last routine report before the cutoff.

    Stages: the station lookup, the cleaned flights and the hourly weather are written first,
    then the join is written once, partitioned by split, giving the training table
    (``split=train``, years before the holdout) and the holdout table (``split=test``). Both
    years are cleaned by the same code. The returned frame reads both tables together.
    """
    lookup = airport_station_lookup(spark, root)
    flights = clean_flights(spark, root, lookup)
    hourly = hourly_weather(spark, root, lookup)
    joined = fd.join_weather(flights, hourly, lookup, fd.lookup_bound(spark, root)).sortWithinPartitions("dep_utc")
    path = joined_path(spark, root)
    joined.write.mode("overwrite").partitionBy("split").parquet(path)
    return read_joined(spark, path)


def read_joined(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    """Read the joined table (both splits, or one) with its columns in the documented order."""
    df = spark.read.option("basePath", path).parquet(path if split is None else f"{path}/split={split}")
    return df.select(*fd.JOINED_COLUMNS)


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts before and after each step of the cleaning and join job.

    One union of single-row aggregates over the lazy frames, so a single action evaluates
    every count; the column counts are the documented widths of each stage.
    """
    flights = fd.read(spark, root, "flights")
    weather = fd.read(spark, root, "weather")
    lookup = fd.station_lookup_frame(spark, root)
    bound = fd.lookup_bound(spark, root)
    clean = fd.clean_flights_from(flights, lookup, bound)
    stations = lookup.select(F.col("station_id").alias("STATION"))
    routine = weather.where(F.col("REPORT_TYPE") == fd.ROUTINE_REPORT).join(stations, "STATION", "left_semi")
    hourly = fd.hourly_weather_from(weather, lookup, bound)
    joined = fd.join_weather(clean, hourly, lookup, bound)
    width = len(fd.JOINED_COLUMNS)
    return profile.stage_counts([
        ("flights_raw", flights, 43),
        ("flights_labelled", fd.labelled_flights(spark, root), 43),
        ("flights_clean", clean, len(fd.CLEAN_FLIGHT_COLUMNS)),
        ("weather_raw", weather, 22),
        ("weather_routine", routine, 22),
        ("weather_hourly", hourly, 19),
        ("joined", joined, width),
        ("train", joined.where(F.col("split") == "train"), width),
        ("test", joined.where(F.col("split") == "test"), width),
    ])
