"""Streaming hourly weather: the latest routine report per airport and UTC hour, kept
current as reports arrive, late ones included.

The streaming aggregate keeps, per (airport, bucket), the maximum of (report time, raw
measures); because a maximum does not depend on arrival order, a late report with a later
time replaces the kept one and an earlier one changes nothing. Each micro-batch writes the
changed keys to a keyed log; measures are cast to numbers when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.functions.casts import lenient_double, lenient_int
from aloft.functions.timeops import local_to_utc
from aloft.plans import flightdata as fd
from aloft.sources.tables import stage_path, stream_source, table
from aloft.streaming import keyed_log
from aloft.streaming.source import file_stream, state_on_disk

KEYS = ["icao", "bucket_utc"]


def latest_reports(weather: DataFrame, lookup: DataFrame, bound_rows: int | None = None) -> DataFrame:
    routine = fd.routine_reports(weather, lookup, bound_rows)
    routine = routine.withColumn("bucket_utc", local_to_utc(fd.report_bucket_seconds("DATE"), "tz"))
    routine = routine.where(F.col("bucket_utc").isNotNull())
    fields = ["DATE", *fd.WEATHER_COLUMNS, "iata", "station_id"]
    return routine.groupBy(*KEYS).agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("best"))


def read_hourly(spark: SparkSession, path: str) -> DataFrame:
    current = keyed_log.read_current(spark, path, KEYS)
    return current.select(
        "icao", F.col("best.iata").alias("iata"), F.col("best.station_id").alias("station_id"), "bucket_utc",
        *[lenient_double(f"best.{c}").alias(c) for c in fd.WEATHER_DOUBLES],
        *[lenient_int(f"best.{c}").alias(c) for c in fd.WEATHER_INTS],
        *[F.col(f"best.{c}").alias(c) for c in fd.WEATHER_TEXTS],
    )


def run_hourly_stream(
    spark: SparkSession, source: str, schema, lookup: DataFrame, out: str, checkpoint: str,
    bound_rows: int | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    latest = latest_reports(file_stream(spark, source, schema, files_per_batch), lookup, bound_rows)
    with state_on_disk(spark):
        q = (latest.writeStream.outputMode("update")
             .foreachBatch(lambda batch, batch_id: keyed_log.write_batch(batch, out, batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return read_hourly(spark, out)


def stream_hourly_weather(spark: SparkSession, root: str) -> DataFrame:
    source = stream_source(table(root, "weather"))
    schema = fd.read(spark, root, "weather").schema
    base = stage_path(spark, root, "stream_hourly_weather")
    return run_hourly_stream(spark, source, schema, fd.station_lookup_frame(spark, root), f"{base}/table",
                             f"{base}/_checkpoint", fd.lookup_bound(spark, root))
