"""Streaming and incremental flight jobs: continuous cleaning and daily airport statistics.

Flight rows are read as a file stream. Exact repeats are dropped by a streaming
de-duplication on a 32-byte hash of the kept columns, so the state holds one small key per
distinct row however far apart its repeats arrive; a RocksDB state store keeps that state on
local disk. Every query checkpoints its progress in the shared checkpoint
folder, so a restart resumes where it stopped without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.operators.clean import keep_labelled, row_digest
from aloft.plans import flightdata as fd
from aloft.plans.reports import daily_airport_stats_from
from aloft.sources.tables import stage_path, stream_source, table
from aloft.streaming import keyed_log
from aloft.streaming.source import file_stream, state_on_disk

DAILY_KEYS = ["role", "airport", "day"]


def row_key(df: DataFrame, cols: list[str]) -> Column:
    """SHA-256 of a NULL-safe encoding of the canonical column values, as 32 bytes."""
    return F.unhex(row_digest(df, cols))


def clean_stream(stream: DataFrame, lookup: DataFrame, bound_rows: int | None = None) -> DataFrame:
    """The batch cleaning applied to a stream: labelled, uncancelled, repeats dropped across
    batches, UTC times added, rows without all times dropped. Nothing is dropped for being
    late: there is no watermark, and the result does not depend on arrival order."""
    rows = keep_labelled(stream).select(*fd.CLEAN_COLUMNS)
    rows = rows.withColumn("_key", row_key(rows, fd.CLEAN_COLUMNS))
    rows = rows.dropDuplicates(["_key"]).drop("_key")
    return fd.timed_flights(rows, lookup, bound_rows)


def run_clean_stream(
    spark: SparkSession, source: str, schema, lookup: DataFrame, out: str, checkpoint: str,
    bound_rows: int | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """Clean every flight file under ``source`` into the append-only table ``out`` and return
    that table. Runs all available input, then stops; a later call picks up new files."""
    cleaned = clean_stream(file_stream(spark, source, schema, files_per_batch), lookup, bound_rows)
    with state_on_disk(spark):
        q = (cleaned.writeStream.format("parquet").outputMode("append").option("path", out)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(cleaned.schema).parquet(out).select(*fd.CLEAN_FLIGHT_COLUMNS)


def stream_clean_flights(spark: SparkSession, root: str) -> DataFrame:
    """Clean flights continuously as flight files arrive; same rows as the batch cleaning."""
    source = stream_source(table(root, "flights"))
    schema = fd.read(spark, root, "flights").schema
    base = stage_path(spark, root, "stream_clean_flights")
    return run_clean_stream(spark, source, schema, fd.station_lookup_frame(spark, root), f"{base}/table",
                            f"{base}/_checkpoint", fd.lookup_bound(spark, root))


def _merge_daily(path: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        keyed_log.write_batch(batch, path, batch_id)
    return merge


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    current = keyed_log.read_current(spark, path, DAILY_KEYS)
    return current.select(*DAILY_KEYS, "flight_per_day", "delays_per_day",
                          (F.col("delays_per_day") / F.col("flight_per_day")).alias("percent_delayed"))


def run_daily_stats_stream(
    spark: SparkSession, source: str, schema, lookup: DataFrame, out: str, checkpoint: str,
    bound_rows: int | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """Running (role, airport, day) counts as flight files arrive, merged by key into ``out``.

    The streaming aggregate emits, per micro-batch, the new totals of the keys it changed
    (update mode); each batch writes those rows to the keyed log, so a late row updates the
    day it belongs to and a restart resumes from the checkpoint.
    """
    daily = daily_airport_stats_from(clean_stream(file_stream(spark, source, schema, files_per_batch), lookup, bound_rows))
    with state_on_disk(spark):
        q = (daily.drop("percent_delayed").writeStream.outputMode("update").foreachBatch(_merge_daily(out))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return read_daily(spark, out)


def stream_daily_airport_stats(spark: SparkSession, root: str) -> DataFrame:
    source = stream_source(table(root, "flights"))
    schema = fd.read(spark, root, "flights").schema
    base = stage_path(spark, root, "stream_daily_airport_stats")
    return run_daily_stats_stream(spark, source, schema, fd.station_lookup_frame(spark, root), f"{base}/table",
                                  f"{base}/_checkpoint", fd.lookup_bound(spark, root))


def merge_drop(
    spark: SparkSession, target: str, drop: DataFrame, drop_id: int, lookup: DataFrame, bound_rows: int | None = None,
) -> DataFrame:
    """Merge one drop of raw flight rows into the daily statistics table at ``target``.

    Rows already counted by an earlier drop (same kept values) are skipped, so merging a drop
    again changes nothing. The drop's new rows give per-key increments, which are added to the
    current values of earlier drops and written as this drop's batch of the keyed log; keys
    the drop does not touch keep their rows. Rerunning a drop after a failure replaces its
    own batch and reads only earlier batches, so it cannot count twice.
    """
    seen_path, stats_path = f"{target}/seen", f"{target}/stats"
    rows = keep_labelled(drop).select(*fd.CLEAN_COLUMNS).dropDuplicates()
    rows = rows.withColumn("_key", row_key(rows, fd.CLEAN_COLUMNS))
    seen = keyed_log.read_current(spark, seen_path, ["_key"], before=drop_id)
    new = rows if seen is None else rows.join(seen, "_key", "left_anti")
    clean = fd.timed_flights(new.drop("_key"), lookup, bound_rows)
    delta = daily_airport_stats_from(clean).drop("percent_delayed")
    current = keyed_log.read_current(spark, stats_path, DAILY_KEYS, before=drop_id)
    if current is None:
        merged = delta
    else:
        old = current.select(*DAILY_KEYS, F.col("flight_per_day").alias("_f0"), F.col("delays_per_day").alias("_d0"))
        merged = delta.join(old, DAILY_KEYS, "left").select(
            *DAILY_KEYS,
            (F.col("flight_per_day") + F.coalesce("_f0", F.lit(0))).alias("flight_per_day"),
            (F.col("delays_per_day") + F.coalesce("_d0", F.lit(0.0))).alias("delays_per_day"),
        )
    keyed_log.write_batch(merged, stats_path, drop_id)
    keyed_log.write_batch(new.select("_key"), seen_path, drop_id)
    return read_daily(spark, stats_path)
