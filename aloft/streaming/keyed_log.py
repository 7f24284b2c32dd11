"""A table updated by key, kept as an append-only log of versions.

Parquet files cannot be updated in place, so each batch (a streaming micro-batch or a drop)
writes the new values of the keys it changed into its own ``batch_id=N`` folder, replacing
that folder if the batch runs again after a failure. The table's current state is, for every
key, the row of the highest batch that wrote it. Readers therefore never see a half-written
update, a retried batch never counts twice, and keys no batch touches keep their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aloft.sources.tables import path_exists

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's changed rows, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def read_current(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame | None:
    """The latest row per key over all batches (or those below ``before``); None if empty."""
    if not path_exists(spark, path):
        return None
    log = spark.read.parquet(path)
    if before is not None:
        log = log.where(F.col(BATCH) < before)
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return log.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", BATCH)


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    if not path_exists(spark, path):
        return []
    return [r[0] for r in spark.read.parquet(path).select(BATCH).distinct().collect()]
