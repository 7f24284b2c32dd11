"""How streams read their files and where they keep their state."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Bytes of input files that a micro-batch takes. Every batch pays for planning and for committing the
#: state of all partitions, so a backlog of many files is worked off in few batches.
BATCH_BYTES = 8 * 2**30

STATE = "spark.sql.streaming.stateStore."
#: State on the executors' disks, in bounded memory: it holds a key for each distinct row ever read.
STATE_ON_DISK = {
    STATE + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    STATE + "rocksdb.boundedMemoryUsage": "true",
    STATE + "rocksdb.trackTotalNumberOfRows": "false",
}


def file_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files at ``source`` as a stream, in batches of :data:`BATCH_BYTES` or of a fixed
    number of files."""
    name, value = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(name, value).parquet(source)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk, unless the session names a state store itself."""
    own = {} if spark.conf.get(STATE + "providerClass", None) else STATE_ON_DISK
    before = {k: spark.conf.get(k, None) for k in own}
    try:
        for k, v in own.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
