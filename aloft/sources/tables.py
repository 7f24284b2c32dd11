"""Table access: Parquet reads, partition-pruned reads, lookup CSVs and stage tables.

Stage tables are the hand-off points between jobs (cleaned flights, hourly weather, joined
training and holdout tables, feature tables). They live under the shared folder the cluster
names in ``spark.checkpoint.dir``, so every executor can read them and a lost executor only
costs a re-read, never a recomputation of the whole lineage.
"""

from __future__ import annotations

import contextlib
import hashlib
import os
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table(root: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_source(path: str) -> str:
    """A path a file stream can watch: folders as they are; a single file as a glob that
    matches just that file (a stream needs a folder or a pattern to list)."""
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return f"{folder}/[{name[0]}]{name[1:]}"
    return path


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet file, directory or glob; optionally project columns right at the scan."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_partitions(spark: SparkSession, root: str, column: str, values: list) -> DataFrame:
    """Read only the rows of the chosen values of a partition column.

    On a ``column=value`` directory layout the filter prunes whole directories; on a flat file
    it becomes a Parquet row-group filter. Either way it is planned at the scan.
    """
    return spark.read.parquet(root).where(F.col(column).isin(list(values)))


def read_lookup_csv(
    spark: SparkSession, path: str, schema: StructType | str, null_token: str = "\\N",
    keep: list[str] | None = None,
) -> DataFrame:
    """Read a headerless lookup CSV with an explicit schema; ``null_token`` reads as NULL."""
    df = spark.read.schema(schema).option("header", "false").option("nullValue", null_token).csv(path)
    return df.select(*keep) if keep else df


def literal_table(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """A small table from local rows (calendars, parameter grids, rule lists)."""
    return spark.createDataFrame(rows, schema)


def run_sql(spark: SparkSession, text: str, **frames: DataFrame) -> DataFrame:
    """Run Spark SQL where ``{name}`` placeholders refer to the given DataFrames."""
    return spark.sql(text, **frames)


def shared_root(spark: SparkSession) -> str:
    """The folder shared by the driver and all executors, as the session names it."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if not conf_dir:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: stage tables need a folder shared by all executors"
        )
    return conf_dir.rstrip("/")


def stage_path(spark: SparkSession, inputs: str, name: str) -> str:
    """Folder of stage table ``name`` for the inputs at ``inputs``.

    The folder is ``<spark.checkpoint.dir>/aloft-stages/<inputs digest>/<name>``, so runs over
    different inputs never overwrite each other's stages and a rerun over the same inputs
    replaces them.
    """
    where = inputs if "://" in inputs else os.path.abspath(inputs)
    digest = hashlib.sha1(where.encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/aloft-stages/{digest}/{name}"


def write_stage(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None
) -> DataFrame:
    """Write ``df`` as a Parquet stage table and return a DataFrame reading it back.

    ``mode="overwrite"`` replaces an earlier run's table, ``"errorifexists"`` refuses to.
    Reading the written files back ends the lineage: later steps start from storage.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that Spark reads ``path`` from."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path ``name`` in a new folder below the shared one, which the session's file system removes
    when the application exits."""
    path = f"{shared_root(spark)}/aloft-scratch/{uuid.uuid4().hex}/{name}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path).getParent()
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return path


def scratch_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the shared folder and return a DataFrame reading it back.

    For intermediate results that several later steps read, or that end a long lineage: a lost
    executor costs a re-read, not a recomputation. Each call writes to a new :func:`scratch_path`.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_TABLE_ROWS: dict[tuple[str, str], int] = {}


def table_rows(spark: SparkSession, path: str) -> int:
    """Row count of a stored input table, counted once per application and path.

    A Parquet count reads only file footers, so this is cheap; it serves as a proven upper
    bound for lookups derived from the table.
    """
    key = (spark.sparkContext.applicationId, path)
    if key not in _TABLE_ROWS:
        _TABLE_ROWS[key] = spark.read.parquet(path).count()
    return _TABLE_ROWS[key]


#: Rows that a task of a large shuffle gets, about.
TASK_ROWS = 100_000


@contextlib.contextmanager
def sized_shuffles(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within the block, shuffles have a partition for every :data:`TASK_ROWS` of ``rows``, if that is more
    than the session asks for. So tasks stay small however large the tables are."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, max(int(before), rows // TASK_ROWS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def bounded_broadcast(df: DataFrame, max_rows: int, bound_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    Meant for lookups whose size does not grow with the fact tables (airports, stations,
    graph nodes). ``bound_rows`` is a known upper bound of the frame's row count (such as
    the row count of the table it is derived from); without one the frame is counted. Above
    the limit the frame is returned unhinted and Spark plans a shuffle join, so a lookup
    that turns out larger than expected cannot exhaust executor memory.
    """
    n = bound_rows if bound_rows is not None else df.count()
    return F.broadcast(df) if n <= max_rows else df


def null_if_token(c: Column | str, token: str = "\\N") -> Column:
    """NULL where a text column holds the missing-value token."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(token), F.lit(None)).otherwise(c)
