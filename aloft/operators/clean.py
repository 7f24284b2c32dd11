"""Projection, filtering and de-duplication operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project(df: DataFrame, keep: list[str], rename: dict[str, str] | None = None) -> DataFrame:
    """Select and order ``keep``, then rename; everything else (e.g. post-departure columns) goes."""
    out = df.select(*keep)
    return out.withColumnsRenamed(rename) if rename else out


def keep_labelled(df: DataFrame, label: str = "DEP_DEL15", cancelled: str = "CANCELLED") -> DataFrame:
    """Rows with a label that were not cancelled; a NULL cancel flag also drops the row."""
    return df.where(F.col(label).isNotNull() & (F.col(cancelled) == 0))


def filter_values(df: DataFrame, allowed: dict[str, Iterable]) -> DataFrame:
    """Keep rows whose columns take one of the listed values (exact comparison)."""
    cond = F.lit(True)
    for col, values in allowed.items():
        cond = cond & F.col(col).isin(list(values))
    return df.where(cond)


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``."""
    return df.na.drop(how="any", subset=cols)


def patch_values(df: DataFrame, key: str, col: str, overrides: dict) -> DataFrame:
    """Correct single lookup values by key: ``{key_value: new_value}``."""
    expr = F.col(col)
    for k, v in overrides.items():
        expr = F.when(F.col(key) == F.lit(k), F.lit(v)).otherwise(expr)
    return df.withColumn(col, expr)


def fill_constants(df: DataFrame, values: dict) -> DataFrame:
    """Replace NULLs with constants per column (``0``, ``""``)."""
    return df.fillna(values)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows (call after projecting to the columns that matter)."""
    return df.dropDuplicates()


def dedupe_by_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (give a full tiebreak for a deterministic pick).

    A rank filter over a window is planned by Spark as a per-partition group limit, so only
    the kept row per key reaches the final sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def canonical_struct(df: DataFrame, cols: list[str]) -> Column:
    """The columns as one struct of canonical values. -0.0 becomes 0.0, so values that compare
    equal (and de-duplicate together) also encode alike; timestamps become microseconds since
    1970, so they encode alike in every session time zone."""
    kinds = dict((f.name, f.dataType.typeName()) for f in df.schema.fields)
    return F.struct(*[
        (F.col(c) + F.lit(0.0)).alias(c) if kinds[c] in ("double", "float")
        else F.unix_micros(c).alias(c) if kinds[c] == "timestamp" else F.col(c) for c in cols
    ])


def row_digest(df: DataFrame, cols: list[str]) -> Column:
    """SHA-256 (hex) of a NULL-safe JSON encoding of the canonical column values."""
    return F.sha2(F.to_json(canonical_struct(df, cols), {"ignoreNullFields": "false"}), 256)


def with_row_id(df: DataFrame, cols: list[str] | None = None, name: str = "row_id") -> DataFrame:
    """A stable id from the row's own values: SHA-256 of a NULL-safe JSON encoding.

    The same values always give the same id, whatever the partitioning or input order, and
    distinct value tuples give distinct ids (up to SHA-256 collisions).
    """
    return df.withColumn(name, row_digest(df, cols or df.columns))


def split_by_time(df: DataFrame, col: str, boundary) -> tuple[DataFrame, DataFrame]:
    """(rows before ``boundary``, rows at or after it)."""
    return df.where(F.col(col) < F.lit(boundary)), df.where(F.col(col) >= F.lit(boundary))
