"""How well single features separate two classes of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aloft.sources.tables import scratch_table

#: Ranges that the values of each feature are split into, so that no task ranks a whole feature.
RANGES = 256


def feature_values(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Rows per (feature, value): how many with label 1 (``late``) and how many others (``other``).

    NULL and NaN values are left out. Counting before any ranking keeps a value that most rows
    share as cheap as a rare one.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"),
                 F.coalesce(F.col(label) == 1, F.lit(False)).alias("hit")) for f in features])))
    return long.where("value is not null and not isnan(value)").groupBy("feature", "value").agg(
        F.count_if("hit").alias("late"), F.count_if(~F.col("hit")).alias("other"))


def separation(values: DataFrame) -> DataFrame:
    """Per feature: ``n_rows``, ``n_late`` and ``auc``, the share of (late, other) row pairs in
    which the late row has the larger value, ties counting half. NULL when there is no pair.

    The others below a value are those in lower ranges, from a table with one row per range, plus
    those below it in its own range. The result is exact wherever the ranges are cut.
    """
    values = scratch_table(values, "feature-values")
    cuts = values.groupBy("feature").agg(
        F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)], 10_000).alias("cuts"))
    ranged = values.join(F.broadcast(cuts), "feature").withColumn(
        "part", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts")
    lower = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("feature", "part").agg(F.sum("other").alias("n")).select(
        "feature", "part", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("start"))
    within = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("start") + F.coalesce(F.col("inside"), F.lit(0))
    ranked = ranged.withColumn("inside", F.sum("other").over(within)).join(F.broadcast(starts), ["feature", "part"])
    won = F.sum(F.col("late") * (below + F.col("other") / 2))
    late, other = F.sum("late"), F.sum("other")
    return ranked.groupBy("feature").agg(
        (late + other).alias("n_rows"), late.alias("n_late"),
        F.try_divide(won, late.cast("double") * other).alias("auc"))
