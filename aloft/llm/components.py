"""Connected components of a link table, by repeated contraction.

In each round every node points to the neighbour (or itself) that comes first in an order drawn
anew for the round, and links move to where their ends point. Links inside one group vanish, so
their number shrinks by a constant factor a round, for chains as well as for stars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.sources.tables import scratch_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node in ``links``,
    whose first two columns are the ends of a link. Rows with a null end are ignored."""
    a, b = links.columns[:2]
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    links = scratch_table(links.distinct(), "links")
    pointers = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("at", F.col("node"))
    rounds = 0
    while not links.where("a != b").isEmpty():
        rounds += 1
        rank = lambda c, r=rounds: F.struct(F.xxhash64(F.lit(r), c).alias("rank"), F.col(c).alias("id"))
        both = links.select("a", "b").union(links.select("b", "a"))
        step = both.groupBy("a").agg(F.min(F.least(rank("a"), rank("b")))["id"].alias("to"))
        step = scratch_table(step.withColumnRenamed("a", "at"), "step")
        pointers = scratch_table(
            pointers.join(step, "at", "left").select("node", F.coalesce("to", "at").alias("at")), "pointers")
        moved = links.join(step.toDF("a", "to_a"), "a").join(step.toDF("b", "to_b"), "b").where("to_a != to_b")
        links = scratch_table(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    smallest = pointers.groupBy("at").agg(F.min("node").alias("component"))
    return pointers.join(smallest, "at").select("node", "component")
