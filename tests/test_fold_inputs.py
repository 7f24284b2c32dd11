"""Time folds of rows with ids, and search inputs whose tasks stay small."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from aloft.plans import modeling, training
from aloft.sources.tables import TASK_ROWS, sized_shuffles


def rows_with_ids(spark, n: int):
    rng = random.Random(3)
    rows = [(f"{i:04}", "train", float(i % 4 == 0), "AB"[i % 2], i % 90, rng.choice(["T1", "T2", None]), "X", "Y", 900, 1000,
             *[rng.random() for _ in modeling.FEATURES]) for i in range(n)]
    columns = ", ".join(f"{c} double" for c in modeling.FEATURES)
    df = spark.createDataFrame(rows, f"row_id string, split string, {training.LABEL} double, OP_CARRIER string, s long, "
                                     f"TAIL_NUM string, ORIGIN string, DEST string, CRS_DEP_TIME int, CRS_ARR_TIME int, {columns}")
    return df.withColumns({"dep_utc": F.timestamp_seconds(F.col("s") * 3600), "OP_UNIQUE_CARRIER": F.col("OP_CARRIER")})


def test_fold_parts_follow_the_time_order(spark):
    df = rows_with_ids(spark, 403)
    found = {r.row_id: (r.fold, r.role) for r in training.with_fold_parts(df).collect()}
    indexed = training.index_rows(df, [*training.time_order_columns(), F.col("row_id").asc()])
    expected = {r.row_id: (r.fold, r.role) for r in training.validation.blocked_folds(indexed).collect()}
    assert found == expected and len(set(found.values())) == 10


def test_search_inputs_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(modeling, "PART_ROWS", 5)
    folds = training.with_fold_parts(rows_with_ids(spark, 1_000))
    train, val = modeling.fold_input(folds, 0, False, 60)
    per_task = lambda df: [r["count"] for r in df.groupBy(F.input_file_name()).count().collect()]
    assert val.count() == 40 and len(per_task(val)) > 4 and max(per_task(val)) < 20
    assert 20 < train.count() < 110 and len(per_task(train)) > 1


def test_fits_read_rows_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(modeling, "PART_ROWS", 50)
    kept = modeling.kept_rows(rows_with_ids(spark, 1_000).coalesce(1))
    sizes = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    kept.unpersist()
    assert sum(sizes) == 1_000 and len(sizes) > 15 and max(sizes) < 100


def test_shuffles_grow_with_the_rows(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    with sized_shuffles(spark, 50 * TASK_ROWS):
        assert spark.conf.get(name) == "50"
    assert spark.conf.get(name) == before
