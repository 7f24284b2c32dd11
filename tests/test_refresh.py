"""Joined tables kept up to date by drops equal those built at once, in any order and after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.plans import cleaning_sql
from aloft.plans import flightdata as fd
from aloft.sources.tables import scratch_path, scratch_table
from aloft.streaming import refresh
from tests.oracle import assert_same, duck


def part(df: DataFrame, i: int, n: int = 2) -> DataFrame:
    return df.where(F.pmod(F.xxhash64(*df.columns), F.lit(n)) == i)


def test_any_order_with_a_stop_equals_one_build(spark, sf0001, monkeypatch):
    lookup = scratch_table(fd.station_lookup_frame(spark, sf0001), "lookup")
    flights, weather = fd.read(spark, sf0001, "flights"), fd.read(spark, sf0001, "weather")
    target = scratch_path(spark, "joined")
    drops = [(None, part(weather, 1)), (part(flights, 0), None), (part(flights, 1), part(weather, 0))]
    for drop_id, (f, w) in enumerate(drops):
        refresh.receive(spark, target, drop_id, lookup, f, w)
        if drop_id == 1:  # stopped just before the joined rows are written, then started again
            with monkeypatch.context() as m, pytest.raises(RuntimeError):
                m.setattr(fd, "join_weather", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
                refresh.refresh_joined(spark, target, lookup)
            refresh.receive(spark, target, drop_id, lookup, f, w)
        refresh.refresh_joined(spark, target, lookup)
    assert_same(refresh.read_joined(spark, target), duck(sf0001), cleaning_sql.BUILD_JOINED_DATASET_SQL)
    refresh.receive(spark, target, 0, lookup, *drops[0])  # a drop that comes again changes nothing
    refresh.refresh_joined(spark, target, lookup)
    assert_same(refresh.read_joined(spark, target), duck(sf0001), cleaning_sql.BUILD_JOINED_DATASET_SQL)


def test_only_touched_months_are_written(spark, sf0001):
    lookup = scratch_table(fd.station_lookup_frame(spark, sf0001), "lookup")
    flights, target = fd.read(spark, sf0001, "flights"), scratch_path(spark, "joined")
    files = lambda: {r[0] for r in spark.read.parquet(f"{target}/joined").select(F.input_file_name()).distinct().collect()}
    refresh.receive(spark, target, 0, lookup, flights.where("YEAR < 2021"))
    refresh.refresh_joined(spark, target, lookup)
    before = files()
    refresh.receive(spark, target, 1, lookup, flights.where("YEAR = 2021 and MONTH > 1"))
    refresh.refresh_joined(spark, target, lookup)
    assert before and before < files()
