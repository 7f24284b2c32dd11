"""Streams work off a backlog of many files in one batch, with their state on disk."""

from __future__ import annotations

import os
import tempfile

import pytest

from aloft.plans import flightdata as fd
from aloft.streaming import flights, source, weather


@pytest.mark.parametrize("name, run", [
    ("flights", flights.run_clean_stream), ("flights", flights.run_daily_stats_stream), ("weather", weather.run_hourly_stream),
])
def test_a_backlog_of_files_is_one_batch(spark, sf0001, name, run):
    base, rows = tempfile.mkdtemp(prefix="run-", dir="/tmp"), fd.read(spark, sf0001, name)
    rows.repartition(5).write.parquet(f"{base}/in")
    lookup = fd.station_lookup_frame(spark, sf0001)
    whole = run(spark, f"{base}/in", rows.schema, lookup, f"{base}/whole", f"{base}/a")
    parts = run(spark, f"{base}/in", rows.schema, lookup, f"{base}/parts", f"{base}/b", files_per_batch=1)
    batches = [sum(n.isdigit() for n in os.listdir(f"{base}/{x}/offsets")) for x in "ab"]
    assert batches == [1, 5]
    assert whole.count() == parts.count() > 0 and whole.exceptAll(parts).count() == 0


def test_state_store_of_the_session_is_kept(spark):
    name = source.STATE + "providerClass"
    with source.state_on_disk(spark):
        assert "RocksDB" in spark.conf.get(name)
    assert spark.conf.get(name, None) is None
