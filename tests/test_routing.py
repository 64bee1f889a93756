"""Routing jobs against their SQL statement, on regular and odd tables."""

from __future__ import annotations

import pytest


def test_strict_unrouted_report_raises(spark):
    import datetime as dt

    from tidemark.operators.routing import unrouted_report

    recs = spark.createDataFrame([("t1", dt.datetime(2026, 1, 1)), ("t2", dt.datetime(2026, 1, 2))],
                                 "topic string, timestamp timestamp")
    routes = spark.createDataFrame([("t1",)], "topic string")
    with pytest.raises(ValueError):
        unrouted_report(recs, routes, strict=True)


def test_records_without_a_key_spread_over_the_partitions(spark):
    from tidemark.operators.enrich import spread_by_key

    rows = [(0, i, None if i % 2 else b"k") for i in range(200)]
    spread = spread_by_key(spark.createDataFrame(rows, "partition int, offset long, key binary"), 4).collect()
    assert {r.new_partition for r in spread if r.key is None} == {0, 1, 2, 3}
    assert len({r.new_partition for r in spread if r.key is not None}) == 1
