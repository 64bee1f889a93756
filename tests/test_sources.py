"""Source connectors: reader options, snapshot tagging, topic decoding, and
the aggregate form of the newest row per key."""

from __future__ import annotations

import json
import os

import pytest

from tests.conftest import rows_of_spark
from tidemark.operators import versions
from tidemark.sources import database, records


def test_selected_tables_pair_schemas_and_tables():
    assert database.selected_tables(" shop , billing", "orders, billing.accounts,") == [
        "shop.orders", "billing.orders", "billing.accounts"]
    assert database.selected_tables(None, "orders") == ["orders"]


def test_jdbc_partitioning_only_for_several_chunks():
    assert database.jdbc_partitioning("id", 1, 1000, 4) == {
        "partitionColumn": "id", "lowerBound": "1", "upperBound": "1000", "numPartitions": "4"}
    assert database.jdbc_partitioning("id", 1, 1000, 1) == {}
    assert database.jdbc_partitioning("id", None, None, 4) == {}
    assert database.jdbc_partitioning(None, 1, 9, 4) == {}


def test_snapshot_rows_are_live_reads(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "account_id long, email string")
    out = database.snapshot_rows(df).collect()
    assert {(r.op, r["__deleted"], r._ts_ms) for r in out} == {("r", "false", None)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_topic_json_and_string(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    recs = spark.read.parquet(f"{folder}/change_records.parquet")
    text = {(r.topic, r.partition, r.offset): r.value_text
            for r in records.decode_topic(recs, "string").collect()}
    parsed = records.decode_topic(recs, "json", "order_id bigint, status string").collect()
    assert len(parsed) == recs.count()
    for r in parsed:
        raw = text[(r.topic, r.partition, r.offset)]
        try:
            obj = json.loads(raw) if raw is not None else None
        except ValueError:
            obj = None
        if isinstance(obj, dict) and isinstance(obj.get("order_id"), int) \
                and isinstance(obj.get("status"), (str, type(None))):
            assert r.payload.order_id == obj["order_id"]
            assert r.payload.status == obj.get("status")


def test_avro_needs_a_schema(spark):
    recs = spark.createDataFrame([("t", 0, 1, b"x")], "topic string, partition int, offset long, value binary")
    with pytest.raises(ValueError):
        records.decode_topic(recs, "avro")
    with pytest.raises(ValueError):
        records.decode_topic(recs, "xml")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_newest_by_aggregate_equals_window(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    changes = spark.read.parquet(f"{folder}/account_changes.parquet")
    a = versions.newest_by_aggregate(changes, "account_id")
    b = versions.newest_per_key(changes, "account_id")
    assert a.columns == b.columns
    assert rows_of_spark(a) == rows_of_spark(b)


@pytest.mark.parametrize("lower,upper,chunks", [(1, 100, 4), (0, 9, 3), (5, 5, 4), (-7, 30, 10),
                                                (1, 3, 8)])
def test_stride_predicates_cover_each_key_once(spark, lower, upper, chunks):
    preds = database.stride_predicates("k", lower, upper, chunks)
    assert 1 <= len(preds) <= chunks
    keys = spark.createDataFrame([(k,) for k in range(lower - 3, upper + 4)] + [(None,)], "k int")
    hits = {}
    for p in preds:
        for r in keys.filter(p).collect():
            hits[r.k] = hits.get(r.k, 0) + 1
    assert len(hits) == keys.count() and set(hits.values()) == {1}
