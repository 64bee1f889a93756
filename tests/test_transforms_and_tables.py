"""Transforms, the catalog table sink and JDBC staging."""

from __future__ import annotations

import hashlib
import json

import pytest

from tests.conftest import assert_same_rows
from tidemark.plans import accounts as A
from tidemark.plans import sinks as K
from tidemark.plans import transforms as TR


def test_catalog_upsert_equals_batch_upsert(spark, sf001):
    assert_same_rows(K.catalog_table_sink(spark, sf001), sf001, A.UPSERT_HARD_DELETE_SQL)


def test_catalog_append_keeps_all_rows(spark, sf001):
    out = K.catalog_table_sink(spark, sf001, mode="append")
    n_state = spark.read.parquet(f"{sf001}/account_state.parquet").count()
    n_changes = spark.read.parquet(f"{sf001}/account_changes.parquet").count()
    assert out.count() == n_state + n_changes


def test_jdbc_staging_holds_newest_change_per_key(spark, sf001):
    assert_same_rows(K.jdbc_upsert_sink(spark, sf001), sf001, K.JDBC_UPSERT_SINK_SQL)


def test_merge_statements_delete_then_insert():
    from tidemark.sinks.jdbc import merge_statements

    stmts = merge_statements("acc", "acc_staging", ["account_id"], ["account_id", "email"])
    assert stmts[0].startswith("DELETE FROM acc") and "s._ts_ms > t._ts_ms OR s._ts_ms = t._ts_ms AND" in stmts[0]
    assert stmts[1].startswith("INSERT INTO acc (account_id, email)") and "_op = 'upsert'" in stmts[1]


def test_named_transforms(spark, sf001):
    out = TR.apply_named_transform(spark, sf001).collect()
    by_tf = {}
    for r in out:
        by_tf.setdefault(r.transform_id, []).append(r)
    assert set(by_tf) <= {"tf-mask-email", "tf-fx", "tf-stock-agg", "tf-flatten"}
    src = {(r.topic, r.partition, r.offset): r for r in
           spark.read.parquet(f"{sf001}/change_records.parquet").collect()}
    for r in by_tf.get("tf-mask-email", []):
        assert r.topic == "tf-mask-email.src_3.shop.customers"
        if r.value is None:
            continue
        before = src[("src_3.shop.customers", r.partition, r.offset)]
        try:
            orig = json.loads(bytes(before.value).decode())
        except ValueError:
            continue
        got = json.loads(r.value)
        if orig.get("email") is not None:
            assert got["email"] == hashlib.sha256(orig["email"].encode()).hexdigest()
        assert {k: v for k, v in got.items() if k != "email"} == \
            {k: v for k, v in orig.items() if k != "email"}
    for r in by_tf.get("tf-fx", []):
        if r.value is not None:
            try:
                got = json.loads(r.value)
            except ValueError:
                continue
            if got.get("currency") is not None:
                assert got["currency"] == got["currency"].upper()


def test_unknown_transform_is_an_error(spark, sf001):
    from tidemark.operators.transforms import Registry, apply_transforms

    recs = spark.read.parquet(f"{sf001}/change_records.parquet")
    routes = spark.read.parquet(f"{sf001}/topic_routes.parquet")
    with pytest.raises(ValueError):
        apply_transforms(recs, routes, Registry())
    assert apply_transforms(recs, routes, Registry(), strict=False).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_end_to_end_history_of_directly_routed_tables(spark, scale):
    import os

    from tests.conftest import rows_of_duckdb
    from tidemark.plans.pipeline import end_to_end_cdc_job

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r.target_table: r for r in end_to_end_cdc_job(spark, folder).collect()}
    direct = rows_of_duckdb(folder, """
        WITH direct_only AS (
          SELECT target_table FROM topic_routes GROUP BY target_table
          HAVING count(transform_id) = 0)
        SELECT t.target_table, count(DISTINCT (c.topic, c."partition", c."offset"))
        FROM change_records c JOIN topic_routes t ON c.topic = t.topic
        WHERE t.transform_id IS NULL AND t.target_table IN (SELECT target_table FROM direct_only)
          AND (t.start_time IS NULL OR t.start_time <= c."timestamp")
        GROUP BY t.target_table""")
    assert direct
    for (table, records), n in direct.items():
        assert got[table].history_rows == records, table
    for r in got.values():
        assert r.mode in ("current", "history")
        if r.mode == "history":
            assert r.current_rows == 0
        else:
            assert 0 <= r.current_rows <= r.history_rows
