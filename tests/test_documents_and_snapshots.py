"""Document encodings, column lists and snapshot plans against SQL or by rule."""

from __future__ import annotations

import base64
import json

import pytest

from tests.conftest import assert_same_rows
from tidemark.plans import columns as C
from tidemark.plans import documents as D
from tidemark.plans import snapshots as S

CASES = [
    (D.encode_binary, D.ENCODE_BINARY_SQL),
    (D.to_utc, D.TO_UTC_SQL),
    (C.include_columns, C.INCLUDE_COLUMNS_SQL),
    (C.exclude_columns, C.EXCLUDE_COLUMNS_SQL),
    (S.chunk_by_size, S.CHUNK_BY_SIZE_SQL),
    (S.parallel_snapshot_plan, S.PARALLEL_SNAPSHOT_PLAN_SQL),
    (S.snapshot_requests, S.SNAPSHOT_REQUESTS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_small_chunks_are_exact(spark, sf001):
    out = S.chunk_by_size(spark, sf001, rows_per_chunk=7).orderBy("chunk").collect()
    keys = sorted(r.account_id for r in
                  spark.read.parquet(f"{sf001}/account_snapshot.parquet").select("account_id").collect())
    want = [(i // 7, keys[i], keys[min(i + 6, len(keys) - 1)]) for i in range(0, len(keys), 7)]
    assert [(r.chunk, r.min_key, r.max_key) for r in out] == want
    assert all(r.rows == 7 for r in out[:-1])


def test_json_encodings_round_trip(spark, sf001):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/order_documents.parquet").collect()}
    arrays = D.encode_arrays(spark, sf001).collect()
    nested = {r.doc_id: r.shipping_json for r in D.encode_nested(spark, sf001).collect()}
    for r in arrays:
        d = docs[r.doc_id]
        if d.tags is None:
            assert r.tags_json is None
        else:
            assert json.loads(r.tags_json) == list(d.tags)
        if d.lines is not None:
            got = json.loads(r.lines_json)
            assert [(x["sku"], x["qty"], x.get("unit_price")) for x in got] == \
                [(x.sku, x.qty, x.unit_price) for x in d.lines]
        if d.shipping is None:
            assert nested[r.doc_id] is None
        else:
            s = json.loads(nested[r.doc_id])
            assert s.get("city") == d.shipping.city and s.get("zip") == d.shipping.zip


def test_landed_documents_are_flat_and_exact(spark, sf001):
    out = {r.doc_id: r for r in D.land_documents_encoded(spark, sf001).collect()}
    src = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/order_documents.parquet").collect()}
    assert out.keys() == src.keys()
    for k, d in src.items():
        got = out[k]
        want_b64 = None if d.attachment is None else base64.b64encode(bytes(d.attachment)).decode()
        assert got.attachment_b64 == want_b64
        assert got.comment == d.comment


def test_json_with_schema_messages_parse(spark, sf001):
    rows = C.json_with_schema_messages(spark, sf001).collect()
    for r in rows:
        m = json.loads(r.message)
        assert m["schema"]["type"] == "struct"
        names = [f["field"] for f in m["schema"]["fields"]]
        assert names[0] == "account_id" and "balance" in names
        types = {f["field"]: f["type"] for f in m["schema"]["fields"]}
        assert types["account_id"] == "int64" and types["_partition"] == "int32"
        assert types["balance"] == "double" and types["updated_at"] == "string"
        assert set(m["payload"]) == set(names)
        assert m["payload"]["_offset"] == r._offset


def test_zone_server_needs_a_zone():
    from tidemark.functions.encode import resolve_zone

    with pytest.raises(ValueError):
        resolve_zone("SERVER")
    assert resolve_zone(" Asia/Riyadh") == "Asia/Riyadh"
    assert resolve_zone(None, "UTC") == "UTC"
