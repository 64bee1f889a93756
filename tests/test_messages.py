"""Message-shaping jobs against plain-Python versions of the same rules.

The expected rows are built from the Parquet tables with pyarrow, json and
re only, and compared with the whole job output, on the regular and the odd
tables.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tidemark.plans import columns as C
from tidemark.plans import records as R


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def _plain(v):
    """A column value as the JSON messages should carry it."""
    if isinstance(v, Decimal):
        return float(v)
    return v


def _same(got, want) -> bool:
    if isinstance(want, dt.datetime):
        return got is not None and dt.datetime.fromisoformat(got.replace("Z", "+00:00")) == want
    if isinstance(want, float):
        return got is not None and abs(got - want) < 1e-9
    return got == want


def test_json_with_schema_carries_every_row(spark, folder):
    src = _rows(folder, "account_changes")
    got = C.json_with_schema_messages(spark, folder).collect()
    assert len(got) == len(src)
    names = list(src[0])
    want_types = {"account_id": "int64", "_ts_ms": "int64", "_offset": "int64",
                  "_partition": "int32", "balance": "double", "updated_at": "string"}
    by_pos = defaultdict(list)
    for row in src:
        by_pos[(row["_partition"], row["_offset"])].append(row)
    for r in got:
        m = json.loads(r.message)
        assert m["schema"]["type"] == "struct"
        fields = m["schema"]["fields"]
        assert [f["field"] for f in fields] == names
        assert all(f["optional"] is True for f in fields)
        for f in fields:
            assert f["type"] == want_types.get(f["field"], "string")
        payload = m["payload"]
        candidates = by_pos[(r._partition, r._offset)]
        assert any(all(_same(payload.get(c), _plain(row[c])) for c in names) for row in candidates)


@pytest.mark.parametrize("prefix,suffix", [(None, None), ("out.", ".v1")])
def test_output_topic_messages(spark, folder, prefix, suffix):
    src = _rows(folder, "account_changes")
    first = {}
    for row in src:
        first.setdefault((row["_partition"], row["_offset"]), row)
    out = C.output_topic_messages(spark.read.parquet(os.path.join(folder, "account_changes.parquet")),
                                  C.SOURCE_TOPIC, prefix, suffix).collect()
    assert len(out) == len(first)
    assert Counter((r.partition, r._offset) for r in out) == Counter(first.keys())
    topic = (prefix or "") + C.SOURCE_TOPIC + (suffix or "")
    values = [c for c in src[0] if c not in ("account_id", "_offset", "_partition")]
    for r in out:
        assert r.topic == topic
        want = first[(r.partition, r._offset)]
        assert json.loads(r.key_text) == {"account_id": want["account_id"]}
        value = json.loads(r.value_text)
        assert set(value) <= set(values)
        for c in values:
            assert _same(value.get(c), _plain(want[c]))


def _with_field(key: bytes | None, topic: str, regex: str, name: str, value: str):
    if key is None:
        return None
    text = key.decode("utf-8", errors="replace")
    if re.fullmatch(regex, topic):
        try:
            obj = json.loads(text)
        except ValueError:
            return text
        if isinstance(obj, dict):
            obj[name] = value
            return obj
    return text


def test_static_key_field_matches_python(spark, folder):
    regex, name, value = r"src_3[.].*", "tenant", "acme-01"
    want = {}
    for row in _rows(folder, "change_records"):
        want.setdefault((row["topic"], row["partition"], row["offset"]),
                        _with_field(row["key"], row["topic"], regex, name, value))
    got = R.static_key_field(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r.topic, r.partition, r.offset)]
        if isinstance(w, dict):
            assert json.loads(r.key_text) == w
        else:
            assert r.key_text == w


def test_repartition_keeps_keys_together_and_reruns_agree(spark, folder):
    n = 26
    keys = {}
    for row in _rows(folder, "change_records"):
        if row["topic"] == R.ORDERS_TOPIC:
            keys.setdefault((row["partition"], row["offset"]), row["key"])
    first = R.repartition_topic(spark, folder, n=n).collect()
    again = R.repartition_topic(spark, folder, n=n).collect()
    assert Counter((r.partition, r.offset) for r in first) == Counter(keys.keys())
    assert Counter(tuple(r) for r in first) == Counter(tuple(r) for r in again)
    placed = defaultdict(set)
    for r in first:
        assert 0 <= r.new_partition < n
        key = keys[(r.partition, r.offset)]
        if key is not None:
            placed[bytes(key)].add(r.new_partition)
    assert placed and all(len(p) == 1 for p in placed.values())


def test_spread_by_key_keeps_each_key_in_order(spark, folder):
    from pyspark.sql import functions as F

    from tidemark.operators.enrich import spread_by_key

    recs = spark.read.parquet(os.path.join(folder, "change_records.parquet")) \
        .filter(F.col("topic") == R.ORDERS_TOPIC).dropDuplicates(["partition", "offset"])
    laid = spread_by_key(recs, 7)
    tasks = laid.select("new_partition", "partition", "offset", "key",
                        F.spark_partition_id().alias("task")).collect()
    assert len(tasks) == recs.count()
    task_of = {}
    for r in tasks:
        assert task_of.setdefault(r.new_partition, r.task) == r.task
    seen = defaultdict(list)
    for r in tasks:  # rows come back task by task, in each task's order
        if r.key is not None:
            seen[(r.task, bytes(r.key))].append((r.partition, r.offset))
    assert all(v == sorted(v) for v in seen.values())
