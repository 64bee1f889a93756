"""File sinks: listed files against SQL, file contents read back."""

from __future__ import annotations

import gzip
import json
import os
from collections import Counter

import pytest

from tests.conftest import assert_same_rows, rows_of_spark
from tidemark.plans import sinks as K


@pytest.mark.parametrize("job,sql", [(K.file_sink_export, K.FILE_SINK_EXPORT_SQL),
                                     (K.write_partition_layout, K.WRITE_PARTITION_LAYOUT_SQL)],
                         ids=["file_sink_export", "write_partition_layout"])
def test_sink_report_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def test_exported_files_hold_each_group_as_one_array(spark, sf001, tmp_path):
    from tidemark.sinks.files import write_record_files
    from tidemark.sources.records import distinct_records

    recs = distinct_records(spark.read.parquet(f"{sf001}/change_records.parquet"))
    out = str(tmp_path / "files")
    listed = write_record_files(recs, out, rows_per_file=50).collect()
    total = 0
    for row in listed[:40]:
        folder = os.path.join(out, f"file_name={row.file_name}")
        parts = [f for f in os.listdir(folder) if f.endswith(".gz")]
        assert len(parts) == 1
        with gzip.open(os.path.join(folder, parts[0]), "rt", encoding="utf-8") as fh:
            items = json.loads(fh.read())
        assert len(items) == row.records
        total += len(items)
    assert total > 0
    assert sum(r.records for r in listed) == recs.count()


def test_layout_by_partition_and_both(spark, sf001, tmp_path):
    from tidemark.sinks.files import write_layout
    from tidemark.sources.records import distinct_records

    recs = distinct_records(spark.read.parquet(f"{sf001}/change_records.parquet"))
    n = recs.count()
    by_part = write_layout(recs, str(tmp_path / "p"), "by_partition").collect()
    assert all(r.topic is None for r in by_part) and sum(r.rows for r in by_part) == n
    both = write_layout(recs, str(tmp_path / "b"), "by_topic_and_partition").collect()
    assert sum(r.rows for r in both) == n
    back = spark.read.parquet(str(tmp_path / "b")).select(*recs.columns)
    assert rows_of_spark(back) == rows_of_spark(recs)


def test_zstd_json_is_refused(spark, sf001, tmp_path):
    from tidemark.sinks.files import write_record_files

    recs = spark.read.parquet(f"{sf001}/change_records.parquet")
    with pytest.raises(ValueError):
        write_record_files(recs, str(tmp_path / "z"), fmt="json_array", compression="zstd")


def test_evolving_append_writes_only_the_batch(spark, tmp_path):
    from tidemark.sinks.appendable import append_evolving, committed_appends, read_appended

    root = str(tmp_path / "evolving")
    target = spark.createDataFrame([(1, 1.5), (None, None)], "id int, x float")
    batch = spark.createDataFrame([(2**40, 2.5, "n"), (2**40, 2.5, "n")],
                                  "id long, x double, note string")
    assert append_evolving(target, root) == 1
    assert append_evolving(batch, root, "basic") == 2
    assert committed_appends(spark, root) == [1, 2]
    # the first append's folder keeps its own narrower schema
    first = spark.read.parquet(f"{root}/append=00000001").schema
    assert [f.dataType.simpleString() for f in first.fields] == ["int", "float"]
    out = read_appended(spark, root)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "double", "string"]
    assert Counter(tuple(r) for r in out.collect()) == Counter(
        [(1, 1.5, None), (None, None, None), (2**40, 2.5, "n"), (2**40, 2.5, "n")])
    append_evolving(spark.createDataFrame([(3, 0.5, "m")], "id long, x double, other string"),
                    root, "none")
    assert read_appended(spark, root).columns == ["id", "x", "note"]
    assert read_appended(spark, root).count() == 5


def test_stored_tombstones_keep_late_changes_out(spark, tmp_path):
    from tidemark.sinks.state import read_state, read_tombstones, write_upsert
    from tidemark.sinks.versioned import read_latest

    schema = "account_id long, email string, _ts_ms long, _offset long, _partition int, __deleted string"
    root = str(tmp_path / "state")
    target = spark.createDataFrame([(1, "a", 10, 1, 0, "false"), (2, "b", 10, 2, 0, "true")], schema)
    delete = spark.createDataFrame([(1, None, 20, 3, 0, "true"), (None, "x", 30, 4, 0, "false")],
                                   schema)
    write_upsert(target, delete, root, ["account_id"])
    # key 2 was already flagged deleted in the target and stays as it is
    assert [(r.account_id, r["__deleted"]) for r in read_state(spark, root).collect()] == [(2, "true")]
    assert [tuple(r) for r in read_tombstones(spark, root, ["account_id"]).collect()] == [(1, 20, 3, 0)]
    late = spark.createDataFrame([(1, "old", 15, 5, 0, "false")], schema)
    write_upsert(read_latest(spark, root), late, root, ["account_id"])
    assert sorted(r.account_id for r in read_state(spark, root).collect()) == [2]
    newer = spark.createDataFrame([(1, "new", 40, 6, 0, "false")], schema)
    write_upsert(read_latest(spark, root), newer, root, ["account_id"])
    assert {r.account_id: r.email for r in read_state(spark, root).collect()} == {1: "new", 2: "b"}
    assert read_tombstones(spark, root, ["account_id"]).count() == 0


def test_database_merge_takes_the_later_position_of_one_millisecond():
    import duckdb

    from tidemark.sinks.jdbc import merge_statements

    columns = ["id", "v", "_ts_ms", "_offset", "_partition"]
    db = duckdb.connect()
    db.execute("CREATE TABLE t AS SELECT * FROM (VALUES (1, 'new', 10, 5, 0), (2, 'old', 10, 5, 0), (3, 'old', 9, 9, 0)) "
               "x(id, v, _ts_ms, _offset, _partition)")
    db.execute("CREATE TABLE s AS SELECT * FROM (VALUES (1, 'old', 10, 4, 1, 'upsert'), (2, 'new', 10, 6, 0, 'upsert'), "
               "(3, 'new', 10, 1, 0, 'delete'), (4, 'new', 1, 1, 0, 'upsert')) x(id, v, _ts_ms, _offset, _partition, _op)")
    for sql in merge_statements("t", "s", ["id"], columns):
        db.execute(sql)
    assert db.execute("SELECT id, v FROM t ORDER BY id").fetchall() == [(1, "new"), (2, "new"), (4, "new")]


def test_database_merge_remembers_deletes():
    import duckdb

    from tidemark.sinks.jdbc import merge_statements

    db = duckdb.connect()
    db.execute("CREATE TABLE t (id INT, v TEXT, _ts_ms INT, _offset INT, _partition INT)")
    db.execute("CREATE TABLE d (id INT, _ts_ms INT, _offset INT, _partition INT)")
    db.execute("INSERT INTO t VALUES (1, 'a', 10, 1, 0), (2, 'b', 30, 1, 0)")
    expected = [
        ("(1, NULL, 20, 2, 0, 'delete'), (2, NULL, 20, 2, 0, 'delete')", [(2, "b")], [(1, 20)]),
        ("(1, 'late', 15, 3, 0, 'upsert')", [(2, "b")], [(1, 20)]),
        ("(1, NULL, 20, 2, 0, 'delete')", [(2, "b")], [(1, 20)]),
        ("(1, 'new', 25, 4, 0, 'upsert')", [(1, "new"), (2, "b")], []),
    ]
    for rows, state, deletes in expected:
        db.execute(f"CREATE OR REPLACE TABLE s AS SELECT * FROM (VALUES {rows}) x(id, v, _ts_ms, _offset, _partition, _op)")
        for sql in merge_statements("t", "s", ["id"], ["id", "v", "_ts_ms", "_offset", "_partition"], deletes="d"):
            db.execute(sql)
        assert db.execute("SELECT id, v FROM t ORDER BY id").fetchall() == state
        assert db.execute("SELECT id, _ts_ms FROM d").fetchall() == deletes


def test_catalog_table_remembers_deletes(spark, tmp_path):
    from tidemark.sinks.catalog import create_table, write_catalog_table

    schema = "account_id long, email string, _ts_ms long, _offset long, _partition int, __deleted string"
    name, root = "accounts_with_deletes", str(tmp_path / "accounts")
    create_table(spark.createDataFrame([(1, "a", 10, 1, 0, "false"), (2, "b", 10, 2, 0, "false")], schema), name, root)

    def apply(*rows):
        found = write_catalog_table(spark.createDataFrame(list(rows), schema), name, root, mode="upsert")
        assert found.columns == ["account_id", "email", "_ts_ms", "_offset", "_partition", "__deleted"]
        return {r.account_id: r.email for r in found.collect()}

    try:
        assert apply((1, None, 20, 3, 0, "true")) == {2: "b"}
        assert apply((1, "late", 15, 4, 0, "false")) == {2: "b"}
        assert apply((2, None, 30, 5, 0, "true")) == {}
        assert apply((2, "late", 25, 6, 0, "false"), (1, "new", 40, 7, 0, "false")) == {1: "new"}
    finally:
        spark.sql(f"DROP TABLE {name}")
