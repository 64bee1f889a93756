"""Jobs over several captured tables, reports and repairs against their SQL, and their laws."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.conftest import assert_same_rows, rows_of_spark
from tests.test_streams import _split
from tidemark.plans import accounts, records, repair


def _arriving(source: str, name: str, parts: int, sort_by: str | None = None):
    """A folder into which the table arrives part by part, the last part first."""
    live, pending = tempfile.mkdtemp(prefix="tidemark-live-"), tempfile.mkdtemp(prefix="tidemark-parts-")
    files = _split(source, pending, name, parts, sort_by)
    os.replace(f"{pending}/{files[-1]}", f"{live}/{name}.parquet")
    yield live
    for i, file in enumerate(files[:-1]):
        os.replace(f"{pending}/{file}", f"{live}/{name}_{i:03d}.parquet")
        yield live


@pytest.mark.parametrize("block_ms", [1, 5, 10**6])
def test_field_changes_do_not_depend_on_blocks(spark, block_ms):
    from tidemark.operators.periods import field_changes

    rows = [(1, "a", 1, 1, 0, "false"), (1, "a", 1, 2, 0, "false"), (1, "b", 1, 3, 0, "false"), (1, "x", 9, 4, 0, "true"),
            (1, None, 9, 5, 0, None), (1, "b", 20, 6, 0, "false"), (None, "n", 1, 7, 0, "false"), (2, None, 1, 8, 0, "false")]
    schema = "account_id long, email string, _ts_ms long, _offset long, _partition int, __deleted string"
    table = spark.createDataFrame(rows + rows[2:3], schema).repartition(5)
    found = field_changes(table, "account_id", ["email"], block_ms).collect()
    assert sorted((r["_offset"], r["old_value"], r["new_value"], r["action"]) for r in found) == [
        (1, None, "a", "insert"), (3, "a", "b", "update"), (4, "b", None, "delete"), (6, None, "b", "insert")]


def test_a_second_repair_finds_nothing(spark, sf001, tmp_path):
    root = str(tmp_path / "repair")
    first = repair.repair_drifted_target(spark, sf001, root).count()
    report = {r["action"]: r["corrections"] for r in spark.read.parquet(f"{root}/report/v00000001").collect()}
    assert first == sum(report.values()) > 0 and set(report) == {"insert", "update", "delete"}
    assert repair.repair_drifted_target(spark, sf001, root).count() == 0
    table = repair.read_latest(spark, f"{root}/table").select("account_id", *accounts.ACCOUNT_VALUES)
    assert_same_rows(table, sf001, f"SELECT * EXCLUDE (source) FROM ({accounts.BOOTSTRAP_CURRENT_STATE_SQL}) WHERE account_id IS NOT NULL")


@pytest.mark.parametrize("fmt,compression", [("json_array", "gzip"), ("json_lines", "snappy"), ("json_lines", "none"), ("parquet", "zstd")])
def test_exported_files_are_loaded_as_they_arrive(spark, sf001, tmp_path, fmt, compression):
    from tidemark.sinks.files import write_record_files
    from tidemark.streaming.exports import load_exports, unreadable_files

    records = spark.read.parquet(f"{sf001}/change_records.parquet").where("topic <> 'src_3.shop.orders'").dropDuplicates(
        ["topic", "partition", "offset"])
    root = str(tmp_path)
    for part in range(2):
        write_record_files(records.where(f"partition % 2 = {part} OR offset % 5 = 0"), f"{root}/export/{part}", 200, fmt, compression,
                           ["key", "offset", "timestamp", "value", "headers"], binary="base64")
        if part == 0 and fmt != "parquet":
            with open(f"{root}/export/0/cut-0-7.json", "w") as f:
                f.write('[{"offset":7,"value":"YQ==')
        loaded = load_exports(spark, f"{root}/export/[01]", f"{root}/loaded", fmt)
    assert rows_of_spark(loaded) == rows_of_spark(records.select(*loaded.columns))
    assert [r["file"].endswith("cut-0-7.json") for r in unreadable_files(spark, f"{root}/loaded").collect()] == [True] * (fmt != "parquet")


def test_exported_files_are_parsed_once(spark, sf001, tmp_path, monkeypatch):
    """What is appended comes from the rows kept for the list of unreadable files."""
    from tidemark.sinks.files import write_record_files
    from tidemark.streaming import exports

    kept = []
    append = exports.append_batch
    monkeypatch.setattr(exports, "append_batch", lambda batch, *args, **options: (
        kept.append("InMemoryRelation" in batch._jdf.queryExecution().toString()), append(batch, *args, **options)))
    records = spark.read.parquet(f"{sf001}/change_records.parquet").limit(50).dropDuplicates(["topic", "partition", "offset"])
    write_record_files(records, f"{tmp_path}/export", parts=["key", "offset", "timestamp", "value", "headers"], binary="base64")
    loaded = exports.load_exports(spark, f"{tmp_path}/export", f"{tmp_path}/loaded")
    assert loaded.count() == records.count() and kept == [True]
