"""Streaming jobs: same final tables as their batch statements, for one or
many micro-batches, after a stop and restart, and when a run is repeated."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_same_rows
from tidemark.plans import accounts as A


def _split(src: str, dst: str, name: str, parts: int, sort_by: str | None = None) -> list[str]:
    table = pq.read_table(f"{src}/{name}.parquet")
    if sort_by:
        table = table.sort_by(sort_by)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        fname = f"{name}.parquet" if i == 0 else f"{name}_{i:03d}.parquet"
        files.append(fname)
        pq.write_table(table.slice(i * step, step), os.path.join(dst, fname))
    return files


def _stage(src: str, names: list[str]) -> str:
    dst = tempfile.mkdtemp(prefix="tidemark-test-")
    for n in names:
        pq.write_table(pq.read_table(f"{src}/{n}.parquet"), os.path.join(dst, f"{n}.parquet"))
    return dst


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_bootstrap_over_many_batches_with_restart(spark, sf001, folder_name):
    src = os.path.join(os.path.dirname(sf001), folder_name)
    pending = tempfile.mkdtemp(prefix="tidemark-parts-")
    files = _split(src, pending, "account_changes", 5)
    live = _stage(src, ["account_snapshot"])
    for f in files[:2]:
        os.replace(os.path.join(pending, f), os.path.join(live, f))
    root = os.path.join(tempfile.mkdtemp(prefix="tidemark-out-"), "bootstrap")
    A.bootstrap_current_state(spark, live, root=root, checkpoint=root + "_ck")
    for f in files[2:]:
        os.replace(os.path.join(pending, f), os.path.join(live, f))
    got = A.bootstrap_current_state(spark, live, root=root, checkpoint=root + "_ck")
    assert_same_rows(got, src, A.BOOTSTRAP_CURRENT_STATE_SQL)
    again = A.bootstrap_current_state(spark, live, root=root, checkpoint=root + "_ck")
    assert_same_rows(again, src, A.BOOTSTRAP_CURRENT_STATE_SQL)


def test_incremental_snapshot_without_request_uses_changes_only(spark, sf001):
    import pyarrow.compute as pc

    live = _stage(sf001, ["account_changes", "account_snapshot"])
    signals = pq.read_table(f"{sf001}/snapshot_signals.parquet")
    not_execute = pc.invert(pc.equal(pc.utf8_lower(pc.utf8_trim_whitespace(signals["signal_type"])),
                                     "execute-snapshot"))
    pq.write_table(signals.filter(pc.fill_null(not_execute, True)),
                   os.path.join(live, "snapshot_signals.parquet"))
    got = A.incremental_snapshot_merge(spark, live)
    assert got.filter("source = 'snapshot'").count() == 0
    assert_same_rows(got, live, A.INCREMENTAL_SNAPSHOT_MERGE_SQL)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_scheduled_current_state_equals_refresh(spark, sf001, folder_name):
    src = os.path.join(os.path.dirname(sf001), folder_name)
    root = os.path.join(tempfile.mkdtemp(prefix="tidemark-out-"), "current")
    query = A.keep_current_state(spark, src, root, lag="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(A.current_state_of(spark, root), src, A.CURRENT_STATE_REFRESH_SQL)


def test_heartbeat_reports_read_few_files(spark, tmp_path, monkeypatch):
    import datetime as dt

    from tidemark.streaming import heartbeat

    monkeypatch.setattr(heartbeat, "MERGE_EVERY", 4)
    start, root = dt.datetime(2026, 1, 1), str(tmp_path)
    hours = [0, 1, 9, 3, 20, 21, 5, 13, 22, 30]
    for batch_id, hour in enumerate(hours):
        batch = spark.createDataFrame([("t", start + dt.timedelta(hours=hour))], "topic string, timestamp timestamp")
        heartbeat.watch_batch(batch, batch_id, root, 7200)
    gaps = heartbeat.silences(spark, root, 7200)
    assert sorted(r["gap_s"] // 3600 for r in gaps.collect()) == [4, 4, 7, 8] and len(gaps.inputFiles()) == 2
