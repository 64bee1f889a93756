"""Continuous upsert of a change stream into a versioned current-state table.

Every micro-batch writes a whole new version, so readers always see the
table as of one batch; for large tables, where rewriting all of it per batch
is too costly, ``tidemark.streaming.bucketed`` rewrites only touched key
buckets instead.

Each micro-batch is applied (``tidemark.sinks.state.write_upsert``) to the
previous version of the target and written as the next version, numbered by
the batch id.  A batch whose version already exists was applied before (a
replay after a restart) and is skipped, so every batch has exactly one
effect; the checkpoint tells the source where to resume.  With hard deletes
the versions keep tombstone rows (key and version of applied deletes) so a
late change older than a delete cannot revive the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.sinks.state import read_state, write_upsert
from tidemark.sinks.versioned import (
    committed_versions, has_version, latest_before, read_version, write_version)
from tidemark.streaming.sources import run_until_drained


def init_target(target: DataFrame, root: str, keys: list[str]) -> None:
    """Write the starting target as version 0 unless the table exists."""
    spark = target.sparkSession
    if not committed_versions(spark, root):
        write_version(target, root, version=0, replace=True)


def apply_batch(batch: DataFrame, batch_id: int, root: str, keys: list[str],
                hard_delete: bool = True, skip_incomplete: bool = True) -> None:
    """Apply one micro-batch to the table at ``root`` idempotently."""
    spark = batch.sparkSession
    version = batch_id + 1
    if has_version(spark, root, version):
        return
    prev = latest_before(spark, root, version)
    current = read_version(spark, root, prev)
    write_upsert(current, batch, root, keys, hard_delete=hard_delete, version=version,
                 replace=True, skip_incomplete=skip_incomplete)


def upsert_stream(changes: DataFrame, target: DataFrame, root: str, checkpoint: str,
                  keys: list[str], hard_delete: bool = True,
                  skip_incomplete: bool = True) -> DataFrame:
    """Run the upsert stream until the source is drained; return the target."""
    init_target(target, root, keys)
    writer = (changes.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda b, i: apply_batch(b, i, root, keys, hard_delete,
                                                     skip_incomplete)))
    run_until_drained(writer)
    return read_state(target.sparkSession, root)

