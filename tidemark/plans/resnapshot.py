"""Snapshots on request, merged into a table that is already replicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.merge import mark_tombstones, resolve_batch
from tidemark.operators.versions import VERSION
from tidemark.plans.accounts import KEY, SOURCE_TABLE, STATE_COLUMNS
from tidemark.session import work_dir
from tidemark.sinks.lease import run_alone
from tidemark.sinks.state import TOMBSTONE, without_tombstones
from tidemark.sinks.versioned import read_latest, write_version
from tidemark.sources.signals import malformed_signals, pending_requests
from tidemark.sources.tables import read_table

HANDLED = "signal_id string, outcome string"
#: Who wins if versions are fully equal: the target, then the snapshot, then a change.
_FROM = "_from"


def snapshot_versions(snapshot: DataFrame, snapshot_ms: int) -> DataFrame:
    """Snapshot rows as live rows of the version at which the source table was read."""
    return (snapshot.withColumn("_ts_ms", F.lit(snapshot_ms).cast("bigint"))
            .withColumn("_offset", F.lit(0).cast("bigint")).withColumn("_partition", F.lit(0))
            .withColumn("__deleted", F.lit("false")))


def merge_snapshot(stored: DataFrame, snapshot: DataFrame | None, changes: DataFrame, key: str = KEY) -> DataFrame:
    """The next version of a stored table, tombstones included: per key the newest of its
    rows, the snapshot's (with versions) and the changes. Each side is ranked once."""
    columns = [c for c in stored.columns if c != TOMBSTONE]
    incoming = changes.select(*columns).withColumn(_FROM, F.lit(0))
    if snapshot is not None:
        incoming = incoming.unionByName(snapshot.select(*columns).withColumn(_FROM, F.lit(1)))
    won = resolve_batch(stored.withColumn(_FROM, F.lit(2)), incoming.withColumn(TOMBSTONE, F.lit(False)),
                        key, [*VERSION, _FROM])
    return mark_tombstones(won, TOMBSTONE).drop(_FROM)


def resnapshot_existing_target(spark: SparkSession, folder: str, root: str | None = None,
                               snapshot_ms: int = 1_766_966_400_000) -> DataFrame:
    """Apply snapshot requests for the accounts to their current-state table.

    If the signal table holds requests that no earlier run handled, the source table is read
    again and merged with the target and the changes. ``snapshot_ms`` is the time of that
    reading, so that its rows never overwrite newer ones. Deletes stay in the stored table as
    tombstones, so that no snapshot row brings a deleted account back.

    Run again with the same ``root``, the job takes up later requests. Its signal log
    (``<root>/signals``) tells handled from malformed signals and is written after the table:
    a run that stops in between merges the same rows again, which changes nothing.
    """
    root = root or work_dir(spark, "accounts_resnapshot")

    def run() -> None:
        signals = read_table(spark, folder, "snapshot_signals")
        log = read_latest(spark, f"{root}/signals", HANDLED)
        requests = pending_requests(signals, log, SOURCE_TABLE).select("signal_id", F.lit("handled").alias("outcome"))
        malformed = (malformed_signals(signals).join(log, "signal_id", "left_anti")
                     .select("signal_id", F.lit("malformed").alias("outcome")))
        found = requests.unionByName(malformed).collect()  # signals are requests made by people: few rows
        snapshot = None
        if any(r["outcome"] == "handled" for r in found):
            snapshot = snapshot_versions(read_table(spark, folder, "account_snapshot"), snapshot_ms)
        stored = read_latest(spark, f"{root}/table")
        if stored is None:
            stored = read_table(spark, folder, "account_state").withColumn(TOMBSTONE, F.lit(False))
        changes = read_table(spark, folder, "account_changes")
        write_version(merge_snapshot(stored, snapshot, changes), f"{root}/table")
        if found:
            write_version(log.unionByName(spark.createDataFrame(found, HANDLED)), f"{root}/signals")

    run_alone(spark, f"{root}/table", run)
    return without_tombstones(read_latest(spark, f"{root}/table")).select(*STATE_COLUMNS)


RESNAPSHOT_EXISTING_TARGET_SQL = """
WITH requested AS (SELECT count(*) > 0 AS yes FROM snapshot_signals
  WHERE lower(trim(signal_type)) = 'execute-snapshot' AND json_valid(data) AND json_type(data) = 'OBJECT'
    AND json_type(data, '$."data-collections"') = 'ARRAY'
    AND list_contains(list_transform(json_extract_string(data, '$."data-collections"[*]'), lambda x: lower(trim(x))),
                      'billing.accounts')),
candidates AS (
  SELECT account_id, email, full_name, status, tier, balance, _ts_ms, _offset, _partition, __deleted, 2 AS source FROM account_state
  UNION ALL
  SELECT account_id, email, full_name, status, tier, balance, 1766966400000, 0, 0, 'false', 1 FROM account_snapshot, requested WHERE yes
  UNION ALL
  SELECT account_id, email, full_name, status, tier, balance, _ts_ms, _offset, _partition, __deleted, 0 FROM account_changes
  WHERE account_id IS NOT NULL AND __deleted IS NOT NULL),
newest AS (SELECT * FROM candidates QUALIFY row_number() OVER (
  PARTITION BY account_id ORDER BY _ts_ms DESC, _offset DESC, _partition DESC, source DESC) = 1)
SELECT * EXCLUDE (source) FROM newest WHERE source > 0 OR __deleted <> 'true'
"""
