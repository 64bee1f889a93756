"""Jobs over the landing table of one captured source table (accounts).

Tables read from ``folder``: ``account_changes`` (append-only landing table,
one row per delivered change record), ``account_snapshot`` (initial snapshot
of the source table), ``account_state`` (current-state target before a batch)
and ``snapshot_signals`` (requests for incremental snapshots).

Each job returns its result as a DataFrame; jobs whose work includes
writing a table write a new committed version below the session's shared
folder and return what they wrote.  The ``*_SQL`` constants state the same
results in plain SQL over tables of those names; the tests run them in DuckDB
against the jobs.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import merge, versions
from tidemark.session import work_dir
from tidemark.sinks.appendable import append_evolving, read_appended, table_schema
from tidemark.sinks.lease import run_alone
from tidemark.sinks.state import read_state, write_upsert
from tidemark.sinks.versioned import read_latest, write_version
from tidemark.sources.signals import requested_collections
from tidemark.sources.tables import read_table

KEY = "account_id"
STATE_COLUMNS = ["account_id", "email", "full_name", "status", "tier", "balance",
                 "_ts_ms", "_offset", "_partition", "__deleted"]
SOURCE_TABLE = "billing.accounts"
ACCOUNT_VALUES = ["email", "full_name", "status", "tier", "balance"]

_NEWEST = "row_number() OVER (PARTITION BY account_id ORDER BY _ts_ms DESC, _offset DESC, _partition DESC)"


def refresh_current_state(changes: DataFrame, target_root: str) -> DataFrame:
    """Write the current state of ``changes`` as the next version of the table
    at ``target_root`` (readers switch to it atomically) and return it."""
    write_version(versions.current_state(changes, KEY), target_root)
    return read_latest(changes.sparkSession, target_root)


def current_state_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state table of the accounts: newest version per key, kept only
    when that version is live.  Run on a schedule (the lag target is 15
    minutes); each run replaces the table atomically."""
    changes = read_table(spark, folder, "account_changes")
    return refresh_current_state(changes, work_dir(spark, "accounts_current"))


def keep_current_state(spark: SparkSession, folder: str, root: str,
                       checkpoint: str | None = None, lag: str = "15 minutes",
                       buckets: int | None = None):
    """Keep the accounts' current state within ``lag`` of the landing table.

    A stream over the landing table applies the rows that arrived since the
    last micro-batch every ``lag``, instead of recomputing from the whole
    table: the state keeps each key's newest version, deletes included (so
    a late, older change cannot revive a deleted key), in ``buckets`` key
    buckets of which a micro-batch rewrites only those it touches, and
    ``current_state_of`` reads its live rows.  Returns the running query.
    """
    from tidemark.streaming.bucketed import planned_buckets, start_bucketed_upsert_stream
    from tidemark.streaming.sources import table_stream

    changes = table_stream(spark, folder, "account_changes")
    empty = spark.createDataFrame([], changes.schema)
    buckets = buckets or planned_buckets(spark, root, f"{folder}/account_changes.parquet")
    return start_bucketed_upsert_stream(changes, empty, root, checkpoint or root + "_checkpoint",
                                        [KEY], buckets, lag, hard_delete=False,
                                        skip_incomplete=False)


def catch_up_current_state(spark: SparkSession, folder: str, root: str | None = None,
                           checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                           buckets: int | None = None) -> DataFrame:
    """One scheduled run of ``keep_current_state``: apply the landing rows that arrived since
    the last run, stop, and return the current-state table.  Schedule it at least every 15
    minutes to keep that lag target, or let ``keep_current_state`` run on."""
    from tidemark.streaming.bucketed import bucketed_upsert_stream, planned_buckets
    from tidemark.streaming.sources import table_stream

    base = root or work_dir(spark, "accounts_kept")
    changes = table_stream(spark, folder, "account_changes", max_files_per_trigger)
    buckets = buckets or planned_buckets(spark, base, f"{folder}/account_changes.parquet")
    state = bucketed_upsert_stream(changes, spark.createDataFrame([], changes.schema), base,
                                   checkpoint or base + "_checkpoint", [KEY], buckets,
                                   hard_delete=False, skip_incomplete=False)
    return state.filter(versions.is_live())


def current_state_of(spark: SparkSession, root: str) -> DataFrame:
    """The current-state table kept by ``keep_current_state``: the live rows
    of its state."""
    from tidemark.streaming.bucketed import read_current

    return read_current(spark, root).filter(versions.is_live())


CURRENT_STATE_REFRESH_SQL = f"""
SELECT * EXCLUDE (rn) FROM (SELECT *, {_NEWEST} AS rn FROM account_changes)
WHERE rn = 1 AND __deleted = 'false'
"""


def latest_version_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Newest version of every account, deletes included, with a liveness flag."""
    return versions.latest_versions(read_table(spark, folder, "account_changes"), KEY)


LATEST_VERSION_PER_KEY_SQL = f"""
SELECT account_id, _ts_ms, _offset, _partition, __deleted,
       coalesce(__deleted = 'false', false) AS is_live
FROM (SELECT *, {_NEWEST} AS rn FROM account_changes) WHERE rn = 1
"""


def max_version(spark: SparkSession, folder: str) -> DataFrame:
    """Newest source timestamp per account with its version counts."""
    return versions.max_version(read_table(spark, folder, "account_changes"), KEY)


MAX_VERSION_SQL = """
SELECT account_id, max(_ts_ms) AS max_ts_ms, count(*) AS versions,
       count(DISTINCT (_partition, _offset)) AS distinct_versions
FROM account_changes GROUP BY account_id
"""


def purge_table(spark: SparkSession, root: str, history: DataFrame | None = None, key: str = KEY,
                retries: int = 3) -> DataFrame:
    """Keep only the rows at the newest timestamp of their key in the history table at
    ``root``, which starts as ``history`` when it is missing.

    The purged table replaces the old one at once. A run that meets another one is refused
    (``TableBusy``), and a failed one is repeated up to ``retries`` times.
    """
    def purge() -> int:
        stored = read_latest(spark, root)
        return write_version(versions.purge_superseded(history if stored is None else stored, key), root)

    run_alone(spark, root, purge, retries)
    return read_latest(spark, root)


def purge_superseded_versions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Scheduled purge of the accounts' history (every 4380 minutes by default): keep the rows
    carrying the newest source timestamp of their key."""
    return purge_table(spark, root or work_dir(spark, "accounts_history"),
                       read_table(spark, folder, "account_changes"))


PURGE_SUPERSEDED_VERSIONS_SQL = """
SELECT c.* FROM account_changes c
WHERE EXISTS (SELECT 1 FROM (SELECT account_id, max(_ts_ms) AS m FROM account_changes GROUP BY account_id) g
              WHERE g.account_id = c.account_id AND g.m = c._ts_ms)
"""


def purge_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, the rows a purge would remove, before running it."""
    return versions.purge_report(read_table(spark, folder, "account_changes"), KEY)


PURGE_CANDIDATES_SQL = """
WITH m AS (SELECT account_id, max(_ts_ms) AS mx FROM account_changes GROUP BY account_id)
SELECT c.account_id,
       sum(CASE WHEN c.account_id IS NULL OR c._ts_ms < m.mx THEN 1 ELSE 0 END)::BIGINT AS removed_rows,
       sum(CASE WHEN c.account_id IS NOT NULL AND c._ts_ms = m.mx THEN 1 ELSE 0 END)::BIGINT AS kept_rows,
       max(c._ts_ms) AS max_ts_ms
FROM account_changes c JOIN m ON c.account_id IS NOT DISTINCT FROM m.account_id
GROUP BY c.account_id
HAVING sum(CASE WHEN c.account_id IS NULL OR c._ts_ms < m.mx THEN 1 ELSE 0 END) > 0
"""


def maintenance_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Purge superseded versions, then refresh the current state from what
    remains; both tables are written as new versions."""
    changes = read_table(spark, folder, "account_changes")
    history = work_dir(spark, "accounts_history")
    write_version(versions.purge_superseded(changes, KEY), history)
    return refresh_current_state(read_latest(spark, history), work_dir(spark, "accounts_current"))


MAINTENANCE_CYCLE_SQL = f"""
WITH purged AS ({PURGE_SUPERSEDED_VERSIONS_SQL})
SELECT * EXCLUDE (rn) FROM (SELECT *, {_NEWEST} AS rn FROM purged)
WHERE rn = 1 AND __deleted = 'false'
"""


def _upsert_job(spark: SparkSession, folder: str, hard_delete: bool) -> DataFrame:
    target = read_table(spark, folder, "account_state")
    changes = read_table(spark, folder, "account_changes")
    root = work_dir(spark, "accounts_state")
    write_upsert(target, changes, root, [KEY], hard_delete=hard_delete)
    return read_state(spark, root)


def upsert_hard_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change batch to the current-state target: newer versions
    replace or insert rows, deletes remove them, older versions never win.
    The new target and the tombstones of applied deletes are written as new
    versions."""
    return _upsert_job(spark, folder, hard_delete=True)


def upsert_soft_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert keeping deleted keys as rows flagged ``__deleted='true'``."""
    return _upsert_job(spark, folder, hard_delete=False)


_STATE_LIST = ", ".join(STATE_COLUMNS)
_UPSERT_WINNERS = f"""
WITH cand AS (
  SELECT {_STATE_LIST}, 1 AS t FROM account_state
  UNION ALL
  SELECT {_STATE_LIST}, 0 AS t FROM account_changes
  WHERE account_id IS NOT NULL AND __deleted IS NOT NULL),
w AS (SELECT *, row_number() OVER (PARTITION BY account_id
                 ORDER BY _ts_ms DESC, _offset DESC, _partition DESC, t DESC) AS rn FROM cand)
"""
UPSERT_HARD_DELETE_SQL = _UPSERT_WINNERS + f"""
SELECT {_STATE_LIST} FROM w WHERE rn = 1 AND NOT (t = 0 AND __deleted = 'true')
"""
UPSERT_SOFT_DELETE_SQL = _UPSERT_WINNERS + f"""
SELECT {_STATE_LIST} FROM w WHERE rn = 1
"""


def delete_where_columns(spark: SparkSession, folder: str,
                         columns: str = "account_id") -> DataFrame:
    """Remove target rows matched by incoming deletes on the configured
    condition columns (a comma list, e.g. ``account_id,full_name``)."""
    on = [c.strip() for c in columns.split(",") if c.strip()]
    return merge.delete_where(read_table(spark, folder, "account_state"),
                              read_table(spark, folder, "account_changes"), on)


DELETE_WHERE_COLUMNS_SQL = """
SELECT * FROM account_state s
WHERE NOT EXISTS (SELECT 1 FROM account_changes c
                  WHERE c.__deleted = 'true' AND c.account_id = s.account_id)
"""


def merge_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows and change rows of the accounts as one feed with an op code."""
    out = merge.merge_feed(read_table(spark, folder, "account_snapshot"),
                           read_table(spark, folder, "account_changes"))
    return out.select("account_id", "email", "full_name", "status", "tier", "balance",
                      "created_at", "notes", "updated_at", "_ts_ms", "_offset", "_partition",
                      "__deleted", "op")


MERGE_FEED_SQL = """
SELECT account_id, email, full_name, status, tier, balance, created_at,
       NULL::VARCHAR AS notes, NULL::TIMESTAMPTZ AS updated_at, 0::BIGINT AS _ts_ms,
       0::BIGINT AS _offset, NULL::INTEGER AS _partition, 'false' AS __deleted, 'r' AS op
FROM account_snapshot
UNION ALL
SELECT account_id, email, full_name, status, tier, balance, NULL::TIMESTAMPTZ, notes, updated_at,
       _ts_ms, _offset, _partition, __deleted, CASE WHEN __deleted = 'true' THEN 'd' ELSE 'u' END
FROM account_changes
"""




def bootstrap_current_state(spark: SparkSession, folder: str, root: str | None = None,
                            checkpoint: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """First current-state table: the snapshot first, then the change stream
    on top of it (any change beats the snapshot row); the table is written
    when the available changes are applied, and a rerun resumes the stream."""
    from tidemark.streaming.bootstrap import STATE, bootstrap_stream
    from tidemark.streaming.bucketed import planned_buckets
    from tidemark.streaming.sources import table_stream

    base = root or work_dir(spark, "accounts_bootstrap")
    changes = table_stream(spark, folder, "account_changes", max_files_per_trigger)
    return bootstrap_stream(read_table(spark, folder, "account_snapshot"), changes, base,
                            checkpoint or base + "_checkpoint", [KEY], ACCOUNT_VALUES,
                            buckets=planned_buckets(
                                spark, f"{base}/{STATE}", f"{folder}/account_changes.parquet",
                                f"{folder}/account_snapshot.parquet"))


_BOOTSTRAP = """
WITH cand AS (
  SELECT account_id, email, full_name, status, tier, balance, 'snapshot' AS source, 0 AS stage,
         NULL::BIGINT AS _ts_ms, NULL::BIGINT AS _offset, NULL::INTEGER AS _partition,
         'false' AS __deleted
  FROM account_snapshot WHERE {snapshot_filter}
  UNION ALL
  SELECT account_id, email, full_name, status, tier, balance, 'change', 1,
         _ts_ms, _offset, _partition, __deleted
  FROM account_changes)
SELECT account_id, email, full_name, status, tier, balance, source
FROM (SELECT *, row_number() OVER (PARTITION BY account_id
        ORDER BY stage DESC, _ts_ms DESC, _offset DESC, _partition DESC) AS rn FROM cand)
WHERE rn = 1 AND __deleted = 'false'
"""
BOOTSTRAP_CURRENT_STATE_SQL = _BOOTSTRAP.format(snapshot_filter="true")


def incremental_snapshot_merge(spark: SparkSession, folder: str, root: str | None = None,
                               checkpoint: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """When the signal table requests an incremental snapshot of the accounts,
    merge the re-read snapshot with the live change stream (changes win);
    without a request the current state comes from the changes alone.  The
    merged current state is written.

    Whether the table is requested is one yes/no answer from the small
    signal table, decided before the snapshot is touched, so an unrequested
    snapshot is never read.
    """
    from tidemark.streaming.bootstrap import STATE, bootstrap_stream
    from tidemark.streaming.bucketed import planned_buckets
    from tidemark.streaming.sources import table_stream

    signals = read_table(spark, folder, "snapshot_signals")
    wanted = requested_collections(signals).filter(F.col("collection") == F.lit(SOURCE_TABLE))
    snapshot = None if wanted.isEmpty() else read_table(spark, folder, "account_snapshot")
    base = root or work_dir(spark, "accounts_incremental_snapshot")
    changes = table_stream(spark, folder, "account_changes", max_files_per_trigger)
    return bootstrap_stream(snapshot, changes, base, checkpoint or base + "_checkpoint",
                            [KEY], ACCOUNT_VALUES, buckets=planned_buckets(
                                spark, f"{base}/{STATE}", f"{folder}/account_changes.parquet",
                                f"{folder}/account_snapshot.parquet"))


INCREMENTAL_SNAPSHOT_MERGE_SQL = _BOOTSTRAP.format(snapshot_filter="""EXISTS (
    SELECT 1 FROM snapshot_signals
    WHERE lower(trim(signal_type)) = 'execute-snapshot' AND json_valid(data)
      AND json_type(data) = 'OBJECT'
      AND json_type(data, '$."data-collections"') = 'ARRAY'
      AND list_contains(list_transform(json_extract_string(data, '$."data-collections"[*]'),
                                       lambda x: lower(trim(x))), 'billing.accounts'))""")


def schema_evolution_append(spark: SparkSession, folder: str, mode: str = "basic") -> DataFrame:
    """Append the change batch to the pre-existing target, evolving its schema
    (``basic``: add the batch's new columns as nullable, widen int and float)
    or projecting the batch on it (``none``).

    The target table is created from ``account_state`` when it is missing;
    the append then writes only the batch's rows, in the evolved schema, and
    leaves the target's files as they are.
    """
    target = read_table(spark, folder, "account_state")
    batch = read_table(spark, folder, "account_changes")
    root = work_dir(spark, "accounts_evolved")
    if table_schema(spark, root) is None:
        append_evolving(target, root)
    append_evolving(batch, root, mode)
    return read_appended(spark, root)


SCHEMA_EVOLUTION_APPEND_SQL = f"""
SELECT {_STATE_LIST}, NULL::VARCHAR AS notes, NULL::TIMESTAMPTZ AS updated_at FROM account_state
UNION ALL
SELECT {_STATE_LIST}, notes, updated_at FROM account_changes
"""


def table_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot against current-state target on their common columns."""
    return merge.table_diff(read_table(spark, folder, "account_snapshot"),
                            read_table(spark, folder, "account_state"),
                            ["account_id", "email", "full_name", "status", "tier", "balance"])


_DIFF_COLS = "account_id, email, full_name, status, tier, balance"
TABLE_DIFF_SQL = f"""
SELECT 'a_only' AS side, * FROM (SELECT {_DIFF_COLS} FROM account_snapshot
                                 EXCEPT ALL SELECT {_DIFF_COLS} FROM account_state)
UNION ALL
SELECT 'b_only' AS side, * FROM (SELECT {_DIFF_COLS} FROM account_state
                                 EXCEPT ALL SELECT {_DIFF_COLS} FROM account_snapshot)
"""


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-order changes: records older in source time than a record of
    the same account that arrived before them."""
    return versions.late_arrivals(read_table(spark, folder, "account_changes"), KEY)


LATE_ARRIVALS_SQL = """
WITH r AS (SELECT DISTINCT account_id, _partition, _offset, _ts_ms FROM account_changes
           WHERE account_id IS NOT NULL),
w AS (SELECT *, max(_ts_ms) OVER (PARTITION BY account_id ORDER BY _partition, _offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM r)
SELECT account_id, _partition, _offset, _ts_ms, pm - _ts_ms AS lag_ms FROM w WHERE pm > _ts_ms
"""


def dedupe_qa_report(spark: SparkSession, folder: str,
                     pairs: str = "account_changes:account_state") -> DataFrame:
    """Check raw append tables against their deduplicated tables.

    ``pairs`` is a comma list of ``raw:[schema.]table`` items; malformed items
    are skipped with a warning.  One report row per pair (see
    ``tidemark.operators.quality.dedupe_report``).
    """
    from tidemark.operators.quality import dedupe_report, parse_table_pairs

    reports = []
    for raw_name, dedupe_name in parse_table_pairs(pairs):
        reports.append(dedupe_report(read_table(spark, folder, raw_name),
                                     read_table(spark, folder, dedupe_name.split(".")[-1]),
                                     raw_name, dedupe_name, KEY))
    if not reports:
        warnings.warn("no usable raw:dedupe table pair given", stacklevel=2)
        return None
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


DEDUPE_QA_REPORT_SQL = f"""
WITH latest AS (SELECT * FROM (SELECT account_id, __deleted, {_NEWEST} AS rn FROM account_changes
                               WHERE account_id IS NOT NULL) WHERE rn = 1),
expected AS (SELECT account_id FROM latest WHERE __deleted = 'false'),
newest AS (SELECT account_id, max(_ts_ms) AS mx FROM account_changes
           WHERE account_id IS NOT NULL GROUP BY account_id)
SELECT 'account_changes' AS raw_table, 'account_state' AS dedupe_table,
  (SELECT count(*) FROM account_changes) AS raw_rows,
  (SELECT count(DISTINCT account_id) FROM account_changes) AS raw_keys,
  (SELECT count(*) FROM account_state) AS dedupe_rows,
  (SELECT count(*) FROM (SELECT account_id FROM account_state GROUP BY account_id
                         HAVING count(*) > 1)) AS duplicate_keys,
  (SELECT count(*) FROM expected e WHERE NOT EXISTS (
      SELECT 1 FROM account_state d WHERE d.account_id = e.account_id)) AS missing_keys,
  (SELECT count(DISTINCT d.account_id) FROM account_state d WHERE NOT EXISTS (
      SELECT 1 FROM expected e WHERE e.account_id = d.account_id)) AS extra_keys,
  (SELECT count(DISTINCT d.account_id) FROM account_state d JOIN newest n
      ON d.account_id = n.account_id WHERE d._ts_ms < n.mx) AS stale_keys
"""
