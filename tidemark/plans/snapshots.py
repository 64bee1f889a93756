"""Snapshot jobs: chunk plans, parallelism plans, requested snapshots, and
backfills from exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import work_dir
from tidemark.sinks.versioned import write_version
from tidemark.sources import signals, snapshot
from tidemark.sources.tables import read_table


def chunk_by_size(spark: SparkSession, folder: str,
                  rows_per_chunk: int = snapshot.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Key-ordered chunks of the accounts snapshot with their key bounds."""
    return snapshot.chunk_bounds(read_table(spark, folder, "account_snapshot"), "account_id",
                                 rows_per_chunk)


def parallel_snapshot_plan(spark: SparkSession, folder: str, parallelism: int = 1,
                           threshold_mb: int = snapshot.DEFAULT_THRESHOLD_MB) -> DataFrame:
    """Parallel chunks per source table from its size and overrides."""
    return snapshot.chunk_plan(read_table(spark, folder, "table_sizes"), parallelism, threshold_mb)


def snapshot_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Valid incremental-snapshot requests per collection; malformed execute
    signals are written to a report table."""
    sig = read_table(spark, folder, "snapshot_signals")
    write_version(signals.malformed_signals(sig), work_dir(spark, "malformed_signals"))
    return signals.requested_collections(sig)


CHUNK_BY_SIZE_SQL = """
SELECT (rn // 32768)::INTEGER AS chunk, min(account_id) AS min_key, max(account_id) AS max_key,
       count(*) AS rows
FROM (SELECT account_id, row_number() OVER (ORDER BY account_id) - 1 AS rn FROM account_snapshot)
GROUP BY 1
"""

PARALLEL_SNAPSHOT_PLAN_SQL = """
SELECT table_name, size_mb,
       (CASE WHEN custom_chunks > 0 THEN custom_chunks WHEN size_mb >= 20000 THEN 1 ELSE 1 END)::INTEGER
         AS chunks,
       size_mb >= 20000 AS large
FROM table_sizes
"""

SNAPSHOT_REQUESTS_SQL = """
WITH e AS (SELECT signal_id, requested_at, data FROM snapshot_signals
           WHERE lower(trim(signal_type)) = 'execute-snapshot'
             AND coalesce(CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT'
                 AND json_type(data, '$."data-collections"') = 'ARRAY' END, false))
SELECT DISTINCT signal_id, lower(trim(c)) AS collection, requested_at
FROM e, unnest(json_extract_string(data, '$."data-collections"[*]')) AS u(c)
WHERE c IS NOT NULL
"""
