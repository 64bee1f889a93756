"""Sink jobs: grouped files, partitioned tables, relational and catalog
tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import work_dir
from tidemark.sinks import files
from tidemark.sources.records import distinct_records
from tidemark.sources.tables import read_table


def file_sink_export(spark: SparkSession, folder: str, rows_per_file: int = 1000,
                     fmt: str = "json_array", compression: str = "gzip",
                     prefix: str = "") -> DataFrame:
    """Export raw records to object-store files grouped by topic, partition
    and start offset (gzip JSON arrays of the values by default) and list
    the files written."""
    recs = distinct_records(read_table(spark, folder, "change_records"))
    return files.write_record_files(recs, work_dir(spark, "record_files"), rows_per_file, fmt,
                                    compression, prefix=prefix)


def write_partition_layout(spark: SparkSession, folder: str, mode: str = "by_topic") -> DataFrame:
    """Write the records to a table laid out by topic (default), partition or
    both, and report the folders written."""
    recs = distinct_records(read_table(spark, folder, "change_records"))
    return files.write_layout(recs, work_dir(spark, "records_by_" + mode), mode)


_DISTINCT = """records AS (SELECT * FROM change_records
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1)"""

FILE_SINK_EXPORT_SQL = f"""
WITH {_DISTINCT},
r AS (SELECT topic, "partition", "offset",
             (row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1) // 1000 AS g
      FROM records)
SELECT topic, "partition", min("offset") AS start_offset, count(*) AS records,
       topic || '-' || "partition" || '-' || min("offset") AS file_name
FROM r GROUP BY topic, "partition", g
"""

WRITE_PARTITION_LAYOUT_SQL = f"""
WITH {_DISTINCT}
SELECT topic, NULL::INTEGER AS "partition", count(*) AS rows FROM records GROUP BY topic
"""


def jdbc_upsert_sink(spark: SparkSession, folder: str, url: str | None = None,
                     table: str = "accounts", properties: dict[str, str] | None = None,
                     mode: str = "upsert") -> DataFrame:
    """Upsert the accounts' changes into a relational table through a staging
    table.  Returns the staged rows (newest change per key with its
    operation); with a ``url`` they are written and merged in the database,
    without one they are kept as files for a later load."""
    from tidemark.sinks import jdbc

    changes = read_table(spark, folder, "account_changes")
    if url:
        jdbc.write_jdbc(changes, url, table, ["account_id"], properties or {}, mode)
    staged = jdbc.staged_changes(changes, ["account_id"])
    if not url:
        staged.write.mode("overwrite").parquet(work_dir(spark, "jdbc_staging"))
    return staged


def catalog_table_sink(spark: SparkSession, folder: str, mode: str = "upsert") -> DataFrame:
    """Upsert (or append) the accounts' changes into a catalog table that
    starts as the current-state target."""
    import uuid

    from tidemark.sinks import catalog

    name = f"accounts_sink_{uuid.uuid4().hex[:10]}"
    root = work_dir(spark, name)
    catalog.create_table(read_table(spark, folder, "account_state"), name, root)
    return catalog.write_catalog_table(read_table(spark, folder, "account_changes"), name, root,
                                       mode=mode)


JDBC_UPSERT_SINK_SQL = """
SELECT *, CASE WHEN __deleted = 'true' THEN 'delete' ELSE 'upsert' END AS _op
FROM account_changes WHERE account_id IS NOT NULL AND __deleted IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY _ts_ms DESC, _offset DESC, _partition DESC) = 1
"""
