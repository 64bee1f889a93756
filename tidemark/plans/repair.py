"""Repair of a replicated table that has drifted from its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.versions import is_live, newest_per_key
from tidemark.plans.accounts import ACCOUNT_VALUES, KEY
from tidemark.session import work_dir
from tidemark.sinks.versioned import read_latest, write_version
from tidemark.sources.tables import read_table


def source_rows(snapshot: DataFrame, changes: DataFrame, key: str, values: list[str]) -> DataFrame:
    """The rows that the source table holds now: its snapshot, and the changes since."""
    newest = newest_per_key(changes.where(F.col(key).isNotNull()), key)
    current = newest.where(is_live()).select(key, *values)
    return snapshot.join(newest.select(key), key, "left_anti").select(key, *values).unionByName(current)


def corrections(source: DataFrame, target: DataFrame, key: str, values: list[str]) -> DataFrame:
    """What makes ``target`` equal to ``source``: key, ``action`` ('insert', 'update' or
    'delete'), the sorted names of ``changed`` columns of an update, and the source's values.
    NULL equals NULL."""
    left = source.select(key, F.struct(*values).alias("_source"))
    right = target.select(key, F.struct(*values).alias("_target"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col("_source")[c].eqNullSafe(F.col("_target")[c]), F.lit(c)) for c in sorted(values)]))
    both = F.col("_source").isNotNull() & F.col("_target").isNotNull()
    return (left.join(right, key, "full_outer")
            .withColumn("changed", F.when(both, differing).otherwise(F.array().cast("array<string>")))
            .where(~both | (F.size("changed") > 0))
            .select(key, F.when(F.col("_target").isNull(), "insert").when(F.col("_source").isNull(), "delete")
                    .otherwise("update").alias("action"), "changed", *[F.col("_source")[c].alias(c) for c in values]))


def apply_corrections(target: DataFrame, fixes: DataFrame, key: str) -> DataFrame:
    """``target`` (live rows) with all corrections applied; inserted and updated rows have no
    version columns, so that the next change of their key replaces them."""
    written = fixes.where("action <> 'delete'").drop("action", "changed").withColumn("__deleted", F.lit("false"))
    return target.join(fixes.select(key), key, "left_anti").unionByName(written, allowMissingColumns=True)


def repair_drifted_target(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Compare the accounts' current-state table with its source, write the corrections and
    apply them to the table at once; return the corrections.

    Under ``root`` lie the table (taken from ``account_state`` when it is missing), the
    corrections of each run, and a report of their number per action. A second run finds
    nothing to correct.
    """
    base = root or work_dir(spark, "accounts_repair")
    stored = read_latest(spark, f"{base}/table")
    target = (read_table(spark, folder, "account_state") if stored is None else stored).where(is_live())
    source = source_rows(read_table(spark, folder, "account_snapshot"), read_table(spark, folder, "account_changes"), KEY, ACCOUNT_VALUES)
    run = write_version(corrections(source, target, KEY, ACCOUNT_VALUES), f"{base}/corrections")
    fixes = read_latest(spark, f"{base}/corrections")
    write_version(apply_corrections(target, fixes, KEY), f"{base}/table")
    write_version(fixes.groupBy("action").agg(F.count("*").alias("corrections")), f"{base}/report", run, replace=True)
    return fixes


REPAIR_DRIFTED_TARGET_SQL = """
WITH newest AS (SELECT * FROM account_changes WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY _ts_ms DESC, _offset DESC, _partition DESC) = 1),
source AS (
  SELECT account_id, email, full_name, status, tier, balance FROM newest WHERE __deleted = 'false'
  UNION ALL SELECT account_id, email, full_name, status, tier, balance FROM account_snapshot s
  WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.account_id = s.account_id)),
target AS (SELECT * FROM account_state WHERE __deleted = 'false'),
compared AS (SELECT coalesce(s.account_id, t.account_id) AS account_id,
    CASE WHEN t.account_id IS NULL THEN 'insert' WHEN s.account_id IS NULL THEN 'delete' ELSE 'update' END AS action,
    list_filter([CASE WHEN s.balance IS DISTINCT FROM t.balance THEN 'balance' END, CASE WHEN s.email IS DISTINCT FROM t.email THEN 'email' END,
      CASE WHEN s.full_name IS DISTINCT FROM t.full_name THEN 'full_name' END, CASE WHEN s.status IS DISTINCT FROM t.status THEN 'status' END,
      CASE WHEN s.tier IS DISTINCT FROM t.tier THEN 'tier' END], lambda c: c IS NOT NULL) AS differing,
    s.email, s.full_name, s.status, s.tier, s.balance
  FROM source s FULL JOIN target t ON t.account_id = s.account_id)
SELECT account_id, action, CASE action WHEN 'update' THEN differing ELSE [] END AS changed, email, full_name, status, tier, balance
FROM compared WHERE action <> 'update' OR len(differing) > 0
"""
