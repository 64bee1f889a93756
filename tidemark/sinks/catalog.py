"""Catalog table sink: append or upsert into a table registered in a catalog.

Open table formats registered in a rest, hive or glue catalog (Iceberg,
Delta) take the upsert as one ``MERGE`` through ``DataFrame.mergeInto``.
Plain file tables of the session catalog cannot merge, so an upsert writes
the merged table as a new folder and moves the table's location to it in one
catalog update: readers see the old or the new table, never a mix.  Applied
deletes are kept as rows beside the live ones, in a folder that the table's
location leaves out, so that an older change arriving later doesn't bring its
key back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.merge import mark_tombstones, resolve_batch, state_of, upsert
from tidemark.sinks.state import TOMBSTONE
from tidemark.sinks.versioned import committed_versions, path_exists, version_path, write_version

MERGE_PROVIDERS = ("iceberg", "delta")
#: Folders of a version with the live rows and with the deletes.
LIVE, DELETES = f"/{TOMBSTONE}=false", f"/{TOMBSTONE}=true"


def table_detail(spark: SparkSession, name: str, detail: str) -> str | None:
    """One of the facts the catalog lists below a table's columns, such as Location."""
    for r in reversed(spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()):
        if r.col_name == detail:
            return r.data_type
    return None


def table_provider(spark: SparkSession, name: str) -> str | None:
    provider = table_detail(spark, name, "Provider")
    return provider and provider.lower()


def with_tombstones(target: DataFrame, location: str) -> DataFrame:
    """The rows of a file table and the deletes kept beside them, told apart by a flag."""
    stored = target.withColumn(TOMBSTONE, F.lit(False))
    deletes = location.removesuffix(LIVE) + DELETES
    if not location.endswith(LIVE) or not path_exists(target.sparkSession, deletes):
        return stored
    kept = target.sparkSession.read.schema(target.schema).parquet(deletes)
    return stored.unionByName(kept.withColumn(TOMBSTONE, F.lit(True)))


def create_table(df: DataFrame, name: str, root: str) -> None:
    """Register ``df`` as table ``name`` stored under ``root`` (version 1)."""
    v = write_version(df, root)
    df.sparkSession.sql(f"CREATE TABLE {name} USING parquet LOCATION '{version_path(root, v)}'")


def write_catalog_table(changes: DataFrame, name: str, root: str, mode: str = "append",
                        keys: Sequence[str] = ("account_id",), hard_delete: bool = True) -> DataFrame:
    """Append ``changes`` to catalog table ``name`` or upsert them by key."""
    spark = changes.sparkSession
    if mode not in ("append", "insert", "upsert"):
        raise ValueError("mode must be 'append', 'insert' or 'upsert'")
    provider = table_provider(spark, name)
    target = spark.table(name)
    if mode in ("append", "insert"):
        rows = changes.select(*target.columns)
        if provider in MERGE_PROVIDERS:
            rows.writeTo(name).append()
        else:
            rows.write.insertInto(name)
        spark.catalog.refreshTable(name)
        return spark.table(name)
    if provider in MERGE_PROVIDERS:
        batch = upsert(target.limit(0), changes, list(keys), hard_delete=False)
        cond = " AND ".join(f"t.{k} = s.{k}" for k in keys)
        # version order (_ts_ms, _offset, _partition); the stored row wins a tie
        newer = ("struct(s._ts_ms, s._offset, s._partition) > "
                 "struct(t._ts_ms, t._offset, t._partition)")
        m = batch.alias("s").mergeInto(name, F.expr(cond))
        if hard_delete:
            m = m.whenMatched(F.expr(f"{newer} AND s.__deleted = 'true'")).delete()
        (m.whenMatched(F.expr(newer)).updateAll()
         .whenNotMatched(F.expr("s.__deleted = 'false'") if hard_delete else F.lit(True))
         .insertAll().merge())
        return spark.table(name)
    stored = with_tombstones(target, table_detail(spark, name, "Location"))
    won = resolve_batch(stored, changes.withColumn(TOMBSTONE, F.lit(False)), list(keys))
    merged = mark_tombstones(won, TOMBSTONE) if hard_delete else state_of(won, hard_delete=False)
    v = write_version(merged, root, partition_by=[TOMBSTONE], rebalance=False)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{version_path(root, v)}{LIVE}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def versions_of(spark: SparkSession, root: str) -> list[int]:
    return committed_versions(spark, root)
