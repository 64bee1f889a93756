"""Relational table sink over JDBC: insert, or upsert with deletes through a
staging table.

Spark writes the rows in parallel (``numPartitions`` connections); the merge
of the staging table into the target runs inside the database as two set
statements issued once from the driver, so no rows pass through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.versions import DELETED, VERSION, newest_per_key

WRITE_MODES = ("insert", "upsert")


def staged_changes(changes: DataFrame, keys: Sequence[str], version: Sequence[str] = VERSION,
                   deleted: str = DELETED) -> DataFrame:
    """The batch reduced to one row per key for staging: the newest change,
    with ``_op`` = 'delete' for deletes and 'upsert' otherwise.  Rows with a
    NULL key or NULL delete flag cannot be applied and are left out."""
    usable = changes
    for k in keys:
        usable = usable.filter(F.col(k).isNotNull())
    usable = usable.filter(F.col(deleted).isNotNull())
    return (newest_per_key(usable, list(keys), list(version))
            .withColumn("_op", F.when(F.col(deleted) == F.lit("true"), F.lit("delete"))
                        .otherwise(F.lit("upsert"))))


def merge_statements(table: str, staging: str, keys: Sequence[str], columns: Sequence[str],
                     hard_delete: bool = True, version: Sequence[str] = VERSION,
                     deletes: str | None = None) -> list[str]:
    """Set statements applying the staging table: delete target rows that a
    newer staged row replaces (or deletes), then insert the staged live rows
    that are newer than what the target holds.  Of equal ``_ts_ms`` the later
    position in the topic is newer, as in ``staged_changes``.

    The table ``deletes`` (keys and version) remembers the deletes applied, so that an
    older row staged later doesn't bring its key back."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    cols = ", ".join(columns)
    newer = f"s.{version[-1]} >= t.{version[-1]}"
    for c in reversed(version[:-1]):
        newer = f"(s.{c} > t.{c} OR s.{c} = t.{c} AND {newer})"
    stmts = [f"DELETE FROM {table} t WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {on} AND {newer})"]
    live = "s._op = 'upsert'" if hard_delete else "1 = 1"
    absent = f"NOT EXISTS (SELECT 1 FROM {table} t WHERE {on})"
    insert = (f"INSERT INTO {table} ({cols}) SELECT {', '.join('s.' + c for c in columns)} "
              f"FROM {staging} s WHERE {live} AND {absent}")
    if not deletes:
        return [*stmts, insert]
    marks = [*keys, *version]
    return [*stmts,
            f"{insert} AND NOT EXISTS (SELECT 1 FROM {deletes} t WHERE {on} AND NOT ({newer}))",
            f"DELETE FROM {deletes} t WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {on} AND {newer})",
            f"INSERT INTO {deletes} ({', '.join(marks)}) SELECT {', '.join('s.' + c for c in marks)} "
            f"FROM {staging} s WHERE s._op = 'delete' AND {absent} "
            f"AND NOT EXISTS (SELECT 1 FROM {deletes} t WHERE {on})"]


def write_jdbc(changes: DataFrame, url: str, table: str, keys: Sequence[str],
               properties: dict[str, str], mode: str = "insert", hard_delete: bool = True,
               tasks: int = 5) -> None:
    """Write a change batch to a database table (``insert`` appends every
    version; ``upsert`` stages the newest row per key and merges it)."""
    if mode not in WRITE_MODES:
        raise ValueError(f"write mode must be one of {WRITE_MODES}")
    if not 1 <= tasks <= 10:
        raise ValueError("parallel write tasks must be between 1 and 10")
    if mode == "insert":
        changes.repartition(tasks).write.jdbc(url, table, mode="append", properties=properties)
        return
    staging = f"{table}_staging"
    staged = staged_changes(changes, keys)
    staged.repartition(tasks).write.jdbc(url, staging, mode="overwrite", properties=properties)
    deletes = f"{table}_deletes" if hard_delete else None
    if deletes:  # made empty if it is missing
        staged.select(*keys, *VERSION).limit(0).write.jdbc(url, deletes, mode="ignore", properties=properties)
    spark = changes.sparkSession
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in merge_statements(table, staging, keys, changes.columns, hard_delete, deletes=deletes):
            stmt.executeUpdate(sql)
        conn.commit()
    finally:
        conn.close()
