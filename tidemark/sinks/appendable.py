"""Append-only tables whose schema evolves, written one append at a time.

A table root holds one folder per append, ``append=00000001``, ... .  Each is
written completely by one Spark job whose commit drops ``_SUCCESS`` last;
readers take only committed folders.  An append writes the batch alone, in
the table's schema after the append (``tidemark.operators.merge.
evolved_schema``), so its cost follows the batch, never the table: older
folders are not rewritten.  Readers apply the newest folder's schema to all
folders; columns an older folder lacks read as NULL and narrower numbers
(int, float) are widened by the Parquet reader.

Appends are numbered; writing a number that already committed is refused,
so a replayed append with the same number changes nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.operators.merge import evolved_schema, project_to
from tidemark.sinks.versioned import _fs

_APPEND = re.compile(r"^append=(\d{8})$")


def committed_appends(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the committed appends under ``root``, ascending."""
    fs, jvm = _fs(spark, root)
    base = jvm.org.apache.hadoop.fs.Path(root)
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        m = _APPEND.match(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def _path(root: str, n: int) -> str:
    return f"{root.rstrip('/')}/append={n:08d}"


def table_schema(spark: SparkSession, root: str) -> T.StructType | None:
    """The table's schema (its newest append's), or None when it is missing."""
    done = committed_appends(spark, root)
    return spark.read.parquet(_path(root, done[-1])).schema if done else None


def append_evolving(batch: DataFrame, root: str, mode: str = "basic",
                    number: int | None = None) -> int:
    """Append ``batch`` to the table at ``root`` under the schema-evolution
    ``mode`` and return the append's number.

    A missing table is created with the batch's columns, all nullable.
    ``basic`` adds the batch's new columns (nullable) and widens int to
    bigint and float to double; ``none`` keeps the table's schema and drops
    the batch's other columns.
    """
    spark = batch.sparkSession
    done = committed_appends(spark, root)
    current = spark.read.parquet(_path(root, done[-1])).schema if done else None
    schema = (T.StructType([T.StructField(f.name, f.dataType, True) for f in batch.schema.fields])
              if current is None else evolved_schema(current, batch.schema, mode))
    if number is None:
        number = (done[-1] + 1) if done else 1
    project_to(batch, schema).write.mode("errorifexists").parquet(_path(root, number))
    return number


def read_appended(spark: SparkSession, root: str) -> DataFrame | None:
    """Every committed append of the table in its current schema, or None."""
    done = committed_appends(spark, root)
    if not done:
        return None
    schema = spark.read.parquet(_path(root, done[-1])).schema
    return spark.read.schema(schema).parquet(*[_path(root, n) for n in done])
