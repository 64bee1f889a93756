"""Full snapshots of relational source tables over JDBC.

Each selected table is read with Spark's JDBC source.  A table planned with
more than one chunk (``tidemark.sources.snapshot.chunk_plan``) is read in
parallel: the key range ``[min, max]`` is cut into ``chunks`` strides, one
query per stride, each filtered inside the database, and at most eight
strides run at once (one job; its stride partitions merged into eight
tasks).  The bounds come from one ``min``/``max`` query of the key.
Snapshot rows are then tagged as reads (``op = 'r'``, live, no version) so
they merge with change rows by ``tidemark.operators.merge``.

The JDBC driver of the source database must be on the classpath; the
connection settings (host, port, TLS, tunnels) are passed in ``url`` and
``properties`` as the driver expects them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.select import split_list
from tidemark.operators.versions import DELETED


def selected_tables(schemas: str | None, tables: str | None) -> list[str]:
    """Qualified ``schema.table`` names from the schema and table comma lists
    (blanks around commas are ignored).  Table items that are already
    qualified are kept as they are; unqualified ones are paired with every
    listed schema."""
    out = []
    for t in split_list(tables):
        if "." in t or not split_list(schemas):
            out.append(t)
        else:
            out.extend(f"{s}.{t}" for s in split_list(schemas))
    return list(dict.fromkeys(out))


MAX_CHUNKS_AT_ONCE = 8


def stride_predicates(key: str, lower: int, upper: int, chunks: int) -> list[str]:
    """``chunks`` WHERE conditions covering every value of the integer
    ``key`` once: equal strides between ``lower`` and ``upper``, the first
    and last open-ended (NULL keys go with the first)."""
    step = max(1, -(-(upper - lower + 1) // chunks))
    cuts = [lower + i * step for i in range(1, chunks) if lower + i * step <= upper]
    if not cuts:
        return ["1 = 1"]
    preds = [f"{key} < {cuts[0]} OR {key} IS NULL"]
    preds += [f"{key} >= {a} AND {key} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{key} >= {cuts[-1]}")
    return preds


def jdbc_partitioning(key: str | None, lower, upper, chunks: int) -> dict[str, str]:
    """Reader options for a parallel read of ``chunks`` strides of ``key``
    between ``lower`` and ``upper`` (all rows are read; the bounds only set
    the stride).  Empty for a single chunk or an empty table."""
    if not key or chunks <= 1 or lower is None or upper is None:
        return {}
    return {"partitionColumn": key, "lowerBound": str(lower), "upperBound": str(upper),
            "numPartitions": str(chunks)}


def _reader(spark: SparkSession, url: str, properties: Mapping[str, str]):
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in properties.items():
        reader = reader.option(k, v)
    return reader


def read_source_table(spark: SparkSession, url: str, table: str,
                      properties: Mapping[str, str], key: str | None = None,
                      chunks: int = 1, at_once: int = MAX_CHUNKS_AT_ONCE) -> DataFrame:
    """One source table; read in ``chunks`` key strides when a numeric or
    date ``key`` is given and ``chunks`` > 1, at most ``at_once`` strides
    (queries, connections) at a time.

    Integer keys are read by one WHERE condition per stride, and the
    stride partitions are merged into ``at_once`` tasks without a shuffle,
    so each task runs its strides one after another.  Other keys use the
    reader's own strides, which cap connections at ``chunks``.
    """
    if not key or chunks <= 1:
        return _reader(spark, url, properties).option("dbtable", table).load()
    b = (_reader(spark, url, properties)
         .option("query", f"SELECT min({key}) AS lo, max({key}) AS hi FROM {table}")
         .load().first())
    lo, hi = b["lo"], b["hi"]
    if isinstance(lo, int) and isinstance(hi, int):
        props = {k: str(v) for k, v in properties.items()}
        df = spark.read.jdbc(url, table, predicates=stride_predicates(key, lo, hi, chunks),
                             properties=props)
        return df.coalesce(at_once) if chunks > at_once else df
    opts = jdbc_partitioning(key, lo, hi, min(chunks, at_once))
    return _reader(spark, url, properties).option("dbtable", table).options(**opts).load()


def snapshot_rows(df: DataFrame, deleted: str = DELETED) -> DataFrame:
    """Snapshot rows as reads: ``op = 'r'`` and live, with empty version
    columns, so any change of the key is newer."""
    return (df.withColumn("_ts_ms", F.lit(None).cast("bigint"))
            .withColumn("_offset", F.lit(None).cast("bigint"))
            .withColumn("_partition", F.lit(None).cast("int"))
            .withColumn(deleted, F.lit("false"))
            .withColumn("op", F.lit("r")))


def snapshot_scan(spark: SparkSession, url: str, properties: Mapping[str, str],
                  schemas: str | None, tables: str | None,
                  keys: Mapping[str, str] | None = None,
                  chunks: Mapping[str, int] | None = None) -> dict[str, DataFrame]:
    """Snapshot DataFrames of the selected tables, by qualified name.

    ``keys`` names each table's key column and ``chunks`` its number of
    parallel strides (from the snapshot plan); tables without a key are read
    by one query.  Apart from one ``min``/``max`` query per chunked table,
    nothing is read until a DataFrame is used.
    """
    keys, chunks = keys or {}, chunks or {}
    return {t: snapshot_rows(read_source_table(spark, url, t, properties, keys.get(t),
                                               chunks.get(t, 1)))
            for t in selected_tables(schemas, tables)}
