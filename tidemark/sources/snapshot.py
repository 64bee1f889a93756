"""Snapshot planning: key-ordered chunks, parallel chunk counts, exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 32768
DEFAULT_THRESHOLD_MB = 20000
EXPORT_EXPIRY_MS = 86_400_000


def chunk_bounds(df: DataFrame, key: str, rows_per_chunk: int = DEFAULT_CHUNK_ROWS,
                 partitions: int | None = None) -> DataFrame:
    """Cut a table with a unique key into chunks of ``rows_per_chunk`` rows in
    key order; one row per chunk with its key bounds and row count.

    Exact global row numbers without a single-task window: the keys are
    range-partitioned and sorted, each row gets its index inside its range
    partition, the per-partition counts (one row per partition) are turned
    into start offsets, and global number = start + local index.  The ranged
    keys are checkpointed so both uses see the same partitioning.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.select(key).repartitionByRange(n, key).sortWithinPartitions(key)
              .withColumn("_p", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select("_p", (F.sum("_n").over(Window.orderBy("_p").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_start"))
    starts = F.broadcast(starts.fillna(0, ["_start"]))
    numbered = ranged.join(starts, "_p").withColumn("_row", F.col("_start") + F.col("_local"))
    return (numbered.groupBy(F.floor(F.col("_row") / F.lit(rows_per_chunk)).cast("int").alias("chunk"))
            .agg(F.min(key).alias("min_key"), F.max(key).alias("max_key"),
                 F.count(F.lit(1)).alias("rows")))


def chunk_plan(sizes: DataFrame, parallelism: int = 1,
               threshold_mb: int = DEFAULT_THRESHOLD_MB) -> DataFrame:
    """Chunks per table: explicit ``custom_chunks`` above 0 override the
    statistics; else ``parallelism`` for tables of at least ``threshold_mb``;
    else 1."""
    if not 1 <= parallelism <= 10:
        raise ValueError("snapshot parallelism must be between 1 and 10")
    large = F.col("size_mb") >= F.lit(threshold_mb)
    chunks = (F.when(F.col("custom_chunks") > 0, F.col("custom_chunks"))
              .when(large, F.lit(parallelism)).otherwise(F.lit(1)))
    return sizes.select("table_name", "size_mb", chunks.cast("int").alias("chunks"),
                        large.alias("large"))


def read_export(spark: SparkSession, path: str, now: dt.datetime, schema,
                expiry_ms: int = EXPORT_EXPIRY_MS, fmt: str = "json") -> DataFrame:
    """Backfill rows from a bucket export, skipping export files older than
    ``expiry_ms`` at ``now``.  The age test prunes files at listing time
    (``modifiedAfter``), so expired files are never read."""
    cutoff = (now.astimezone(dt.timezone.utc) - dt.timedelta(milliseconds=expiry_ms))
    return (spark.read.format(fmt).schema(schema)
            .option("modifiedAfter", cutoff.strftime("%Y-%m-%dT%H:%M:%S"))
            .option("timeZone", "UTC")
            .load(path)
            .withColumn("_export_file", F.col("_metadata.file_path")))
