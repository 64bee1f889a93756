"""Heartbeat watch: report when a topic stays silent longer than a timeout.

Event time is the record timestamp, and records may arrive in any order and any
time late.  Time is cut into blocks as long as the timeout.  A longer silence
cannot fit inside a block, so the first and last timestamp of each topic and block
are all that is needed.  Every micro-batch writes these for its own records, in a
folder numbered by the batch id, so a replayed batch changes nothing.  Merged over
all batches they give the exact silences at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.streaming.append import committed_batches
from tidemark.streaming.sources import run_until_drained

BLOCKS = "topic string, block bigint, first timestamp, last timestamp"


def merge_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("topic", "block").agg(F.min("first").alias("first"), F.max("last").alias("last"))


#: Every so many batches, one also takes along what all before it found, so that a report reads
#: few small files however long the watch runs.
MERGE_EVERY = 100


def blocks_before(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Blocks found by the batches before ``batch_id``, by default all."""
    done = [n for n in committed_batches(spark, folder) if batch_id is None or n < batch_id]
    whole = max([n for n in done if n % MERGE_EVERY == 0], default=0)
    paths = [f"{folder}/batch={n}" for n in done if n >= whole]
    return spark.read.schema(BLOCKS).parquet(*paths) if paths else spark.createDataFrame([], BLOCKS)


def watch_batch(batch: DataFrame, batch_id: int, root: str, timeout_s: int) -> None:
    """Add one micro-batch of records to the watch at ``root``."""
    time = F.col("timestamp")
    block = F.floor(F.unix_micros(time) / F.lit(timeout_s * 1_000_000)).alias("block")
    found, folder = batch.select("topic", block, time.alias("first"), time.alias("last")), f"{root}/timeout={timeout_s}"
    if batch_id % MERGE_EVERY == 0:
        found = found.unionByName(blocks_before(batch.sparkSession, folder, batch_id))
    merge_blocks(found).coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def silences(spark: SparkSession, root: str, timeout_s: int) -> DataFrame:
    """All silences longer than the timeout among the records seen so far. A topic has
    one row per block of time, however many records it has."""
    blocks = merge_blocks(blocks_before(spark, f"{root}/timeout={timeout_s}"))
    before = F.lag("last").over(Window.partitionBy("topic").orderBy("block"))
    micros = F.unix_micros("silent_until") - F.unix_micros("silent_from")
    return (blocks.select("topic", before.alias("silent_from"), F.col("first").alias("silent_until"))
            .filter(micros > F.lit(timeout_s * 1_000_000))
            .withColumn("gap_s", F.floor(micros / F.lit(1_000_000)).cast("bigint")))


def heartbeat_watch(records: DataFrame, root: str, checkpoint: str, timeout_s: int = 3600) -> DataFrame:
    """Run the watch over a record stream until drained; return every silence."""
    writer = (records.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda b, i: watch_batch(b, i, root, timeout_s)))
    run_until_drained(writer)
    return silences(records.sparkSession, root, timeout_s)
