"""Jobs shaping the accounts landing table for sinks: column include and
exclude lists, JSON messages with schema, output topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.encode import json_options, json_with_schema
from tidemark.operators import select
from tidemark.operators.naming import rename_topic
from tidemark.session import work_dir
from tidemark.sinks.topics import write_topic
from tidemark.sources.tables import read_table

QUALIFIED = "billing.accounts"
SOURCE_TOPIC = "src_3.billing.accounts"


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "account_changes")


def include_columns(spark: SparkSession, folder: str,
                    regexes: str = "billing[.]accounts[.](email|status)") -> DataFrame:
    """Keep value columns matched by the include list (key and version
    columns always stay)."""
    return select.include_columns(_changes(spark, folder), QUALIFIED, regexes)


def exclude_columns(spark: SparkSession, folder: str,
                    regexes: str = "billing.accounts.notes, billing[.]accounts[.]full_name"
                    ) -> DataFrame:
    """Drop value columns matched by the exclude list."""
    return select.exclude_columns(_changes(spark, folder), QUALIFIED, regexes)


def json_with_schema_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each change row as a JSON message carrying its schema next to the payload."""
    df = _changes(spark, folder)
    return df.select("_partition", "_offset", json_with_schema(df).alias("message"))


def output_topic_messages(changes: DataFrame, source_topic: str, prefix: str | None = None,
                          suffix: str | None = None, key: str = "account_id") -> DataFrame:
    """Change rows as output-topic messages: JSON key and value text, the
    topic renamed with prefix and suffix, the partition kept."""
    records = changes.dropDuplicates(["_partition", "_offset"])
    values = [c for c in changes.columns if c not in (key, "_offset", "_partition")]
    return records.select(
        rename_topic(F.lit(source_topic), prefix, suffix).alias("topic"),
        F.col("_partition").alias("partition"), "_offset",
        F.to_json(F.struct(key), json_options(True)).alias("key_text"),
        F.to_json(F.struct(*values), json_options(True)).alias("value_text"))


def to_output_topic(spark: SparkSession, folder: str, prefix: str | None = None,
                    suffix: str | None = None, bootstrap_servers: str | None = None,
                    fmt: str = "json") -> DataFrame | None:
    """Write the accounts' changes to an output topic as JSON or Avro messages: to the
    broker if one is named and its connector is present, else to files, and return them."""
    out = output_topic_messages(_changes(spark, folder), SOURCE_TOPIC, prefix, suffix)
    return write_topic(out, work_dir(spark, "output_topic"), bootstrap_servers, fmt)


INCLUDE_COLUMNS_SQL = """
SELECT account_id, email, status, _ts_ms, _offset, _partition, __deleted FROM account_changes
"""

EXCLUDE_COLUMNS_SQL = """
SELECT account_id, email, status, tier, balance, updated_at, _ts_ms, _offset, _partition, __deleted
FROM account_changes
"""
