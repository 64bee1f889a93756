"""Static enrichment of records and key-based partition assignment."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.records import json_object, utf8_text

NO_TOPIC = "$^"


def topic_matches(topic: Column, regex: str) -> Column:
    """True when the whole topic matches ``regex`` (Java syntax, case-sensitive).
    The default ``$^`` matches no real topic."""
    return F.coalesce(F.regexp_like(topic, F.lit(f"^(?:{regex})$")), F.lit(False))


def static_value(records: DataFrame, name: str, value: str, topic_regex: str = NO_TOPIC,
                 topic: str = "topic") -> DataFrame:
    """Add column ``name`` holding ``value`` for records of matching topics
    (NULL for the others)."""
    return records.withColumn(name, F.when(topic_matches(F.col(topic), topic_regex), F.lit(value)))


def static_key(records: DataFrame, name: str, value: str, topic_regex: str = NO_TOPIC,
               topic: str = "topic", key: str = "key") -> DataFrame:
    """Add a static string field to JSON-object keys of records of matching
    topics, so keys stay unique when several sources feed one table.  Other
    keys stay unchanged.  The key stays binary (UTF-8 JSON)."""
    text = utf8_text(key)
    member = json.dumps(name) + ":" + json.dumps(value)
    empty = F.regexp_like(text, F.lit(r"^\s*\{\s*\}\s*$"))
    body = F.regexp_replace(text, r"\}\s*$", "")
    added = F.when(empty, F.lit("{" + member + "}")) \
        .otherwise(F.concat(body, F.lit("," + member + "}")))
    hit = topic_matches(F.col(topic), topic_regex) & json_object(text).isNotNull()
    return records.withColumn(key, F.when(hit, added.cast("binary")).otherwise(F.col(key)))


def prefix_topics(records: DataFrame, database: str, topic: str = "topic") -> DataFrame:
    """Topic names prefixed with the source database: ``<database>.<topic>``."""
    return records.withColumn(topic, F.concat(F.lit(database + "."), F.col(topic)))


def partition_for_key(key: Column, n: int) -> Column:
    """Partition in ``0..n-1`` for a key: ``pmod(xxhash64(key), n)``.  It
    depends on the key bytes and ``n`` only, so reruns agree."""
    if n < 1:
        raise ValueError("a topic needs at least one partition")
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")


def partition_for_record(n: int, key: str = "key") -> Column:
    """``partition_for_key``; records without a key have no order to keep and are spread by
    their old position."""
    position = partition_for_key(F.struct("partition", "offset"), n)
    return F.when(F.col(key).isNull(), position).otherwise(partition_for_key(F.col(key), n))


def spread_by_key(records: DataFrame, n: int, key: str = "key") -> DataFrame:
    """Records laid out for writing to a topic of ``n`` partitions:
    ``new_partition`` per key, each new partition in one task, rows in old
    (partition, offset) order, so the records of a key keep their order in
    their new partition."""
    return (records.withColumn("new_partition", partition_for_record(n, key))
            .repartition(n, "new_partition")
            .sortWithinPartitions("new_partition", "partition", "offset"))
