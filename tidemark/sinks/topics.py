"""Writing records to a topic: the broker's connector when installed, files
laid out per topic otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.records import avro_available


def kafka_available(spark) -> bool:
    """Whether the broker connector is on the classpath."""
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(
            "org.apache.spark.sql.kafka010.KafkaSourceProvider")
        return True
    except Exception:
        return False


#: Keeps the microseconds of timestamps in JSON files.
TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def broker_columns(records: DataFrame, fmt: str = "json") -> DataFrame:
    """topic, partition, key and value as the broker's connector takes them. Key and
    value may also be named key_text and value_text; in ``avro`` each is an Avro string."""
    names = {c: c if c in records.columns else f"{c}_text" for c in ("key", "value")}
    parts = {c: F.col(name).cast("string") for c, name in names.items()}
    if fmt == "avro":
        from pyspark.sql.avro.functions import to_avro

        parts = {c: to_avro(part) for c, part in parts.items()}
    return records.select("topic", "partition", *[part.alias(c) for c, part in parts.items()])


def write_topic(records: DataFrame, target: str, bootstrap_servers: str | None = None,
                fmt: str = "json") -> DataFrame | None:
    """Write ``topic, partition, key, value`` rows.

    With ``bootstrap_servers`` and the connector present they go to the
    broker (each row to its topic and partition); otherwise to ``target`` as
    files partitioned by topic, so each topic is one folder, and the written
    messages are returned as read back.  Avro needs its package and is
    refused without it.
    """
    if fmt not in ("json", "avro"):
        raise ValueError("topic format must be 'json' or 'avro'")
    spark = records.sparkSession
    if fmt == "avro" and not (bootstrap_servers and avro_available(spark)):
        raise ValueError("Avro messages need a broker and the spark-avro package")
    if bootstrap_servers and kafka_available(spark):
        (broker_columns(records, fmt)
         .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())
        return None
    records.write.mode("append").partitionBy("topic").option("timestampFormat", TIMESTAMPS).json(target)
    schema = records.schema
    return (spark.read.schema(schema).option("timestampFormat", TIMESTAMPS).json(target)
            .select(*[c for c in records.columns]))


def send_messages(messages: DataFrame, target: str, bootstrap_servers: str | None = None, fmt: str = "json") -> DataFrame:
    """Send ``topic``, ``key`` (bytes), ``value_text`` and ``headers`` to the broker and return
    the rows sent.

    Without a broker or its connector they go to Parquet files below ``target``, a folder for
    each topic; these keep the bytes of keys and headers. In ``avro`` a value is an Avro string.
    """
    spark = messages.sparkSession
    if fmt not in ("json", "avro"):
        raise ValueError("topic format must be 'json' or 'avro'")
    if fmt == "avro" and not avro_available(spark):
        raise ValueError("Avro messages need the spark-avro package")
    if bootstrap_servers and kafka_available(spark):
        value = F.col("value_text")
        if fmt == "avro":
            from pyspark.sql.avro.functions import to_avro

            value = to_avro(value)
        (messages.select("topic", "key", value.alias("value"), "headers").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).option("includeHeaders", "true").save())
        return messages
    messages.hint("rebalance", "topic").write.partitionBy("topic").parquet(target)
    return spark.read.schema(messages.schema).parquet(target).select(*messages.columns)
