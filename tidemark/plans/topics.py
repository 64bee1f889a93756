"""Jobs over whole topics: moving them to another broker, and how far they run behind."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import snippet
from tidemark.operators.naming import rename_topic
from tidemark.operators.ordered import running_total
from tidemark.session import work_dir
from tidemark.sinks.topics import send_messages
from tidemark.sinks.versioned import write_version
from tidemark.sources.records import distinct_records, json_kind, json_object, source_time, strict_text, utf8_text
from tidemark.sources.tables import read_table


@dataclass(frozen=True)
class Encoding:
    """How a topic's values are written: ``envelope`` (JSON objects with ``schema`` and
    ``payload``), ``text`` or ``json``. ``schema`` is JSON text that describes the values, for
    messages that shall carry it; an envelope brings its own."""

    kind: str
    schema: str | None = None


TOPICS = {
    "legacy_feed_topic1": Encoding("envelope"),
    "legacy_feed_topic2": Encoding("text", '{"type":"string","optional":true}'),
    "src_5.Test.test_data": Encoding("json"),
}


def plain_message(encoding: Encoding, with_schema: bool = False) -> Column:
    """A record's value as a JSON message; NULL where it can't be decoded."""
    text = strict_text("value")
    obj = json_object(text)
    if encoding.kind == "text":
        # the text as the only element of an array, without the brackets
        array = F.to_json(F.array(text))
        payload = F.when(text.isNotNull(), F.substring(array, F.lit(2), F.length(array) - 2))
    elif encoding.kind == "envelope":
        inner = F.try_variant_get(obj, "$.payload", "variant")
        schema = F.try_variant_get(obj, "$.schema", "variant")
        payload = F.when((json_kind(inner) == "object") & schema.isNotNull(), text if with_schema else F.to_json(inner))
    elif encoding.kind == "json":
        payload = F.when(obj.isNotNull(), text)
    else:
        raise ValueError(f"a topic is encoded as 'envelope', 'text' or 'json', not {encoding.kind!r}")
    if not with_schema or encoding.kind == "envelope":
        return payload
    if not encoding.schema:
        raise ValueError("messages of this topic can only carry their schema if its encoding names it")
    return F.concat(F.lit(f'{{"schema":{encoding.schema},"payload":'), payload, F.lit("}"))


def migrate_topics(spark: SparkSession, folder: str, topics: dict[str, Encoding] | None = None, prefix: str = "moved.",
                   suffix: str = "", with_schema: bool = False, fmt: str = "json",
                   bootstrap_servers: str | None = None) -> DataFrame:
    """Move topics of several encodings to another broker, all as plain JSON messages.

    Keys, headers and tombstones are kept. Values that can't be decoded aren't sent; they go to
    a quarantine table with a snippet. Without a broker the messages go to files.
    """
    topics = topics or TOPICS
    root = work_dir(spark, "moved_topics")
    records = distinct_records(read_table(spark, folder, "change_records").where(F.col("topic").isin(*topics)))
    message = F.lit(None).cast("string")
    for topic, encoding in topics.items():
        message = F.when(F.col("topic") == topic, plain_message(encoding, with_schema)).otherwise(message)
    decoded = records.withColumn("value_text", message)
    bad = F.col("value").isNotNull() & F.col("value_text").isNull()
    write_version(decoded.where(bad).select("topic", "partition", "offset", "timestamp", snippet(utf8_text("value")).alias("snippet")),
                  f"{root}/quarantine")
    messages = decoded.where(~bad).select(
        F.col("topic").alias("source_topic"), "partition", "offset", rename_topic(F.col("topic"), prefix, suffix).alias("topic"),
        "key", "value_text", "headers")
    return send_messages(messages, f"{root}/topics", bootstrap_servers, fmt)


MIGRATE_TOPICS_SQL = """
WITH records AS (SELECT *, try(decode("value")) AS v FROM change_records
  WHERE topic IN ('legacy_feed_topic1', 'legacy_feed_topic2', 'src_5.Test.test_data')
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1),
objects AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v::JSON END AS o FROM records),
messages AS (SELECT *, CASE topic WHEN 'legacy_feed_topic2' THEN to_json(v)::VARCHAR WHEN 'src_5.Test.test_data' THEN o::VARCHAR
    ELSE CASE WHEN json_type(o, '$.payload') = 'OBJECT' AND json_exists(o, '$.schema') THEN (o->'$.payload')::VARCHAR END END AS value_text
  FROM objects)
SELECT topic AS source_topic, "partition", "offset", 'moved.' || topic AS topic, "key", value_text, headers
FROM messages WHERE "value" IS NULL OR value_text IS NOT NULL
"""


def replication_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 95th percentile and largest delay from source commit to broker, per topic and
    UTC day, in milliseconds. The percentiles are exact.

    Records are counted per lag first. The counts are then added up in order, in blocks of
    lags, so that the records of a busy topic are never sorted in one task.
    """
    records = distinct_records(read_table(spark, folder, "change_records"))
    lag = F.unix_millis("timestamp") - source_time(json_object(utf8_text("value")))
    day = F.date_from_unix_date(F.floor(F.unix_millis("timestamp") / F.lit(86_400_000)).cast("int"))
    counts = (records.select("topic", day.alias("day"), lag.alias("lag")).where("lag IS NOT NULL")
              .groupBy("topic", "day", "lag").agg(F.count("*").alias("n")))
    summed = running_total(counts, ["topic", "day"], "lag", "n", "up_to", "all")
    return summed.groupBy("topic", "day").agg(
        F.max("all").alias("records"),
        F.min(F.when(F.col("up_to") * 100 >= F.col("all") * 50, F.col("lag"))).alias("p50_ms"),
        F.min(F.when(F.col("up_to") * 100 >= F.col("all") * 95, F.col("lag"))).alias("p95_ms"),
        F.max("lag").alias("max_ms"))


REPLICATION_LAG_SQL = """
WITH records AS (SELECT *, try(decode("value")) AS v FROM change_records
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1),
lags AS (SELECT topic, ("timestamp" AT TIME ZONE 'UTC')::DATE AS day,
    epoch_us("timestamp") // 1000 - (v->>'$.__ts_ms')::BIGINT AS lag
  FROM records WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' AND json_type(v, '$.__ts_ms') IN ('BIGINT', 'UBIGINT') END)
SELECT topic, day, count(*) AS records, quantile_disc(lag, 0.5) AS p50_ms, quantile_disc(lag, 0.95) AS p95_ms, max(lag) AS max_ms
FROM lags GROUP BY topic, day
"""
