"""Jobs over raw change records of many topics (``change_records``).

Topics: ``src_3.<schema>.<table>`` carry flat JSON rows with ``__op``,
``__ts_ms`` and ``__deleted`` fields; ``__heartbeat.src_3`` heartbeats;
``legacy_feed_topic1`` JSON with a schema + payload envelope;
``legacy_feed_topic2`` plain ``reading=..;unit=..`` text; ``src_5.Test.*``
nested documents.  Redelivered records (equal topic, partition, offset) count
once unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numbers import lenient_int64
from tidemark.functions.text import snippet
from tidemark.operators import quality, select as selection
from tidemark.operators.ordered import previous_value, running_max
from tidemark.operators.versions import newest_per_key
from tidemark.sources.records import (
    RECORD_COLUMNS, distinct_records, field, is_integral, json_kind, json_object, of_topic,
    utf8_text)
from tidemark.session import work_dir
from tidemark.sinks.versioned import read_latest, write_version
from tidemark.sources.tables import read_table

ORDERS_TOPIC = "src_3.shop.orders"
ORDER_ITEMS_TOPIC = "src_3.shop.order_items"
ENVELOPE_TOPIC = "legacy_feed_topic1"
TEXT_TOPIC = "legacy_feed_topic2"
SOURCE_PREFIX = "src_3."


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "change_records")


# ---------------------------------------------------------------- decoding

ORDER_FIELDS = [("order_id", "bigint"), ("customer_id", "bigint"), ("status", "string"),
                ("amount", "double"), ("currency", "string")]


def decode_change_rows(records: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Flatten JSON change records into typed columns plus version fields.

    Adds ``_obj`` (the payload as a variant, NULL when the value is not a
    JSON object) so callers can split good records from bad ones.
    """
    obj = json_object(utf8_text("value"))
    base = records.withColumn("_obj", obj)
    cols = [field(F.col("_obj"), name, t).alias(name) for name, t in fields]
    return base.select(
        "topic", "partition", "offset", "timestamp", "key", "value", "_obj", *cols,
        field(F.col("_obj"), "__op", "string").alias("op"),
        field(F.col("_obj"), "__ts_ms", "bigint").alias("_ts_ms"),
        F.col("offset").alias("_offset"), F.col("partition").alias("_partition"),
        field(F.col("_obj"), "__deleted", "string").alias("__deleted"))


def quarantine(decoded: DataFrame) -> DataFrame:
    """Bad records (a value that is not a JSON object) with a text snippet."""
    return (decoded.filter(F.col("value").isNotNull() & F.col("_obj").isNull())
            .select("topic", "partition", "offset", snippet(utf8_text("value")).alias("snippet")))


def land_orders_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Land the orders topic as an append table: decoded JSON records flattened
    to columns with version fields; tombstones skipped, bad records set aside
    (see ``quarantine``), from a batch read.  The restartable streaming job
    is ``tidemark.plans.streams.land_orders_topic``."""
    decoded = decode_change_rows(of_topic(_records(spark, folder), ORDERS_TOPIC), ORDER_FIELDS)
    return (decoded.filter(F.col("_obj").isNotNull())
            .select(*[n for n, _ in ORDER_FIELDS], "op", "_ts_ms", "_offset", "_partition",
                    "__deleted"))


def lenient_int64_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """The orders' ``amount`` field read leniently as a 64-bit integer."""
    orders = of_topic(_records(spark, folder), ORDERS_TOPIC)
    obj = json_object(utf8_text("value"))
    return (orders.withColumn("_obj", obj).filter(F.col("_obj").isNotNull())
            .select("partition", "offset",
                    lenient_int64(F.try_variant_get(F.col("_obj"), "$.amount", "variant"))
                    .alias("amount_int")))


def error_snippets(spark: SparkSession, folder: str, text_topics: tuple[str, ...] = (TEXT_TOPIC,)
                   ) -> DataFrame:
    """Snippets of payloads that are not JSON objects, for the quarantine
    table; topics that carry plain text by design are left out."""
    recs = _records(spark, folder).filter(~F.col("topic").isin(*text_topics) & F.col("value").isNotNull())
    # only the few bad records are shuffled to drop their copies
    return distinct_records(
        recs.withColumn("_text", utf8_text("value"))
        .filter(json_object(F.col("_text")).isNull())
        .select("topic", "partition", "offset", snippet(F.col("_text")).alias("snippet")))


_READING = r"^reading=([^;]*);unit=([^;]*)$"


def decode_string_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Read a plain-text topic of ``reading=R;unit=U`` values: the number and
    the unit (trimmed, upper-cased); other texts give NULL reading and unit."""
    recs = of_topic(_records(spark, folder), TEXT_TOPIC)
    text = utf8_text("value")
    matched = F.regexp_like(text, F.lit(_READING))
    return recs.select(
        "partition", "offset", text.alias("value_text"),
        # a cast alone would take 12d and 1.5f, Java's number suffixes, as well
        F.when(matched & ~F.regexp_like(text, F.lit(r"^reading=[^;]*[dDfF]\s*;")) | F.regexp_like(
            text, F.lit(r"^reading=\s*[-+]?(?i:inf)\s*;")),
               F.regexp_extract(text, _READING, 1).try_cast("double")).alias("reading"),
        F.when(matched, F.upper(F.trim(F.regexp_extract(text, _READING, 2)))).alias("unit"))


ENVELOPE_TYPES = {"int8": "tinyint", "int16": "smallint", "int32": "int", "int64": "bigint",
                  "float": "float", "float32": "float", "double": "double", "float64": "double",
                  "boolean": "boolean", "string": "string", "bytes": "binary"}


def envelope_fields(records: DataFrame) -> DataFrame:
    """Distinct (field, type) declarations found in ``schema.fields`` of
    envelope messages: the schema versions in use, a few rows."""
    obj = json_object(utf8_text("value"))
    decl = F.try_variant_get(obj, "$.schema.fields", "array<struct<field:string,type:string>>")
    return (records.select(F.explode(decl).alias("f"))
            .select(F.col("f.field").alias("field"), F.col("f.type").alias("type")).distinct())


def unwrap_envelope(records: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Typed payload columns of ``schema`` + ``payload`` envelope messages.

    ``fields`` are (name, envelope type) pairs, e.g. from ``envelope_fields``.
    A value that is not an object holding both parts gives NULL columns and
    ``bad = true``.
    """
    obj = json_object(utf8_text("value"))
    ok = (json_kind(F.try_variant_get(obj, "$.schema", "variant")) == F.lit("object")) & \
         (json_kind(F.try_variant_get(obj, "$.payload", "variant")) == F.lit("object"))
    ok = F.coalesce(ok, F.lit(False))
    cols = [F.when(ok, F.try_variant_get(obj, "$.payload." + name,
                                         ENVELOPE_TYPES.get(t, "string"))).alias(name)
            for name, t in fields]
    return records.select("partition", "offset", *cols, (~ok).alias("bad"))


def unwrap_envelope_topic(spark: SparkSession, folder: str,
                          fields: list[tuple[str, str]] | None = None) -> DataFrame:
    """Unwrap the envelope topic into typed columns (id, label, score)."""
    recs = of_topic(_records(spark, folder), ENVELOPE_TOPIC)
    if fields is None:
        fields = [("id", "int64"), ("label", "string"), ("score", "double")]
    return unwrap_envelope(recs, fields)


def infer_topic_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and top-level field of schemaless JSON records: the JSON
    types seen and the number of records holding the field."""
    recs = distinct_records(_records(spark, folder))
    objs = recs.select("topic", json_object(utf8_text("value")).alias("_obj")) \
        .filter(F.col("_obj").isNotNull())
    members = objs.select("topic", F.explode(F.try_variant_get("_obj", "$", "map<string,variant>"))
                          .alias("field", "_v"))
    per_type = members.groupBy("topic", "field", json_kind(F.col("_v")).alias("_type")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    return per_type.groupBy("topic", "field").agg(
        F.sort_array(F.collect_set("_type")).alias("types"),
        F.sum("_n").cast("bigint").alias("records"))


def resolve_upsert_key(spark: SparkSession, folder: str, mode: str = "record_key") -> DataFrame:
    """Primary key of each order item: from the record key's ``id``, falling
    back to the value's ``order_id`` when the key is NULL or lacks it."""
    from tidemark.operators.keys import resolve_key

    recs = of_topic(_records(spark, folder), ORDER_ITEMS_TOPIC)
    keyed = resolve_key(recs, mode, key_fields=[("id", "bigint")],
                        fallback_fields=[("order_id", "bigint")],
                        value_fields=[("order_id", "bigint"), ("line_no", "bigint")])
    first = keyed.columns[len(recs.columns)]
    return keyed.select("partition", "offset", F.col(first).alias("pk_order_id"))


# ---------------------------------------------------------------- state

def multi_topic_current_state(spark: SparkSession, folder: str,
                              prefix: str = SOURCE_PREFIX) -> DataFrame:
    """Current state of every captured source table at once, keyed by topic and
    key bytes: newest by (``__ts_ms``, offset, partition), kept when live.
    Written as one current-state table per topic (a ``topic=`` folder each,
    all in one new version)."""
    # copies of a record tie in every respect, so that the ranking drops them
    recs = _records(spark, folder).filter(F.col("topic").startswith(prefix))
    obj = json_object(utf8_text("value"))
    usable = (recs.filter(F.col("key").isNotNull() & F.col("value").isNotNull())
              .withColumn("_obj", obj)
              .filter(F.coalesce(is_integral(F.try_variant_get(F.col("_obj"), "$.__ts_ms", "variant")),
                                 F.lit(False)))
              .withColumn("_ts_ms", F.try_variant_get(F.col("_obj"), "$.__ts_ms", "bigint")))
    newest = newest_per_key(usable, ["topic", "key"], ["_ts_ms", "offset", "partition"])
    live = F.coalesce(field(F.col("_obj"), "__deleted", "string") == F.lit("false"), F.lit(False))
    current = newest.filter(live).select("topic", utf8_text("key").alias("key_text"),
                                         utf8_text("value").alias("value_text"), "_ts_ms")
    # one job writes every topic's table: a folder per topic in one version
    root = work_dir(spark, "topic_current_state")
    write_version(current, root, partition_by=["topic"])
    # the schema is given so topic folder names are never typed as numbers
    return read_latest(spark, root, schema=current.schema).select(*current.columns)


def land_all_source_topics(spark: SparkSession, folder: str,
                           prefix: str = SOURCE_PREFIX) -> DataFrame:
    """Account for every record of the captured source topics: landed,
    quarantined (not a JSON object) or tombstone, per topic, from a batch
    read.  The streaming job that writes the tables is
    ``tidemark.plans.streams.land_all_source_topics``."""
    recs = distinct_records(_records(spark, folder).filter(F.col("topic").startswith(prefix)))
    is_tomb = F.col("value").isNull()
    is_bad = ~is_tomb & json_object(utf8_text("value")).isNull()
    return (recs.groupBy("topic")
            .agg(F.count_if(~is_tomb & ~is_bad).alias("landed"),
                 F.count_if(is_bad).alias("bad"),
                 F.count_if(is_tomb).alias("tombstones"))
            .select("topic", F.element_at(F.split("topic", r"\."), -1).alias("target_table"),
                    "landed", "bad", "tombstones"))


# ---------------------------------------------------------------- ordering checks

def key_runs(spark: SparkSession, folder: str, topic: str = ORDERS_TOPIC,
             block_size: int = 1 << 16) -> DataFrame:
    """Runs of adjacent records with equal key bytes in each partition, in
    offset order (gaps and islands; keys A, B, A give three runs).

    The previous key and the running run-start are carried across offset
    blocks (``tidemark.operators.ordered``), so a busy partition is not
    ordered in one task.
    """
    recs = of_topic(_records(spark, folder), topic).select("partition", "offset", "key")
    prev = previous_value(recs, ["partition"], "offset", "key", "_prev_key", "_has_prev",
                          block_size=block_size)
    starts = prev.withColumn(
        "_start", F.when(~F.col("_has_prev") | ~F.col("key").eqNullSafe(F.col("_prev_key")),
                         F.col("offset")))
    runs = running_max(starts, ["partition"], None, "offset", "_start", "_run",
                       inclusive=True, block_size=block_size)
    return (runs.groupBy("partition", F.col("_run").alias("start_offset"))
            .agg(F.max("offset").alias("end_offset"),
                 F.first(utf8_text("key"), ignorenulls=True).alias("key_text"),
                 F.count(F.lit(1)).alias("records")))


def redelivery_check(spark: SparkSession, folder: str) -> DataFrame:
    """Redelivered records per topic and partition, a check before append writes."""
    return quality.redelivery_counts(_records(spark, folder))


def idle_topics(spark: SparkSession, folder: str, max_gap_s: int = 3600,
                end_ts=None) -> DataFrame:
    """Low-traffic topics: last record time and longest silence per topic."""
    recs = _records(spark, folder).select("topic", "partition", "offset", "timestamp")
    if end_ts is None:
        end_ts = recs.agg(F.max("timestamp")).first()[0]
    return quality.silence_report(distinct_records(recs), max_gap_s, end_ts)


# ---------------------------------------------------------------- repartitioning

def repartition_topic(spark: SparkSession, folder: str, topic: str = ORDERS_TOPIC,
                      n: int = 26) -> DataFrame:
    """New partition of each record when the topic is spread over ``n``
    partitions by key: ``pmod(xxhash64(key), n)``, so equal keys share a
    partition and reruns agree.  Records without a key are spread by their old
    position.  For the write,
    ``tidemark.operators.enrich.spread_by_key`` puts each new partition in one
    task in old (partition, offset) order, so each key keeps its order."""
    from tidemark.operators.enrich import partition_for_record

    recs = of_topic(_records(spark, folder), topic)
    return recs.select("partition", "offset", partition_for_record(n).alias("new_partition"))


# ---------------------------------------------------------------- enrichment and selection

def static_value_field(spark: SparkSession, folder: str, name: str = "source_region",
                       value: str = "eu-1", topic_regex: str = "$^") -> DataFrame:
    """Mark records of topics fully matching ``topic_regex`` with a static value field."""
    from tidemark.operators.enrich import static_value

    recs = _records(spark, folder)
    return static_value(recs, name, value, topic_regex).select("topic", "partition", "offset", name)


def static_key_field(spark: SparkSession, folder: str, name: str = "tenant",
                     value: str = "acme-01", topic_regex: str = r"src_3[.].*") -> DataFrame:
    """Add a static field to the JSON keys of records of matching topics."""
    from tidemark.operators.enrich import static_key

    recs = distinct_records(_records(spark, folder))
    return static_key(recs, name, value, topic_regex).select(
        "topic", "partition", "offset", utf8_text("key").alias("key_text"))


def prefix_database(spark: SparkSession, folder: str, on: bool = False,
                    database: str = "shopdb") -> DataFrame:
    """Prefix topic names with the source database name when switched on."""
    from tidemark.operators.enrich import prefix_topics

    recs = _records(spark, folder)
    return prefix_topics(recs, database) if on else recs


def output_fields(spark: SparkSession, folder: str, parts: str = "key, value, headers") -> DataFrame:
    """Project records to the chosen parts for a file or topic sink."""
    from tidemark.operators.select import output_parts

    return output_parts(_records(spark, folder), parts)


def select_source_tables(spark: SparkSession, folder: str, schemas: str = "shop",
                         tables: str = "shop.orders, shop.customers") -> DataFrame:
    """Keep records of listed schemas and tables."""
    from tidemark.operators.select import select_tables

    return select_tables(_records(spark, folder), schemas, tables).select(*RECORD_COLUMNS)


def select_databases(spark: SparkSession, folder: str, databases: str = "shop, Test") -> DataFrame:
    """Records of all tables of the listed source databases, with ``database`` and
    ``table_name`` from the topic."""
    return selection.select_databases(_records(spark, folder), databases)


def select_topics(spark: SparkSession, folder: str, prefix: str = "legacy_feed_",
                  topics: str = "legacy_feed_topic1,legacy_feed_topic2,legacy_feed_topic3"
                  ) -> DataFrame:
    """Keep records of listed topics under a topic prefix."""
    from tidemark.operators.select import select_topics as keep

    return keep(_records(spark, folder), topics, prefix)


def rename_topics(spark: SparkSession, folder: str, prefix: str | None = "out.",
                  suffix: str | None = ".v1") -> DataFrame:
    """Destination topic name of each source topic: prefix + topic + suffix."""
    from tidemark.operators.naming import rename_topic

    topics = _records(spark, folder).select("topic").distinct()
    return topics.select("topic", rename_topic(F.col("topic"), prefix, suffix).alias("out_topic"))



# ---------------------------------------------------------------- the same results in SQL
# The same results stated in SQL over a table named change_records; the
# tests run them in DuckDB against the jobs above.

_DISTINCT = """records AS (SELECT * FROM change_records
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1)"""
_IS_OBJECT = "coalesce(CASE WHEN json_valid({t}) THEN json_type({t}) = 'OBJECT' END, false)"
_OBJECTS = """objs AS (SELECT *, try(decode("value")) AS t FROM records
  WHERE "value" IS NOT NULL AND """ + _IS_OBJECT.format(t='try(decode("value"))') + ")"

LAND_ORDERS_TOPIC_SQL = f"""
WITH {_DISTINCT}, {_OBJECTS}
SELECT json_extract(t, '$.order_id')::BIGINT AS order_id,
       json_extract(t, '$.customer_id')::BIGINT AS customer_id,
       json_extract_string(t, '$.status') AS status,
       json_extract(t, '$.amount')::DOUBLE AS amount,
       json_extract_string(t, '$.currency') AS currency,
       json_extract_string(t, '$.__op') AS op,
       json_extract(t, '$.__ts_ms')::BIGINT AS _ts_ms,
       "offset" AS _offset, "partition" AS _partition,
       json_extract_string(t, '$.__deleted') AS __deleted
FROM objs WHERE topic = 'src_3.shop.orders'
"""

LENIENT_INT64_SQL = f"""
WITH {_DISTINCT}, {_OBJECTS},
a AS (SELECT "partition", "offset", json_extract(t, '$.amount') AS v,
             json_type(json_extract(t, '$.amount')) AS k FROM objs WHERE topic = 'src_3.shop.orders')
SELECT "partition", "offset",
  CASE WHEN v IS NULL OR k = 'NULL' THEN NULL
       WHEN k = 'VARCHAR' THEN CASE WHEN regexp_full_match(v->>'$', '[+-]?[0-9]+')
            THEN greatest(least(TRY_CAST(v->>'$' AS HUGEINT), 9223372036854775807), -9223372036854775808)::BIGINT
            ELSE 0 END
       WHEN k IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'INTEGER') THEN
            greatest(least(TRY_CAST(v::VARCHAR AS DOUBLE), 9223372036854775807), -9223372036854775808)::BIGINT
       WHEN k = 'DOUBLE' THEN CASE WHEN TRY_CAST(v::VARCHAR AS DOUBLE) >= 9.223372036854775807e18 THEN 9223372036854775807
            WHEN TRY_CAST(v::VARCHAR AS DOUBLE) <= -9.223372036854775808e18 THEN -9223372036854775808
            ELSE trunc(TRY_CAST(v::VARCHAR AS DOUBLE))::BIGINT END
       ELSE 0 END AS amount_int
FROM a
"""

DECODE_STRING_TOPIC_SQL = f"""
WITH {_DISTINCT}, r AS (SELECT "partition", "offset", decode("value") AS t FROM records
                        WHERE topic = 'legacy_feed_topic2'),
m AS (SELECT *, regexp_full_match(t, 'reading=([^;]*);unit=([^;]*)') AS ok FROM r)
SELECT "partition", "offset", t AS value_text,
       CASE WHEN ok THEN TRY_CAST(regexp_extract(t, '^reading=([^;]*);', 1) AS DOUBLE) END AS reading,
       CASE WHEN ok THEN upper(trim(regexp_extract(t, ';unit=([^;]*)$', 1))) END AS unit
FROM m
"""

ERROR_SNIPPETS_SQL = f"""
WITH {_DISTINCT},
r AS (SELECT topic, "partition", "offset", try(decode("value")) AS t FROM records
      WHERE topic <> 'legacy_feed_topic2' AND "value" IS NOT NULL),
bad AS (SELECT * FROM r WHERE NOT {_IS_OBJECT.format(t="t")}),
s AS (SELECT *, replace(replace(regexp_replace(t, '^\\s+|\\s+$', '', 'g'), chr(13), ' '), chr(10), ' ') AS f FROM bad)
SELECT topic, "partition", "offset",
       CASE WHEN length(f) = 0 THEN '(empty body)'
            WHEN length(f) > 512 THEN substr(f, 1, 512) || '...(truncated)' ELSE f END AS snippet
FROM s
"""

UNWRAP_ENVELOPE_SQL = f"""
WITH {_DISTINCT}, r AS (SELECT "partition", "offset", try(decode("value")) AS t FROM records
                        WHERE topic = 'legacy_feed_topic1'),
c AS (SELECT *, coalesce(CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN
                         json_type(t, '$.schema') = 'OBJECT'
                         AND json_type(t, '$.payload') = 'OBJECT' END, false) AS ok FROM r)
SELECT "partition", "offset",
       CASE WHEN ok THEN TRY_CAST(json_extract(t, '$.payload.id') AS BIGINT) END AS id,
       CASE WHEN ok THEN json_extract_string(t, '$.payload.label') END AS label,
       CASE WHEN ok THEN TRY_CAST(json_extract(t, '$.payload.score') AS DOUBLE) END AS score,
       NOT ok AS bad
FROM c
"""

INFER_TOPIC_SCHEMA_SQL = f"""
WITH {_DISTINCT}, {_OBJECTS},
f AS (SELECT topic, "offset", "partition", unnest(json_keys(t)) AS field, t FROM objs),
k AS (SELECT topic, field,
        CASE json_type(json_extract(t, '$."' || field || '"'))
          WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
          WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS kind
      FROM f)
SELECT topic, field, list_sort(list_distinct(list(kind))) AS types, count(*) AS records
FROM k GROUP BY topic, field
"""

MULTI_TOPIC_CURRENT_STATE_SQL = f"""
WITH {_DISTINCT}, {_OBJECTS},
u AS (SELECT topic, "key", "partition", "offset", t, json_extract(t, '$.__ts_ms')::BIGINT AS ts FROM objs
      WHERE topic LIKE 'src\\_3.%' ESCAPE '\\' AND "key" IS NOT NULL
        AND json_type(t, '$.__ts_ms') IN ('BIGINT', 'UBIGINT')),
n AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY topic, "key"
        ORDER BY ts DESC, "offset" DESC, "partition" DESC) = 1)
SELECT topic, decode("key") AS key_text, t AS value_text, ts AS _ts_ms FROM n
WHERE json_extract_string(t, '$.__deleted') = 'false'
"""

LAND_ALL_SOURCE_TOPICS_SQL = f"""
WITH {_DISTINCT},
r AS (SELECT topic, "value" IS NULL AS tomb,
             "value" IS NOT NULL AND NOT {_IS_OBJECT.format(t='try(decode("value"))')} AS bad
      FROM records WHERE starts_with(topic, 'src_3.'))
SELECT topic, string_split(topic, '.')[-1] AS target_table,
       count(*) FILTER (WHERE NOT tomb AND NOT bad) AS landed,
       count(*) FILTER (WHERE bad) AS bad, count(*) FILTER (WHERE tomb) AS tombstones
FROM r GROUP BY topic
"""

KEY_RUNS_SQL = f"""
WITH {_DISTINCT}, r AS (SELECT "partition", "offset", "key" FROM records WHERE topic = 'src_3.shop.orders'),
p AS (SELECT *, lag("key") OVER w AS pk, row_number() OVER w AS rn FROM r
      WINDOW w AS (PARTITION BY "partition" ORDER BY "offset")),
s AS (SELECT *, sum(CASE WHEN rn = 1 OR "key" IS DISTINCT FROM pk THEN 1 ELSE 0 END)
                  OVER (PARTITION BY "partition" ORDER BY "offset") AS run FROM p)
SELECT "partition", min("offset") AS start_offset, max("offset") AS end_offset,
       decode(any_value("key")) AS key_text, count(*) AS records
FROM s GROUP BY "partition", run
"""

REDELIVERY_CHECK_SQL = """
WITH o AS (SELECT topic, "partition", "offset", count(*) AS n FROM change_records
           GROUP BY topic, "partition", "offset")
SELECT topic, "partition", sum(n)::BIGINT AS rows, count(*) AS records,
       count(*) FILTER (WHERE n > 1) AS redelivered, min("offset") AS min_offset,
       max("offset") AS max_offset
FROM o GROUP BY topic, "partition"
"""

IDLE_TOPICS_SQL = f"""
WITH {_DISTINCT},
e AS (SELECT max("timestamp") AS end_ts FROM records),
g AS (SELECT topic, "timestamp",
             epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY topic ORDER BY "timestamp")) AS gap
      FROM records)
SELECT topic, count(*) AS records, max("timestamp") AS last_ts,
       (greatest(coalesce(max(gap), 0), epoch_us(any_value(e.end_ts)) - epoch_us(max("timestamp"))) // 1000000)::BIGINT AS max_gap_s,
       (greatest(coalesce(max(gap), 0), epoch_us(any_value(e.end_ts)) - epoch_us(max("timestamp"))) // 1000000) > 3600 AS idle
FROM g, e GROUP BY topic
"""

STATIC_VALUE_FIELD_SQL = """
SELECT topic, "partition", "offset", NULL::VARCHAR AS source_region FROM change_records
"""

SELECT_SOURCE_TABLES_SQL = """
SELECT * FROM change_records
WHERE len(string_split(topic, '.')) >= 3
  AND string_split(topic, '.')[-2] IN ('shop')
  AND string_split(topic, '.')[-2] || '.' || string_split(topic, '.')[-1] IN ('shop.orders', 'shop.customers')
"""

SELECT_DATABASES_SQL = """
SELECT split_part(topic, '.', -2) AS database, split_part(topic, '.', -1) AS table_name, *
FROM change_records WHERE len(string_split(topic, '.')) >= 3 AND split_part(topic, '.', -2) IN ('shop', 'Test')
"""

SELECT_TOPICS_SQL = """
SELECT * FROM change_records
WHERE starts_with(topic, 'legacy_feed_')
  AND topic IN ('legacy_feed_topic1', 'legacy_feed_topic2', 'legacy_feed_topic3')
"""

RENAME_TOPICS_SQL = """
SELECT DISTINCT topic, 'out.' || topic || '.v1' AS out_topic FROM change_records
"""

OUTPUT_FIELDS_SQL = """SELECT "key", "value", headers FROM change_records"""
PREFIX_DATABASE_SQL = """SELECT * FROM change_records"""

RESOLVE_UPSERT_KEY_SQL = f"""
WITH {_DISTINCT}, r AS (SELECT "partition", "offset", try(decode("key")) AS k, try(decode("value")) AS v
                        FROM records WHERE topic = 'src_3.shop.order_items')
SELECT "partition", "offset",
       coalesce(CASE WHEN {_IS_OBJECT.format(t="k")} THEN TRY_CAST(json_extract(k, '$.id') AS BIGINT) END,
                CASE WHEN {_IS_OBJECT.format(t="v")} THEN TRY_CAST(json_extract(v, '$.order_id') AS BIGINT) END)
         AS pk_order_id
FROM r
"""
