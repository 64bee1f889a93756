"""Raw change records as a broker hands them over, and their payloads.

Schema: ``topic string, partition int, offset bigint, timestamp timestamp,
key binary, value binary, headers array<struct<key string, value binary>>``.
A record is identified by (topic, partition, offset); rows equal there are
redeliveries of one record.  Payloads are UTF-8 JSON for most topics; they are
parsed into ``variant`` values with ``try_parse_json``, which is strict (a
truncated text gives NULL), and field access uses ``try_variant_get``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_ID = ["topic", "partition", "offset"]
RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value", "headers"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); redeliveries are identical."""
    return records.dropDuplicates(RECORD_ID)


def of_topic(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic, redeliveries counted once (filter pushed to the scan)."""
    return distinct_records(records.filter(F.col("topic") == F.lit(topic)))


def utf8_text(col: str | Column) -> Column:
    """Bytes decoded as UTF-8, invalid sequences replaced by U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def strict_text(col: str | Column) -> Column:
    """Bytes decoded as UTF-8; NULL if they aren't."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_validate_utf8(c.cast("string"))


def json_object(text: str | Column) -> Column:
    """The text parsed as a variant when it is one JSON object, else NULL.

    The parser stops after the first value, so the text is parsed as the first of
    two array elements: anything after the object moves or breaks the second one."""
    t = F.col(text) if isinstance(text, str) else text
    pair = F.try_parse_json(F.concat(F.lit("["), t, F.lit(',"e"]')))
    alone = ((F.try_variant_get(pair, "$[1]", "string") == F.lit("e"))
             & F.try_variant_get(pair, "$[2]", "variant").isNull())
    return F.when(F.regexp_like(t, F.lit(r"^[ \t\r\n]*\{")) & F.coalesce(alone, F.lit(False)),
                  F.try_variant_get(pair, "$[0]", "variant"))


def field(obj: Column, name: str, type_: str) -> Column:
    """Top-level field ``name`` of a JSON object variant cast to ``type_``
    (NULL when absent, null or not castable)."""
    return F.try_variant_get(obj, "$." + _path(name), type_)


def _path(name: str) -> str:
    if name.replace("_", "a").isalnum():
        return name
    return '["' + name.replace('"', '\\"') + '"]'


def json_kind(v: Column) -> Column:
    """JSON type of a variant value: string, number, boolean, null, object, array."""
    s = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(s == F.lit("VOID"), F.lit("null"))
            .when(s == F.lit("STRING"), F.lit("string"))
            .when(s == F.lit("BOOLEAN"), F.lit("boolean"))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("number")))


def is_integral(v: Column) -> Column:
    """True when a variant holds a JSON integer literal."""
    return (json_kind(v) == F.lit("number")) & F.regexp_like(F.to_json(v), F.lit(r"^-?[0-9]+$"))


def source_time(obj: Column) -> Column:
    """``__ts_ms`` of a JSON change record, the source commit time; NULL unless it is an
    integer."""
    ts = F.try_variant_get(obj, "$.__ts_ms", "variant")
    return F.when(F.coalesce(is_integral(ts), F.lit(False)), F.try_variant_get(ts, "$", "bigint"))


TOPIC_FORMATS = ("string", "json", "avro")


def avro_available(spark) -> bool:
    """Whether the Avro package is on the classpath."""
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(
            "org.apache.spark.sql.avro.AvroDataToCatalyst")
        return True
    except Exception:
        return False


def decode_topic(records: DataFrame, fmt: str = "json", schema: str | None = None) -> DataFrame:
    """Record values decoded by the topic's encoding, next to the record id.

    ``string``: ``value_text`` (UTF-8).  ``json``: with ``schema`` (a DDL
    string) the parsed ``payload`` struct, else the value as a strict
    ``variant`` (NULL when not JSON).  ``avro``: ``schema`` is the writer's
    Avro schema (JSON text) and the value is decoded with it; this needs the
    Avro package.
    """
    if fmt not in TOPIC_FORMATS:
        raise ValueError(f"topic format must be one of {TOPIC_FORMATS}")
    ids = [F.col(c) for c in RECORD_ID]
    if fmt == "string":
        return records.select(*ids, utf8_text("value").alias("value_text"))
    if fmt == "json":
        text = utf8_text("value")
        decoded = (F.from_json(text, schema, {"mode": "PERMISSIVE"}) if schema
                   else F.try_parse_json(text))
        return records.select(*ids, decoded.alias("payload"))
    if not schema:
        raise ValueError("Avro decoding needs the writer's schema")
    if not avro_available(records.sparkSession):
        raise RuntimeError("Avro topics need the spark-avro package, which is not installed")
    from pyspark.sql.avro.functions import from_avro

    return records.select(*ids, from_avro(F.col("value"), schema).alias("payload"))
