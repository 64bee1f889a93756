"""Deletes that follow a condition of their topic, in the order in which records came."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import work_dir
from tidemark.sinks.versioned import read_latest, write_version
from tidemark.sources.records import distinct_records, json_kind, json_object, utf8_text
from tidemark.sources.tables import read_table

#: Per topic, the value fields of a row and the key fields of a delete that must be equal.
CONDITIONS = {
    "src_3.shop.orders": "order_id = id",
    "src_3.shop.order_items": "order_id = id",
    "src_3.shop.customers": "customer_id = id",
    "src_3.inventory.stock": "warehouse_id = warehouse_id and sku = sku",
}


def parse_condition(condition: str) -> list[tuple[str, str]]:
    """(value field, key field) pairs of ``field = field and ...``."""
    pairs = []
    for part in condition.replace(" AND ", " and ").split(" and "):
        names = [name.strip() for name in part.split("=")]
        if len(names) != 2 or not all(names):
            raise ValueError(f"a delete condition is 'value field = key field', not {part.strip()!r}")
        pairs.append((names[0], names[1]))
    return pairs


def json_text(value: Column) -> Column:
    """A JSON value as text that is equal for equal values (1 and 1.0 are one number); NULL for
    null."""
    text = F.to_json(value)
    number = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    kind = json_kind(value)
    return F.when(kind != "null", F.when((kind == "number") & ~text.contains("E"), number).otherwise(text))


def delete_in_order(records: DataFrame, conditions: dict[str, str]) -> DataFrame:
    """The rows that are left of each topic's records after its deletes.

    A tombstone or a row flagged as deleted removes the earlier rows (by timestamp, offset and
    partition) of its topic that meet the topic's condition; later rows stay. Only the last
    delete of each key counts for a row, so deletes are reduced to one per key before the join.
    """
    value, key = F.col("_value"), F.col("_key")
    wanted = records.where(F.col("topic").isin(*conditions)).withColumns(
        {"_value": json_object(utf8_text("value")), "_key": json_object(utf8_text("key")),
         "_at": F.struct("timestamp", "offset", "partition")})
    is_delete = F.col("value").isNull() | F.coalesce(F.try_variant_get(value, "$.__deleted", "string") == "true", F.lit(False))

    def matched(side: int, obj: Column) -> Column:
        fields = F.lit(None).cast("array<variant>")
        for topic, condition in conditions.items():
            named = [F.try_variant_get(obj, f'$["{pair[side]}"]', "variant") for pair in parse_condition(condition)]
            fields = F.when(F.col("topic") == topic, F.array(*named)).otherwise(fields)
        return F.transform(fields, json_text)

    deletes = (wanted.where(is_delete).select("topic", matched(1, key).alias("_match"), "_at")
               .where("NOT exists(_match, m -> m IS NULL)").groupBy("topic", "_match").agg(F.max("_at").alias("_deleted_at")))
    rows = wanted.where(~is_delete & value.isNotNull()).withColumn("_match", matched(0, value)).drop("_value", "_key")
    gone = F.coalesce(F.col("_at") < F.col("_deleted_at"), F.lit(False))
    return rows.join(deletes, ["topic", "_match"], "left").where(~gone).select(*records.columns)


def delete_by_topic_conditions(spark: SparkSession, folder: str, conditions: dict[str, str] | None = None) -> DataFrame:
    """Apply the deletes of several topics to their tables, each by its own condition, and
    write one table per topic."""
    records = distinct_records(read_table(spark, folder, "change_records"))
    left = delete_in_order(records, conditions or CONDITIONS).select(
        "topic", "partition", "offset", utf8_text("value").alias("value_text"))
    root = work_dir(spark, "rows_after_deletes")
    write_version(left, root, partition_by=["topic"])
    return read_latest(spark, root, left.schema).select(*left.columns)


DELETE_BY_TOPIC_CONDITIONS_SQL = """
WITH records AS (SELECT topic, "partition", "offset", "timestamp", "value" IS NULL AS tombstone,
    try(decode("value")) AS v, try(decode("key")) AS k FROM change_records
  WHERE topic IN ('src_3.shop.orders', 'src_3.shop.order_items', 'src_3.shop.customers', 'src_3.inventory.stock')
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1),
objects AS (SELECT * REPLACE (CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS v,
                              CASE WHEN json_valid(k) AND json_type(k) = 'OBJECT' THEN k END AS k) FROM records),
sides AS (SELECT *, tombstone OR coalesce(v->>'$.__deleted' = 'true', false) AS is_delete,
    CASE topic WHEN 'src_3.shop.customers' THEN v->'$.customer_id' WHEN 'src_3.inventory.stock' THEN v->'$.warehouse_id'
      ELSE v->'$.order_id' END AS v1,
    CASE topic WHEN 'src_3.inventory.stock' THEN k->'$.warehouse_id' ELSE k->'$.id' END AS k1,
    CASE topic WHEN 'src_3.inventory.stock' THEN v->'$.sku' ELSE '0' END AS v2,
    CASE topic WHEN 'src_3.inventory.stock' THEN k->'$.sku' ELSE '0' END AS k2
  FROM objects)
SELECT topic, "partition", "offset", v AS value_text FROM sides r
WHERE NOT is_delete AND v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sides d
  WHERE d.is_delete AND d.topic = r.topic AND d.k1 = r.v1 AND d.k2 = r.v2 AND r.v1::VARCHAR <> 'null' AND r.v2::VARCHAR <> 'null'
    AND (r."timestamp", r."offset", r."partition") < (d."timestamp", d."offset", d."partition"))
"""
