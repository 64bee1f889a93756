"""User transforms: ``DataFrame -> DataFrame`` functions registered by id.

A pipeline route names a transform by id; the records routed to it (from its
start time on) go through the function and come out on the transform's
output topic.  Transforms are plain DataFrame code, so Catalyst plans them
with the rest of the job; a transform may use a pandas UDF inside if it must.
A few generic transforms for JSON change records are provided.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.routing import checked_broadcast, routed_topics
from tidemark.sources.records import json_object, utf8_text

TransformFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Transform:
    transform_id: str
    fn: TransformFn
    output_suffix: str = ""

    def output_topic(self, topic: Column) -> Column:
        return F.concat(topic, F.lit(self.output_suffix)) if self.output_suffix else \
            F.concat(F.lit(self.transform_id + "."), topic)


class Registry:
    """Transforms by id."""

    def __init__(self) -> None:
        self._items: dict[str, Transform] = {}

    def register(self, transform_id: str, fn: TransformFn, output_suffix: str = "") -> None:
        self._items[transform_id] = Transform(transform_id, fn, output_suffix)

    def transform(self, transform_id: str, output_suffix: str = ""):
        """Decorator form of ``register``."""
        def wrap(fn: TransformFn) -> TransformFn:
            self.register(transform_id, fn, output_suffix)
            return fn
        return wrap

    def get(self, transform_id: str) -> Transform | None:
        return self._items.get(transform_id)

    def ids(self) -> list[str]:
        return sorted(self._items)


def apply_transforms(records: DataFrame, routes: DataFrame, registry: Registry,
                     strict: bool = True) -> DataFrame:
    """Run every routed transform over its records and union the outputs.

    Records reach a transform when their topic equals a route topic exactly
    and the route's start time is NULL or not after the record.  A route
    naming an unregistered transform is an error (or skipped when not
    strict).  Output columns: the record columns plus ``transform_id``, with
    ``topic`` set to the transform's output topic.
    """
    tr_routes = routes.filter(F.col("transform_id").isNotNull())
    ids = [r.transform_id for r in tr_routes.select("transform_id").distinct().collect()]
    missing = [i for i in ids if registry.get(i) is None]
    if missing and strict:
        raise ValueError(f"routes name unknown transforms: {sorted(missing)}")
    outputs = []
    for tid in sorted(set(ids) - set(missing)):
        t = registry.get(tid)
        mine = (tr_routes.filter(F.col("transform_id") == tid)
                .groupBy(F.col("topic").alias("_route_topic"))
                .agg(F.when(F.count_if(F.col("start_time").isNull()) > 0, F.lit(None))
                     .otherwise(F.min("start_time")).alias("_start")))
        topics = routed_topics(mine)
        mine = checked_broadcast(mine)
        fed = records if topics is None else records.filter(F.col("topic").isin(*topics))
        taken = fed.join(mine, (fed["topic"] == mine["_route_topic"]) & (
            mine["_start"].isNull() | (mine["_start"] <= fed["timestamp"])), "inner") \
            .select(*records.columns)
        out = t.fn(taken)
        outputs.append(out.withColumn("topic", t.output_topic(F.col("topic")))
                       .withColumn("transform_id", F.lit(tid)))
    if not outputs:
        return records.limit(0).withColumn("transform_id", F.lit(None).cast("string"))
    result = outputs[0]
    for o in outputs[1:]:
        result = result.unionByName(o, allowMissingColumns=True)
    return result


def _fields(value: Column) -> Column:
    return F.try_variant_get(json_object(utf8_text(value)), "$", "map<string,variant>")


def _string_variant(text: Column) -> Column:
    return F.try_variant_get(F.parse_json(F.to_json(F.array(text))), "$[0]", "variant")


def mask_fields(names: list[str]) -> TransformFn:
    """Replace the named JSON fields of record values by their SHA-256 hash."""
    def fn(records: DataFrame) -> DataFrame:
        def mask(k, v):
            hashed = _string_variant(F.sha2(F.try_variant_get(v, "$", "string"), 256))
            return F.when(k.isin(*names) & F.try_variant_get(v, "$", "string").isNotNull(),
                          hashed).otherwise(v)
        masked = F.to_json(F.transform_values(_fields(F.col("value")), mask))
        return records.withColumn("value", F.when(records["value"].isNull(), F.lit(None))
                                  .otherwise(F.coalesce(masked, utf8_text("value"))).cast("binary"))
    return fn


def upper_case_fields(names: list[str]) -> TransformFn:
    """Upper-case the named text fields of record values (e.g. currency codes)."""
    def fn(records: DataFrame) -> DataFrame:
        def up(k, v):
            s = F.try_variant_get(v, "$", "string")
            return F.when(k.isin(*names) & s.isNotNull(), _string_variant(F.upper(s))).otherwise(v)
        out = F.to_json(F.transform_values(_fields(F.col("value")), up))
        return records.withColumn("value", F.when(records["value"].isNull(), F.lit(None))
                                  .otherwise(F.coalesce(out, utf8_text("value"))).cast("binary"))
    return fn


def flatten_documents(records: DataFrame) -> DataFrame:
    """Nested objects of record values lifted to top-level ``parent_child``
    fields (one level), arrays kept as they are."""
    fields = _fields(F.col("value"))
    pairs = F.map_entries(fields)

    def lift(e):
        inner = F.try_variant_get(e["value"], "$", "map<string,variant>")
        return F.when(inner.isNotNull(),
                      F.transform(F.map_entries(inner),
                                  lambda x: F.struct(F.concat(e["key"], F.lit("_"), x["key"]).alias("key"),
                                                     x["value"].alias("value"))))\
            .otherwise(F.array(F.struct(e["key"].alias("key"), e["value"].alias("value"))))

    flat = F.map_from_entries(F.flatten(F.transform(pairs, lift)))
    out = F.to_json(flat)
    return records.withColumn("value", F.when(records["value"].isNull(), F.lit(None))
                              .otherwise(F.coalesce(out, utf8_text("value"))).cast("binary"))


def latest_per_key_per_day(records: DataFrame) -> DataFrame:
    """One record per key and day: the newest by timestamp, offset and
    partition (a daily roll-up of a change topic)."""
    from tidemark.operators.versions import newest_per_key

    day = records.withColumn("_day", F.to_date("timestamp"))
    return newest_per_key(day, ["topic", "key", "_day"], ["timestamp", "offset", "partition"]) \
        .drop("_day")
