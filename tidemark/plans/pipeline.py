"""The whole change-data job: read topics, select, enrich, transform, route
and write every target table as a history (append) or a current-state table.

Every routed record is landed once in the history table, partitioned by
target table, by one job for all targets instead of one job per table: a
topic holding a third of the records is spread over many tasks.  Current-state
tables are then derived from the written history with one shuffle keyed by
(table, key), so the transforms never run twice.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import enrich, routing, transforms
from tidemark.operators.versions import newest_per_key
from tidemark.session import work_dir
from tidemark.sources.records import distinct_records, json_object, utf8_text
from tidemark.sources.tables import read_table


@dataclass
class PipelineConfig:
    """What a pipeline does with its records."""
    topics: list[str] | None = None                 # subset of the routed topics; None = all
    static_field: tuple[str, str] | None = ("source_region", "eu-1")
    static_topics_regex: str = enrich.NO_TOPIC
    current_state_tables: set[str] = field(default_factory=lambda: {"ORDERS", "CUSTOMERS", "STOCK"})
    registry: transforms.Registry | None = None


def landing_rows(records: DataFrame, added: list[str]) -> DataFrame:
    """Flat landing form of JSON change records with version fields, and the columns
    ``added`` by enrichment. A record without a source time, such as a tombstone, takes
    the time at which the broker got it."""
    obj = json_object(utf8_text("value"))
    return records.select(
        "target_table", "topic", "partition", "offset", "timestamp",
        utf8_text("key").alias("key_text"), utf8_text("value").alias("value_json"),
        F.try_variant_get(obj, "$.__op", "string").alias("op"),
        F.coalesce(F.try_variant_get(obj, "$.__ts_ms", "bigint"), F.unix_millis("timestamp")).alias("_ts_ms"),
        F.col("offset").alias("_offset"), F.col("partition").alias("_partition"),
        F.coalesce(F.try_variant_get(obj, "$.__deleted", "string"),
                   F.when(F.col("value").isNull(), F.lit("true"))).alias("__deleted"), *added)


def run_pipeline(records: DataFrame, routes: DataFrame, out_root: str,
                 config: PipelineConfig) -> DataFrame:
    """Run the job; returns one summary row per target table."""
    recs = distinct_records(records)
    if config.topics is not None:
        recs = recs.filter(F.col("topic").isin(*config.topics))
    if config.static_field:
        name, value = config.static_field
        recs = enrich.static_value(recs, name, value, config.static_topics_regex)
    direct = routes.filter(F.col("transform_id").isNull())
    fed_direct = routing.feeding_records(recs, direct)
    parts = [fed_direct.select(*recs.columns, "target_table")]
    if config.registry is not None:
        out = transforms.apply_transforms(recs, routes, config.registry)
        # a transform writes one topic for each that it reads; its routes go by both
        topic = F.col("topic")
        named = [F.when(F.col("transform_id") == i, config.registry.get(i).output_topic(topic))
                 for i in config.registry.ids()]
        targets = (routes.filter(F.col("transform_id").isNotNull())
                   .select("transform_id", F.coalesce(*named).alias("topic"), "target_table").distinct())
        parts.append(out.join(routing.checked_broadcast(targets), ["transform_id", "topic"])
                     .select(*recs.columns, "target_table"))
    fed = parts[0]
    for p in parts[1:]:
        fed = fed.unionByName(p)
    landed = landing_rows(fed, [c for c in recs.columns if c not in records.columns])
    spark = records.sparkSession
    landed.hint("rebalance", "target_table").write.mode("append") \
        .partitionBy("target_table").parquet(f"{out_root}/history")
    history = spark.read.parquet(f"{out_root}/history")
    is_current = F.col("target_table").isin(*sorted(config.current_state_tables))
    # a record without a key replaces no other
    alone = F.when(F.col("key_text").isNull(), F.struct("topic", "partition", "offset"))
    usable = history.filter(is_current).withColumn("_alone", alone)
    current = (newest_per_key(usable, ["target_table", "key_text", "_alone"], ["_ts_ms", "_offset", "_partition"])
               .filter(F.col("__deleted") == F.lit("false")).drop("_alone"))
    current.hint("rebalance", "target_table").write.mode("overwrite") \
        .partitionBy("target_table").parquet(f"{out_root}/current")
    h = (history.groupBy("target_table").agg(F.count(F.lit(1)).alias("history_rows")))
    c = (spark.read.parquet(f"{out_root}/current").groupBy("target_table")
         .agg(F.count(F.lit(1)).alias("current_rows")))
    return (h.join(c, "target_table", "left")
            .select("target_table",
                    F.when(F.col("target_table").isin(*sorted(config.current_state_tables)),
                           F.lit("current")).otherwise(F.lit("history")).alias("mode"),
                    "history_rows",
                    F.coalesce("current_rows", F.lit(0)).cast("bigint").alias("current_rows")))


def end_to_end_cdc_job(spark: SparkSession, folder: str,
                       config: PipelineConfig | None = None) -> DataFrame:
    """The example pipelines over the raw records and route table."""
    from tidemark.plans.transforms import default_registry

    cfg = config or PipelineConfig(registry=default_registry())
    return run_pipeline(read_table(spark, folder, "change_records"),
                        read_table(spark, folder, "topic_routes"),
                        work_dir(spark, "pipeline"), cfg)
