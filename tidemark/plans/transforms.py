"""Transform jobs: user transforms applied to the topics routed to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import transforms as T
from tidemark.session import work_dir
from tidemark.sinks.topics import write_topic
from tidemark.sources.records import distinct_records
from tidemark.sources.tables import read_table


def default_registry() -> T.Registry:
    """The transforms the example pipelines name: e-mail masking for
    customers, currency normalisation for orders, a daily stock roll-up and
    flattening of nested documents."""
    reg = T.Registry()
    reg.register("tf-mask-email", T.mask_fields(["email"]))
    reg.register("tf-fx", T.upper_case_fields(["currency"]))
    reg.register("tf-stock-agg", T.latest_per_key_per_day)
    reg.register("tf-flatten", T.flatten_documents)
    return reg


def apply_named_transform(spark: SparkSession, folder: str,
                          registry: T.Registry | None = None) -> DataFrame:
    """Apply the registered transforms to the records routed to them and
    write their output topics (files when no broker is configured)."""
    recs = distinct_records(read_table(spark, folder, "change_records"))
    out = T.apply_transforms(recs, read_table(spark, folder, "topic_routes"),
                             registry or default_registry())
    messages = out.select("topic", "partition", "offset", "timestamp", "transform_id",
                          F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"))
    return write_topic(messages, work_dir(spark, "transformed"))
