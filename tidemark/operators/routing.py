"""Routing of records to pipelines, transforms and target tables.

Routes are configuration rows ``(pipeline_id, transform_id, topic,
target_table, start_time)``: a topic may feed several transforms and tables.
Records join routes on the exact topic text.  The route table is joined by
broadcast only after its size is checked (``checked_broadcast``); beyond the
bound the join shuffles on the topic and AQE splits skewed topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUTE_BROADCAST_ROWS = 100_000


def checked_broadcast(df: DataFrame, max_rows: int = ROUTE_BROADCAST_ROWS) -> DataFrame:
    """Mark a configuration table for broadcast when it has at most
    ``max_rows`` rows (counted, so the bound is proven); larger tables are
    returned as they are and joined by shuffle."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def earliest_start_per_target(routes: DataFrame, by: list[str]) -> DataFrame:
    """One row per ``by`` group with the earliest start time; a route without
    a start time (all records) makes the group start from the beginning."""
    return (routes.groupBy(*by)
            .agg(F.when(F.count_if(F.col("start_time").isNull()) > 0, F.lit(None))
                 .otherwise(F.min("start_time")).alias("start_time")))


PUSHED_TOPICS = 1000


def routed_topics(routes: DataFrame, column: str = "_route_topic",
                  bound: int = PUSHED_TOPICS) -> list[str] | None:
    """The distinct route topics when there are at most ``bound`` of them
    (read from the small route table), else None."""
    rows = routes.select(column).distinct().limit(bound + 1).collect()
    if len(rows) > bound:
        return None
    return [r[0] for r in rows if r[0] is not None]


def _started(records: DataFrame, routes: DataFrame) -> DataFrame:
    topics = routed_topics(routes)
    if topics is not None:
        # the join keeps only these topics; as a list the test reaches the
        # scan, so records of other topics are skipped where they are stored
        records = records.filter(F.col("topic").isin(*topics))
    cond = (records["topic"] == routes["_route_topic"]) & (
        routes["start_time"].isNull() | (routes["start_time"] <= records["timestamp"]))
    return records.join(routes, cond, "inner").drop("_route_topic")


def route(records: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per (record, matching route): the record's topic equals the
    route topic exactly and the route's start time is NULL or not after the
    record timestamp."""
    r = checked_broadcast(routes.select(F.col("topic").alias("_route_topic"), "pipeline_id",
                                        "transform_id", "target_table", "start_time"))
    return _started(records, r)


def unrouted(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Records whose topic no route offers (start times do not matter)."""
    topics = checked_broadcast(routes.select(F.col("topic").alias("_route_topic")).distinct())
    return records.join(topics, records["topic"] == topics["_route_topic"], "left_anti")


def unrouted_report(records: DataFrame, routes: DataFrame, strict: bool = False) -> DataFrame:
    """``rejects_report`` of the records whose topic no route offers."""
    return rejects_report(unrouted(records, routes), strict)


def rejects_report(rejects: DataFrame, strict: bool = False) -> DataFrame:
    """Per topic of rejected records: count and first/last timestamp.  In
    strict mode a non-empty report raises, so nothing is dropped silently."""
    report = (rejects.groupBy("topic")
              .agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_ts"),
                   F.max("timestamp").alias("last_ts")))
    if strict and not report.isEmpty():
        topics = [r.topic for r in report.select("topic").limit(20).collect()]
        raise ValueError(f"records of topics without a route: {topics}")
    return report


def feeding_records(records: DataFrame, routes: DataFrame) -> DataFrame:
    """(target_table, record) pairs: each record feeds a table at most once,
    however many routes lead there."""
    per_target = earliest_start_per_target(routes, ["topic", "target_table"]) \
        .withColumnRenamed("topic", "_route_topic")
    return _started(records, checked_broadcast(per_target))


def contributions(fed: DataFrame) -> DataFrame:
    """Records each topic contributes to each destination table, from ``feeding_records``."""
    return fed.groupBy("target_table", "topic").agg(F.count(F.lit(1)).alias("records"))


def transform_inputs(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Per (transform, topic): records at or after the transform's start
    time, with the earliest taken timestamp; 0 and NULL when none."""
    tr = earliest_start_per_target(routes.filter(F.col("transform_id").isNotNull()),
                                   ["transform_id", "topic"])
    taken = (_started(records, checked_broadcast(tr.withColumnRenamed("topic", "_route_topic")))
             .groupBy("transform_id", "topic")
             .agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_ts")))
    return (tr.select("transform_id", "topic")
            .join(taken, ["transform_id", "topic"], "left")
            .select("transform_id", "topic",
                    F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
                    "first_ts"))


def new_topics(routes: DataFrame, known: DataFrame) -> DataFrame:
    """(pipeline_id, topic) pairs routed but not yet snapshotted; topics
    compare trimmed and ignoring case, the smaller text is reported."""
    norm = F.lower(F.trim(F.col("topic")))
    wanted = (routes.select("pipeline_id", F.trim("topic").alias("topic"), norm.alias("_norm"))
              .groupBy("pipeline_id", "_norm").agg(F.min("topic").alias("topic")))
    seen = known.select("pipeline_id", norm.alias("_norm")).distinct()
    return wanted.join(seen, ["pipeline_id", "_norm"], "left_anti").select("pipeline_id", "topic")


def regroup(routes: DataFrame) -> DataFrame:
    """One row per pipeline and transform (direct routes together) with its
    sorted topic and target sets and earliest start time."""
    return (routes.groupBy("pipeline_id", "transform_id")
            .agg(F.sort_array(F.collect_set("topic")).alias("topics"),
                 F.sort_array(F.collect_set("target_table")).alias("targets"),
                 F.min("start_time").alias("start_time")))


def zip_topics(df: DataFrame, ids: str = "topic_ids", names: str = "topics",
               keep: tuple[str, ...] = ("transform_id",)) -> DataFrame:
    """Pair parallel arrays of topic ids and names into one row per topic."""
    return (df.select(*keep, F.explode(F.arrays_zip(F.col(ids).alias("topic_id"),
                                                    F.col(names).alias("topic"))).alias("_z"))
            .select(*keep, "_z.topic_id", "_z.topic"))
