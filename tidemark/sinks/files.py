"""File sinks for change records: grouped object-store files and
partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import render
from tidemark.operators.ordered import rank_in_group
from tidemark.operators.select import RECORD_PARTS
from tidemark.sinks.topics import TIMESTAMPS
from tidemark.sources.records import RECORD_ID, utf8_text

FILE_FORMATS = ("json_array", "json_lines", "parquet")
COMPRESSIONS = ("none", "gzip", "snappy", "zstd")
DEFAULT_FILE_TEMPLATE = "{{topic}}-{{partition}}-{{start_offset}}"
LAYOUTS = {"by_topic": ["topic"], "by_partition": ["partition"],
           "by_topic_and_partition": ["topic", "partition"]}


def file_groups(records: DataFrame, rows_per_file: int = 1000, prefix: str = "",
                template: str = DEFAULT_FILE_TEMPLATE) -> DataFrame:
    """Assign each record to its file: consecutive runs of ``rows_per_file``
    records per (topic, partition) in offset order.  One row per record id with
    ``start_offset`` (smallest offset of the group), ``records`` and ``file_name``
    (prefix + template); the payload takes no part."""
    ranked = rank_in_group(records.select(*RECORD_ID), ["topic", "partition"], "offset", "_rank")
    grouped = ranked.withColumn("_group", F.floor(F.col("_rank") / F.lit(rows_per_file)))
    starts = (grouped.groupBy("topic", "partition", "_group")
              .agg(F.min("offset").alias("start_offset"), F.count(F.lit(1)).alias("records")))
    name = F.concat(F.lit(prefix), render(template, {
        "topic": F.col("topic"), "partition": F.col("partition").cast("string"),
        "start_offset": F.col("start_offset").cast("string")}))
    return grouped.join(starts.withColumn("file_name", name), ["topic", "partition", "_group"])


def _element(records: DataFrame, parts: list[str], binary: str):
    """JSON text of one record for a file: the value payload itself when only
    the value is written (JSON payloads stay JSON, other text becomes a JSON
    string, tombstones null), else an object of the chosen parts.  With
    ``base64`` it is always an object that keeps all bytes and microseconds."""
    if binary == "base64":
        return F.to_json(F.struct(*parts), {"timestampFormat": TIMESTAMPS, "ignoreNullFields": "false"})
    if parts == ["value"]:
        text = utf8_text("value")
        as_string = F.regexp_extract(F.to_json(F.array(text)), r"^\[(.*)\]$", 1)
        return (F.when(F.col("value").isNull(), F.lit("null"))
                .when(F.try_parse_json(text).isNotNull(), text).otherwise(as_string))
    cols = []
    for p in parts:
        cols.append(utf8_text(p).alias(p) if p in ("key", "value") else F.col(p))
    return F.to_json(F.struct(*cols))


def write_record_files(records: DataFrame, path: str, rows_per_file: int = 1000,
                       fmt: str = "json_array", compression: str = "gzip",
                       parts: list[str] | None = None, prefix: str = "",
                       binary: str = "text") -> DataFrame:
    """Write records to files grouped by topic, partition and start offset;
    return one row per file (topic, partition, start_offset, records,
    file_name), read from the manifest written next to the files.  Each file lives in its own ``file_name=`` folder; every
    group is written by one task, so a folder holds one file.  JSON Array
    files hold the group as one JSON array in offset order (groups are
    bounded by ``rows_per_file``, so the array is bounded too).  ``binary`` says
    how JSON Array files hold keys and values: as ``text``, or in ``base64``
    where every byte must be kept."""
    if fmt not in FILE_FORMATS:
        raise ValueError(f"file format must be one of {FILE_FORMATS}")
    if compression not in COMPRESSIONS:
        raise ValueError(f"compression must be one of {COMPRESSIONS}")
    if compression == "zstd" and fmt != "parquet":
        raise ValueError("zstd is only available for Parquet files here; use gzip or snappy")
    parts = parts or ["value"]
    unknown = [p for p in parts if p not in RECORD_PARTS]
    if unknown:
        raise ValueError(f"unknown record parts {unknown}")
    groups = file_groups(records, rows_per_file, prefix).persist()
    grouped = records.join(groups, RECORD_ID)
    codec = "none" if compression == "none" else compression
    if fmt == "json_array":
        body = grouped.withColumn("_e", _element(grouped, parts, binary))
        files = (body.groupBy("file_name")
                 .agg(F.sort_array(F.collect_list(F.struct("offset", "_e"))).alias("_items"))
                 .select("file_name", F.concat(F.lit("["), F.array_join(
                     F.transform("_items", lambda x: x["_e"]), ","), F.lit("]")).alias("value")))
        (files.repartition("file_name").write.mode("overwrite").partitionBy("file_name")
         .option("compression", codec).text(path))
    else:
        chosen = [p for p in RECORD_PARTS if p in parts]
        rows = grouped.select(*chosen, "file_name", F.col("offset").alias("_order"))
        writer = (rows.repartition("file_name").sortWithinPartitions("file_name", "_order")
                  .drop("_order").write.mode("overwrite").partitionBy("file_name")
                  .option("compression", codec))
        writer.json(path) if fmt == "json_lines" else writer.parquet(path)
    manifest = path.rstrip("/") + "_manifest"
    (groups.select("topic", "partition", "start_offset", "records", "file_name").distinct()
     .write.mode("overwrite").parquet(manifest))
    groups.unpersist()
    return records.sparkSession.read.parquet(manifest)


def write_layout(records: DataFrame, path: str, mode: str = "by_topic") -> DataFrame:
    """Append records to a table laid out by topic, partition or both
    (earlier folders kept); return one row per folder with its row count,
    read back from what was written."""
    if mode not in LAYOUTS:
        raise ValueError(f"layout must be one of {tuple(LAYOUTS)}")
    cols = LAYOUTS[mode]
    records.hint("rebalance", *cols).write.mode("append").partitionBy(*cols).parquet(path)
    back = records.sparkSession.read.schema(records.schema).parquet(path)
    counts = back.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        (F.col("topic") if "topic" in cols else F.lit(None).cast("string")).alias("topic"),
        (F.col("partition") if "partition" in cols else F.lit(None).cast("int")).alias("partition"),
        "rows")
