"""Load exported record files back into a table of records, as they arrive.

The files are those of ``tidemark.sinks.files``: named by topic, partition and start offset,
with the other parts of the records inside. Each run takes the files that are new since the
last one. Files may overlap, so records are appended once by their id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sinks.files import FILE_FORMATS
from tidemark.sources.records import RECORD_COLUMNS, RECORD_ID
from tidemark.streaming.append import append_batch, batches_before
from tidemark.streaming.sources import run_until_drained

CONTENT = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()), T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])))])
#: topic-partition-start_offset, as the name of a file or of the folder that Spark wrote it in.
_NAME = r"([^/=]+)-(\d+)-(\d+)(?:\.[^/]*)?(?:/part-[^/]*)?$"


def exported_records(spark: SparkSession, path: str, fmt: str = "json_array", max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """Stream of the records in exported files: record columns, ``file``, and ``readable``. A
    file or line that isn't whole JSON gives one row that isn't readable, and so do the rows of
    a file with another name. Files may be
    compressed in any way that their ending names and Spark reads."""
    if fmt not in FILE_FORMATS:
        raise ValueError(f"file format must be one of {FILE_FORMATS}")
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    place = F.url_decode("_metadata.file_path").alias("file")
    topic, partition = (F.regexp_extract("file", _NAME, i) for i in (1, 2))
    from_name = {"topic": topic, "partition": partition.try_cast("int")}
    if fmt == "parquet":
        rows = reader.schema(CONTENT).parquet(path).select("*", place, F.lit(True).alias("readable")).withColumns(from_name)
    else:
        whole = fmt == "json_array"
        text = F.col("value")
        found = F.from_json(text if whole else F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(CONTENT))
        lines = reader.option("wholetext", str(whole).lower()).text(path).select(
            place, F.when(F.try_parse_json(text).isNotNull(), found).alias("_records"))
        # once for each file: next to explode, every record would carry all records of its file
        files = lines.withColumns({"readable": F.col("_records").isNotNull(), **from_name})
        rows = files.select("file", "readable", *from_name, F.explode_outer("_records").alias("_r")).select(
            "_r.*", "file", "readable", *from_name)
    return rows.select(*RECORD_COLUMNS, "file", (F.col("readable") & (F.col("topic") != "")).alias("readable"))


def load_exports(spark: SparkSession, path: str, root: str, fmt: str = "json_array", checkpoint: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the exported files that are new since the last run; return the table of records.

    Unreadable files are set aside: ``unreadable_files`` lists them.
    """
    def load_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # opening and parsing the files is most of the work
        try:
            (batch.where("NOT readable").select("file").distinct().coalesce(1)
             .write.mode("overwrite").parquet(f"{root}/unreadable/batch={batch_id}"))
            good = batch.where("readable AND offset IS NOT NULL").select(*RECORD_COLUMNS)
            append_batch(good, batch_id, f"{root}/records", RECORD_ID, ["topic", "partition"], "offset", persisted=True)
        finally:
            batch.unpersist()

    files = exported_records(spark, path, fmt, max_files_per_trigger)
    run_until_drained(files.writeStream.option("checkpointLocation", checkpoint or f"{root}/checkpoint").foreachBatch(load_batch))
    return batches_before(spark, f"{root}/records").select(*RECORD_COLUMNS)


def unreadable_files(spark: SparkSession, root: str) -> DataFrame:
    return batches_before(spark, f"{root}/unreadable")
