"""Read the parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    JSON texts may repeat a field, and its last value counts. Spark takes such a text for
    malformed unless the session allows it, so that is set here for every job.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
