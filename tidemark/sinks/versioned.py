"""Tables replaced atomically by writing a new version folder.

A table root holds folders ``v00000001``, ``v00000002``, ...; each is written
completely by one Spark job, whose commit drops a ``_SUCCESS`` marker last.
Readers take the highest version that carries the marker, so a refresh that
fails half way is never seen and a reader never sees a mix of two versions.
Writing the same version twice (a replayed micro-batch) is refused by the
``errorifexists`` mode, which makes versioned writes idempotent per version.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{8})$")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write has committed."""
    fs, jvm = _fs(spark, root)
    base = jvm.org.apache.hadoop.fs.Path(root)
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:08d}"


def write_version(df: DataFrame, root: str, version: int | None = None,
                  partition_by: list[str] | None = None, replace: bool = False,
                  rebalance: bool = True) -> int:
    """Write ``df`` as a new version of the table at ``root``; return its
    number.  ``replace`` rewrites a version left unfinished by a failed run.
    ``rebalance`` brings the rows of a folder together first; without it each task writes
    a file to every folder it has rows of, which suits a few folders."""
    spark = df.sparkSession
    if version is None:
        done = committed_versions(spark, root)
        version = (done[-1] + 1) if done else 1
    if partition_by and rebalance:
        # adaptive rebalancing by the folder columns: few files per small
        # folder, a large folder split over several writers
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite" if replace else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(root, version))
    return version


def has_version(spark: SparkSession, root: str, version: int) -> bool:
    return version in committed_versions(spark, root)


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(root, version))


def latest_before(spark: SparkSession, root: str, version: int) -> int | None:
    """Newest committed version below ``version``."""
    older = [v for v in committed_versions(spark, root) if v < version]
    return older[-1] if older else None


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jvm = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path))


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest committed version of the table, or None (or an empty frame
    of ``schema``) when nothing was committed yet."""
    done = committed_versions(spark, root)
    if not done:
        return None if schema is None else spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(root, done[-1]))


def remove_own_version(spark: SparkSession, root: str, version: int) -> None:
    """Delete a version that the calling run itself wrote and has replaced since."""
    fs, jvm = _fs(spark, root)
    fs.delete(jvm.org.apache.hadoop.fs.Path(version_path(root, version)), True)
