"""Jobs landing a document collection (``order_documents``) in sinks that
take flat values: binary as text, arrays and nested documents as JSON text,
wall-clock times converted to UTC instants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import encode
from tidemark.session import work_dir
from tidemark.sinks.versioned import read_latest, write_version
from tidemark.sources.tables import read_table

DOCUMENT_ZONE = "Asia/Riyadh"


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_documents")


def encode_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Attachments as standard base64, URL-safe base64 and hex text."""
    a = F.col("attachment")
    return _docs(spark, folder).select(
        "doc_id", encode.encode_binary(a, "base64").alias("b64"),
        encode.encode_binary(a, "base64-url-safe").alias("b64url"),
        encode.encode_binary(a, "hex").alias("hex"))


def encode_arrays(spark: SparkSession, folder: str, mode: str = "array_string") -> DataFrame:
    """Tags and order lines as JSON array text."""
    out = encode.encode_arrays(_docs(spark, folder).select("doc_id", "tags", "lines"), mode)
    return out.select("doc_id", F.col("tags").alias("tags_json"), F.col("lines").alias("lines_json"))


def encode_nested(spark: SparkSession, folder: str, mode: str = "string") -> DataFrame:
    """Shipping documents as JSON object text."""
    out = encode.encode_nested(_docs(spark, folder).select("doc_id", "shipping"), mode)
    return out.select("doc_id", F.col("shipping").alias("shipping_json"))


def to_utc(spark: SparkSession, folder: str, zone: str = " " + DOCUMENT_ZONE,
           server_zone: str | None = None) -> DataFrame:
    """Creation times read in the source connection's zone, as UTC instants."""
    z = encode.resolve_zone(zone, server_zone)
    session_zone = spark.conf.get("spark.sql.session.timeZone")
    return _docs(spark, folder).select(
        "doc_id", encode.to_utc(F.col("created_local"), z, session_zone).alias("created_utc"))


def encoded_documents(docs: DataFrame, zone: str, session_zone: str) -> DataFrame:
    """Flat form of the documents for a landing table."""
    return docs.select(
        "doc_id", "customer_ref",
        encode.to_utc(F.col("created_local"), zone, session_zone).alias("created_utc"),
        F.to_json("tags").alias("tags_json"), F.to_json("lines").alias("lines_json"),
        F.to_json("shipping").alias("shipping_json"),
        encode.encode_binary(F.col("attachment"), "base64").alias("attachment_b64"),
        "comment")


def land_documents_encoded(spark: SparkSession, folder: str, zone: str = DOCUMENT_ZONE) -> DataFrame:
    """Land the documents with every value flattened and write the landing
    table as a new version."""
    session_zone = spark.conf.get("spark.sql.session.timeZone")
    root = work_dir(spark, "documents_landed")
    write_version(encoded_documents(_docs(spark, folder), zone, session_zone), root)
    return read_latest(spark, root)


ENCODE_BINARY_SQL = """
SELECT doc_id, base64(attachment) AS b64,
       replace(replace(base64(attachment), '+', '-'), '/', '_') AS b64url,
       lower(hex(attachment)) AS hex
FROM order_documents
"""

TO_UTC_SQL = """
SELECT doc_id, timezone('Asia/Riyadh', created_local) AS created_utc FROM order_documents
"""
