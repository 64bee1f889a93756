"""Settings for tables of long texts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

#: Rows that a Python worker gets at once. Spark's default of 10,000 suits short rows;
#: of whole documents it would fill a worker's memory.
BATCH_ROWS = 1000


def hold_few_texts(spark: SparkSession) -> None:
    """Bound the rows in a Python worker, for all queries of the session from now on."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def exact_id(name: str) -> Column:
    """A column of whole numbers as text, for pandas: next to a null, it would turn them into
    floating-point numbers, which are not exact above 2^53."""
    return F.col(name).cast("long").cast("string").alias(name)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    hold_few_texts(spark)
    return read_table(spark, folder, "documents")
