"""One change batch in each kind of table destination."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.accounts import KEY
from tidemark.session import work_dir
from tidemark.sinks.destinations import DESTINATIONS, destination, load
from tidemark.sources.tables import read_table

#: Write modes to load in, the default first.
MODES = {"snowflake": ("append", "upsert"), "clickhouse": ("upsert", "append"), "databricks": ("append", "upsert"),
         "postgresql": ("insert", "upsert"), "iceberg": ("insert",)}


def load_with_sink_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Load the accounts' change batch into every destination, in its default write mode and
    the other one, and report what each table holds then."""
    root = work_dir(spark, "destinations")
    # every destination takes the same batch: redeliveries are dropped once
    read_table(spark, folder, "account_changes").dropDuplicates(["_partition", "_offset"]).write.parquet(f"{root}/batch")
    changes, target = spark.read.parquet(f"{root}/batch"), read_table(spark, folder, "account_state")

    def report(load_in: tuple[str, str]) -> DataFrame:
        name, mode = load_in
        to = destination(name, write_mode=mode)
        return load(target, changes, f"{root}/{name}_{mode}", to, [KEY]).agg(
            F.lit(name).alias("sink"), F.lit(mode).alias("write_mode"),
            F.lit(mode == DESTINATIONS[name].write_mode).alias("is_default"),
            F.lit(to.hard_delete).cast("boolean").alias("hard_delete"), F.count("*").alias("rows"),
            F.count_if(F.col("__deleted") == "true").alias("deleted_rows"),
            F.sum("balance").cast("decimal(28,2)").alias("balance_total"))

    loads = [(name, mode) for name, modes in MODES.items() for mode in modes]
    with ThreadPoolExecutor(len(loads)) as pool:  # the destinations don't wait for each other
        return reduce(DataFrame.unionByName, pool.map(report, loads))


LOAD_WITH_SINK_DEFAULTS_SQL = """
WITH changes AS (SELECT * FROM account_changes
  QUALIFY row_number() OVER (PARTITION BY _partition, _offset ORDER BY _ts_ms) = 1),
appended AS (SELECT balance, __deleted FROM account_state UNION ALL SELECT balance, __deleted FROM changes),
candidates AS (
  SELECT account_id, balance, _ts_ms, _offset, _partition, __deleted, 1 AS own FROM account_state
  UNION ALL SELECT account_id, balance, _ts_ms, _offset, _partition, __deleted, 0 FROM changes
  WHERE account_id IS NOT NULL AND __deleted IS NOT NULL),
soft AS (SELECT * FROM candidates QUALIFY row_number() OVER (
  PARTITION BY account_id ORDER BY _ts_ms DESC, _offset DESC, _partition DESC, own DESC) = 1),
loads AS (SELECT * FROM (VALUES
  ('snowflake', 'append', true, false), ('snowflake', 'upsert', false, false), ('clickhouse', 'upsert', true, true),
  ('clickhouse', 'append', false, true), ('databricks', 'append', true, false), ('databricks', 'upsert', false, false),
  ('postgresql', 'insert', true, false), ('postgresql', 'upsert', false, false), ('iceberg', 'insert', true, NULL))
  t(sink, write_mode, is_default, hard_delete)),
loaded AS (
  SELECT l.*, a.* FROM loads l, appended a WHERE write_mode <> 'upsert'
  UNION ALL
  SELECT l.*, s.balance, s.__deleted FROM loads l, soft s
  WHERE write_mode = 'upsert' AND NOT (hard_delete AND s.own = 0 AND s.__deleted = 'true'))
SELECT sink, write_mode, is_default, hard_delete, count(*) AS rows,
       count(*) FILTER (__deleted = 'true') AS deleted_rows, sum(balance)::DECIMAL(28,2) AS balance_total
FROM loaded GROUP BY ALL
"""
