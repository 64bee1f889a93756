"""tidemark: change-data pipelines expressed as Spark DataFrame jobs.

Change feeds and snapshots of source tables are turned into append-only
histories and current-state tables: selection of tables and columns, static
enrichment, encoding of binary and nested values, routing of topics to
transforms and target tables, upserts with hard or soft deletes, purges of
superseded versions, quality checks, and Structured Streaming versions of the
same jobs.  Everything is declared with the DataFrame API so Catalyst plans
pruning, pushdown and shuffles.
"""

__version__ = "0.1.0"
