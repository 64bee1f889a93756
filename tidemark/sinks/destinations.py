"""Destinations by name, each with its own defaults."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tidemark.operators.merge import evolved_schema, project_to
from tidemark.sinks.appendable import append_evolving, read_appended
from tidemark.sinks.state import read_state, write_upsert


@dataclass(frozen=True)
class Destination:
    """How a destination takes a change batch. ``hard_delete`` and ``schema_evolution`` are None
    where the destination has no such option; ``tasks`` is the number of parallel writers."""

    write_mode: str
    hard_delete: bool | None = False
    schema_evolution: str | None = "basic"
    quote_identifiers: bool = True
    tasks: int | None = None


#: Defaults of each destination. Append and insert both keep every version.
DESTINATIONS = {
    "snowflake": Destination("append"),
    "clickhouse": Destination("upsert", hard_delete=True, quote_identifiers=False, tasks=5),
    "databricks": Destination("append", tasks=5),
    "postgresql": Destination("insert", tasks=5),
    "iceberg": Destination("insert", hard_delete=None, schema_evolution=None),
}
#: Most parallel writers that a destination takes.
MOST_TASKS = {"clickhouse": 10, "databricks": 100, "postgresql": 10}
WRITE_MODES = ("append", "insert", "upsert")


def destination(name: str, **options) -> Destination:
    """The destination's defaults, each of which ``options`` may replace."""
    if name not in DESTINATIONS:
        raise ValueError(f"unknown destination {name!r}; there are {', '.join(DESTINATIONS)}")
    chosen = replace(DESTINATIONS[name], **options)
    if chosen.write_mode not in WRITE_MODES:
        raise ValueError(f"write mode must be one of {WRITE_MODES}, not {chosen.write_mode!r}")
    if chosen.tasks is not None and not 1 <= chosen.tasks <= MOST_TASKS.get(name, chosen.tasks):
        raise ValueError(f"{name} takes 1 to {MOST_TASKS[name]} parallel tasks")
    return chosen


def load(target: DataFrame, changes: DataFrame, root: str, to: Destination, keys: Sequence[str]) -> DataFrame:
    """Bring a change batch into a table that starts as ``target``, the way ``to`` does it, and
    return the table.

    New columns of the batch are added to the table unless its schema is fixed ('none'); a
    destination without that option adds them too.
    """
    spark, evolution = target.sparkSession, to.schema_evolution or "basic"
    if to.write_mode != "upsert":
        append_evolving(target, root)
        append_evolving(changes.repartition(to.tasks) if to.tasks else changes, root, evolution)
        return read_appended(spark, root)
    schema = evolved_schema(target.schema, changes.schema, evolution)
    write_upsert(project_to(target, schema), project_to(changes, schema), root, keys, hard_delete=bool(to.hard_delete))
    return read_state(spark, root)
