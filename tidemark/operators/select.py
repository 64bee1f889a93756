"""Selection of tables, topics, columns and record parts."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_PARTS = ("key", "offset", "timestamp", "value", "headers")
VERSION_COLUMNS = ("_ts_ms", "_offset", "_partition", "__deleted")


def split_list(text: str | None) -> list[str]:
    """Comma list to items: trimmed, empty items dropped."""
    return [t.strip() for t in (text or "").split(",") if t.strip()]


def _compile(regexes: str) -> list[re.Pattern]:
    return [re.compile(r) for r in split_list(regexes)]


def _fullmatch(patterns: list[re.Pattern], name: str) -> bool:
    return any(p.fullmatch(name) for p in patterns)


def _check_lists(include: str | None, exclude: str | None) -> None:
    if include and exclude:
        raise ValueError("give a column include list or an exclude list, not both")


def include_columns(df: DataFrame, qualified_table: str, regexes: str,
                    keys: Sequence[str] = ("account_id",), exclude: str | None = None,
                    always: Sequence[str] = VERSION_COLUMNS) -> DataFrame:
    """Keep value columns whose ``<schema.table>.<column>`` fully matches one
    of the comma-separated regexes; key and version columns always stay.
    The selection is decided on the schema, so Catalyst prunes the scan."""
    _check_lists(regexes, exclude)
    pats = _compile(regexes)
    keep = [c for c in df.columns
            if c in keys or c in always or _fullmatch(pats, f"{qualified_table}.{c}")]
    return df.select(*keep)


def exclude_columns(df: DataFrame, qualified_table: str, regexes: str,
                    keys: Sequence[str] = ("account_id",), include: str | None = None,
                    always: Sequence[str] = VERSION_COLUMNS) -> DataFrame:
    """Drop value columns whose ``<schema.table>.<column>`` fully matches one
    of the comma-separated regexes; key and version columns are never dropped."""
    _check_lists(include, regexes)
    pats = _compile(regexes)
    keep = [c for c in df.columns
            if c in keys or c in always or not _fullmatch(pats, f"{qualified_table}.{c}")]
    return df.select(*keep)


def output_parts(records: DataFrame, parts: str | Sequence[str] | None = None) -> DataFrame:
    """Project records to the chosen parts in the order key, offset,
    timestamp, value, headers; value only by default.  Unknown names are an
    error; repeats count once."""
    wanted = split_list(parts) if isinstance(parts, str) else list(parts or ["value"])
    unknown = [p for p in wanted if p not in RECORD_PARTS]
    if unknown:
        raise ValueError(f"unknown record parts {unknown}; choose from {RECORD_PARTS}")
    return records.select(*[p for p in RECORD_PARTS if p in wanted])


def topic_table(topic: str = "topic"):
    """(schema, schema.table) of topics named ``prefix.schema.table``; NULL
    for topics with fewer than three dot segments."""
    parts = F.split(F.col(topic), r"\.")
    ok = F.size(parts) >= 3
    schema = F.when(ok, F.element_at(parts, -2))
    table = F.when(ok, F.concat_ws(".", F.element_at(parts, -2), F.element_at(parts, -1)))
    return schema, table


def select_tables(records: DataFrame, schemas: str | None, tables: str | None,
                  topic: str = "topic") -> DataFrame:
    """Keep records whose schema is listed and whose schema.table is listed
    (comma lists, items trimmed, compared exactly)."""
    schema, table = topic_table(topic)
    out = records
    if tables is not None:
        items = split_list(tables)
        # implied by the exact test below and pushed down to the scan: a kept
        # topic ends with ".schema.table"
        ends = [F.col(topic).endswith("." + t) for t in items]
        out = out.filter(reduce(lambda a, b: a | b, ends) if ends else F.lit(False))
        out = out.filter(table.isin(*items))
    if schemas is not None:
        out = out.filter(schema.isin(*split_list(schemas)))
    return out


def select_databases(records: DataFrame, databases: str, topic: str = "topic") -> DataFrame:
    """Records whose topic ``prefix.database.table`` names a listed database (comma list,
    items trimmed, compared exactly), with the columns ``database`` and ``table_name`` in
    front.  Shorter topics belong to no database."""
    names = split_list(databases)
    parts = F.split(F.col(topic), r"\.")
    # implied by the exact test, and pushed down to the scan
    near = reduce(lambda a, b: a | b, [F.col(topic).contains(f".{n}.") for n in names], F.lit(False))
    return (records.where(near).where((F.size(parts) >= 3) & F.element_at(parts, -2).isin(*names))
            .select(F.element_at(parts, -2).alias("database"), F.element_at(parts, -1).alias("table_name"), "*"))


def select_topics(records: DataFrame, topics: str, prefix: str = "",
                  topic: str = "topic") -> DataFrame:
    """Keep records whose topic starts with ``prefix`` and is listed exactly."""
    return records.filter(F.col(topic).startswith(prefix) & F.col(topic).isin(*split_list(topics)))


def since(records: DataFrame, start_time=None, ts: str = "timestamp") -> DataFrame:
    """Records at or after ``start_time``; None keeps all."""
    if start_time is None:
        return records
    return records.filter(F.col(ts) >= F.lit(start_time).cast("timestamp"))
