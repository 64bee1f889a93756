"""Encodings for sinks that cannot hold raw bytes, arrays, nested values or
wall-clock times; and JSON messages that carry their schema."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BINARY_MODES = ("bytes", "base64", "base64-url-safe", "hex")
ARRAY_MODES = ("array", "array_string")
NESTED_MODES = ("document", "string")
ISO_MICROS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def encode_binary(col: Column, mode: str = "bytes") -> Column:
    """Binary as bytes (unchanged), base64 (padded, no line breaks), URL-safe
    base64 ('+' to '-', '/' to '_', padding kept) or lower-case hex."""
    if mode not in BINARY_MODES:
        raise ValueError(f"binary mode must be one of {BINARY_MODES}, not {mode!r}")
    if mode == "bytes":
        return col
    b64 = F.regexp_replace(F.base64(col), r"[\r\n]", "")
    if mode == "base64":
        return b64
    if mode == "base64-url-safe":
        return F.translate(b64, "+/", "-_")
    return F.lower(F.hex(col))


def encode_arrays(df: DataFrame, mode: str = "array_string",
                  columns: list[str] | None = None) -> DataFrame:
    """Array columns kept (``array``) or written as JSON text
    (``array_string``); order and repeats kept, NULL stays NULL."""
    if mode not in ARRAY_MODES:
        raise ValueError(f"array mode must be one of {ARRAY_MODES}, not {mode!r}")
    if mode == "array":
        return df
    cols = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)]
    return df.withColumns({c: F.to_json(F.col(c)) for c in cols})


def encode_nested(df: DataFrame, mode: str = "document",
                  columns: list[str] | None = None) -> DataFrame:
    """Nested documents (struct or map columns) kept (``document``) or
    written as JSON object text (``string``); other columns untouched."""
    if mode not in NESTED_MODES:
        raise ValueError(f"nested mode must be one of {NESTED_MODES}, not {mode!r}")
    if mode == "document":
        return df
    cols = columns or [f.name for f in df.schema.fields
                       if isinstance(f.dataType, (T.StructType, T.MapType))]
    return df.withColumns({c: F.to_json(F.col(c)) for c in cols})


def resolve_zone(zone: str | None, server_zone: str | None = None) -> str:
    """Connection zone: ``SERVER`` (the default) needs the server's zone to be
    given; names are trimmed."""
    z = (zone or "SERVER").strip()
    if z.upper() == "SERVER":
        if not server_zone:
            raise ValueError("time zone 'SERVER' needs the database server's zone")
        z = server_zone.strip()
    return z


def to_utc(col: Column, zone: str, session_zone: str = "UTC") -> Column:
    """Instant whose wall-clock time in ``zone`` equals the ``timestamp_ntz``
    value.  ``convert_timezone`` shifts the wall clock into the session
    zone, whose cast to ``timestamp`` is then exact whatever that zone is."""
    return F.convert_timezone(F.lit(zone), F.lit(session_zone), col).cast("timestamp")


_SCHEMA_TYPES = {"bigint": "int64", "int": "int32", "smallint": "int16", "tinyint": "int8",
                 "string": "string", "double": "double", "float": "float", "boolean": "boolean",
                 "binary": "bytes", "timestamp": "string", "timestamp_ntz": "string",
                 "date": "string"}


def schema_type(dt: T.DataType) -> str:
    """Type name of a column in a JSON message schema (decimals as double)."""
    name = dt.simpleString()
    if name.startswith("decimal"):
        return "double"
    return _SCHEMA_TYPES.get(name, "string")


def json_options(keep_nulls: bool = True) -> dict[str, str]:
    return {"timestampFormat": ISO_MICROS_UTC, "ignoreNullFields": str(not keep_nulls).lower()}


def json_with_schema(df: DataFrame, keep_nulls: bool = True) -> Column:
    """JSON message ``{"schema": {...}, "payload": {...}}`` of all columns.

    The schema lists each column with its type and ``optional: true``; it is
    built from the DataFrame schema once (a constant), and the payload holds
    the row, decimals as numbers and times as ISO-8601 UTC text.
    """
    # the schema part is the same for every row: rendered once, as text
    schema = json.dumps({"type": "struct", "fields": [
        {"field": f.name, "type": schema_type(f.dataType), "optional": True}
        for f in df.schema.fields]}, separators=(",", ":"))
    payload = F.to_json(F.struct(*[F.col(c) for c in df.columns]), json_options(keep_nulls))
    return F.concat(F.lit('{"schema":' + schema + ',"payload":'), payload, F.lit("}"))
