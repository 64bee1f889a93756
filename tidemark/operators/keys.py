"""Primary-key resolution for upserts into tables fed by change records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.records import field, json_object, utf8_text

KEY_MODES = ("record_key", "record_value", "none")


def resolve_key(records: DataFrame, mode: str = "record_key",
                key_fields: list[tuple[str, str]] | None = None,
                value_fields: list[tuple[str, str]] | None = None,
                fallback_fields: list[tuple[str, str]] | None = None,
                upsert: bool = True) -> DataFrame:
    """Add primary-key columns ``pk_<name>`` to JSON change records.

    ``record_key``: fields of the record key; when the key is NULL or lacks a
    field, the matching ``fallback_fields`` entry is read from the value.
    ``record_value``: ``value_fields`` from the value.  ``none`` is only
    allowed for append writes; with ``upsert`` it is an error.
    """
    if mode not in KEY_MODES:
        raise ValueError(f"primary key mode must be one of {KEY_MODES}, not {mode!r}")
    if mode == "none":
        if upsert:
            raise ValueError("an upsert needs a primary key; mode 'none' only suits append writes")
        return records
    key_obj = json_object(utf8_text("key"))
    val_obj = json_object(utf8_text("value"))
    out = records
    if mode == "record_key":
        fallback = fallback_fields or []
        for i, (name, type_) in enumerate(key_fields or []):
            from_key = field(key_obj, name, type_)
            if i < len(fallback):
                fb_name, fb_type = fallback[i]
                from_key = F.coalesce(from_key, field(val_obj, fb_name, fb_type).cast(type_))
            out = out.withColumn(f"pk_{name}", from_key)
    else:
        for name, type_ in value_fields or []:
            out = out.withColumn(f"pk_{name}", field(val_obj, name, type_))
    return out
