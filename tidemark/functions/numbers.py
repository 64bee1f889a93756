"""Lenient numeric reading of JSON fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.sources.records import json_kind

LONG_MIN = -(2 ** 63)
LONG_MAX = 2 ** 63 - 1
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _clamped_integer(text: Column) -> Column:
    """Integer text to bigint, clamped to the 64-bit range."""
    exact = text.try_cast("decimal(38,0)").try_cast("bigint")
    return F.coalesce(exact, F.when(text.startswith("-"), F.lit(LONG_MIN))
                      .otherwise(F.lit(LONG_MAX)).cast("bigint"))


def _truncated_number(text: Column) -> Column:
    """Decimal or exponent text truncated toward zero, clamped to 64 bits."""
    dec = text.try_cast("decimal(38,18)")
    from_dec = dec.try_cast("bigint")
    dbl = text.try_cast("double")
    from_dbl = F.when(dbl >= F.lit(9.223372036854775807e18), F.lit(LONG_MAX)) \
        .when(dbl <= F.lit(-9.223372036854775808e18), F.lit(LONG_MIN)) \
        .otherwise(dbl.try_cast("bigint"))
    over = F.when(text.startswith("-"), F.lit(LONG_MIN)).otherwise(F.lit(LONG_MAX))
    return F.coalesce(from_dec, F.when(dec.isNotNull(), over), from_dbl).cast("bigint")


def lenient_int64(value: Column) -> Column:
    """Read a JSON value (a variant) leniently as a 64-bit integer.

    NULL when absent or JSON null; an integer (or a string holding an
    optionally signed run of digits) is parsed, values beyond the 64-bit range
    clamped to its ends; a fractional number is truncated toward zero; any
    other text or type gives 0.
    """
    kind = json_kind(value)
    as_text = F.try_variant_get(value, "$", "string")
    number_text = F.to_json(value)
    return (F.when(value.isNull() | (kind == F.lit("null")), F.lit(None).cast("bigint"))
            .when(kind == F.lit("string"),
                  F.when(F.regexp_like(as_text, F.lit(_INTEGER_TEXT)), _clamped_integer(as_text))
                  .otherwise(F.lit(0).cast("bigint")))
            .when(kind == F.lit("number"),
                  F.when(F.regexp_like(number_text, F.lit(_INTEGER_TEXT)),
                         _clamped_integer(number_text))
                  .otherwise(_truncated_number(number_text)))
            .otherwise(F.lit(0).cast("bigint")))
