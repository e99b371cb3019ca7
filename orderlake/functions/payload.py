"""Checks on JSON order messages, evaluated in the JVM with the VARIANT type.

A message is wrapped as ``[<payload>,"<end>"]`` before parsing, so the parse
only succeeds with exactly two elements when the payload is one complete JSON
value with nothing after it; the first element must then be an object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schemas import RAW_ORDER_FIELDS

_END = "~end-of-message~"

INTEGER_FIELDS = tuple(f.name for f in RAW_ORDER_FIELDS.fields if f.dataType.typeName() == "integer")
TEXT_FIELDS = tuple(f.name for f in RAW_ORDER_FIELDS.fields if f.dataType.typeName() == "string")


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wrapped_variant(payload: str | Column) -> Column:
    """The payload parsed inside a two-element sentinel array (NULL if invalid JSON)."""
    return F.try_parse_json(F.concat(F.lit("["), _as_col(payload), F.lit(f',"{_END}"]')))


def message_object(wrapped: Column) -> Column:
    """The message value (first array element)."""
    return F.try_variant_get(wrapped, F.lit("$[0]"), "variant")


def is_single_object(wrapped: Column) -> Column:
    """True when the wrapped parse holds exactly one JSON object followed by the sentinel."""
    return (
        wrapped.isNotNull()
        & (F.try_variant_get(wrapped, F.lit("$[1]"), "string") == F.lit(_END))
        & F.try_variant_get(wrapped, F.lit("$[2]"), "variant").isNull()
        & F.schema_of_variant(message_object(wrapped)).startswith("OBJECT")
    )


def field_type(obj: Column, name: str) -> Column:
    """JSON type name of a field of the message object (NULL when missing)."""
    return F.schema_of_variant(F.try_variant_get(obj, F.lit(f"$.{name}"), "variant"))


def field_value(obj: Column, name: str) -> Column:
    """The field as its raw-schema type; NULL when missing or JSON null."""
    target = "int" if name in INTEGER_FIELDS else "string"
    return F.try_variant_get(obj, F.lit(f"$.{name}"), target)


def field_type_ok(type_name: Column, value: Column, name: str) -> Column:
    """Given a field's ``field_type`` and ``field_value``: missing or JSON null,
    or a string for text fields, or an integer that fits in 32 bits for
    integer fields."""
    absent = type_name.isNull() | (type_name == F.lit("VOID"))
    if name in INTEGER_FIELDS:
        ok = type_name.isin("TINYINT", "SMALLINT", "INT", "BIGINT") & value.isNotNull()
    else:
        ok = type_name == F.lit("STRING")
    return absent | ok
