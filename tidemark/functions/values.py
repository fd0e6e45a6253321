"""Typed values from text, and rounding.

Measurement values travel as text with a type tag. These expressions decide
whether a text converts to its tag's type and produce the typed value; they
are plain column expressions, so validation never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The measure value types a record may declare, spelled exactly.
VALUE_TYPES = ("DOUBLE", "VARCHAR", "BIGINT", "BOOLEAN")

# Typed value slots of a stored single-measure row, in table order.
VALUE_SLOTS = {
    "DOUBLE": ("measure_value_double", "double"),
    "VARCHAR": ("measure_value_varchar", "string"),
    "BIGINT": ("measure_value_bigint", "bigint"),
    "BOOLEAN": ("measure_value_boolean", "boolean"),
}

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"


def parse_double(text: Column) -> Column:
    """A finite decimal number, surrounding spaces ignored; null otherwise.

    Rejects NaN, Infinity, hexadecimal and anything that overflows a double.
    """
    t = F.trim(text)
    value = F.when(t.rlike(_DECIMAL), t.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) <= F.lit(1.7976931348623157e308)), value)


def parse_bigint(text: Column) -> Column:
    """A 64-bit integer, surrounding spaces ignored; null otherwise."""
    t = F.trim(text)
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def parse_boolean(text: Column) -> Column:
    """``true`` or ``false`` in any case, surrounding spaces ignored; null otherwise."""
    t = F.lower(F.trim(text))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def parse_varchar(text: Column) -> Column:
    """Any non-empty text, kept exactly as written; null otherwise."""
    return F.when(F.length(text) > 0, text)


def typed_slots(text: Column, type_tag: Column) -> list[Column]:
    """The four value slots for a value text and its tag; only the tag's slot can be set."""
    parsers = {
        "DOUBLE": parse_double,
        "VARCHAR": parse_varchar,
        "BIGINT": parse_bigint,
        "BOOLEAN": parse_boolean,
    }
    return [
        F.when(type_tag == F.lit(tag), parsers[tag](text)).cast(dtype).alias(name)
        for tag, (name, dtype) in VALUE_SLOTS.items()
    ]


def value_converts(text: Column, type_tag: Column) -> Column:
    """True when the text converts to the tag's type (tag assumed known)."""
    return (
        F.when(type_tag == "DOUBLE", parse_double(text).isNotNull())
        .when(type_tag == "VARCHAR", parse_varchar(text).isNotNull())
        .when(type_tag == "BIGINT", parse_bigint(text).isNotNull())
        .when(type_tag == "BOOLEAN", parse_boolean(text).isNotNull())
        .otherwise(F.lit(False))
    )
