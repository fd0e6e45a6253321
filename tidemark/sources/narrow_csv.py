"""Headerless single-measure CSV lines to typed measurement rows.

A line holds three dimension name/value pairs (in any order), the measure
name, the value text and its type tag. Lines are split on every comma; quotes
have no meaning. Rows are validated with column expressions and carry the
reason of the first failing test; accepted rows get the value in the slot of
their type and the synthetic time ``now - 50 ms * line_no``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import ordinal_time
from tidemark.functions.values import VALUE_SLOTS, VALUE_TYPES, typed_slots, value_converts
from tidemark.sources.readings import DIMENSIONS, OTHER_DIMENSIONS, other_dimensions

# Fields of a narrow line: name/value pairs at 0-5, then measure, value, type.
NARROW_FIELDS = 9
SLOT_COLUMNS = tuple(name for name, _ in VALUE_SLOTS.values())

# Rejection reasons, in the order the tests are applied.
MALFORMED = "malformed_line"
DUPLICATE_DIMENSION = "duplicate_dimension"
UNKNOWN_TYPE = "unknown_type"
BAD_VALUE = "bad_value"


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def rejection_reason(fields: Column) -> Column:
    """Reason of the first failing test, or null for an acceptable line."""
    names = [_field(fields, i) for i in (0, 2, 4)]
    measure, value, tag = (_field(fields, i) for i in (6, 7, 8))
    malformed = (F.size(fields) < NARROW_FIELDS) | (measure == "")
    for n in names:
        malformed = malformed | (n == "")
    duplicate = (names[0] == names[1]) | (names[0] == names[2]) | (names[1] == names[2])
    unknown = ~tag.isin(*VALUE_TYPES)
    bad = ~value_converts(value, tag)
    return (
        F.when(malformed, F.lit(MALFORMED))
        .when(duplicate, F.lit(DUPLICATE_DIMENSION))
        .when(unknown, F.lit(UNKNOWN_TYPE))
        .when(bad, F.lit(BAD_VALUE))
    )


def dimension_value(fields: Column, name: str) -> Column:
    """Value of the named dimension among the three pairs, or null."""
    return (
        F.when(_field(fields, 0) == name, _field(fields, 1))
        .when(_field(fields, 2) == name, _field(fields, 3))
        .when(_field(fields, 4) == name, _field(fields, 5))
    )


def parse_narrow(
    lines: DataFrame, now: dt.datetime | None = None, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Every line with its reason (null when accepted) and, for accepted lines, its typed row.

    Output: ``file_name, line_no, <dimensions>, measure_name, time, <value slots>, measure_type, reason``.
    """
    fields = _fields(F.col("line"))
    staged = lines.select("file_name", "line_no", fields.alias("_f"))
    f = F.col("_f")
    reason = rejection_reason(f)
    pairs = F.array(*[F.struct(_field(f, i).alias("name"), _field(f, i + 1).alias("value")) for i in (0, 2, 4)])
    return staged.select(
        "file_name",
        "line_no",
        *[dimension_value(f, d).alias(d) for d in dimensions],
        other_dimensions(pairs).alias(OTHER_DIMENSIONS),
        _field(f, 6).alias("measure_name"),
        ordinal_time(F.col("line_no"), now).alias("time"),
        *typed_slots(_field(f, 7), _field(f, 8)),
        _field(f, 8).alias("measure_type"),
        reason.alias("reason"),
    )


def accepted_rows(parsed: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Accepted lines as measurement rows."""
    return parsed.filter(F.col("reason").isNull()).select(
        "file_name", "line_no", *dimensions, "measure_name", "time", *SLOT_COLUMNS, OTHER_DIMENSIONS
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Refused lines with their reason: ``file_name, line_no, reason``."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def cast_measures(lines: DataFrame) -> DataFrame:
    """For lines with at least 9 fields: the tag, the four typed slots and whether the value converts."""
    fields = _fields(F.col("line"))
    staged = lines.select("file_name", "line_no", fields.alias("_f")).filter(F.size("_f") >= NARROW_FIELDS)
    f = F.col("_f")
    slots = typed_slots(_field(f, 7), _field(f, 8))
    tag = _field(f, 8)
    ok = F.coalesce(
        F.when(tag == "DOUBLE", slots[0].isNotNull())
        .when(tag == "VARCHAR", slots[1].isNotNull())
        .when(tag == "BIGINT", slots[2].isNotNull())
        .when(tag == "BOOLEAN", slots[3].isNotNull()),
        F.lit(False),
    )
    return staged.select("file_name", "line_no", tag.alias("measure_type"), *slots, ok.alias("ok"))
