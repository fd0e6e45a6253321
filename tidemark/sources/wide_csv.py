"""Multi-measure CSV lines (with a header per file) to records named ``metrics``.

Fields 0-5 are dimensions and fields 7-10 measures, all named by the file's
header (line 0); field 6, the file's own time, is ignored. Fields follow CSV
quoting: double quotes enclose commas and ``""`` is a quote. Empty fields are
null. Each data line becomes one record with ``time = now - 50 ms * line_no``.
"""

from __future__ import annotations

import csv
import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import ordinal_time
from tidemark.functions.values import parse_double

WIDE_FIELDS = 11
DIMENSION_FIELDS = range(0, 6)
TEXT_MEASURE_FIELDS = range(7, 10)
NUMBER_FIELD = 10
MEASURE_NAME = "metrics"
# Header of the shop front-end exports; used when a caller names no header.
DEFAULT_HEADER = (
    "store", "country", "channel", "shopper", "session", "action", "file_time", "search_term", "product", "promo",
    "amount",
)

BAD_HEADER = "bad_header"
MALFORMED = "malformed_line"
NO_MEASURES = "no_measures"
BAD_VALUE = "bad_value"


def split_quoted(line: Column) -> Column:
    """CSV fields of a line, honouring double quotes and doubled quotes, in time linear in its length."""
    # Between quotes, every second piece lies outside of them. Only commas there separate fields.
    pieces = F.transform(F.split(line, '"', -1), lambda p, i: F.when(i % 2 == 0, F.translate(p, ",", "\n")).otherwise(p))
    raw = F.split(F.array_join(pieces, '"'), "\n", -1)

    def unquote(x: Column) -> Column:
        quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
        inner = x.substr(F.lit(2), F.length(x) - 2)
        return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(x)

    return F.transform(raw, unquote)


def is_blank(line: Column) -> Column:
    return F.length(F.trim(line)) == 0


def header_names(lines: DataFrame) -> dict[str, list[str]]:
    """Field names by header text (line 0 of the files), none for a header that is too short. Equal headers count once."""
    headers = [r[0] for r in lines.filter(F.col("line_no") == 0).select("line").distinct().collect()]
    split = {header: next(csv.reader([header]), [])[:WIDE_FIELDS] for header in sorted(headers)}
    return {header: names if len(names) == WIDE_FIELDS else [] for header, names in split.items()}


def parse_wide(lines: DataFrame, now: dt.datetime | None = None, names: list[str] | None = None) -> DataFrame:
    """Every data line (not header, not blank) with its reason (null when accepted) and typed record.

    Output: ``file_name, line_no, <6 dimensions>, measure_name, time, <3 text measures>, <number>, reason``. Columns
    are named by ``names``, or else by each file's own header; a name that a file's header lacks is null in its rows.
    All lines of a file whose header is too short are refused; other files are not affected.
    """
    found_headers = {} if names else header_names(lines)
    headers = {text: fields for text, fields in found_headers.items() if fields}
    short = [text for text in found_headers if text not in headers]
    named = list(headers.values()) or [names or list(DEFAULT_HEADER)]
    data = lines.filter((F.col("line_no") != 0) & ~is_blank(F.col("line")))
    header = F.lit(None)
    if len(named) > 1 or short:
        own = lines.filter(F.col("line_no") == 0).select("file_name", F.col("line").alias("_h")).dropDuplicates(["file_name"])
        data, header = data.join(own, "file_name", "left"), F.col("_h")
    staged = data.select("file_name", "line_no", header.alias("_h"), split_quoted(F.col("line")).alias("_f"))
    f = F.col("_f")

    def field(i: int) -> Column:
        v = F.get(f, i)
        return F.when(v != "", v)

    measures = [field(i) for i in (*TEXT_MEASURE_FIELDS, NUMBER_FIELD)]
    no_measures = measures[0].isNull() & measures[1].isNull() & measures[2].isNull() & measures[3].isNull()
    amount = parse_double(measures[3])
    reason = (
        F.when(F.col("_h").isin(short), F.lit(BAD_HEADER))
        .when(F.size(f) < WIDE_FIELDS, F.lit(MALFORMED))
        .when(no_measures, F.lit(NO_MEASURES))
        .when(measures[3].isNotNull() & amount.isNull(), F.lit(BAD_VALUE))
    )

    def columns(places: Iterable[int], value: Callable[[int], Column]) -> list[Column]:
        """One column for each name that a header gives to one of these places."""
        if len(named) == 1:
            return [value(i).alias(named[0][i]) for i in places]
        found: dict[str, list[Column]] = {}
        for text, fields in headers.items():
            for i in places:
                found.setdefault(fields[i], []).append(F.when(F.col("_h") == F.lit(text), value(i)))
        return [F.coalesce(*values).alias(name) for name, values in found.items()]

    return staged.select(
        "file_name",
        "line_no",
        *columns(DIMENSION_FIELDS, lambda i: F.get(f, i)),
        F.lit(MEASURE_NAME).alias("measure_name"),
        ordinal_time(F.col("line_no"), now).alias("time"),
        *columns(TEXT_MEASURE_FIELDS, field),
        *columns([NUMBER_FIELD], lambda _: amount),
        reason.alias("reason"),
    )


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Accepted lines as multi-measure records (without the reason)."""
    return parsed.filter(F.col("reason").isNull()).drop("reason")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Refused data lines: ``file_name, line_no, reason``."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def file_counts(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file: all lines, accepted and rejected data lines."""
    totals = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    outcome = parsed.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("accepted"), F.count_if(F.col("reason").isNotNull()).alias("rejected")
    )
    return totals.join(outcome, "file_name", "left").select(
        "file_name", "lines", F.coalesce("accepted", F.lit(0)).alias("accepted"),
        F.coalesce("rejected", F.lit(0)).alias("rejected"),
    )
