"""Multi-measure records sent to the write interface for the shop table: validation and typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.values import VALUE_TYPES, parse_double, value_converts
from tidemark.sources.write_requests import (
    BAD_VALUE, DUPLICATE_DIMENSION, MALFORMED, UNKNOWN_TYPE, milliseconds_to_time, unusable_time,
)

DUPLICATE_MEASURE = "duplicate_measure"
METRIC_DIMENSIONS = ("store", "country", "channel", "shopper", "session", "action")
TEXT_MEASURES = ("search_term", "product", "promo")
NUMBER_MEASURES = ("amount",)

METRICS_SCHEMA = T.StructType(
    [
        *[T.StructField(name, T.StringType()) for name in (*METRIC_DIMENSIONS, "measure_name")],
        T.StructField("time", T.TimestampType()),
        T.StructField("version", T.LongType()),
        *[T.StructField(name, T.StringType()) for name in TEXT_MEASURES],
        *[T.StructField(name, T.DoubleType()) for name in NUMBER_MEASURES],
    ]
)


def _repeats(names: Column) -> Column:
    return F.size(F.array_distinct(names)) < F.size(names)


def _all_known(names: Column, known: tuple[str, ...]) -> Column:
    return F.coalesce(F.forall(names, lambda name: name.isin(*known)), F.lit(False))


def check_metric_records(requests: DataFrame, any_name: bool = False) -> DataFrame:
    """Records without their absent dimensions and measures, and the ``reason`` why one cannot be stored, or null.

    A dimension without a value and a measure with a missing or empty value count as absent. A name that the table has
    no column for makes a record malformed, since it could not be kept whole. With ``any_name`` other names are allowed,
    and their measures may have any type.
    """
    present = requests.select(
        "seq",
        "request_id",
        F.filter(F.coalesce("dimensions", F.array()), lambda d: d["value"].isNotNull()).alias("dimensions"),
        "measure_name",
        F.filter(F.coalesce("measure_values", F.array()), lambda m: m["value"] != "").alias("measure_values"),
        "time",
        F.coalesce("version", F.lit(1).cast("long")).alias("version"),
    )
    dimensions, measures = F.col("dimensions.name"), F.col("measure_values.name")
    malformed = (
        F.coalesce(F.col("measure_name") == "", F.lit(True))
        | (F.size(dimensions) == 0)
        | (F.size(measures) == 0)
        | unusable_time(F.col("time"))
    )
    if not any_name:
        malformed |= ~_all_known(dimensions, METRIC_DIMENSIONS) | ~_all_known(measures, TEXT_MEASURES + NUMBER_MEASURES)

    def wrong_type(measure: Column) -> Column:
        expected = F.when(measure["name"].isin(*NUMBER_MEASURES), "DOUBLE").when(measure["name"].isin(*TEXT_MEASURES), "VARCHAR")
        return F.coalesce(measure["type"] != expected, ~measure["type"].isin(*VALUE_TYPES), F.lit(True))

    def wrong_value(measure: Column) -> Column:
        return ~value_converts(measure["value"], measure["type"])

    reason = (
        F.when(malformed, MALFORMED)
        .when(_repeats(dimensions), DUPLICATE_DIMENSION)
        .when(_repeats(measures), DUPLICATE_MEASURE)
        .when(F.exists("measure_values", wrong_type), UNKNOWN_TYPE)
        .when(F.exists("measure_values", wrong_value), BAD_VALUE)
    )
    return present.withColumn("reason", reason)


def metric_rows(valid: DataFrame) -> DataFrame:
    """Valid records as rows of the shop table, with ``seq`` and ``request_id``."""

    def named(pairs: str, name: str) -> Column:
        return F.get(F.filter(pairs, lambda p: p["name"] == name), 0)["value"]

    return valid.select(
        "seq",
        "request_id",
        *[named("dimensions", name).alias(name) for name in METRIC_DIMENSIONS],
        "measure_name",
        milliseconds_to_time(F.col("time")).alias("time"),
        "version",
        *[named("measure_values", name).alias(name) for name in TEXT_MEASURES],
        *[parse_double(named("measure_values", name)).alias(name) for name in NUMBER_MEASURES],
    )
