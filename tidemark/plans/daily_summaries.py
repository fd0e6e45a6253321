"""Stored daily summaries that answer any range of dates without the readings.

For every measure and UTC date three things are kept that can be merged: the number
and sum of its values, a sketch of their distribution, and the set of factories that
sent them. Factories are numbered once, so that a set is a few bitmaps; their union
counts a factory once however many dates it was seen on. A date that changes is
summarised again by itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import utc_date
from tidemark.plans.tables import path_exists

VALUE = "measure_value_double"
# At this size a sketch's ranks are off by less than a thousandth of the values with room to spare; fewer values are exact.
SKETCH_SIZE = 16_384
PERCENTILES = {"p90_value": 0.9, "p95_value": 0.95, "p99_value": 0.99}

DAYS = "measure_name string, n bigint, total double, sketch binary, date date"
SETS = "measure_name string, bucket bigint, factories binary, date date"


def _number_factories(spark: SparkSession, seen: DataFrame, path: str) -> DataFrame:
    """Every factory's stored number; factories that have none get one that no other has."""
    after = 0
    if path_exists(spark, path):
        known = spark.read.parquet(path)
        seen, after = seen.join(known, "factory", "left_anti"), known.agg(F.max("number")).first()[0] or 0
    seen.select("factory", (F.monotonically_increasing_id() + after + 1).alias("number")).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _replace_dates(summaries: DataFrame, path: str) -> None:
    summaries.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def summarise_dates(readings: DataFrame, folder: str) -> None:
    """Store the summaries of all dates in ``readings``, in place of earlier ones of these dates.

    Takes whole dates. Values that are null or not finite are left out; repeated rows count.
    """
    spark = readings.sparkSession
    values = readings.filter(F.abs(VALUE) < float("inf")).select("measure_name", "factory", VALUE, utc_date("time").alias("date"))
    _replace_dates(values.groupBy("date", "measure_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum(VALUE).alias("total"), F.kll_sketch_agg_double(VALUE, SKETCH_SIZE).alias("sketch")
    ), f"{folder}/days")
    seen = values.filter(F.col("factory").isNotNull()).select("date", "measure_name", "factory").distinct()
    numbers = _number_factories(spark, seen.select("factory").distinct(), f"{folder}/numbers")
    _replace_dates(seen.join(numbers, "factory").groupBy("date", "measure_name", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("factories")
    ), f"{folder}/factories")


def over_ranges(spark: SparkSession, folder: str, ranges: DataFrame) -> DataFrame:
    """Answers ranges of dates from the summaries alone: one row per measure and range.

    ``ranges`` has the dates ``first`` and ``last``, bounds included. Returns ``measure_name, first, last, n, factories,
    avg_value`` and the percentiles. A range without values of a measure has no row for it.
    """
    dates = ranges.select("first", "last").distinct().withColumn("date", F.explode(F.sequence("first", "last")))
    keys = ["measure_name", "first", "last"]
    merged = spark.read.schema(DAYS).parquet(f"{folder}/days").join(dates, "date").groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.kll_merge_agg_double("sketch").alias("sketch")
    )
    sets = spark.read.schema(SETS).parquet(f"{folder}/factories").join(dates, "date")
    counted = sets.groupBy(*keys, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("factories")).alias("held")).groupBy(*keys).agg(F.sum("held").alias("factories"))
    return merged.join(counted, keys, "left").select(
        *keys, "n", F.coalesce("factories", F.lit(0)).alias("factories"), (F.col("total") / F.col("n")).alias("avg_value"),
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in PERCENTILES.items()],
    )


def trailing_report(spark: SparkSession, folder: str, span: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """For each measure and date with values, the dates of ``span`` that end with it."""
    days = spark.read.schema(DAYS).parquet(f"{folder}/days").select("measure_name", F.col("date").alias("last"))
    found = over_ranges(spark, folder, days.select(F.date_sub("last", span.days - 1).alias("first"), "last"))
    return found.join(days, ["measure_name", "last"], "left_semi").withColumnRenamed("last", "date").drop("first")
