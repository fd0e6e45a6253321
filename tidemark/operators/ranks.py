"""Exact order statistics of values too many to sort in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def values_at_ranks(values: DataFrame, ranks: DataFrame, key: str, value: str, folder: str) -> DataFrame:
    """The rows of ``ranks`` (``key``, ``rank`` from 1, any others) with the ``key``'s value at that ascending rank.

    Repeated values are counted before anything is sorted, so each is one row however often it occurs. The distinct
    values are dealt to sorted ranges, which are written to ``folder``. The sizes of the ranges tell which of them hold
    the asked ranks, and only these are looked into. NaN ranks highest. Values must not be null.
    """
    spark = values.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("_count"))
    counts.repartitionByRange(partitions, key, value).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    ranged = spark.read.parquet(folder)

    sizes = ranged.groupBy(key, "_range").agg(F.sum("_count").alias("_size"))
    up_to_range = F.sum("_size").over(Window.partitionBy(key).orderBy("_range"))
    sizes = sizes.withColumn("_before", up_to_range - F.col("_size"))
    found = ranks.join(sizes, key).filter("rank > _before and rank <= _before + _size").drop("_size")

    up_to_value = F.sum("_count").over(Window.partitionBy(key, "_range").orderBy(value))
    inside = ranged.join(found.select(key, "_range").distinct(), [key, "_range"], "left_semi").withColumn("_last", up_to_value)
    at = F.col("rank") - F.col("_before")
    held = inside.join(found, [key, "_range"]).filter((at <= F.col("_last")) & (at > F.col("_last") - F.col("_count")))
    return held.select(*ranks.columns, value)
