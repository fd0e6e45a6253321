"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stored(frame: DataFrame, path: str) -> DataFrame:
    """Write a step's rows to shared storage and read them back, so that lost executors cost no earlier step."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the smallest node that can be reached from it, for every node of ``edges`` (``a``, ``b``).

    Each step points the neighbours of a node to the smallest of them, first the
    larger neighbours, then the smaller ones. The graph shrinks to one star for
    each component in a number of steps that grows with the logarithm of its size.
    A step deals the edges out twice and never makes more of them. ``edges`` are
    read more than once, so they should be stored; they may repeat.
    """
    least = F.min("b").over(Window.partitionBy("a"))
    now, step = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b"), 0
    while True:
        both = now.union(now.select("b", "a"))
        # In a star, the centre is smaller than all its neighbours, and every other node has the centre alone.
        reach = both.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"))
        if not reach.agg(F.bool_or(F.expr("low < a and low < high"))).first()[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b")).distinct()
        step += 1
        large = both.withColumn("m", F.least("a", least)).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = large.repartition("a").distinct().withColumn("m", least)
        now = stored(small.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")), f"{folder}/{step}")
