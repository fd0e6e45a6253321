"""Work in ascending key order without one task that sees every row.

Keys are cut into ranges at approximate quantiles. The number of ranges is the
session's shuffle partition count, so what the driver holds about them does
not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_RANGES = 10_000


def range_edges(frame: DataFrame, key: str) -> list:
    """Ascending lower edges of the second and later key ranges; empty for an empty frame."""
    wanted = min(MOST_RANGES, int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 2)
    shares = [i / wanted for i in range(1, wanted)]
    found = frame.select(F.col(key).cast("double").alias("k")).approxQuantile("k", shares, 0.2 / wanted)
    return sorted(set(found))


def range_number(key: str, edges: list) -> Column:
    """Which range a key lies in, from 0; null keys come first."""
    value = F.col(key).cast("double")
    passed = F.size(F.filter(F.lit(edges), lambda edge: edge <= value)) if edges else F.lit(0)
    return F.coalesce(F.when(value.isNotNull(), passed), F.lit(0)).cast("int")


def in_ranges(frame: DataFrame, *order: str, key_range: str = "key_range") -> DataFrame:
    """Rows of a range in one partition, in the given order; a partition may hold several ranges, one after another."""
    partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return frame.repartition(partitions, key_range).sortWithinPartitions(key_range, *order)


def with_followers(frame: DataFrame, key: str, *ties: str) -> DataFrame:
    """Key ranges in order, each closed by a copy of the row that comes next.

    Adds ``key_range`` and ``follows``; rows with ``follows`` open the next range
    and are there only to be looked at. After the last range comes the first row
    of all. The driver learns one key for each range, a bounded number.
    """
    numbered = frame.withColumn("key_range", range_number(key, range_edges(frame, key)))
    lowest = F.min(F.struct(F.col(key).isNotNull(), F.col(key).alias("key"))).getField("key")
    opening = {row.key_range: row.key for row in numbered.groupBy("key_range").agg(lowest.alias("key")).collect()}
    ranges = sorted(opening)
    before = [ranges[i - 1] for i in range(len(ranges))]
    if not ranges:
        return numbered.withColumn("follows", F.lit(False))
    known = [value for value in opening.values() if value is not None]
    opens = F.when(F.col(key).isNull(), F.lit(None in opening.values())).otherwise(F.col(key).isin(known))
    earlier = F.create_map(*[F.lit(number) for pair in zip(ranges, before) for number in pair])[F.col("key_range")]
    own = F.struct(F.col("key_range").alias("key_range"), F.lit(False).alias("follows"))
    other = F.struct(earlier.alias("key_range"), F.lit(True).alias("follows"))
    places = F.explode(F.when(opens, F.array(own, other)).otherwise(F.array(own)))
    doubled = numbered.withColumn("place", places).withColumns({"key_range": F.col("place.key_range"), "follows": F.col("place.follows")})
    return in_ranges(doubled.drop("place"), "follows", key, *ties)
