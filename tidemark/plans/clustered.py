"""A measurement table laid out so that one factory's readings are found without reading the rest.

Rows lie in date partitions. Inside a date they follow a space-filling curve over
factory and time of day, so that each part of a file (a Parquet row group) holds
a few factories for a few hours: lookups by factory and by time both skip most
parts. Parquet itself skips them, by the least and greatest time, by the
dictionary of factories, and by a Bloom filter where there are too many of them
for a dictionary. A busy factory only fills more parts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS_PER_DAY, lookback, micros
from tidemark.plans.tables import with_date

# Parts that an average date is cut into, and the limits to their size.
PARTS_PER_DATE = 64
LEAST_PART_ROWS, MOST_PART_ROWS = 1_000, 1_000_000
CURVE_BITS = 8


@dataclass(frozen=True)
class ClusteredTable:
    """Where a clustered table lies, and how many rows each part of a file holds, but for its last."""

    path: str
    part_rows: int


def curve_position(key: Column, time: Column) -> Column:
    """Place on a Z-order curve over a key's hash and the time of day: their bits in turn."""
    cells = 1 << CURVE_BITS
    across = F.pmod(F.xxhash64(key), F.lit(cells))
    along = (F.pmod(micros(time), F.lit(MICROS_PER_DAY)) * cells / MICROS_PER_DAY).cast("long")
    bits = [
        F.shiftleft(F.shiftright(side, bit).bitwiseAND(F.lit(1)), 2 * bit + shift)
        for bit in range(CURVE_BITS) for side, shift in ((across, 1), (along, 0))
    ]
    return reduce(Column.bitwiseOR, bits)


def write_clustered(rows: DataFrame, path: str) -> ClusteredTable:
    """Store every row, repeats included, by date and along the curve."""
    dated = with_date(rows)
    count, dates = dated.agg(F.count(F.lit(1)), F.count_distinct("date")).first()
    part_rows = min(max(count // max(dates, 1) // PARTS_PER_DATE, LEAST_PART_ROWS), MOST_PART_ROWS)
    placed = dated.withColumn("_place", curve_position(F.col("factory"), F.col("time")))
    (
        placed.repartitionByRange("date", "_place", "time").sortWithinPartitions("date", "_place", "time").drop("_place")
        .write.option("parquet.block.row.count.limit", part_rows)
        .option("parquet.bloom.filter.enabled#factory", "true")
        .partitionBy("date").parquet(path)
    )
    return ClusteredTable(path, part_rows)


def factory_rows(spark: SparkSession, table: ClusteredTable, factory: str, duration: dt.timedelta | None = None, now: dt.datetime | None = None) -> DataFrame:
    """All stored rows of one factory, or those newer than ``now - duration``."""
    rows = spark.read.parquet(table.path)
    return (lookback(rows, duration, now) if duration else rows).filter(F.col("factory") == factory)


def lookup_costs(spark: SparkSession, table: ClusteredTable) -> DataFrame:
    """What looking up each factory takes: ``factory, rows, rows_read``, the latter with all rows of the parts that hold it."""
    part = F.struct(F.col("_metadata.file_path").alias("file"), F.floor(F.col("_metadata.row_index") / table.part_rows).alias("number"))
    held = spark.read.parquet(table.path).select("factory", part.alias("part")).groupBy("part", "factory").agg(F.count(F.lit(1)).alias("rows"))
    sizes = held.groupBy("part").agg(F.sum("rows").alias("part_rows"))
    return held.filter(F.col("factory").isNotNull()).join(sizes, "part").groupBy("factory").agg(
        F.sum("rows").alias("rows"), F.sum("part_rows").alias("rows_read")
    )
