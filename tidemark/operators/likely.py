"""A filter of fixed size that keeps rows out of a shuffle if their keys occur nowhere in another frame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys are marked in a bitmap of so many bits (8 MB).
BITMAP = 1 << 26


def _with_mark(rows: DataFrame, wanted: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Rows with ``_mark``: 1 where their ``keys`` may occur in ``wanted``. Only the bitmap is sent to the rows."""
    width = 8 * 4096  # bits in one value of bitmap_construct_agg
    place = lambda: F.pmod(F.xxhash64(*keys), F.lit(BITMAP))
    places = wanted.select(F.floor(place() / width).alias("_block"), (place() % width).alias("_bit")).repartition("_block")
    bitmaps = places.groupBy("_block").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    # Numbers of four bytes each are looked up faster than bytes of a binary value.
    numbers = F.expr("transform(sequence(0, 1023), i -> cast(conv(hex(substring(_bits, 4 * i + 1, 4)), 16, 10) as bigint))")
    placed = rows.withColumn("_block", F.floor(place() / width)).withColumn("_bit", (place() % width).cast("int"))
    found = placed.join(F.broadcast(bitmaps.select("_block", numbers.alias("_numbers"))), "_block", how)
    return found.withColumn("_mark", F.expr("getbit(_numbers[cast(_bit div 32 as int)], 24 - 8 * cast(_bit div 8 % 4 as int) + _bit % 8)"))


def likely_among(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All rows whose ``keys`` occur in ``wanted`` (null equals null), and few others."""
    return _with_mark(rows, wanted, keys, "inner").filter("_mark = 1").select(rows.columns)


def surely_apart(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that :func:`likely_among` leaves out; their ``keys`` occur nowhere in ``wanted``."""
    return _with_mark(rows, wanted, keys, "left").filter("coalesce(_mark, 0) = 0").select(rows.columns)
