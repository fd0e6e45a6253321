"""Readings cleaned for analysis: one place per factory, one current row per series and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.upsert import SLOTS, RecordShape, compact

PLACES = ("region", "province")
_ROW = RecordShape(("factory", "measure_name", "time", "version", *SLOTS), ("factory", "measure_name", "time"), SLOTS)


def usual_places(readings: DataFrame) -> DataFrame:
    """Each factory's region and province: the one that most of its rows have, of equally frequent ones the least.

    Case and outer spaces are dropped first; empty text counts as missing.
    """
    named = F.array(*[F.struct(F.lit(place).alias("place"), F.nullif(F.lower(F.trim(place)), F.lit("")).alias("name")) for place in PLACES])
    # Counted by name before factories are looked at, so a busy factory is a few rows.
    counts = readings.filter(F.col("factory").isNotNull()).select("factory", F.inline(named)).groupBy("factory", "place", "name").agg(
        F.count(F.lit(1)).alias("rows")
    )
    first = lambda place: F.min_by("name", F.when((F.col("place") == place) & F.col("name").isNotNull(), F.struct(-F.col("rows"), "name")))
    return counts.groupBy("factory").agg(*[first(place).alias(place) for place in PLACES])


def clean(readings: DataFrame) -> DataFrame:
    """One row per factory, measure and time, with the factory's usual places and the values of the highest version.

    Rows without a factory are left out. Cleaning the result again changes nothing.
    """
    current = compact(readings.filter(F.col("factory").isNotNull()), _ROW)
    return current.join(usual_places(readings), "factory").select(*PLACES, *_ROW.columns)
