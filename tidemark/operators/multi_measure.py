"""From one row per measure to one row per source and time, with a column for each measure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.upsert import SLOTS, compact

# The value slots of the plants' usual measures.
PLANT_MEASURES = {
    "still_water": "measure_value_double",
    "sparkling_water": "measure_value_double",
    "temperature": "measure_value_double",
    "bottles_capped": "measure_value_bigint",
    "line_state": "measure_value_varchar",
    "line_running": "measure_value_boolean",
}
KEYS = ("region", "province", "factory", "time")


def measure_slots(readings: DataFrame, known: dict[str, str] = PLANT_MEASURES) -> dict[str, str]:
    """The value slot of each measure: the known ones, then any others by name with the slot they use most."""
    others = readings.filter(~F.col("measure_name").isin(*known)).groupBy("measure_name").agg(
        *[F.count(slot).alias(slot) for slot in SLOTS]
    )
    return known | {row.measure_name: max(SLOTS, key=lambda slot: row[slot]) for row in others.orderBy("measure_name").collect()}


def to_multi_measure(readings: DataFrame, slots: dict[str, str]) -> DataFrame:
    """One row per place and time with a typed column per measure, from the current row of each record.

    ``version`` is the highest of the rows that bring a value; places and times without any value have no row.
    """
    current = compact(readings)
    value = {name: F.when(F.col("measure_name") == name, F.col(slot)) for name, slot in slots.items()}
    return current.filter(F.greatest(*[v.isNotNull() for v in value.values()])).groupBy(*KEYS).agg(
        F.max("version").alias("version"), *[F.max(v).alias(name) for name, v in value.items()]
    ).select("region", "province", "factory", F.lit("metrics").alias("measure_name"), "time", "version", *slots)
