"""Series values: collecting points into arrays, expanding them, and folds over grids."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS_PER_SECOND, bin_time, moment, to_micros, ts
from tidemark.operators.gapfill import DEFAULT_CHUNK, expand_grid, linear_value, segments, series_points
from tidemark.operators.upsert import SLOTS


def collect_series(df: DataFrame, keys: Sequence[str], value: str, *, time_col: str = "time") -> DataFrame:
    """``keys, series``: each group's points as one array sorted by time, then value (``CREATE_TIME_SERIES``).

    Only for results whose series are bounded in size (a recent window of one
    source); analyses over whole tables stay in row form.
    """
    point = F.struct(F.col(time_col).alias("time"), F.col(value).cast("double").alias("value"))
    return df.groupBy(*keys).agg(F.array_sort(F.collect_list(point)).alias("series"))


def unnest_series(df: DataFrame, keys: Sequence[str], series: str = "series") -> DataFrame:
    """One row per element of a series column: ``keys, time, value`` (``CROSS JOIN UNNEST``)."""
    return df.select(*keys, F.inline(F.col(series)))


def linear_grid_points(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    step: dt.timedelta,
    *,
    round_points_to: int | None = None,
    chunk: dt.timedelta = DEFAULT_CHUNK,
) -> DataFrame:
    """``keys, _gt, _o, _val``: every grid point of every series with its linear value and series origin."""
    seg = segments(series_points(df, keys, value, round_to=round_points_to), keys, chunk)
    return expand_grid(seg, to_micros(step)).select(*keys, "_gt", "_o", linear_value().alias("_val"))


def threshold_counts(
    df: DataFrame, keys: Sequence[str], value: str, step: dt.timedelta, threshold: float, *,
    round_points_to: int | None = 2,
) -> DataFrame:
    """Per series: grid points, those strictly above ``threshold`` and their fraction (4 places)."""
    grid = linear_grid_points(df, keys, value, step, round_points_to=round_points_to)
    agg = grid.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"), F.count_if(F.col("_val") > F.lit(float(threshold))).alias("above")
    )
    return agg.withColumn("fraction", F.round(F.col("above") / F.col("points"), 4))


def above_threshold_series(
    df: DataFrame, keys: Sequence[str], value: str, step: dt.timedelta, threshold: float, *,
    round_points_to: int | None = 2, series_name: str = "series", count_name: str = "count",
    fraction_name: str = "fraction",
) -> DataFrame:
    """Per series: the grid points above ``threshold`` as a time-ordered array, their count and fraction."""
    grid = linear_grid_points(df, keys, value, step, round_points_to=round_points_to)
    above = F.col("_val") > F.lit(float(threshold))
    point = F.struct(ts(F.col("_gt")).alias("time"), F.col("_val").alias("value"))
    agg = grid.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(above, point))).alias(series_name),
        F.count_if(above).alias(count_name),
        F.count(F.lit(1)).alias("_points"),
    )
    return agg.select(
        *keys, series_name, count_name, F.round(F.col(count_name) / F.col("_points"), 4).alias(fraction_name)
    )


def points_below(
    df: DataFrame, keys: Sequence[str], value: str, step: dt.timedelta, threshold: float,
    warm_up: dt.timedelta, *, round_points_to: int | None = 2,
) -> DataFrame:
    """Grid points strictly below ``threshold`` and strictly later than the series origin plus ``warm_up``."""
    grid = linear_grid_points(df, keys, value, step, round_points_to=round_points_to)
    keep = (F.col("_val") < F.lit(float(threshold))) & (F.col("_gt") > F.col("_o") + F.lit(to_micros(warm_up)))
    return grid.filter(keep).select(*keys, ts(F.col("_gt")).alias("time"), F.col("_val").alias("value"))


def points_below_series(
    df: DataFrame, keys: Sequence[str], value: str, step: dt.timedelta, threshold: float,
    warm_up: dt.timedelta, *, round_points_to: int | None = 2, series_name: str = "series",
) -> DataFrame:
    """As ``points_below``, collected per series into one time-ordered array (possibly empty)."""
    grid = linear_grid_points(df, keys, value, step, round_points_to=round_points_to)
    keep = (F.col("_val") < F.lit(float(threshold))) & (F.col("_gt") > F.col("_o") + F.lit(to_micros(warm_up)))
    point = F.struct(ts(F.col("_gt")).alias("time"), F.col("_val").alias("value"))
    return grid.groupBy(*keys).agg(F.array_sort(F.collect_list(F.when(keep, point))).alias(series_name))


def _with_values(readings: DataFrame) -> DataFrame:
    return readings.filter(F.coalesce(*[F.col(slot).cast("string") for slot in SLOTS]).isNotNull())


def outages(readings: DataFrame, longest: dt.timedelta = dt.timedelta(hours=2)) -> DataFrame:
    """Stretches of more than ``longest`` without a reading, between two readings of a series.

    ``factory, measure_name, gap_start, gap_end, gap_seconds``. Rows without a factory or a value do not count. Two
    readings in one stretch of time of that length cannot be an outage apart, so only the first and last reading of
    each stretch are compared, however busy a series is.
    """
    keys = ("factory", "measure_name")
    stretches = _with_values(readings).filter(F.col("factory").isNotNull()).groupBy(
        *keys, bin_time("time", longest).alias("stretch")
    ).agg(F.min("time").alias("first"), F.max("time").alias("last"))
    before = F.lag("last").over(Window.partitionBy(*keys).orderBy("stretch"))
    length = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return stretches.select(*keys, before.alias("gap_start"), F.col("first").alias("gap_end")).filter(
        length > to_micros(longest)
    ).withColumn("gap_seconds", length / MICROS_PER_SECOND)


def silent_series(
    readings: DataFrame, silence: dt.timedelta = dt.timedelta(hours=2), now: dt.datetime | None = None
) -> DataFrame:
    """Series whose latest reading is at least ``silence`` old, with the whole hours since then.

    Readings later than ``now`` make a series not silent; rows without a value do not count.
    """
    latest = _with_values(readings).groupBy("factory", "measure_name").agg(F.max("time").alias("latest"))
    age = F.lit(to_micros(moment(now))) - F.unix_micros("latest")
    return latest.filter(age >= to_micros(silence)).select(
        "factory", "measure_name", F.floor(age / (3600 * MICROS_PER_SECOND)).cast("long").alias("hours_silent")
    )
