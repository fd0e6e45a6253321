"""Binned summaries, percentiles and fleet comparisons.

All of these are hash aggregations with partial (map-side) aggregation, so a
hot factory is pre-reduced inside each task before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import bin_time

# Accuracy of Spark's quantile sketch: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def percentiles(value: Column, fractions: Sequence[float], accuracy: int = PERCENTILE_ACCURACY) -> Column:
    """One sketch for several fractions (array result), instead of one sketch per fraction."""
    return F.percentile_approx(value, list(fractions), accuracy)


def downsample(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    width: dt.timedelta,
    *,
    time_col: str = "time",
    bin_col: str = "binned_timestamp",
    stats: Sequence[str] = ("avg",),
    fractions: Sequence[float] = (),
    prefix: str = "",
    suffix: str = "",
    round_to: int | None = None,
) -> DataFrame:
    """Group rows by keys and an epoch-aligned time bin and summarise the value.

    ``stats`` may hold ``n``, ``avg``, ``min`` and ``max``; each fraction in
    ``fractions`` adds an approximate percentile column ``p<100*f>``.
    Column names are ``prefix + stat + suffix``.
    """
    v = F.col(value)
    aggs = {
        "n": F.count(F.lit(1)),
        "avg": F.avg(v),
        "min": F.min(v),
        "max": F.max(v),
    }
    exprs = [aggs[s].alias(f"_{s}") for s in stats]
    if fractions:
        exprs.append(percentiles(v, fractions).alias("_pct"))
    grouped = df.groupBy(*keys, bin_time(time_col, width).alias(bin_col)).agg(*exprs)

    def named(c: Column, label: str, is_count: bool = False) -> Column:
        if round_to is not None and not is_count:
            c = F.round(c, round_to)
        return c.alias(f"{prefix}{label}{suffix}")

    out = [F.col(k) for k in keys] + [F.col(bin_col)]
    for s in stats:
        label = "n" if s == "n" else ("avg" if s == "avg" else s)
        out.append(named(F.col(f"_{s}"), label, is_count=(s == "n")))
    for i, f in enumerate(fractions):
        out.append(named(F.col("_pct")[i], f"p{round(f * 100):d}"))
    return grouped.select(*out)


def group_means(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per-group sum and count: the mergeable state of a mean."""
    return df.groupBy(*keys).agg(F.sum(value).alias("_sum"), F.count(value).alias("_n"))


def above_fleet(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    ratio: float = 1.1,
    *,
    fleet_keys: Sequence[str] = (),
    avg_name: str = "avg_value",
    fleet_name: str = "fleet_avg_value",
) -> DataFrame:
    """Groups whose mean is strictly above ``ratio`` times the fleet mean of all rows.

    The fleet mean is the mean over rows (not the mean of group means). It is
    derived from the per-group sums and counts, so the input is scanned once;
    with ``fleet_keys`` there is one fleet per value of those keys (for
    example one per measure). The fleet table has one row per fleet key, so
    it is tiny; it is joined on the fleet keys, and with no fleet keys the
    single fleet mean is a scalar subquery evaluated once.
    """
    groups = group_means(df, [*fleet_keys, *keys], value)
    fleet_mean = F.sum("_sum") / F.sum("_n")
    if fleet_keys:
        joined = groups.join(groups.groupBy(*fleet_keys).agg(fleet_mean.alias(fleet_name)), list(fleet_keys), "inner")
    else:
        joined = groups.withColumn(fleet_name, groups.agg(fleet_mean).scalar())
    avg = F.col("_sum") / F.col("_n")
    return joined.filter(avg > F.lit(ratio) * F.col(fleet_name)).select(
        *fleet_keys, *keys, avg.alias(avg_name), F.col(fleet_name)
    )


def fleet_count(df: DataFrame, key: str, value: str, *, count_name: str, avg_name: str) -> DataFrame:
    """One row: distinct non-null key values and the mean over all rows."""
    return df.agg(F.count_distinct(key).alias(count_name), F.avg(value).alias(avg_name))


def value_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, fractions: Sequence[float] = (0.9, 0.95, 0.99)
) -> DataFrame:
    """Exact count and mean plus approximate percentiles per group."""
    g = df.groupBy(*keys).agg(
        F.count(value).alias("n"), F.avg(value).alias("avg_value"), percentiles(F.col(value), fractions).alias("_p")
    )
    return g.select(
        *keys, "n", "avg_value", *[F.col("_p")[i].alias(f"p{round(f * 100):d}_value") for i, f in enumerate(fractions)]
    )


def time_bounds(df: DataFrame, keys: Sequence[str], time_col: str = "time") -> DataFrame:
    """First time, last time and row count per group."""
    return df.groupBy(*keys).agg(
        F.min(time_col).alias("first_time"), F.max(time_col).alias("last_time"), F.count(F.lit(1)).alias("rows")
    )
