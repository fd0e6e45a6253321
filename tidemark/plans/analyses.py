"""Time-series analyses over the measurement table.

Each function takes the readings DataFrame and its parameters and returns a
lazy DataFrame; measure, source, lookback, widths and thresholds are
arguments. Filters on measure, source and time come first so they reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import lookback
from tidemark.operators import gapfill, rollup, series
from tidemark.operators.ranks import values_at_ranks

TWO_HOURS = dt.timedelta(hours=2)
DAY = dt.timedelta(hours=24)
PLACE_KEYS = ("province", "region", "factory")
VALUE = "measure_value_double"
PERCENTILE_FRACTIONS = (0.9, 0.95, 0.99)


def recent_values(
    readings: DataFrame,
    *,
    now: dt.datetime | None = None,
    window: dt.timedelta = TWO_HOURS,
    measure: str | None = None,
    factory: str | None = None,
    require_factory: bool = False,
) -> DataFrame:
    """Rows of one measure (and optionally one factory) newer than ``now - window`` with a double value."""
    df = readings
    if measure is not None:
        df = df.filter(F.col("measure_name") == F.lit(measure))
    if factory is not None:
        df = df.filter(F.col("factory") == F.lit(factory))
    elif require_factory:
        df = df.filter(F.col("factory").isNotNull())
    df = lookback(df, window, now)
    return df.filter(F.col(VALUE).isNotNull())


def binned_percentiles(
    readings: DataFrame, *, now: dt.datetime | None = None, window: dt.timedelta = TWO_HOURS,
    measure: str = "still_water", factory: str = "plant-hq-0001", width: dt.timedelta = dt.timedelta(seconds=15),
) -> DataFrame:
    """Mean and approximate p90, p95, p99 per epoch-aligned bin for one factory, rounded to 2 places."""
    df = recent_values(readings, now=now, window=window, measure=measure, factory=factory)
    return rollup.downsample(
        df, PLACE_KEYS, VALUE, width, stats=("avg",), fractions=PERCENTILE_FRACTIONS, suffix=f"_{measure}",
        round_to=2,
    ).orderBy("binned_timestamp")


def binned_percentiles_all(
    readings: DataFrame, *, now: dt.datetime | None = None, window: dt.timedelta = DAY,
    width: dt.timedelta = dt.timedelta(seconds=15),
) -> DataFrame:
    """Mean and approximate percentiles per bin for every measure and source at once."""
    df = recent_values(readings, now=now, window=window)
    out = rollup.downsample(
        df, ("measure_name", *PLACE_KEYS), VALUE, width, stats=("avg",), fractions=PERCENTILE_FRACTIONS,
        suffix="_value", round_to=2,
    )
    return out


def above_fleet(
    readings: DataFrame, *, now: dt.datetime | None = None, window: dt.timedelta = TWO_HOURS,
    measure: str = "still_water", ratio: float = 1.1,
) -> DataFrame:
    """Sources whose mean is above ``ratio`` times the fleet mean over all rows; highest first."""
    df = recent_values(readings, now=now, window=window, measure=measure)
    out = rollup.above_fleet(
        df, PLACE_KEYS, VALUE, ratio, avg_name=f"avg_{measure}", fleet_name=f"fleet_avg_{measure}"
    )
    return out.orderBy(F.col(f"avg_{measure}").desc())


def above_fleet_by_measure(
    readings: DataFrame, *, now: dt.datetime | None = None, window: dt.timedelta = DAY, ratio: float = 1.1,
) -> DataFrame:
    """``above_fleet`` for every measure, each against its own fleet mean."""
    df = recent_values(readings, now=now, window=window)
    return rollup.above_fleet(df, PLACE_KEYS, VALUE, ratio, fleet_keys=("measure_name",))


def fleet_factory_count(
    readings: DataFrame, *, now: dt.datetime | None = None, window: dt.timedelta = TWO_HOURS,
    measure: str = "still_water",
) -> DataFrame:
    """Distinct reporting factories and the fleet mean of one measure."""
    df = recent_values(readings, now=now, window=window, measure=measure)
    return rollup.fleet_count(
        df, "factory", VALUE, count_name="total_host_count", avg_name=f"fleet_avg_{measure}"
    )


def binned_avg(
    readings: DataFrame, *, now: dt.datetime | None = None, window: dt.timedelta = TWO_HOURS,
    measure: str = "still_water", factory: str = "plant-hq-0001", width: dt.timedelta = dt.timedelta(seconds=30),
) -> DataFrame:
    """Mean per bin for one factory in time order, rounded to 2 places: ``binned_timestamp, avg_<m>, factory``."""
    return _bin_means(readings, now, window, measure, factory, width).orderBy("binned_timestamp")


def _bin_means(
    readings: DataFrame, now: dt.datetime | None, window: dt.timedelta, measure: str, factory: str, width: dt.timedelta,
) -> DataFrame:
    df = recent_values(readings, now=now, window=window, measure=measure, factory=factory)
    out = rollup.downsample(df, ("factory",), VALUE, width, stats=("avg",), suffix=f"_{measure}", round_to=2)
    return out.select("binned_timestamp", f"avg_{measure}", "factory")


def filled_bins(
    readings: DataFrame, method: str, *, now: dt.datetime | None = None, window: dt.timedelta = TWO_HOURS,
    measure: str = "still_water", factory: str = "plant-hq-0001", width: dt.timedelta = dt.timedelta(seconds=30),
    step: dt.timedelta = dt.timedelta(seconds=15), fill_value: float = 10.0,
) -> DataFrame:
    """The rounded bin means of ``binned_avg`` filled onto a finer grid, rounded to 2 places."""
    bins = _bin_means(readings, now, window, measure, factory, width)
    filled = gapfill.fill(
        bins, ("factory",), f"avg_{measure}", step, method, fill_value=fill_value, time_col="binned_timestamp",
    )
    return filled.select(
        "factory", "time", F.round(F.col("value"), 2).alias(f"interpolated_{measure}")
    )


def interpolated_avg(
    readings: DataFrame, *, now: dt.datetime | None = None, window: dt.timedelta = TWO_HOURS,
    measure: str | None = "still_water", step: dt.timedelta = dt.timedelta(seconds=1),
    by_measure: bool = False, value_name: str | None = None,
) -> DataFrame:
    """Per series, the mean of its values linearly interpolated onto a regular grid (unrounded).

    Computed per segment in closed form; the 1 s grid is never materialised.
    """
    df = recent_values(readings, now=now, window=window, measure=measure, require_factory=True)
    keys = ("factory", "measure_name") if by_measure else ("factory",)
    totals = gapfill.linear_grid_totals(df, keys, VALUE, step)
    name = value_name or (f"avg_{measure}" if measure and not by_measure else "avg_value")
    out = totals.select(*keys, (F.col("total") / F.col("points")).alias(name))
    return out.orderBy(F.col(name).desc()) if not by_measure else out


def grid_totals(
    readings: DataFrame, *, now: dt.datetime | None = None, window: dt.timedelta = TWO_HOURS,
    measure: str = "still_water", factory: str | None = None, step: dt.timedelta = dt.timedelta(seconds=10),
) -> DataFrame:
    """Per factory: grid points and sum of the linear fill of 2-place values on a ``step`` grid."""
    df = recent_values(readings, now=now, window=window, measure=measure, factory=factory, require_factory=True)
    return gapfill.linear_grid_totals(df, ("factory",), VALUE, step, round_points_to=2)


def above_threshold(
    readings: DataFrame, *, now: dt.datetime | None = None, window: dt.timedelta = TWO_HOURS,
    measure: str = "still_water", factory: str = "plant-hq-0001", step: dt.timedelta = dt.timedelta(seconds=10),
    threshold: float = 70.0,
) -> DataFrame:
    """Grid points above a threshold as a series, their count and fraction of all grid points."""
    df = recent_values(readings, now=now, window=window, measure=measure, factory=factory, require_factory=True)
    return series.above_threshold_series(
        df, ("factory",), VALUE, step, threshold, series_name=f"{measure}_above_threshold",
        count_name=f"count_{measure}_above_threshold", fraction_name=f"fraction_{measure}_above_threshold",
    )


def threshold_fraction_all(
    readings: DataFrame, *, now: dt.datetime | None = None, window: dt.timedelta = TWO_HOURS,
    measure: str = "still_water", step: dt.timedelta = dt.timedelta(seconds=10), threshold: float = 70.0,
) -> DataFrame:
    """For every factory: grid points, points above a threshold and their fraction."""
    df = recent_values(readings, now=now, window=window, measure=measure, require_factory=True)
    return series.threshold_counts(df, ("factory",), VALUE, step, threshold)


def below_threshold(
    readings: DataFrame, *, now: dt.datetime | None = None, window: dt.timedelta = TWO_HOURS,
    measure: str = "still_water", factory: str = "plant-hq-0001", step: dt.timedelta = dt.timedelta(seconds=10),
    threshold: float = 75.0, warm_up: dt.timedelta = dt.timedelta(minutes=1),
) -> DataFrame:
    """Grid points below a threshold after the warm-up, as one series per factory."""
    df = recent_values(readings, now=now, window=window, measure=measure, factory=factory, require_factory=True)
    return series.points_below_series(
        df, ("factory",), VALUE, step, threshold, warm_up, series_name="below_threshold"
    )


def points_below_all(
    readings: DataFrame, *, now: dt.datetime | None = None, window: dt.timedelta = TWO_HOURS,
    measure: str = "still_water", step: dt.timedelta = dt.timedelta(seconds=10), threshold: float = 75.0,
    warm_up: dt.timedelta = dt.timedelta(minutes=1),
) -> DataFrame:
    """For every factory, one row per grid point below a threshold after the warm-up."""
    df = recent_values(readings, now=now, window=window, measure=measure, require_factory=True)
    return series.points_below(df, ("factory",), VALUE, step, threshold, warm_up)


def series_count(readings: DataFrame, *, factory: str | None = "plant-hq-0001", name: str = "count_still_water",
                 **kw) -> DataFrame:
    """Number of grid points per factory, as a double."""
    t = grid_totals(readings, factory=factory, **kw)
    return t.select("factory", F.col("points").cast("double").alias(name))


def series_avg(readings: DataFrame, *, factory: str | None = "plant-hq-0001", name: str = "avg_still_water",
               with_points: bool = False, **kw) -> DataFrame:
    """Mean of the linear fill on the grid per factory (unrounded)."""
    t = grid_totals(readings, factory=factory, **kw)
    cols = ["factory"] + (["points"] if with_points else []) + [(F.col("total") / F.col("points")).alias(name)]
    return t.select(*cols)


def recent_double_series(readings: DataFrame, *, now: dt.datetime | None = None, window: dt.timedelta = DAY) -> DataFrame:
    """Rows of every recent double series (non-null factory and value)."""
    return recent_values(readings, now=now, window=window, require_factory=True)


def fill_all_series(
    readings: DataFrame, method: str, *, now: dt.datetime | None = None, window: dt.timedelta = DAY,
    step: dt.timedelta = dt.timedelta(seconds=15), fill_value: float = 10.0,
) -> DataFrame:
    """Every recent double series on its regular grid: ``factory, measure_name, time, value``."""
    df = recent_double_series(readings, now=now, window=window)
    return gapfill.fill(df, ("factory", "measure_name"), VALUE, step, method, fill_value=fill_value)


def time_grid_all_series(
    readings: DataFrame, *, now: dt.datetime | None = None, window: dt.timedelta = DAY,
    step: dt.timedelta = dt.timedelta(seconds=15),
) -> DataFrame:
    """The grid times of every recent double series."""
    df = recent_double_series(readings, now=now, window=window)
    return gapfill.time_grid(df, ("factory", "measure_name"), VALUE, step)


def collect_recent_series(readings: DataFrame, *, now: dt.datetime | None = None, window: dt.timedelta = DAY) -> DataFrame:
    """Each recent double series as one array of ``(time, value)`` sorted by time, then value."""
    df = recent_double_series(readings, now=now, window=window)
    return series.collect_series(df, ("factory", "measure_name"), VALUE)


def fleet_downsample(readings: DataFrame, *, width: dt.timedelta = dt.timedelta(seconds=30)) -> DataFrame:
    """Count, mean, minimum and maximum per epoch bin of every double series of the whole table."""
    df = readings.filter(F.col(VALUE).isNotNull())
    return rollup.downsample(
        df, ("measure_name", *PLACE_KEYS), VALUE, width, stats=("n", "avg", "min", "max"), suffix="_value",
    ).withColumnRenamed("n_value", "n")


def measure_percentiles(readings: DataFrame) -> DataFrame:
    """Exact count and mean, approximate p90, p95, p99 of every double measure over the whole table."""
    df = readings.filter(F.col(VALUE).isNotNull())
    return rollup.value_percentiles(df, ("measure_name",), VALUE, PERCENTILE_FRACTIONS)


def percentiles_beside_exact(readings: DataFrame, folder: str) -> DataFrame:
    """The percentiles of :func:`measure_percentiles` beside the exact ones and the values that a thousandth of the
    rows lies away from these on either side. Intermediate tables are written to ``folder``.
    """
    spark, key = readings.sparkSession, "measure_name"
    measure_percentiles(readings).write.parquet(f"{folder}/approximate")
    approximate = spark.read.parquet(f"{folder}/approximate")
    parts = [(f, round(f * 100)) for f in PERCENTILE_FRACTIONS]
    each = F.array(*[
        F.struct(F.lit(f).alias("fraction"), F.lit(p).cast("long").alias("percent"), F.col(f"p{p}_value").alias("approx_value"))
        for f, p in parts
    ])
    targets = approximate.select(key, "n", F.explode(each).alias("_part")).select(
        key, "_part.fraction", "n", F.expr("(_part.percent * n + 99) div 100").alias("target_rank"),
        F.expr("greatest(1, n div 1000)").cast("long").alias("rank_tolerance"), "_part.approx_value",
    )
    places = {
        "exact_value": F.col("target_rank"),
        "lowest_value": F.greatest(F.lit(1), F.col("target_rank") - F.col("rank_tolerance")),
        "highest_value": F.least(F.col("n"), F.col("target_rank") + F.col("rank_tolerance")),
    }
    asked = F.array(*[F.struct(F.lit(name).alias("place"), rank.cast("long").alias("rank")) for name, rank in places.items()])
    asked = targets.withColumn("_asked", F.explode(asked)).select("*", "_asked.*").drop("_asked")
    values = readings.filter(F.col(VALUE).isNotNull()).select(key, VALUE)
    found = values_at_ranks(values, asked, key, VALUE, f"{folder}/ranges")
    return found.groupBy(key, "fraction", "n", "target_rank", "rank_tolerance", "approx_value").agg(
        *[F.max(F.when(F.col("place") == name, F.col(VALUE))).alias(name) for name in places]
    ).select(key, "fraction", "n", "target_rank", "rank_tolerance", *places, "approx_value")


def hourly_spline(readings: DataFrame, measure: str = "still_water") -> DataFrame:
    """Per factory and hour, count, mean, minimum and maximum of one natural cubic spline through its whole history.

    The spline runs through the means of 30 second bins and is read every 15 seconds.
    """
    finite = F.abs(VALUE) < float("inf")
    rows = readings.filter((F.col("measure_name") == measure) & F.col("factory").isNotNull() & finite)
    bins = rollup.downsample(rows, ("factory",), VALUE, dt.timedelta(seconds=30), bin_col="time")
    curve = gapfill.fill(bins, ("factory",), "avg", dt.timedelta(seconds=15), "spline", chunk=dt.timedelta(hours=12))
    stats = ("n", "avg", "min", "max")
    hours = rollup.downsample(curve, ("factory",), "value", dt.timedelta(hours=1), bin_col="hour", stats=stats, suffix="_value")
    return hours.withColumnRenamed("n_value", "n")


def series_time_bounds(readings: DataFrame) -> DataFrame:
    """First time, last time and row count of every stored series."""
    return rollup.time_bounds(readings, ("factory", "measure_name"))
