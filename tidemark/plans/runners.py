"""Ready-to-run analyses over a data folder: each takes ``(spark, base_dir)``.

``base_dir`` holds the tables as ``<name>.parquet``. Parameters take their
documented defaults; call the functions of :mod:`tidemark.plans.analyses`
directly to change them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import analyses as A
from tidemark.session import ensure_utc, new_work_dir
from tidemark.sources.readings import load_readings, scan


# The jobs report as of the end of the stored telemetry; live runs leave ``now`` out and take the present.
REPORT_TIME = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return load_readings(spark, base_dir)


def run_scan_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored row and column of the measurement table."""
    return scan(_readings(spark, base_dir))


def run_binned_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and p90/p95/p99 of still water per 15 s bin for the headquarters plant, last 2 h."""
    return A.binned_percentiles(_readings(spark, base_dir), now=REPORT_TIME)


def run_above_fleet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Factories whose 2 h still-water mean exceeds 1.1 times the fleet mean."""
    return A.above_fleet(_readings(spark, base_dir), now=REPORT_TIME)


def run_binned_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Still-water mean per 30 s bin for the headquarters plant, last 2 h."""
    return A.binned_avg(_readings(spark, base_dir), now=REPORT_TIME)


def run_fill_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """30 s bin means on a 15 s grid, linear."""
    return A.filled_bins(_readings(spark, base_dir), "linear", now=REPORT_TIME)


def run_fill_locf(spark: SparkSession, base_dir: str) -> DataFrame:
    """30 s bin means on a 15 s grid, last value carried forward."""
    return A.filled_bins(_readings(spark, base_dir), "locf", now=REPORT_TIME)


def run_fill_constant(spark: SparkSession, base_dir: str) -> DataFrame:
    """30 s bin means on a 15 s grid, 10.0 where no bin exists."""
    return A.filled_bins(_readings(spark, base_dir), "constant", now=REPORT_TIME)


def run_fill_spline(spark: SparkSession, base_dir: str) -> DataFrame:
    """30 s bin means on a 15 s grid, natural cubic spline."""
    return A.filled_bins(_readings(spark, base_dir), "spline", now=REPORT_TIME)


def run_fleet_factory_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct factories reporting still water in the last 2 h, with the fleet mean."""
    return A.fleet_factory_count(_readings(spark, base_dir), now=REPORT_TIME)


def run_above_fleet_by_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per double measure, factories above 1.1 times that measure's 24 h fleet mean."""
    return A.above_fleet_by_measure(_readings(spark, base_dir), now=REPORT_TIME)


def run_binned_percentiles_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """15 s bin mean and percentiles for every factory and double measure, last 24 h."""
    return A.binned_percentiles_all(_readings(spark, base_dir), now=REPORT_TIME)


def run_interpolated_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per factory, mean of still water linearly interpolated on a 1 s grid, last 2 h."""
    return A.interpolated_avg(_readings(spark, base_dir), now=REPORT_TIME)


def run_interpolated_avg_all_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per factory and double measure, mean of the 1 s linear fill, last 2 h."""
    return A.interpolated_avg(_readings(spark, base_dir), measure=None, by_measure=True, now=REPORT_TIME)


def run_above_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headquarters plant: 10 s grid points above 70, their count and fraction."""
    return A.above_threshold(_readings(spark, base_dir), now=REPORT_TIME)


def run_below_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headquarters plant: 10 s grid points below 75 after the first minute."""
    return A.below_threshold(_readings(spark, base_dir), now=REPORT_TIME)


def run_series_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headquarters plant: number of 10 s grid points, as a double."""
    return A.series_count(_readings(spark, base_dir), now=REPORT_TIME)


def run_series_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headquarters plant: mean of the 10 s linear fill."""
    return A.series_avg(_readings(spark, base_dir), now=REPORT_TIME)


def run_threshold_fraction_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every factory: 10 s grid points, those above 70 and their fraction."""
    return A.threshold_fraction_all(_readings(spark, base_dir), now=REPORT_TIME)


def run_points_below_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every factory: 10 s grid points below 75 after the first minute, one row each."""
    return A.points_below_all(_readings(spark, base_dir), now=REPORT_TIME)


def run_series_avg_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every factory: grid points and mean of the 10 s linear fill."""
    return A.series_avg(_readings(spark, base_dir), now=REPORT_TIME, factory=None, name="avg_value", with_points=True)


def run_series_count_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every factory: number of 10 s grid points, as a double."""
    return A.series_count(_readings(spark, base_dir), now=REPORT_TIME, factory=None, name="count_value")


def run_time_grid_all_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15 s grid of every double series of the last 24 h."""
    return A.time_grid_all_series(_readings(spark, base_dir), now=REPORT_TIME)


def run_fill_linear_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every double series of the last 24 h on its 15 s grid, linear."""
    return A.fill_all_series(_readings(spark, base_dir), "linear", now=REPORT_TIME)


def run_fill_locf_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every double series of the last 24 h on its 15 s grid, carried forward."""
    return A.fill_all_series(_readings(spark, base_dir), "locf", now=REPORT_TIME)


def run_fill_constant_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every double series of the last 24 h on its 15 s grid, 10.0 off the points."""
    return A.fill_all_series(_readings(spark, base_dir), "constant", now=REPORT_TIME)


def run_fill_spline_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every double series of the last 24 h on its 15 s grid, natural cubic spline."""
    return A.fill_all_series(_readings(spark, base_dir), "spline", now=REPORT_TIME)


def run_collect_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each double series of the last 24 h as one time-ordered array."""
    return A.collect_recent_series(_readings(spark, base_dir), now=REPORT_TIME)


def run_unnest_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collected series expanded back into one row per point."""
    from tidemark.operators.series import unnest_series

    return unnest_series(run_collect_series(spark, base_dir), ("factory", "measure_name"))


def run_fleet_downsample(spark: SparkSession, base_dir: str) -> DataFrame:
    """30 s count, mean, minimum and maximum of every double series of the whole table."""
    return A.fleet_downsample(_readings(spark, base_dir))


def run_measure_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean and p90/p95/p99 of every double measure of the whole table."""
    return A.measure_percentiles(_readings(spark, base_dir))


def run_percentiles_beside_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole table's approximate percentiles beside the exact ones, to see how far off the sketch is."""
    return A.percentiles_beside_exact(_readings(spark, base_dir), new_work_dir(spark, "ranks"))


def run_hourly_spline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Still water by factory and hour, read from one spline through each factory's whole history."""
    return A.hourly_spline(_readings(spark, base_dir))


def run_series_time_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """First time, last time and rows of every stored series."""
    return A.series_time_bounds(_readings(spark, base_dir))
