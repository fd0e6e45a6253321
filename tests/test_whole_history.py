"""Exact ranks and splines over whole series, against plain NumPy."""

from __future__ import annotations

import datetime as dt

import numpy as np

from tidemark.plans.analyses import hourly_spline, percentiles_beside_exact
from tidemark.sources.readings import load_readings


def test_exact_ranks_equal_a_full_sort(spark, data_dir, scratch):
    readings = load_readings(spark, f"{data_dir}/sf0.01")
    found = percentiles_beside_exact(readings, scratch).collect()
    table = readings.select("measure_name", "measure_value_double").toPandas().dropna()
    assert len(found) == 3 * table.measure_name.nunique()
    for row in found:
        values = np.sort(table.measure_value_double[table.measure_name == row.measure_name].to_numpy())
        n, tolerance = len(values), max(1, len(values) // 1000)
        rank = -(-round(row.fraction * 100) * n // 100)
        assert (row.n, row.target_rank, row.rank_tolerance) == (n, rank, tolerance)
        places = (rank, max(1, rank - tolerance), min(n, rank + tolerance))
        assert (row.exact_value, row.lowest_value, row.highest_value) == tuple(values[place - 1] for place in places)
        assert row.lowest_value <= row.approx_value <= row.highest_value


def test_exact_ranks_of_few_equal_and_missing_numbers(spark, scratch):
    rows = [("a", 1.0)] * 50 + [("a", float("nan"))] * 50 + [("b", 2.0), ("b", None)]
    found = percentiles_beside_exact(spark.createDataFrame(rows, "measure_name string, measure_value_double double"), scratch)
    values = {(row.measure_name, row.fraction): row.exact_value for row in found.collect()}
    assert np.isnan(values["a", 0.9]) and values["b", 0.99] == 2.0 and len(values) == 6


def dense_spline(t: np.ndarray, y: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The natural cubic spline through all points, solved as one full system."""
    if len(t) == 1:
        return np.full(len(at), y[0])
    h = np.diff(t)
    system, right = np.eye(len(t)), np.zeros(len(t))
    for i in range(1, len(t) - 1):
        system[i, i - 1 : i + 2] = h[i - 1], 2 * (h[i - 1] + h[i]), h[i]
        right[i] = 6 * ((y[i + 1] - y[i]) / h[i] - (y[i] - y[i - 1]) / h[i - 1])
    m = np.linalg.solve(system, right)
    k = np.clip(np.searchsorted(t, at, side="right") - 1, 0, len(t) - 2)
    a, b = t[k + 1] - at, at - t[k]
    return (m[k] * a**3 + m[k + 1] * b**3) / (6 * h[k]) + (y[k] / h[k] - m[k] * h[k] / 6) * a + (y[k + 1] / h[k] - m[k + 1] * h[k] / 6) * b


def test_hours_of_one_spline_through_a_long_series(spark):
    random = np.random.default_rng(4)
    start = int(dt.datetime(2024, 1, 1, 5, 59, tzinfo=dt.timezone.utc).timestamp())
    series = {"a": np.unique(random.integers(0, 4 * 2880, 900)), "two": np.array([0, 500]), "one": np.array([7])}
    rows, expected = [], {}
    for name, bins in series.items():
        t, y = start + 30.0 * bins, random.normal(50, 9, len(bins))
        for second, value in zip(t, y):
            # Two readings in each bin, whose mean is the point.
            rows += [(name, "still_water", float(second + s), float(value + d)) for s, d in ((1, 2), (29, -2))]
        at = np.arange(t[0], t[-1] + 1, 15)
        curve = dense_spline(t, y, at)
        for hour in np.unique(at // 3600):
            part = curve[at // 3600 == hour]
            expected[name, int(hour)] = (len(part), part.mean(), part.min(), part.max())
    rows += [("a", "still_water", start + 5.0, float("nan")), ("a", "still_water", start + 5.0, float("inf")), (None, "still_water", start + 5.0, 1.0)]
    readings = spark.createDataFrame(rows, "factory string, measure_name string, s double, measure_value_double double")
    found = hourly_spline(readings.selectExpr("factory", "measure_name", "timestamp_seconds(s) as time", "measure_value_double"))
    found = {(r.factory, int(r.hour.timestamp()) // 3600): (r.n, r.avg_value, r.min_value, r.max_value) for r in found.collect()}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        np.testing.assert_allclose(found[key], values, rtol=1e-6, atol=1e-6)
