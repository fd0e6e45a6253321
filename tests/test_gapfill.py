"""Gap filling on regular grids: goldens for one series with a gap, edge cases and a large spline."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators import gapfill
from tidemark.plans import analyses as A

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "factory string, measure_name string, time timestamp, measure_value_double double"


def points(spark, rows):
    """rows: (factory, second offset from T0, value)."""
    data = [(f, "still_water", T0 + dt.timedelta(seconds=s), v) for f, s, v in rows]
    return spark.createDataFrame(data, SCHEMA)


GAP = [("f", 0, 60.0), ("f", 30, 80.0), ("f", 90, 50.0), ("f", 120, 90.0)]


def filled(spark, rows, method, step=15, chunk=gapfill.DEFAULT_CHUNK, **kw):
    df = gapfill.fill(points(spark, rows), ["factory"], "measure_value_double", dt.timedelta(seconds=step), method,
                      chunk=chunk, **kw)
    return [(r["factory"], round((r["time"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds(), 6), r["value"])
            for r in df.orderBy("factory", "time").collect()]


@pytest.mark.parametrize("chunk", [dt.timedelta(minutes=15), dt.timedelta(seconds=20)])
def test_linear_on_gap(spark, chunk):
    got = filled(spark, GAP, "linear", chunk=chunk)
    assert [t for _, t, _ in got] == [0, 15, 30, 45, 60, 75, 90, 105, 120]
    assert [v for *_, v in got] == pytest.approx([60, 70, 80, 72.5, 65, 57.5, 50, 70, 90])


@pytest.mark.parametrize("chunk", [dt.timedelta(minutes=15), dt.timedelta(seconds=20)])
def test_locf_and_constant_on_gap(spark, chunk):
    assert [v for *_, v in filled(spark, GAP, "locf", chunk=chunk)] == [60, 60, 80, 80, 80, 80, 50, 50, 90]
    assert [v for *_, v in filled(spark, GAP, "constant", chunk=chunk, fill_value=10.0)] == [
        60, 10, 80, 10, 10, 10, 50, 10, 90]


def test_spline_on_gap(spark):
    got = [v for *_, v in filled(spark, GAP, "spline")]
    assert got == pytest.approx([60, 73.75, 80, 73.90625, 61.25, 50.46875, 50, 65.3125, 90], rel=1e-12)


def test_edge_cases(spark):
    # one point gives itself; two points a line; repeated times are averaged; nulls dropped
    rows = [("a", 7, 5.0), ("b", 0, 1.0), ("b", 20, 3.0), ("c", 0, 1.0), ("c", 0, 3.0), ("c", 10, 4.0)]
    df = points(spark, rows).union(
        spark.createDataFrame([("c", "still_water", T0 + dt.timedelta(seconds=5), None)], SCHEMA))
    out = gapfill.fill(df, ["factory"], "measure_value_double", dt.timedelta(seconds=10), "spline")
    got = sorted((r["factory"], r["value"]) for r in out.collect())
    assert got == [("a", 5.0), ("b", 1.0), ("b", 2.0), ("b", 3.0), ("c", 2.0), ("c", 4.0)]


def test_last_point_off_grid_and_no_points(spark):
    got = filled(spark, [("f", 0, 1.0), ("f", 25, 6.0)], "linear", step=10)
    assert got == [("f", 0, 1.0), ("f", 10, 3.0), ("f", 20, 5.0)]
    empty = points(spark, []).filter(F.lit(False))
    assert gapfill.fill(empty, ["factory"], "measure_value_double", dt.timedelta(seconds=10)).count() == 0


def test_two_series_are_independent(spark):
    rows = GAP + [("g", 5, 1.0), ("g", 35, 4.0)]
    got = filled(spark, rows, "linear")
    assert [(f, t, v) for f, t, v in got if f == "g"] == [("g", 5, 1.0), ("g", 20, 2.5), ("g", 35, 4.0)]


def test_gap_analyses_on_fixture(spark):
    readings = points(spark, GAP).withColumn("region", F.lit("r")).withColumn("province", F.lit("p"))
    now = T0 + dt.timedelta(minutes=10)
    q8 = A.interpolated_avg(readings, now=now).collect()
    assert q8[0]["avg_still_water"] == pytest.approx(67.561983, abs=1e-6)
    q9 = A.above_threshold(readings, now=now, factory="f").collect()[0]
    secs = [(p["time"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds() for p in q9[1]]
    assert secs == [20, 30, 40, 110, 120]
    assert q9[2] == 5 and q9[3] == pytest.approx(0.3846)
    q10 = A.below_threshold(readings, now=now, factory="f").collect()[0]["below_threshold"]
    assert [(round((p["time"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds()), round(p["value"], 6))
            for p in q10] == [(70, 60.0), (80, 55.0), (90, 50.0), (100, 63.333333)]
    assert A.series_count(readings, now=now, factory="f").collect()[0][1] == 13.0
    assert A.series_avg(readings, now=now, factory="f").collect()[0][1] == pytest.approx(68.076923, abs=1e-6)


def dense_natural_spline(t, y, x):
    n = len(t)
    h = np.diff(t)
    a = np.zeros((n, n))
    r = np.zeros(n)
    a[0, 0] = a[-1, -1] = 1.0
    for i in range(1, n - 1):
        a[i, i - 1], a[i, i], a[i, i + 1] = h[i - 1], 2 * (h[i - 1] + h[i]), h[i]
        r[i] = 6 * ((y[i + 1] - y[i]) / h[i] - (y[i] - y[i - 1]) / h[i - 1])
    m = np.linalg.solve(a, r)
    j = np.clip(np.searchsorted(t, x, side="right") - 1, 0, n - 2)
    hh = t[j + 1] - t[j]
    aa, bb = t[j + 1] - x, x - t[j]
    return (m[j] * aa**3 / (6 * hh) + m[j + 1] * bb**3 / (6 * hh)
            + (y[j] / hh - m[j] * hh / 6) * aa + (y[j + 1] / hh - m[j + 1] * hh / 6) * bb)
