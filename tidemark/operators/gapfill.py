"""Regular time grids and gap filling for many series at once.

A series is the rows sharing ``keys``; its points are ``(time, value)`` with
values sharing a time averaged. Its grid starts at the series' first point and
advances in fixed steps up to its last point, which it includes only when a
step lands on it.

Plan (all in integer microseconds, no per-series arrays):

1. Points are hash-partitioned by ``(keys, chunk)``, where ``chunk`` is a
   fixed slice of time, and averaged per time inside that partitioning. A hot
   series is thereby spread over many tasks instead of one.
2. A window over ``(keys, chunk)`` ordered by time gives each point its
   successor inside the chunk. A small table with one row per
   ``(keys, chunk)`` supplies the successor of each chunk's last point (the
   first point of the next non-empty chunk), the series origin and the
   running point count (a dense point index, used by the spline).
3. Each point owns the half-open segment ``[t, next_t)`` and emits the grid
   indexes ``ceil((t - o) / s) .. ceil((next_t - o) / s) - 1``; the last
   point emits itself only when it lies on the grid. Grid indexes are
   expanded in two levels, so a long gap never builds one huge array.

Means over a linear fill do not need the grid at all: the sum of a straight
line over an arithmetic run of grid times has a closed form per segment.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import micros, to_micros, ts

# Width of the time slices that spread one series over several tasks.
DEFAULT_CHUNK = dt.timedelta(minutes=15)
# Grid indexes expanded per inner block; bounds the size of any one array.
GRID_BLOCK = 4096

METHODS = ("linear", "locf", "constant", "spline")


def floor_div(a: Column, b: int) -> Column:
    """Exact floor division of a long column by a positive constant."""
    return ((a - F.pmod(a, F.lit(int(b)))) / F.lit(int(b))).cast("long")


def ceil_div(a: Column, b: int) -> Column:
    """Exact ceiling division of a non-negative long column by a positive constant."""
    return floor_div(a + F.lit(int(b) - 1), b)


def series_points(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    *,
    time_col: str = "time",
    round_to: int | None = None,
) -> DataFrame:
    """``keys, _t, _v``: non-null points of each series, values optionally rounded first."""
    v = F.col(value)
    if round_to is not None:
        v = F.round(v, round_to)
    return df.filter(F.col(value).isNotNull() & F.col(time_col).isNotNull()).select(
        *keys, micros(time_col).alias("_t"), v.cast("double").alias("_v")
    )


def segments(points: DataFrame, keys: Sequence[str], chunk: dt.timedelta = DEFAULT_CHUNK) -> DataFrame:
    """One row per distinct point with its successor, series origin and point index.

    Input ``keys, _t, _v`` (repeats allowed, averaged per time). Output
    ``keys, _t, _v, _nt, _nv, _o, _idx, _n``: successor time and value (null
    for the series' last point), origin (first point time), dense 0-based
    point index and the series' point count. Keys must be non-null.
    """
    keys = list(keys)
    chunk_us = to_micros(chunk)
    pts = (
        points.withColumn("_c", floor_div(F.col("_t"), chunk_us))
        # The join below asks for this of one side only; stated here, both sides share one scan and one shuffle.
        .filter(F.col("_c").isNotNull())
        # One shuffle on (keys, chunk) serves both the per-time average and the window.
        .repartition(*keys, "_c")
        .groupBy(*keys, "_c", "_t")
        .agg(F.avg("_v").alias("_v"))
    )
    w = Window.partitionBy(*keys, "_c").orderBy("_t")
    pts = (
        pts.withColumn("_nt", F.lead("_t").over(w))
        .withColumn("_nv", F.lead("_v").over(w))
        .withColumn("_r", F.row_number().over(w))
    )
    # One row per (series, chunk): first point, count; tiny next to the points.
    chunks = pts.groupBy(*keys, "_c").agg(
        F.min("_t").alias("_ct"), F.min_by("_v", "_t").alias("_cv"), F.count(F.lit(1)).alias("_cn")
    )
    wc = Window.partitionBy(*keys).orderBy("_c")
    wk = Window.partitionBy(*keys)
    chunks = chunks.select(
        *keys,
        "_c",
        F.lead("_ct").over(wc).alias("_xt"),
        F.lead("_cv").over(wc).alias("_xv"),
        F.min("_ct").over(wk).alias("_o"),
        F.coalesce(F.sum("_cn").over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_cn").over(wk).alias("_n"),
    )
    last_in_chunk = F.col("_nt").isNull()
    return pts.join(chunks, [*keys, "_c"], "inner").select(
        *keys,
        "_t",
        "_v",
        F.when(last_in_chunk, F.col("_xt")).otherwise(F.col("_nt")).alias("_nt"),
        F.when(last_in_chunk, F.col("_xv")).otherwise(F.col("_nv")).alias("_nv"),
        "_o",
        (F.col("_off") + F.col("_r") - 1).alias("_idx"),
        "_n",
    )


def grid_span(step_us: int) -> tuple[Column, Column]:
    """First and last grid index owned by each segment row (empty when first > last)."""
    rel = F.col("_t") - F.col("_o")
    lo = ceil_div(rel, step_us)
    hi_mid = ceil_div(F.col("_nt") - F.col("_o"), step_us) - 1
    hi_last = F.when(F.pmod(rel, F.lit(step_us)) == 0, lo).otherwise(lo - 1)
    hi = F.when(F.col("_nt").isNull(), hi_last).otherwise(hi_mid)
    return lo, hi


def expand_grid(seg: DataFrame, step_us: int, span: tuple[Column, Column] | None = None) -> DataFrame:
    """Adds ``_gt``, one row per grid time owned by each segment row, or per grid index from the first to the last of ``span``."""
    lo, hi = span or grid_span(step_us)
    s = seg.withColumn("_lo", lo).withColumn("_hi", hi).filter(F.col("_lo") <= F.col("_hi"))
    b = GRID_BLOCK
    s = s.withColumn("_b", F.explode(F.sequence(floor_div(F.col("_lo"), b), floor_div(F.col("_hi"), b))))
    s = s.withColumn(
        "_g",
        F.explode(
            F.sequence(
                F.greatest(F.col("_lo"), F.col("_b") * b), F.least(F.col("_hi"), F.col("_b") * b + (b - 1))
            )
        ),
    )
    return s.withColumn("_gt", F.col("_o") + F.col("_g") * F.lit(step_us)).drop("_lo", "_hi", "_b", "_g")


def linear_value() -> Column:
    """Straight line between a point and its successor, at grid time ``_gt``."""
    on_point = F.col("_gt") == F.col("_t")
    frac = (F.col("_gt") - F.col("_t")).cast("double") / (F.col("_nt") - F.col("_t")).cast("double")
    return F.when(on_point, F.col("_v")).otherwise(F.col("_v") + (F.col("_nv") - F.col("_v")) * frac)


def locf_value() -> Column:
    """Value of the latest point at or before the grid time."""
    return F.col("_v")


def constant_value(fill: float) -> Column:
    """The point's value exactly on a point, else the constant."""
    return F.when(F.col("_gt") == F.col("_t"), F.col("_v")).otherwise(F.lit(float(fill)))


def spline_value() -> Column:
    """Natural cubic spline between a point and its successor, from second derivatives ``_m``, ``_nm``.

    Time is measured in seconds.
    """
    h = (F.col("_nt") - F.col("_t")).cast("double") / 1e6
    a = (F.col("_nt") - F.col("_gt")).cast("double") / 1e6
    b = (F.col("_gt") - F.col("_t")).cast("double") / 1e6
    m0, m1, y0, y1 = F.col("_m"), F.col("_nm"), F.col("_v"), F.col("_nv")
    val = (
        m0 * a * a * a / (6 * h)
        + m1 * b * b * b / (6 * h)
        + (y0 / h - m0 * h / 6) * a
        + (y1 / h - m1 * h / 6) * b
    )
    return F.when(F.col("_gt") == F.col("_t"), F.col("_v")).otherwise(val)


def fill(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    step: dt.timedelta,
    method: str = "linear",
    *,
    fill_value: float = 10.0,
    time_col: str = "time",
    round_points_to: int | None = None,
    chunk: dt.timedelta = DEFAULT_CHUNK,
    out_time: str = "time",
    out_value: str = "value",
) -> DataFrame:
    """Every series of ``df`` on its regular grid, filled by ``method``.

    Returns ``keys, <out_time>, <out_value>``, one row per series and grid time.
    """
    if method not in METHODS:
        raise ValueError(f"unknown fill method {method!r}; expected one of {METHODS}")
    step_us = to_micros(step)
    seg = segments(series_points(df, keys, value, time_col=time_col, round_to=round_points_to), keys, chunk)
    if method == "spline":
        from tidemark.operators.spline import with_second_derivatives

        seg = with_second_derivatives(seg, keys)
    grid = expand_grid(seg, step_us)
    val = {
        "linear": linear_value,
        "locf": locf_value,
        "constant": lambda: constant_value(fill_value),
        "spline": spline_value,
    }[method]()
    return grid.select(*keys, ts(F.col("_gt")).alias(out_time), val.alias(out_value))


def time_grid(
    df: DataFrame, keys: Sequence[str], value: str, step: dt.timedelta, *, time_col: str = "time",
    chunk: dt.timedelta = DEFAULT_CHUNK,
) -> DataFrame:
    """The grid times of every series: ``keys, time``."""
    seg = segments(series_points(df, keys, value, time_col=time_col), keys, chunk)
    return expand_grid(seg, to_micros(step)).select(*keys, ts(F.col("_gt")).alias("time"))


def linear_grid_totals(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    step: dt.timedelta,
    *,
    time_col: str = "time",
    round_points_to: int | None = None,
    chunk: dt.timedelta = DEFAULT_CHUNK,
) -> DataFrame:
    """Per series: number of grid points ``points`` and the sum ``total`` of the linear fill.

    Computed per segment in closed form (the sum of a line over an arithmetic
    run of times), so the grid is never materialised: work grows with the
    number of points, not with span / step.
    """
    step_us = to_micros(step)
    seg = segments(series_points(df, keys, value, time_col=time_col, round_to=round_points_to), keys, chunk)
    lo, hi = grid_span(step_us)
    c = F.greatest(hi - lo + 1, F.lit(0))
    # Sum over g in [lo, hi] of (o + g*s - t), in microseconds.
    offsets = c.cast("double") * (F.col("_o") - F.col("_t")).cast("double") + F.lit(float(step_us)) * (
        (lo + hi).cast("double") * c.cast("double") / 2.0
    )
    slope = (F.col("_nv") - F.col("_v")) / (F.col("_nt") - F.col("_t")).cast("double")
    seg_sum = F.when(F.col("_nt").isNull(), c.cast("double") * F.col("_v")).otherwise(
        c.cast("double") * F.col("_v") + slope * offsets
    )
    return seg.groupBy(*keys).agg(F.sum(c).alias("points"), F.sum(seg_sum).alias("total"))
