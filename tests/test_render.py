"""Bracketed name=value rendering of rows, nested rows and series."""

from __future__ import annotations

import datetime as dt

from tidemark.functions.render import render_rows

T0 = dt.datetime(2023, 12, 31, 12, 0, 0, tzinfo=dt.timezone.utc)


def test_scalars_nulls_and_times(spark):
    df = spark.createDataFrame(
        [
            ("f1", T0, 12.5, 3, True, "a, b"),
            (None, T0 + dt.timedelta(microseconds=123456), None, None, None, ""),
            ("f2", T0 + dt.timedelta(milliseconds=100), -0.5, -7, False, None),
        ],
        "factory string, time timestamp, v double, n bigint, ok boolean, s string",
    )
    got = sorted(r.text for r in render_rows(df).collect())
    assert got == sorted([
        "{factory=f1, time=2023-12-31 12:00:00, v=12.5, n=3, ok=true, s=a, b}",
        "{factory=NULL, time=2023-12-31 12:00:00.123456, v=NULL, n=NULL, ok=NULL, s=}",
        "{factory=f2, time=2023-12-31 12:00:00.1, v=-0.5, n=-7, ok=false, s=NULL}",
    ])


def test_series_nested_rows_and_arrays(spark):
    df = spark.createDataFrame(
        [
            ("f1", [(T0, 71.5), (T0 + dt.timedelta(seconds=10), 72.0)], (1, "x"), [1, 2], 2),
            ("f2", [], None, None, 0),
            ("f3", None, (None, None), [None], 0),
        ],
        "factory string, series array<struct<time:timestamp,value:double>>, info struct<a:int,b:string>, "
        "ids array<int>, count bigint",
    )
    got = sorted(r.text for r in render_rows(df).collect())
    assert got == sorted([
        "{factory=f1, [{time=2023-12-31 12:00:00, value=71.5}, {time=2023-12-31 12:00:10, value=72.0}], "
        "{a=1, b=x}, ids=[1, 2], count=2}",
        "{factory=f2, [], info=NULL, ids=NULL, count=0}",
        "{factory=f3, series=NULL, {a=NULL, b=NULL}, ids=[NULL], count=0}",
    ])
