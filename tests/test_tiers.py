"""Moves between the tiers, stopped at every step and repeated."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest

from tidemark.operators.clean import clean
from tidemark.plans import tables
from tidemark.sources.readings import READINGS_COLUMNS, READINGS_SCHEMA

NOW = dt.datetime(2023, 5, 20, 12, tzinfo=dt.timezone.utc)


def reading(hours, value, factory="f", version=1, region="r"):
    return (region, "p", factory, "level", NOW - dt.timedelta(hours=hours), version, value, None, None, None)


ROWS = [reading(age, float(n)) for n, age in enumerate([-1, 0, 10, 24, 24.01, 30, 40, 90, 167, 168, 168.01, 400])] + [reading(30, 5.0)]


@pytest.fixture()
def names(spark):
    hot, cold = (f"t_{tier}_{uuid.uuid4().hex[:8]}" for tier in ("hot", "cold"))
    frame = spark.createDataFrame(ROWS, READINGS_SCHEMA)
    tables.create_managed_table(spark, frame, hot)
    tables.create_managed_table(spark, frame.limit(0), cold)
    yield hot, cold
    for name in (hot, cold):
        spark.sql(f"DROP TABLE {name}")


def expected():
    age = lambda row: NOW - row[4]
    return Counter(("hot" if age(r) <= tables.HOT else "cold", r[6]) for r in ROWS if age(r) <= tables.COLD)


def test_cleaning_twice_changes_nothing(spark):
    rows = [reading(1, 1.0, region=" North"), reading(1, 2.0, region="north", version=3), reading(2, 1.0, region="a"), reading(3, 1.0, region="b"),
            reading(1, 1.0, "g", region=""), reading(2, 1.0, "h", region="b"), reading(3, 1.0, "h", region="A "), reading(1, 9.0, None)]
    once = clean(spark.createDataFrame(rows, READINGS_SCHEMA)).select(*READINGS_COLUMNS).collect()
    assert {(r.factory, r.region) for r in once} == {("f", "north"), ("g", None), ("h", "a")} and len(once) == 6
    assert sorted(map(str, clean(spark.createDataFrame(once, READINGS_SCHEMA)).select(*READINGS_COLUMNS).collect())) == sorted(map(str, once))
