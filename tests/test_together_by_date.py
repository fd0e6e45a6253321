"""Rows are put in order and stored by date with one shuffle."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators import upsert as U
from tidemark.sources.readings import READINGS_SCHEMA

DAY = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)


@pytest.fixture()
def stored(spark):
    rows = [("r", None, f"f{h % 3}", "m", DAY + dt.timedelta(hours=h), v, float(v), None, None, None) for h in range(60) for v in (1, 2)]
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_compacted_rows_need_no_second_shuffle_to_be_stored(stored):
    found = U.compact(stored, by_date=True)
    assert exchanges(found) == 1
    assert sorted(map(str, found.drop("date").collect())) == sorted(map(str, U.compact(stored).collect()))
    assert {(row.time.astimezone(dt.timezone.utc).date(), row.version) for row in found.collect()} == {
        (dt.date(2024, 1, day), 2) for day in (5, 6, 7)
    }


def test_a_busy_identity_sends_few_records_to_its_date(spark, stored):
    # Made-up records: a thousand versions of one row.
    busy = spark.range(1000).selectExpr("id as seq", "id + 3 as version", "cast(id as double) as measure_value_double")
    rows = stored.limit(1).drop("version", "measure_value_double").crossJoin(busy)
    merged = U.merge(stored, rows, by_date=True)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    # Spark keeps each task's best record only, before it sends any.
    assert "Partial" in plan and plan.index("Partial") > plan.index("Exchange hashpartitioning(date")
    assert sorted(map(str, merged.drop("date").collect())) == sorted(map(str, U.merge(stored, rows).collect()))
