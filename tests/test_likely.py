"""The filter that keeps rows of unknown keys out of a shuffle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import upsert as U
from tidemark.operators.likely import likely_among, surely_apart
from tidemark.sources.readings import STORED_SCHEMA


def test_all_wanted_rows_and_few_others_stay(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("key"), F.lit("a").alias("name"))
    wanted = rows.filter("key is null or key % 1000 = 0")
    found = {row.key for row in likely_among(rows, wanted, ["key", "name"]).collect()}
    assert found >= {None, *range(1000, 20_000, 1000)}
    assert len(found) < 100


def test_only_touched_rows_are_shuffled(spark):
    noon = dt.datetime(2023, 5, 1, 12, tzinfo=dt.timezone.utc)
    row = lambda factory: (*("r", "p", factory, "still_water", noon, 1, 1.0), *[None] * (len(STORED_SCHEMA) - 7))
    stored = spark.createDataFrame([row("f"), row("f"), row(None), row("g")], STORED_SCHEMA)
    found = U.touched(stored, spark.createDataFrame([row("f"), row("f"), row(None)], STORED_SCHEMA))
    assert sorted(str(r.factory) for r in found.collect()) == ["None", "f", "f"]
    # The bitmap is applied below the join that compares identities.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" not in plan and plan.index("getbit") > plan.index("Join Inner")


def test_every_row_is_either_likely_or_apart(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("key"))
    for wanted in (rows.filter("key is null or key % 7 = 0"), rows.limit(0)):
        likely, apart = ([row.key for row in split(rows, wanted, ["key"]).collect()] for split in (likely_among, surely_apart))
        assert len(likely) + len(apart) == 20_000 and {*likely, *apart} == {None, *range(1, 20_000)}
        assert not {row.key for row in wanted.collect()} & {*apart}
