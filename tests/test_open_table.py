"""A table whose columns come with the data."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from tidemark.plans import tables
from tidemark.plans.table_runners import run_open_columns_upsert
from tidemark.sources.readings import load_table

SEVERAL = (
    "seq bigint, request_id bigint, dimensions array<struct<name: string, value: string>>, measure_name string, "
    "measure_values array<struct<name: string, value: string, type: string>>, time string, version bigint"
)
DAY = 86_400_000


def files_of(folder: str) -> set[str]:
    return {os.path.join(top, name) for top, _, names in os.walk(folder) for name in names if name.startswith("part-")}


def test_three_writers_equal_tables_with_fixed_columns(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    found = run_open_columns_upsert(spark, base).cache()
    for kind, names in ((tables.READINGS, ("write_requests", "counter_updates")), (tables.METRICS, ("metric_requests",))):
        path = f"{scratch}/{names[0]}"
        tables.write_by_date(spark.createDataFrame([], kind.schema), path)
        for name in names:
            tables.upsert_table(spark, path, load_table(spark, base, name), f"{path}-refused-{name}", kind=kind)
        fixed = tables.read_stored(spark, path, kind.schema).drop("date")
        if "other_dimensions" in fixed.columns:
            line = F.get(F.filter("other_dimensions", lambda d: d["name"] == "line"), 0)["value"]
            fixed = fixed.withColumn("line", line).drop("other_dimensions")
        shop = F.col("measure_name") == "metrics"
        same = found.filter(shop if kind is tables.METRICS else ~shop).select(fixed.columns)
        assert fixed.count() > 100
        assert same.exceptAll(fixed).count() == 0 and fixed.exceptAll(same).count() == 0
