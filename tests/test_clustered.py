"""A clustered table keeps every row, and a lookup reads only the parts that hold its factory."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.functions.time import utc_date
from tidemark.plans import clustered
from tidemark.sources.readings import READINGS_COLUMNS, load_readings


@pytest.fixture(scope="module")
def readings(spark, data_dir):
    return load_readings(spark, f"{data_dir}/sf0.01")


@pytest.fixture(scope="module")
def table(readings, tmp_path_factory):
    return clustered.write_clustered(readings, str(tmp_path_factory.mktemp("clustered") / "readings"))


def scanned_rows(frame) -> tuple[int, int]:
    """Rows returned, and rows that the file scan gave to the filter."""
    plan = frame._jdf.queryExecution().executedPlan()
    return len(plan.executeCollect()), plan.collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def test_every_row_is_kept(spark, readings, table):
    stored = spark.read.parquet(table.path).select(*READINGS_COLUMNS)
    assert stored.exceptAll(readings).isEmpty() and readings.exceptAll(stored).isEmpty()


def test_lookups_read_what_is_reported(spark, readings, table):
    costs = {row.factory: row for row in clustered.lookup_costs(spark, table).collect()}
    counts = {row.factory: row["count"] for row in readings.filter("factory is not null").groupBy("factory").count().collect()}
    assert {factory: row.rows for factory, row in costs.items()} == counts
    for factory in sorted(costs, key=lambda f: costs[f].rows)[:: len(costs) // 4]:
        assert scanned_rows(clustered.factory_rows(spark, table, factory)) == (costs[factory].rows, costs[factory].rows_read)


def test_enough_parts_make_lookups_cheap(spark, readings, tmp_path, monkeypatch):
    monkeypatch.setattr(clustered, "LEAST_PART_ROWS", 100)
    table = clustered.write_clustered(readings, str(tmp_path / "t"))
    mean = clustered.lookup_costs(spark, table).agg(F.avg("rows_read")).first()[0]
    assert mean < 0.25 * readings.count()


def test_lookups_by_time_skip_parts_too(spark, readings, table):
    busy = readings.groupBy(utc_date("time").alias("date")).count().orderBy(F.desc("count")).first()
    hour = spark.read.parquet(table.path).filter(F.col("date") == busy.date).filter(F.hour("time") == 3)
    bounds = hour.agg(F.min("time"), F.max("time")).first()
    some = spark.read.parquet(table.path).filter((F.col("date") == busy.date) & F.col("time").between(*bounds))
    assert scanned_rows(some)[1] < 0.7 * busy["count"]


def test_no_rows(spark, readings, tmp_path):
    table = clustered.write_clustered(readings.limit(0), str(tmp_path / "none"))
    assert table.part_rows == clustered.LEAST_PART_ROWS
