"""Date-partitioned table writes and retention."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark.plans import tables
from tidemark.session import new_work_dir
from tidemark.sources.readings import READINGS_COLUMNS

NOW = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _rows(spark, n: int, start: dt.datetime):
    return spark.range(n).select(
        F.lit("north").alias("region"), F.lit("p1").alias("province"), F.concat(F.lit("f"), F.col("id") % 7).alias(
            "factory"),
        F.lit("still_water").alias("measure_name"),
        F.timestamp_micros(F.lit(int(start.timestamp() * 1e6)) + F.col("id") * 1000).alias("time"),
        F.lit(1).cast("long").alias("version"), (F.col("id") / 10).alias("measure_value_double"),
        F.lit(None).cast("string").alias("measure_value_varchar"), F.lit(None).cast("long").alias("measure_value_bigint"),
        F.lit(None).cast("boolean").alias("measure_value_boolean"),
    )


def test_hot_date_is_split_across_writers(spark):
    path = f"{new_work_dir(spark, 'hot-date')}/t"
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        tables.write_by_date(_rows(spark, 200_000, dt.datetime(2023, 12, 31, tzinfo=dt.timezone.utc)).repartition(8),
                             path)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    files = [f for f in os.listdir(f"{path}/date=2023-12-31") if f.endswith(".parquet")]
    assert len(files) > 1
    assert spark.read.parquet(path).count() == 200_000


def test_overwrite_replaces_only_present_dates(spark):
    path = f"{new_work_dir(spark, 'dates')}/t"
    tables.write_by_date(_rows(spark, 100, dt.datetime(2023, 12, 30, tzinfo=dt.timezone.utc)), path)
    tables.write_by_date(_rows(spark, 50, dt.datetime(2023, 12, 31, tzinfo=dt.timezone.utc)), path, "append")
    tables.write_by_date(_rows(spark, 10, dt.datetime(2023, 12, 31, tzinfo=dt.timezone.utc)), path, "overwrite")
    got = {r.date.isoformat(): r["count"] for r in spark.read.parquet(path).groupBy("date").count().collect()}
    assert got == {"2023-12-30": 100, "2023-12-31": 10}


def test_retention_keeps_exactly_the_last_seven_days(spark):
    df = _rows(spark, 10, NOW - dt.timedelta(days=7, microseconds=5_000)).select(*READINGS_COLUMNS)
    kept = tables.not_expired(df, NOW).collect()
    boundary = NOW - dt.timedelta(days=7)
    want = [r for r in df.collect() if r.time.astimezone(dt.timezone.utc) >= boundary]
    assert sorted(r.time for r in kept) == sorted(r.time for r in want)
