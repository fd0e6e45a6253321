"""Single records that once stopped or slowed a whole job, and plans that read no more than they need."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.time import lookback, time_between
from tidemark.operators.gapfill import segments
from tidemark.sources import wide_csv
from tidemark.sources.export import CSV_OPTIONS, CSV_READ_OPTIONS
from tidemark.session import new_work_dir


def test_long_quoted_line(spark):
    line = 'a,"' + '""' * 20_000 + ',b",c'
    fields = spark.createDataFrame([(line,)], "line string").select(wide_csv.split_quoted(F.col("line"))).first()[0]
    assert fields == ["a", '"' * 20_000 + ",b", "c"]


def test_each_file_is_named_by_its_own_header(spark):
    usual = ",".join(wide_csv.DEFAULT_HEADER)
    lines = [
        ("a.csv", 0, usual),
        ("a.csv", 1, "s1,es,web,u,1,view,0,shoes,,,2.5"),
        ("b.csv", 0, usual.replace("store,country", "country,shop").replace("product", "article")),
        ("b.csv", 1, "fr,s2,web,u,1,view,0,,p-1,,"),
    ]
    frame = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    first, second = wide_csv.parse_wide(frame).orderBy("file_name").collect()
    assert (first.store, first.shop, first.country, first.search_term, first.amount) == ("s1", None, "es", "shoes", 2.5)
    assert (second.store, second.shop, second.country, second.article, second["product"]) == (None, "s2", "fr", "p-1", None)


def test_carriage_returns_survive_an_export(spark, scratch):
    texts = ["a\rb", "a\r\nb", "\r", "a\nb", 'q"\r']
    spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1).write.options(**CSV_OPTIONS).csv(f"{scratch}/csv")
    assert sorted(r.t for r in spark.read.schema("t string").options(**CSV_READ_OPTIONS).csv(f"{scratch}/csv").collect()) == sorted(texts)


def plan_of(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_time_filters_prune_date_partitions(spark, scratch):
    days = spark.range(10).select(F.timestamp_seconds(F.col("id") * 86_400 + 43_200).alias("time"))
    days.withColumn("date", F.to_date("time")).write.partitionBy("date").parquet(f"{scratch}/days")
    table = spark.read.parquet(f"{scratch}/days")
    recent = lookback(table, dt.timedelta(days=2), dt.datetime(1970, 1, 10))
    between = time_between(table, dt.datetime(1970, 1, 3), dt.datetime(1970, 1, 4, 12))
    for frame, files in ((recent, 3), (between, 2)):
        assert "PartitionFilters: []" not in plan_of(frame)
        assert frame.count() == files


def test_gap_fills_shuffle_their_points_once(spark, scratch):
    spark.range(1000).selectExpr("'k' as k", "id * 60000000 as _t", "cast(id as double) as _v").write.parquet(f"{scratch}/points")
    found = segments(spark.read.parquet(f"{scratch}/points"), ["k"])
    assert found.count() == 1000
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(segments(spark.read.parquet(f"{scratch}/points"), ["k"]))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_work_folders_are_new(spark):
    assert new_work_dir(spark, "job") != new_work_dir(spark, "job")
