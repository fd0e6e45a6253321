"""Continuous versions of the analyses and maintenance jobs over arriving readings.

Sources are folders that receive Parquet files; each query keeps its
progress in a checkpoint folder and can be stopped and started again.

Late rows (hours or days behind) must still count, so the aggregations use
no watermark: Spark keeps one state row per output key (per bin, group or
hour) and, in ``update`` mode, emits the keys each micro-batch changed. The
``foreachBatch`` sink replaces those keys in a date-partitioned table, which
is idempotent when a batch is replayed after a restart. State size equals
the output size and is kept on disk.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import bin_time, utc_date, utc_hour
from tidemark.operators import gapfill
from tidemark.operators.rollup import PERCENTILE_ACCURACY
from tidemark.plans import analyses as A
from tidemark.plans import tables
from tidemark.session import keep_state_on_disk
from tidemark.sources import narrow_csv
from tidemark.sources.write_requests import WRITE_REQUESTS_SCHEMA
from tidemark.sources.readings import READINGS_COLUMNS, READINGS_SCHEMA
from tidemark.streaming.sinks import BatchLedger, append_new_rows, replace_keys, write_partitions

VALUE = "measure_value_double"


# A batch takes files up to this size together: each batch rewrites what it touches, so many small ones cost most.
BATCH_BYTES = 1 << 30


def readings_source(spark: SparkSession, folder: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """A stream of readings from Parquet files arriving in ``folder`` (oldest files first)."""
    return (
        spark.readStream.schema(READINGS_SCHEMA).option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(folder).select(*READINGS_COLUMNS)
    )


def _start_replacing(agg: DataFrame, table_path: str, keys: Sequence[str], date_of: str, checkpoint: str,
                     name: str):
    keep_state_on_disk(agg.sparkSession)

    def sink(batch: DataFrame, batch_id: int) -> None:
        replace_keys(batch.withColumn("date", utc_date(date_of)), table_path, keys, ["date"])

    return (
        agg.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
        .queryName(name).start()
    )


def start_binned_avg(source: DataFrame, table_path: str, checkpoint: str,
                     width: dt.timedelta = dt.timedelta(seconds=30)):
    """Bin count and mean of every double series, kept up to date in ``table_path``."""
    agg = (
        source.filter(F.col(VALUE).isNotNull())
        .groupBy("factory", "measure_name", bin_time("time", width).alias("binned_timestamp"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg(VALUE).alias("avg_value"))
    )
    return _start_replacing(agg, table_path, ["factory", "measure_name", "binned_timestamp"], "binned_timestamp",
                            checkpoint, "binned_avg")


def start_binned_percentiles(source: DataFrame, table_path: str, checkpoint: str, measure: str = "still_water",
                             width: dt.timedelta = dt.timedelta(seconds=15)):
    """Per-source bin mean and approximate p90, p95, p99 of one measure, kept up to date."""
    keys = ["province", "region", "factory", "binned_timestamp"]
    agg = (
        source.filter((F.col("measure_name") == measure) & F.col(VALUE).isNotNull())
        .groupBy("province", "region", "factory", bin_time("time", width).alias("binned_timestamp"))
        .agg(F.avg(VALUE).alias("avg_value"),
             F.percentile_approx(VALUE, [0.9, 0.95, 0.99], PERCENTILE_ACCURACY).alias("_p"))
        .select(*keys, "avg_value", *[F.col("_p")[i].alias(f"p{p}_value") for i, p in enumerate((90, 95, 99))])
    )
    return _start_replacing(agg, table_path, keys, "binned_timestamp", checkpoint, "binned_percentiles")


def start_group_sums(source: DataFrame, table_path: str, checkpoint: str, measure: str = "still_water"):
    """Running sum and count of one measure per source: the state of the fleet comparison."""
    keys = ["province", "region", "factory"]
    agg = (
        source.filter((F.col("measure_name") == measure) & F.col(VALUE).isNotNull())
        .groupBy(*keys).agg(F.sum(VALUE).alias("total"), F.count(F.lit(1)).alias("n"))
    )
    keep_state_on_disk(agg.sparkSession)

    def sink(batch: DataFrame, batch_id: int) -> None:
        replace_keys(batch.withColumn("part", F.lit(0)), table_path, keys, ["part"])

    return (
        agg.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
        .queryName("group_sums").start()
    )


def above_fleet_from_sums(sums: DataFrame, ratio: float = 1.1) -> DataFrame:
    """Groups whose mean exceeds ``ratio`` times the fleet mean, from maintained sums and counts."""
    fleet = sums.agg(F.sum("total") / F.sum("n")).scalar()
    avg = F.col("total") / F.col("n")
    return sums.withColumn("fleet_avg_value", fleet).filter(avg > F.lit(ratio) * F.col("fleet_avg_value")).select(
        "province", "region", "factory", avg.alias("avg_value"), "fleet_avg_value"
    )


def start_row_counts(source: DataFrame, table_path: str, checkpoint: str):
    """Rows per factory, measure and UTC hour of event time, kept up to date."""
    agg = source.groupBy("factory", "measure_name", utc_hour("time").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return _start_replacing(agg, table_path, ["factory", "measure_name", "hour"], "hour", checkpoint, "row_counts")


def start_drop_repeats(source: DataFrame, table_path: str, checkpoint: str):
    """Append each distinct reading once to ``table_path``, partitioned by UTC date.

    Rows seen before are found in the output table itself (the partitions of
    the dates a batch touches), not in streaming state, so memory does not
    grow with the stream and rows arriving days late are still compared with
    everything stored for their date.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_new_rows(tables.with_date(batch), table_path, READINGS_COLUMNS, ["date"])

    return (
        source.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).queryName("drop_repeats")
        .start()
    )


# Number of series buckets of the continuous gap fill; a batch recomputes only the buckets it touches.
FILL_BUCKETS = 64


def _bucket(cols: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(FILL_BUCKETS))


def start_fill_linear(
    source: DataFrame, points_path: str, table_path: str, checkpoint: str, *, now: dt.datetime | None = None,
    window: dt.timedelta = dt.timedelta(hours=24), step: dt.timedelta = dt.timedelta(seconds=15),
):
    """Keep the linear gap fill of every recent double series up to date as points arrive.

    Each batch's points are stored under their batch id (replaced on replay),
    then the series buckets the batch touches are refilled from all stored
    points and replaced in the output table.
    """
    keys = ["factory", "measure_name"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        points = A.recent_double_series(batch, now=now, window=window).select(*keys, "time", VALUE)
        points = points.withColumn("bucket", _bucket(keys)).withColumn("batch_id", F.lit(int(batch_id)))
        points = points.persist()
        try:
            write_partitions(points, points_path, ["bucket", "batch_id"])
            touched = [r[0] for r in points.select("bucket").distinct().collect()]
        finally:
            points.unpersist()
        if not touched:
            return
        stored = spark.read.parquet(points_path).filter(F.col("bucket").isin(touched))
        filled = gapfill.fill(stored, ["bucket", *keys], VALUE, step, "linear")
        write_partitions(filled, table_path, ["bucket"])

    return (
        source.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).queryName("fill_linear")
        .start()
    )


def read_fill(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select("factory", "measure_name", "time", "value")


def start_narrow_ingest(
    spark: SparkSession, folder: str, table_path: str, rejections_path: str, checkpoint: str,
    now: dt.datetime | None = None, max_files_per_trigger: int = 1,
):
    """Ingest narrow line files arriving in ``folder``: accepted rows and rejections, each exactly once.

    Two queries over the same source, each with its own checkpoint and an
    exactly-once Parquet file sink; returns both.
    """
    lines = (
        spark.readStream.schema("file_name string, line_no bigint, line string")
        .option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)
    )
    parsed = narrow_csv.parse_narrow(lines, now)
    accepted = tables.with_date(narrow_csv.accepted_rows(parsed))
    q1 = (
        accepted.writeStream.outputMode("append").format("parquet").partitionBy("date")
        .option("checkpointLocation", f"{checkpoint}/accepted").option("path", table_path)
        .queryName("narrow_accepted").start()
    )
    q2 = (
        narrow_csv.rejected_lines(parsed).writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", f"{checkpoint}/rejected").option("path", rejections_path)
        .queryName("narrow_rejected").start()
    )
    return q1, q2


def start_upsert(
    spark: SparkSession, folder: str, table_path: str, rejections_root: str, checkpoint: str,
    max_bytes_per_trigger: int = BATCH_BYTES,
):
    """Merge write records arriving in ``folder`` into the table by version, batch by batch.

    A batch's rejections go to ``<rejections_root>/batch_id=<n>``; a ledger
    marks committed batches so a batch replayed after a restart is skipped.
    """
    source = spark.readStream.schema(WRITE_REQUESTS_SCHEMA).option("maxBytesPerTrigger", max_bytes_per_trigger)
    ledger = BatchLedger(spark, f"{checkpoint}/ledger")

    def sink(batch: DataFrame, batch_id: int) -> None:
        if ledger.done(batch_id):
            return
        batch = batch.persist()
        try:
            tables.upsert_table(spark, table_path, batch, f"{rejections_root}/batch_id={batch_id}",
                                staging=f"{checkpoint}/staging/batch_id={batch_id}", replay_safe=True)
            ledger.commit(batch_id)
        finally:
            batch.unpersist()

    return (
        source.parquet(folder).writeStream.foreachBatch(sink).option("checkpointLocation", f"{checkpoint}/stream")
        .queryName("upsert").start()
    )
