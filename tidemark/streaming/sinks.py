"""Idempotent table sinks for streaming micro-batches.

A micro-batch may be processed again after a failure (Structured Streaming
replays the batch from its checkpoint). These sinks make that harmless:

* :func:`replace_keys` replaces the rows of the keys present in a batch of
  updated aggregates. Only the partitions those keys fall in are read and
  rewritten, through a staging folder, with dynamic partition overwrite.
  Replaying a batch writes the same final values again.
* :func:`append_new_rows` appends only rows not already stored, so a
  replayed batch appends nothing and no streaming state grows with the data.
* :class:`BatchLedger` records which batch ids have committed, for sinks
  whose effect is not a pure replacement.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_work_dir


# Tasks that share the rows of one partition, and so the most files that a batch adds to it.
PARTS = 32


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(right[k])
        cond = e if cond is None else cond & e
    return cond


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df``."""
    (
        df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd").partitionBy(*partition_by).parquet(path)
    )


def within_partitions(table: DataFrame, batch: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows of a partitioned table in the partitions that ``batch`` touches.

    A batch touches few partitions (dates, buckets), so their values are
    collected and filtered on; the filter on partition columns is resolved at
    planning time and only those folders are listed and read.
    """
    values = batch.select(*partition_by).distinct().collect()
    pruned = table
    for k in partition_by:
        pruned = pruned.filter(F.col(k).isin(sorted({v[k] for v in values if v[k] is not None})))
    if len(partition_by) > 1:
        pruned = pruned.join(batch.select(*partition_by).distinct(), list(partition_by), "left_semi")
    return pruned


def append_new_rows(batch: DataFrame, table_path: str, columns: Sequence[str], partition_by: Sequence[str]) -> None:
    """Append the rows of ``batch`` not already in the table, comparing ``columns`` with null equal to null.

    The table is its own memory of what was seen: rows of the batch and those
    stored in the touched partitions are grouped together, and of each group
    without a stored row one is appended. A batch replayed after a failure finds
    its rows stored and appends nothing, so the sink is idempotent without any
    state that grows with the data.
    """
    spark = batch.sparkSession
    rows = batch.withColumn("_stored", F.lit(False))
    if path_exists(spark, table_path):
        seen = within_partitions(spark.read.schema(batch.schema).parquet(table_path), batch, partition_by)
        rows = rows.unionByName(seen.withColumn("_stored", F.lit(True)))
    # Dealt out by partition and a part of it, rows are compared and stored with one shuffle.
    keys = [*partition_by, "_part", *[c for c in columns if c not in partition_by]]
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*columns), F.lit(PARTS))).repartition(*partition_by, "_part")
    others = [F.first(c).alias(c) for c in batch.columns if c not in keys]
    fresh = rows.groupBy(*keys).agg(F.bool_or("_stored").alias("_stored"), *others).filter("not _stored").select(*batch.columns)
    fresh.write.mode("append").option("compression", "zstd").partitionBy(*partition_by).parquet(table_path)


def replace_keys(batch: DataFrame, table_path: str, keys: Sequence[str], partition_by: Sequence[str]) -> None:
    """Upsert ``batch`` rows into the table by ``keys`` (null equals null); partitions not touched stay."""
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        if not path_exists(spark, table_path):
            write_partitions(batch, table_path, partition_by)
            return
        # A batch, and so a table, may have no rows yet; without files its columns are known from the batch only.
        read = spark.read.schema(batch.schema)
        touched = within_partitions(read.parquet(table_path), batch, partition_by)
        kept = touched.join(batch, _null_safe(touched, batch, keys), "left_anti")
        staging = f"{new_work_dir(spark, 'stream-merge')}/part"
        write_partitions(kept.unionByName(batch), staging, partition_by)
        write_partitions(read.parquet(staging), table_path, partition_by)
    finally:
        batch.unpersist()


class BatchLedger:
    """Marker files under ``<root>/batch_id=<n>`` recording committed micro-batches."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id}"

    def done(self, batch_id: int) -> bool:
        return path_exists(self.spark, self._marker(batch_id))

    def commit(self, batch_id: int) -> None:
        self.spark.createDataFrame([(int(batch_id),)], "batch bigint").coalesce(1).write.mode("overwrite").json(
            self._marker(batch_id)
        )


def drain(query) -> None:
    """Process everything available, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
