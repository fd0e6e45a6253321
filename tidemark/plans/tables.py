"""Jobs that write tables: CSV ingest, appends, versioned upserts and retention.

Tables are Parquet folders partitioned by the UTC date of ``time``, so time
filters prune whole partitions and maintenance rewrites only the dates it
changes (dynamic partition overwrite). A job never reads and overwrites the
same folder in one plan: merged partitions are first written to a staging
folder under the shared checkpoint root, then swapped in.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import MICROS_PER_DAY, moment, to_micros, ts, utc_date
from tidemark.operators import upsert as U
from tidemark.session import new_work_dir
from tidemark.sources import metric_requests as M
from tidemark.sources import narrow_csv, wide_csv
from tidemark.sources import write_requests as W
from tidemark.sources.readings import STORED_COLUMNS, STORED_SCHEMA


@dataclass(frozen=True)
class IngestReport:
    """Where an ingest wrote and how many lines it accepted and rejected."""

    table_path: str
    rejections_path: str
    accepted: int
    rejected: int


def with_date(df: DataFrame) -> DataFrame:
    """Adds the ``date`` partition column (UTC date of ``time``)."""
    return df.withColumn("date", utc_date("time"))


# A task that writes rows of no more dates than this keeps a file open for each, instead of sorting all its rows by date.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
DATES_AT_ONCE = 32


def write_by_date(
    df: DataFrame, path: str, mode: str = "errorifexists", whole: bool = False, together: bool = False
) -> None:
    """Write rows partitioned by UTC date.

    With ``mode='overwrite'`` only the dates present are replaced, or the whole table if ``whole`` is set.
    ``together`` tells that the rows of a date lie together already, and saves a shuffle.
    """
    out = with_date(df) if "date" not in df.columns else df
    spark = df.sparkSession
    usual = spark.conf.get(OPEN_FILES)
    if together:
        spark.conf.set(OPEN_FILES, str(DATES_AT_ONCE))
    # Rebalance rather than repartition by date: adaptive execution splits a hot date across several
    # tasks of the advisory size, so one busy day never funnels into a single writer.
    try:
        (
            (out if together else out.hint("rebalance", "date"))
            .write.mode(mode)
            .option("partitionOverwriteMode", "static" if whole else "dynamic")
            .option("compression", "zstd")
            .partitionBy("date")
            .parquet(path)
        )
    finally:
        spark.conf.set(OPEN_FILES, usual)


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A date-partitioned table, optionally projected."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_stored(spark: SparkSession, path: str, schema: T.StructType = STORED_SCHEMA) -> DataFrame:
    """A measurement table with all stored columns and ``date``; a column that a file lacks reads as null."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("date", T.DateType())])).parquet(path)


def _count(spark: SparkSession, path: str) -> int:
    # Parquet counts come from file footers.
    return spark.read.parquet(path).count()


# --- CSV ingest --------------------------------------------------------------------------------------------------


def ingest_narrow(
    spark: SparkSession, lines: DataFrame, table_path: str, rejections_path: str, now: dt.datetime | None = None,
    mode: str = "errorifexists",
) -> IngestReport:
    """Load narrow CSV lines: accepted rows to a date-partitioned table, refused lines with reasons aside.

    Rows get version 1, so that write requests can be merged into the table. With
    ``mode='overwrite'`` an earlier table is replaced whole, dates that this load lacks included.
    """
    parsed = narrow_csv.parse_narrow(lines, now)
    versioned = narrow_csv.accepted_rows(parsed).withColumn("version", F.lit(1).cast("long"))
    write_by_date(versioned, table_path, mode, whole=True)
    narrow_csv.rejected_lines(parsed).write.mode("overwrite" if mode == "overwrite" else mode).parquet(
        rejections_path
    )
    return IngestReport(table_path, rejections_path, _count(spark, table_path), _count(spark, rejections_path))


def ingest_wide(
    spark: SparkSession, lines: DataFrame, table_path: str, rejections_path: str, now: dt.datetime | None = None
) -> IngestReport:
    """Load multi-measure CSV lines into a date-partitioned table of ``metrics`` records."""
    parsed = wide_csv.parse_wide(lines, now)
    write_by_date(wide_csv.accepted_records(parsed), table_path)
    wide_csv.rejected_lines(parsed).write.mode("errorifexists").parquet(rejections_path)
    return IngestReport(table_path, rejections_path, _count(spark, table_path), _count(spark, rejections_path))


# Lines of a file that are loaded or left out together.
BLOCK_LINES = 100_000


def ingest_narrow_resumable(
    spark: SparkSession, lines: DataFrame, table_path: str, rejections_path: str, progress_path: str, now: dt.datetime,
    max_blocks: int | None = None, block_lines: int = BLOCK_LINES,
) -> int:
    """Load the lines that no earlier call has loaded, however many files they are in, and whether or not one was begun.

    Each call is one load: it first stores which blocks of which files it takes, then writes their rows into partitions of
    its own, and last records that it is complete. After a stop the next call finds the incomplete load and writes the
    same partitions again, so no row is missing or doubled. Files may arrive later, but grow only by whole blocks.
    ``max_blocks`` ends a load early (a planned stop). All calls must be given the same ``now`` and ``block_lines``.
    Returns the number of blocks loaded; 0 if nothing was left.
    """
    plans, complete = f"{progress_path}/plans", f"{progress_path}/complete"
    known = lambda path, schema: spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    planned = known(plans, "file_name string, block bigint, load int")
    last = planned.agg(F.max("load")).first()[0] or 0
    blocks = lines.withColumn("block", F.floor(F.col("line_no") / block_lines))
    load = last
    if not last or path_exists(spark, f"{complete}/load={last}/_SUCCESS"):
        left = blocks.select("file_name", "block").distinct().join(planned, ["file_name", "block"], "left_anti")
        load, left = last + 1, left.orderBy("file_name", "block").limit(max_blocks) if max_blocks else left
        left.withColumn("load", F.lit(load)).write.mode("append").partitionBy("load").parquet(plans)
    taken = known(plans, planned.schema).filter(F.col("load") == load).select("file_name", "block")
    count = taken.count()
    if count:
        parsed = narrow_csv.parse_narrow(blocks.join(taken, ["file_name", "block"], "left_semi").select(*lines.columns), now)
        for rows, path, parts in (
            (with_date(narrow_csv.accepted_rows(parsed)), table_path, ["date", "load"]), (narrow_csv.rejected_lines(parsed), rejections_path, ["load"])
        ):
            rows = rows.withColumn("load", F.lit(load))
            rows.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)
        spark.range(0).write.mode("overwrite").parquet(f"{complete}/load={load}")
    return count


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


# --- Write requests -----------------------------------------------------------------------------------------------


def validated_records(requests: DataFrame) -> DataFrame:
    """Write records completed with shared attributes and validated (``reason`` null when valid)."""
    return W.validate(W.expand_common(requests))


@dataclass(frozen=True)
class TableKind:
    """How a table stores records, and how write requests for it are checked and turned into rows.

    ``check`` adds a ``reason``, null for records that can be stored; ``to_rows`` takes these only.
    """

    schema: T.StructType
    shape: U.RecordShape
    check: Callable[[DataFrame], DataFrame]
    to_rows: Callable[[DataFrame], DataFrame]


READINGS = TableKind(STORED_SCHEMA, U.READING, validated_records, W.to_rows)

METRICS = TableKind(
    M.METRICS_SCHEMA,
    U.RecordShape(
        tuple(M.METRICS_SCHEMA.names), (*M.METRIC_DIMENSIONS, "measure_name", "time"), M.NUMBER_MEASURES + M.TEXT_MEASURES
    ),
    M.check_metric_records,
    M.metric_rows,
)


def request_rejections(
    stored: DataFrame, requests: DataFrame, order: str | Sequence[str] = "seq", kind: TableKind = READINGS
) -> DataFrame:
    """Every refused record: validation failures, then stale and conflicting versions against ``stored``.

    ``seq, request_id, reason, existing_version``.
    """
    checked = kind.check(requests)
    rows = _with_request_order(kind.to_rows(checked.filter(F.col("reason").isNull())), order, requests)
    return refused(checked, U.outcomes(stored, rows, order, shape=kind.shape))


def refused(checked: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Records that are invalid, and those that lost to another version."""
    invalid = checked.filter(F.col("reason").isNotNull()).select(
        "seq", "request_id", "reason", F.lit(None).cast("long").alias("existing_version")
    )
    return invalid.unionByName(outcomes.filter(F.col("outcome").isin(U.STALE, U.CONFLICT)).select(
        "seq", "request_id", F.col("outcome").alias("reason"), "existing_version"
    ))


def valid_rows(requests: DataFrame, order: str | Sequence[str] = "seq", kind: TableKind = READINGS) -> DataFrame:
    """Valid write records as stored rows with ``seq`` and ``request_id``."""
    checked = kind.check(requests)
    return _with_request_order(kind.to_rows(checked.filter(F.col("reason").isNull())), order, requests)


# Order key of request-at-a-time replay: requests by their first seq, then records by seq.
REQUEST_ORDER = ("request_first_seq", "seq")


def _with_request_order(rows: DataFrame, order: str | Sequence[str], requests: DataFrame) -> DataFrame:
    if "request_first_seq" in ([order] if isinstance(order, str) else list(order)):
        first = requests.groupBy("request_id").agg(F.min("seq").alias("request_first_seq"))
        return rows.join(first, "request_id")
    return rows


def append_records(spark: SparkSession, table_path: str, requests: DataFrame) -> int:
    """Append every valid record to the table without identity checks; returns the number appended."""
    rows = valid_rows(requests).select(*STORED_COLUMNS)
    before = _count(spark, table_path)
    write_by_date(rows, table_path, "append")
    return _count(spark, table_path) - before


def touched_dates(rows: DataFrame) -> list:
    """Distinct UTC dates of ``rows``: one per calendar day the rows span, so always a short list."""
    return [r[0] for r in with_date(rows).select("date").distinct().collect()]


# Upserts add files to a date. Beyond so many for each date, all its rows are dealt out anew, into fewer files.
FILES_OF_DATE = 4 * U.PARTS_OF_DATE


def _merged(stored: DataFrame, rows: DataFrame, dates: int, order: str | Sequence[str], shape: U.RecordShape) -> DataFrame:
    if len(stored.inputFiles()) > FILES_OF_DATE * dates:
        return U.merge(stored, rows, order, shape, by_date=True)
    return U.merge_into_dates(stored, rows, order, shape)


def _move(files, source, target) -> None:
    if not files.rename(source, target):
        raise OSError(f"cannot move {source} to {target}")


def swap_dates(spark: SparkSession, staged: str, table_path: str, replaced: str, schema: T.StructType = STORED_SCHEMA) -> None:
    """Move the staged dates into the table, and those that they replace into the folder ``replaced``.

    Each move is done whole or not at all, so after a stop at any point another call goes on where this one ended.
    """
    path, conf = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration()
    files = path(table_path).getFileSystem(conf)
    if path(staged).getFileSystem(conf).getUri() != files.getUri():  # moves do not cross file systems
        merged = read_stored(spark, staged, schema)
        if not merged.isEmpty():
            write_by_date(merged, table_path, "overwrite", together=True)
        return
    files.mkdirs(path(replaced))
    for date in files.globStatus(path(f"{staged}/date=*")):
        name = date.getPath().getName()
        current = path(f"{table_path}/{name}")
        if files.exists(current):
            _move(files, current, path(f"{replaced}/{name}"))
        _move(files, date.getPath(), current)
    spark.catalog.refreshByPath(table_path)


def upsert_table(
    spark: SparkSession,
    table_path: str,
    requests: DataFrame,
    rejections_path: str,
    order: str | Sequence[str] = "seq",
    *,
    staging: str | None = None,
    replay_safe: bool = False,
    kind: TableKind = READINGS,
) -> None:
    """Merge write requests into a date-partitioned table by version.

    A record and every stored row of its identity share a UTC date, so only
    the dates the records touch are read (a filter on the partition column,
    pruned at planning time). Every record is judged once. What became of it
    gives the rejections (validation failures, stale and conflicting versions)
    and the dates with an inserted or replaced row. Only these are merged, staged
    and moved into the table, which must have one row per identity. Replaying the same requests leaves the table as it is.

    With ``replay_safe`` and a ``staging`` folder of its own, a batch can be
    processed again after a stop at any point: before the staging was complete
    everything is done anew, afterwards only the swap is repeated. The
    outcome is never judged against a table that holds the batch already.
    """
    work = staging or new_work_dir(spark, "upsert-staging")
    staged, judged = f"{work}/table", f"{work}/outcomes"
    # Spark adds this file when a write is complete; the merged dates are the last thing staged.
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        mode = "overwrite" if replay_safe else "errorifexists"
        checked = kind.check(requests)
        rows = _with_request_order(kind.to_rows(checked.filter(F.col("reason").isNull())), order, requests).cache()
        try:
            stored = read_stored(spark, table_path, kind.schema).filter(F.col("date").isin(touched_dates(rows)))
            found = U.outcomes(stored, rows, order, shape=kind.shape)
            with_date(found).select("date", "seq", "request_id", "outcome", "existing_version").write.mode(mode).parquet(judged)
            outcomes = spark.read.parquet(judged)
            refused(checked, outcomes).write.mode(mode).parquet(rejections_path)
            accepted = outcomes.filter(F.col("outcome").isin(U.INSERTED, U.REPLACED))
            changed = [row.date for row in accepted.select("date").distinct().collect()]
            in_changed = F.col("date").isin(changed)
            merged = _merged(stored.filter(in_changed), with_date(rows).filter(in_changed), len(changed), order, kind.shape)
            write_by_date(merged, staged, mode, whole=True, together=True)
        finally:
            rows.unpersist()
    swap_dates(spark, staged, table_path, f"{work}/replaced", kind.schema)


# --- Retention ----------------------------------------------------------------------------------------------------

HOT = dt.timedelta(hours=24)
COLD = dt.timedelta(days=7)


def retention_tier(now: dt.datetime | None = None, hot: dt.timedelta = HOT, cold: dt.timedelta = COLD):
    """``hot`` when age (now - time) is at most ``hot``, ``cold`` up to ``cold``, else ``expired``."""
    age = F.lit(to_micros(moment(now))) - F.unix_micros(F.col("time"))
    return (
        F.when(age <= F.lit(to_micros(hot)), F.lit("hot"))
        .when(age <= F.lit(to_micros(cold)), F.lit("cold"))
        .otherwise(F.lit("expired"))
    )


def tier_counts(df: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Rows per UTC date and retention tier."""
    return df.groupBy(utc_date("time").alias("date"), retention_tier(now).alias("tier")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def not_expired(df: DataFrame, now: dt.datetime | None = None, keep: dt.timedelta = COLD) -> DataFrame:
    """Rows whose age is at most ``keep`` (future rows included)."""
    return df.filter(F.col("time") >= ts(to_micros(moment(now)) - to_micros(keep)))


def create_managed_table(spark: SparkSession, df: DataFrame, name: str) -> None:
    """A catalog table partitioned by UTC date, owned by the catalog."""
    with_date(df).hint("rebalance", "date").write.mode("errorifexists").partitionBy("date").format(
        "parquet"
    ).saveAsTable(name)


def sweep_table(spark: SparkSession, name: str, now: dt.datetime | None = None, keep: dt.timedelta = COLD) -> None:
    """Apply retention to a date-partitioned catalog table.

    Dates that are wholly expired are dropped with ``ALTER TABLE ... DROP
    PARTITION``; the one date that is partly expired is rewritten with
    ``INSERT OVERWRITE``; younger dates are not touched.
    """
    now = moment(now)
    cutoff_us = to_micros(now) - to_micros(keep)
    cutoff_date = dt.date(1970, 1, 1) + dt.timedelta(days=cutoff_us // MICROS_PER_DAY)
    # Partition names come from the catalog, not from a scan.
    dates = [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]
    for d in dates:
        if d < cutoff_date.isoformat():
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (date = DATE'{d}')")
    table = spark.table(name)
    boundary = table.where(F.col("date") == F.lit(cutoff_date))
    if boundary.filter(F.col("time") < ts(cutoff_us)).limit(1).count() == 0:
        return
    kept = not_expired(boundary, now, keep)
    staged = f"{new_work_dir(spark, 'sweep')}/rows"
    kept.write.parquet(staged)
    fresh = spark.read.schema(kept.schema).parquet(staged)
    if fresh.isEmpty():
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (date = DATE'{cutoff_date.isoformat()}')")
    else:
        fresh.write.option("partitionOverwriteMode", "dynamic").insertInto(name, overwrite=True)
