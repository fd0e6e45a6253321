"""Ready-to-run ingest, write, retention and export jobs over a data folder.

Each takes ``(spark, base_dir)``, where ``base_dir`` holds the input tables
as ``<name>.parquet``. Jobs that write use a new folder under the shared
``spark.checkpoint.dir`` and return a DataFrame read back from what they
wrote, so the result reflects the stored output.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.render import render_rows
from tidemark.functions.time import time_between
from tidemark.operators import multi_measure, series, shop
from tidemark.operators import upsert as U
from tidemark.plans import analyses as A
from tidemark.plans import open_table, tables
from tidemark.plans.runners import REPORT_TIME
from tidemark.session import ensure_utc, new_work_dir
from tidemark.sources import export as X
from tidemark.sources import narrow_csv, wide_csv
from tidemark.sources import write_requests as W
from tidemark.sources.lines import stamp_sources
from tidemark.sources.readings import READINGS_COLUMNS, STORED_SCHEMA, load_readings, load_table

NARROW_OUTPUT = (
    "file_name", "line_no", "region", "province", "factory", "measure_name", "time",
    "measure_value_double", "measure_value_varchar", "measure_value_bigint", "measure_value_boolean",
)
WIDE_RECORD = (
    "store", "country", "channel", "shopper", "session", "action", "measure_name", "time",
    "search_term", "product", "promo", "amount",
)
EXPORT_WINDOW = dt.timedelta(days=2)


def _lines(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return load_table(spark, base_dir, name).select("file_name", "line_no", "line")


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return load_table(spark, base_dir, "write_requests")


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return load_readings(spark, base_dir)


# --- CSV ingest --------------------------------------------------------------------------------------------------


def run_narrow_csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest narrow CSV lines into a date-partitioned table; the stored rows read back."""
    work = new_work_dir(spark, "narrow-ingest")
    report = tables.ingest_narrow(spark, _lines(spark, base_dir, "narrow_lines"), f"{work}/readings",
                                  f"{work}/rejections", REPORT_TIME)
    return tables.read_table(spark, report.table_path, NARROW_OUTPUT)


def run_narrow_csv_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every narrow line the ingest refuses, with the reason."""
    return narrow_csv.rejected_lines(narrow_csv.parse_narrow(_lines(spark, base_dir, "narrow_lines"), REPORT_TIME))


def run_cast_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed value slots of each narrow line with at least 9 fields."""
    return narrow_csv.cast_measures(_lines(spark, base_dir, "narrow_lines"))


def run_stamp_ordinal_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Synthetic record time of every narrow and wide line."""
    return stamp_sources(_lines(spark, base_dir, "narrow_lines"), _lines(spark, base_dir, "wide_lines"), REPORT_TIME)


def run_wide_csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest wide CSV lines into a date-partitioned table of metrics records; read back."""
    work = new_work_dir(spark, "wide-ingest")
    report = tables.ingest_wide(spark, _lines(spark, base_dir, "wide_lines"), f"{work}/metrics",
                                f"{work}/rejections", REPORT_TIME)
    return tables.read_table(spark, report.table_path, ("file_name", "line_no", *WIDE_RECORD))


def run_wide_csv_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every wide data line the ingest refuses, with the reason."""
    return wide_csv.rejected_lines(wide_csv.parse_wide(_lines(spark, base_dir, "wide_lines"), REPORT_TIME))


def run_ingest_file_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, accepted and rejected per narrow and wide file."""
    narrow = _lines(spark, base_dir, "narrow_lines")
    wide = _lines(spark, base_dir, "wide_lines")
    parts = []
    for source, lines, parsed in (
        ("narrow", narrow, narrow_csv.parse_narrow(narrow, REPORT_TIME)),
        ("wide", wide, wide_csv.parse_wide(wide, REPORT_TIME)),
    ):
        parts.append(wide_csv.file_counts(lines, parsed).select(F.lit(source).alias("source"), "*"))
    return parts[0].unionByName(parts[1])


def run_rejection_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refused records per source and reason across both CSV ingests and the write requests."""
    narrow = run_narrow_csv_rejections(spark, base_dir).select(F.lit("narrow").alias("source"), "reason")
    wide = run_wide_csv_rejections(spark, base_dir).select(F.lit("wide").alias("source"), "reason")
    write = run_upsert_rejections(spark, base_dir).select(F.lit("write").alias("source"), "reason")
    return narrow.unionByName(wide).unionByName(write).groupBy("source", "reason").agg(
        F.count(F.lit(1)).alias("rejected")
    )


def run_ingest_then_binned_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The create run: ingest narrow lines into a fresh table, then the binned percentiles on it."""
    work = new_work_dir(spark, "create-run")
    report = tables.ingest_narrow(spark, _lines(spark, base_dir, "narrow_lines"), f"{work}/readings",
                                  f"{work}/rejections", REPORT_TIME, mode="overwrite")
    return A.binned_percentiles(tables.read_table(spark, report.table_path), now=REPORT_TIME)


def run_narrow_ingest_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resumable narrow ingest: stopped inside a file, resumed, then run once more (which changes nothing)."""
    work = new_work_dir(spark, "narrow-resume")
    lines = _lines(spark, base_dir, "narrow_lines")
    paths = (f"{work}/readings", f"{work}/rejections", f"{work}/progress")
    tables.ingest_narrow_resumable(spark, lines, *paths, REPORT_TIME, max_blocks=1, block_lines=1_000)
    for _ in range(2):
        tables.ingest_narrow_resumable(spark, lines, *paths, REPORT_TIME, block_lines=1_000)
    return tables.read_table(spark, paths[0], NARROW_OUTPUT)


# --- Write requests ------------------------------------------------------------------------------------------------


def run_common_attributes_expand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each write record completed with its request's shared attributes."""
    return W.expand_common(_requests(spark, base_dir))


def run_write_request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each completed write record with the reason it cannot be stored, or null."""
    return tables.validated_records(_requests(spark, base_dir)).select("seq", "request_id", "reason")


def run_widen_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One column per dimension name for each valid write record."""
    valid = tables.validated_records(_requests(spark, base_dir)).filter(F.col("reason").isNull())
    return W.widen(valid)


def run_compact_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per record identity."""
    return U.compact(_readings(spark, base_dir)).select(*READINGS_COLUMNS)


def run_upsert_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write records the versioned upsert refuses, with reason and the version they lost to."""
    stored = U.compact(_readings(spark, base_dir))
    return tables.request_rejections(stored, _requests(spark, base_dir))


def _stored_table(spark: SparkSession, base_dir: str, work: str, compacted: bool) -> str:
    path = f"{work}/readings"
    readings = _readings(spark, base_dir)
    tables.write_by_date(U.compact(readings, by_date=True) if compacted else readings, path, together=compacted)
    return path


def run_append_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings plus every valid write record, appended into the date partitions."""
    work = new_work_dir(spark, "append")
    path = _stored_table(spark, base_dir, work, compacted=False)
    tables.append_records(spark, path, _requests(spark, base_dir))
    return tables.read_table(spark, path, READINGS_COLUMNS)


def run_versioned_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The compacted readings after merging all write records by version."""
    work = new_work_dir(spark, "upsert")
    path = _stored_table(spark, base_dir, work, compacted=True)
    tables.upsert_table(spark, path, _requests(spark, base_dir), f"{work}/rejections")
    return tables.read_table(spark, path, READINGS_COLUMNS)


def run_upsert_replay_by_request(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write requests applied in request order; the table after the last request."""
    from tidemark.plans.replay import replay_requests

    work = new_work_dir(spark, "replay")
    path = _stored_table(spark, base_dir, work, compacted=True)
    result = replay_requests(spark, path, _requests(spark, base_dir), work)
    return result.final_table()


def run_upsert_row_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row that the versioned upsert ever made current, stored by date with the records that wrote and replaced it."""
    path = f"{new_work_dir(spark, 'history')}/rows"
    rows = U.history(_readings(spark, base_dir), tables.valid_rows(_requests(spark, base_dir)), by_date=True)
    tables.write_by_date(rows, path, together=True)
    return tables.read_table(spark, path, (*READINGS_COLUMNS, "from_seq", "to_seq"))


def run_upsert_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running day totals merged into an empty table: each final row and how its records fared; refusals are stored."""
    ensure_utc(spark)
    requests = load_table(spark, base_dir, "counter_updates")
    nothing = spark.createDataFrame([], STORED_SCHEMA)
    tables.request_rejections(nothing, requests).write.parquet(f"{new_work_dir(spark, 'totals')}/refused")
    line = F.get(F.filter("other_dimensions", lambda d: d["name"] == "line"), 0)["value"]
    return U.fates(nothing, tables.valid_rows(requests)).select(
        "region", "province", "factory", line.alias("line"), "measure_name", "time", "version", "measure_value_double",
        "measure_value_bigint", "accepted", "unchanged", "stale", "conflicting",
    )


def run_multi_measure_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shop table after merging all its write records by version; refusals are stored."""
    ensure_utc(spark)
    work, kind = new_work_dir(spark, "shop-upsert"), tables.METRICS
    tables.write_by_date(U.compact(load_table(spark, base_dir, "metrics"), kind.shape, by_date=True), f"{work}/metrics", together=True)
    tables.upsert_table(spark, f"{work}/metrics", load_table(spark, base_dir, "metric_requests"), f"{work}/refused", kind=kind)
    return tables.read_table(spark, f"{work}/metrics", kind.shape.columns)


# Every column that sensors, counters and the shop send, in the order of the report.
OPEN_TABLE_COLUMNS = (
    "region string, province string, factory string, line string, store string, country string, channel string, shopper string, "
    "session string, action string, measure_name string, time timestamp, version bigint, measure_value_double double, "
    "measure_value_varchar string, measure_value_bigint bigint, measure_value_boolean boolean, search_term string, product string, "
    "promo string, amount double"
)


def run_open_columns_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """One table without fixed columns, filled by sensors, counters and the shop in turn; refusals are stored by writer."""
    ensure_utc(spark)
    work = new_work_dir(spark, "open-table")
    writers = {"write_requests": open_table.single_values, "counter_updates": open_table.single_values, "metric_requests": open_table.several_values}
    for name, read in writers.items():
        open_table.upsert_open_table(spark, f"{work}/table", load_table(spark, base_dir, name), f"{work}/refused/writer={name}", read)
    return open_table.read_open_table(spark, f"{work}/table").to(T.StructType.fromDDL(OPEN_TABLE_COLUMNS))


# --- Reports over whole tables ------------------------------------------------------------------------------------


def run_series_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of more than two hours in which a series sent nothing."""
    return series.outages(_readings(spark, base_dir))


def run_readings_to_multi_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    """The measurement table stored by date with one row per factory and time and one column per measure."""
    readings = _readings(spark, base_dir)
    wide = multi_measure.to_multi_measure(readings, multi_measure.measure_slots(readings))
    path = f"{new_work_dir(spark, 'multi-measure')}/rows"
    tables.write_by_date(wide, path)
    return tables.read_table(spark, path, wide.columns)


def run_shop_funnel_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store, how far shopping sessions got and what they spent."""
    ensure_utc(spark)
    return shop.funnel_by_store(load_table(spark, base_dir, "metrics"))


# --- Retention ----------------------------------------------------------------------------------------------------


def run_retention_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per UTC date and retention tier."""
    return tables.tier_counts(_readings(spark, base_dir), REPORT_TIME)


def run_retention_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings stored as a catalog table, then swept of rows older than seven days."""
    name = f"readings_{uuid.uuid4().hex[:12]}"
    tables.create_managed_table(spark, _readings(spark, base_dir), name)
    tables.sweep_table(spark, name, REPORT_TIME)
    return spark.table(name).select(*READINGS_COLUMNS)


# --- Export -------------------------------------------------------------------------------------------------------


def _recent(spark: SparkSession, base_dir: str, end_days: int = 0, days: int = 2) -> DataFrame:
    end = REPORT_TIME - dt.timedelta(days=end_days)
    return time_between(_readings(spark, base_dir), end - dt.timedelta(days=days), end)


def _export_recent(spark: SparkSession, base_dir: str, **kw) -> X.ExportInfo:
    work = new_work_dir(spark, "export")
    return X.export(_recent(spark, base_dir), f"{work}/export", **kw)


def run_export_recent_gzip_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last two days as gzip CSV with manifest and metadata, read back with the recorded schema."""
    info = _export_recent(spark, base_dir)
    return X.read_export(spark, info.dest, READINGS_COLUMNS)


def run_export_partitioned_by_factory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last two days as gzip CSV in one folder per factory, read back."""
    info = _export_recent(spark, base_dir, partition_by=("factory",))
    return X.read_export(spark, info.dest, READINGS_COLUMNS)


def run_export_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data files of the gzip CSV export with their row counts."""
    info = _export_recent(spark, base_dir)
    return X.read_manifest(spark, info.dest)


def run_export_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of the gzip CSV export's data files, in file order, with types."""
    info = _export_recent(spark, base_dir)
    return X.metadata_columns(spark, info.dest)


def run_read_export_back(spark: SparkSession, base_dir: str) -> DataFrame:
    """A partitioned export read using only its manifest and metadata."""
    info = _export_recent(spark, base_dir, partition_by=("factory",))
    return X.read_export(spark, info.dest, READINGS_COLUMNS)


def run_union_export_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two exports (last two days, and the two days before) read together, duplicates kept."""
    work = new_work_dir(spark, "export-parts")
    a = X.export(_recent(spark, base_dir, 0), f"{work}/a")
    b = X.export(_recent(spark, base_dir, 2), f"{work}/b")
    return X.read_export(spark, a.dest, READINGS_COLUMNS).unionByName(X.read_export(spark, b.dest, READINGS_COLUMNS))


def run_export_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 10 rows of the gzip CSV export in file order."""
    info = _export_recent(spark, base_dir)
    return X.preview(spark, info.dest, 10, READINGS_COLUMNS)


def run_export_recent_parquet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last two days as gzip Parquet partitioned by UTC date, read back with the date column."""
    work = new_work_dir(spark, "export-parquet")
    df = tables.with_date(_recent(spark, base_dir))
    info = X.export(df, f"{work}/export", format="parquet", compression="gzip", partition_by=("date",))
    return X.read_export(spark, info.dest, (*READINGS_COLUMNS, "date"))


def run_export_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shop table's last two days as gzip CSV in one folder per channel, empty and missing channels apart; read back."""
    ensure_utc(spark)
    recent = time_between(load_table(spark, base_dir, "metrics"), REPORT_TIME - EXPORT_WINDOW, REPORT_TIME)
    info = X.export(recent, f"{new_work_dir(spark, 'export-channels')}/export", partition_by=("channel",))
    return X.read_export(spark, info.dest, recent.columns)


def run_wide_ingest_then_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unload run: wide lines into a metrics table, its last two days exported and read back."""
    work = new_work_dir(spark, "unload-run")
    report = tables.ingest_wide(spark, _lines(spark, base_dir, "wide_lines"), f"{work}/metrics",
                                f"{work}/rejections", REPORT_TIME)
    table = tables.read_table(spark, report.table_path, WIDE_RECORD)
    recent = time_between(table, REPORT_TIME - EXPORT_WINDOW, REPORT_TIME)
    info = X.export(recent, f"{work}/export")
    return X.read_export(spark, info.dest, WIDE_RECORD)


def run_render_rows_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading rendered as one text line, also written as a gzip text export."""
    work = new_work_dir(spark, "render")
    text = render_rows(_readings(spark, base_dir))
    text.write.mode("errorifexists").option("compression", "gzip").text(f"{work}/rows")
    return text


def run_render_series_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The threshold query's rows, series included, rendered as text lines and written."""
    work = new_work_dir(spark, "render-series")
    text = render_rows(A.above_threshold(_readings(spark, base_dir), now=REPORT_TIME))
    text.write.mode("errorifexists").text(f"{work}/rows")
    return text
