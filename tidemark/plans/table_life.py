"""The whole life of a measurement table: load text files, merge write requests, apply retention, export."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import moment, time_between
from tidemark.operators import upsert as U
from tidemark.plans import tables
from tidemark.sources import export as X
from tidemark.sources.readings import READINGS_COLUMNS

EXPORT_WINDOW = dt.timedelta(days=2)


def load_update_export(lines: DataFrame, requests: DataFrame, work: str, now: dt.datetime | None = None) -> DataFrame:
    """The final table's rows, and ``exported``: whether the export of the last two days holds the row.

    ``lines`` are numbered lines of narrow CSV files. The folder ``work`` receives the refused lines and records with
    their reasons, the export, the counts of this run (``report``) and the export's first rows (``preview``). The final
    table is a new catalog table, so that nothing of an earlier run remains in it.
    """
    spark, now = lines.sparkSession, moment(now)
    # Accepted and refused lines are written apart; the files are read and numbered once for both.
    lines = lines.persist()
    try:
        loaded = tables.ingest_narrow(spark, lines, f"{work}/loaded", f"{work}/refused-lines", now)
    finally:
        lines.unpersist()
    current = f"{work}/current"
    tables.write_by_date(U.compact(tables.read_stored(spark, loaded.table_path), by_date=True), current, together=True)
    tables.upsert_table(spark, current, requests, f"{work}/refused-records")

    name = f"readings_{uuid.uuid4().hex[:12]}"
    tables.create_managed_table(spark, tables.read_stored(spark, current), name)
    tables.sweep_table(spark, name, now)
    final = spark.table(name).select(*READINGS_COLUMNS)

    info = X.export(time_between(final, now - EXPORT_WINDOW, now), f"{work}/export")
    exported = X.read_export(spark, info.dest, READINGS_COLUMNS)
    counts = [(loaded.accepted + loaded.rejected, loaded.accepted, loaded.rejected, exported.count())]
    report = "lines bigint, accepted bigint, rejected bigint, exported bigint"
    spark.createDataFrame(counts, report).write.json(f"{work}/report")
    X.preview(spark, info.dest, 10, READINGS_COLUMNS).write.json(f"{work}/preview")

    held = exported.distinct().withColumn("exported", F.lit(True))
    same = [final[c].eqNullSafe(held[c]) for c in READINGS_COLUMNS]
    return final.join(held, same, "left").select(*[final[c] for c in READINGS_COLUMNS], F.coalesce("exported", F.lit(False)).alias("exported"))
