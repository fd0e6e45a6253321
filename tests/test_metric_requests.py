"""The shop table's upsert equals a record-by-record replay in plain Python."""

from __future__ import annotations

import math
import os
import re

from tidemark.operators.upsert import compact
from tidemark.plans import tables
from tidemark.sources.metric_requests import METRIC_DIMENSIONS
from tidemark.sources.readings import load_table

MEASURES = ("search_term", "product", "promo", "amount")
DECIMAL = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def parsed(record):
    """Identity and measures of a record, or None if it cannot be stored."""
    dimensions = [(d.name, d.value) for d in record.dimensions or [] if d.value is not None]
    measures = [m for m in record.measure_values or [] if m.value]
    names = [m.name for m in measures]
    if not dimensions or not measures or len(dict(dimensions)) < len(dimensions) or len(set(names)) < len(names):
        return None
    if not record.measure_name or not re.fullmatch("[0-9]+", record.time or "") or int(record.time) > 253_402_300_799_999:
        return None
    values = {}
    for m in measures:
        if m.type != ("DOUBLE" if m.name == "amount" else "VARCHAR"):
            return None
        if m.name == "amount" and not (DECIMAL.fullmatch(m.value) and math.isfinite(float(m.value))):
            return None
        values[m.name] = float(m.value) if m.name == "amount" else m.value
    identity = (*[dict(dimensions).get(name) for name in METRIC_DIMENSIONS], record.measure_name, int(record.time))
    return identity, tuple(values.get(name) for name in MEASURES)


def row_of(row):
    time = round(row.time.timestamp() * 1000)
    return (*[row[name] for name in METRIC_DIMENSIONS], row.measure_name, time), (row.version, tuple(row[name] for name in MEASURES))


def files_of(folder: str) -> set[str]:
    return {os.path.join(top, name) for top, _, names in os.walk(folder) for name in names if name.startswith("part-")}


def test_upsert_equals_replay_and_can_be_repeated(spark, data_dir, scratch):
    base, kind = f"{data_dir}/sf0.01", tables.METRICS
    stored, requests = load_table(spark, base, "metrics"), load_table(spark, base, "metric_requests")
    current = dict(row_of(row) for row in stored.collect())
    refused = {}
    for record in requests.orderBy("seq").collect():
        found = parsed(record)
        if found is None:
            refused[record.seq] = None
            continue
        identity, values = found
        version = 1 if record.version is None else record.version
        before = current.get(identity)
        if before is None or version > before[0]:
            current[identity] = (version, values)
        elif (version, values) != before:
            refused[record.seq] = before[0]

    table = f"{scratch}/metrics"
    tables.write_by_date(compact(stored, kind.shape), table)
    tables.upsert_table(spark, table, requests, f"{scratch}/refused", kind=kind)
    rows = [row_of(row) for row in tables.read_table(spark, table).collect()]
    assert len(rows) == len(current) and dict(rows) == current
    assert {row.seq: row.existing_version for row in spark.read.parquet(f"{scratch}/refused").collect()} == refused

    before = files_of(table)
    tables.upsert_table(spark, table, requests, f"{scratch}/refused-again", kind=kind)
    assert files_of(table) == before
