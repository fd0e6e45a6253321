"""Versioned upsert against a record-by-record Python replay of the same rules.

The replay walks the valid records in seq order over the compacted table:
insert a new identity, replace on a higher version, ignore an identical retry,
refuse a lower version (stale) or a different value at the same version
(conflict). The distributed upsert, its rejections, the request-order replay
and any split of the records into batches must all agree with it.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators import upsert as U
from tidemark.plans import table_runners as J
from tidemark.plans import tables
from tidemark.session import new_work_dir
from tidemark.sources.readings import READINGS_COLUMNS, load_readings, load_table

IDENTITY = ("region", "province", "factory", "measure_name", "time")
SLOTS = ("measure_value_double", "measure_value_varchar", "measure_value_bigint", "measure_value_boolean")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def plain(row) -> tuple:
    out = []
    for c in READINGS_COLUMNS:
        v = row[c]
        if isinstance(v, dt.datetime):
            v = (v.astimezone(dt.timezone.utc) - EPOCH) // dt.timedelta(microseconds=1)
        out.append(v)
    return tuple(out)


def key_of(t: tuple) -> tuple:
    return tuple(t[READINGS_COLUMNS.index(c)] for c in IDENTITY)


def slots_of(t: tuple) -> tuple:
    return tuple(t[READINGS_COLUMNS.index(c)] for c in SLOTS)


def replay(stored: list[tuple], records: list[tuple[int, tuple]]):
    """Final table (identity -> row) and refusals (seq -> (reason, existing version))."""
    version = READINGS_COLUMNS.index("version")
    table = {key_of(t): t for t in stored}
    refused = {}
    for seq, rec in sorted(records):
        cur = table.get(key_of(rec))
        if cur is None or rec[version] > cur[version]:
            table[key_of(rec)] = rec
        elif rec[version] < cur[version]:
            refused[seq] = ("stale_version", cur[version])
        elif slots_of(rec) != slots_of(cur):
            refused[seq] = ("version_conflict", cur[version])
    return table, refused


def sortable(t: tuple) -> tuple:
    return tuple((v is None, "" if v is None else str(v)) for v in t)


def as_sorted(rows) -> list[tuple]:
    return sorted((plain(r) for r in rows), key=sortable)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not present")
    return path


@pytest.fixture(scope="module")
def expected(spark, base):
    stored = [plain(r) for r in U.compact(load_readings(spark, base)).collect()]
    records = [(r.seq, plain(r)) for r in tables.valid_rows(load_table(spark, base, "write_requests")).collect()]
    table, refused = replay(stored, records)
    return sorted(table.values(), key=sortable), refused


def test_final_table_matches_replay(spark, base, expected):
    assert as_sorted(J.run_versioned_upsert(spark, base).collect()) == expected[0]


def test_rejections_match_replay(spark, base, expected):
    got = J.run_upsert_rejections(spark, base).collect()
    seqs = [r.seq for r in got]
    assert len(seqs) == len(set(seqs))
    versioned = {r.seq: (r.reason, r.existing_version) for r in got if r.reason in ("stale_version", "version_conflict")}
    assert versioned == expected[1]
    invalid = {r.seq: r.reason for r in got if r.existing_version is None}
    checked = tables.validated_records(load_table(spark, base, "write_requests")).filter(F.col("reason").isNotNull())
    assert invalid == {r.seq: r.reason for r in checked.collect()}


def test_request_order_replay_matches(spark, base, expected):
    assert as_sorted(J.run_upsert_replay_by_request(spark, base).collect()) == expected[0]


def test_batches_and_repeats_give_the_same_table(spark, base, expected):
    requests = load_table(spark, base, "write_requests")
    cut = requests.approxQuantile("seq", [0.5], 0.0)[0]
    work = new_work_dir(spark, "upsert-batches")
    path = f"{work}/readings"
    tables.write_by_date(U.compact(load_readings(spark, base)), path)
    for i, part in enumerate((requests.filter(F.col("seq") <= cut), requests.filter(F.col("seq") > cut), requests)):
        tables.upsert_table(spark, path, part, f"{work}/rejections-{i}")
    assert as_sorted(tables.read_table(spark, path, READINGS_COLUMNS).collect()) == expected[0]


def test_history_holds_every_state(spark, base, expected):
    history = J.run_upsert_row_history(spark, base).cache()
    assert as_sorted(history.filter("to_seq is null").collect()) == expected[0]
    assert as_sorted(history.filter("from_seq is null").collect()) == as_sorted(J.run_compact_readings(spark, base).collect())
    requests = load_table(spark, base, "write_requests")
    cut = int(requests.approxQuantile("seq", [0.4], 0.0)[0])
    then = history.filter(f"(from_seq is null or from_seq <= {cut}) and (to_seq is null or to_seq > {cut})")
    merged = U.merge(load_readings(spark, base), tables.valid_rows(requests.filter(F.col("seq") <= cut)))
    assert as_sorted(then.collect()) == as_sorted(merged.collect())


def test_a_busy_identity_is_judged_in_runs(spark, base):
    rows = tables.valid_rows(load_table(spark, base, "counter_updates")).cache()
    nothing = rows.limit(0)
    table, fates = {}, {}
    version = READINGS_COLUMNS.index("version")
    for row in sorted(rows.collect(), key=lambda r: r.seq):
        new = plain(row)
        key = (key_of(new), str(row.other_dimensions))
        old, counts = table.get(key), fates.setdefault(key, [0, 0, 0, 0])
        if old is None or new[version] > old[version]:
            table[key], fate = new, 0
        else:
            fate = 2 if new[version] < old[version] else 1 if slots_of(new) == slots_of(old) else 3
        counts[fate] += 1
    got = {(key_of(plain(r)), str(r.other_dimensions)): (plain(r), [r.accepted, r.unchanged, r.stale, r.conflicting]) for r in U.fates(nothing, rows).collect()}
    assert got == {key: (table[key], fates[key]) for key in table}
    assert J.run_upsert_running_totals(spark, base).count() == len(table)
    short, long = (U.outcomes(nothing, rows, run_length=n).select("seq", "outcome", "existing_version") for n in (7, 10**9))
    assert short.exceptAll(long).isEmpty() and short.count() == rows.count()
