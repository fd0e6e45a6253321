"""Daily summaries against exact answers, and the archive's exact round trip."""

from __future__ import annotations

import datetime as dt
import math
import struct

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.plans import daily_summaries
from tidemark.sources import archive
from tidemark.sources.readings import READINGS_SCHEMA, load_readings, table_path

START = dt.datetime(2023, 5, 1, tzinfo=dt.timezone.utc)


def reading(factory, day, value):
    return ("r", "p", factory, "level", START + dt.timedelta(days=day), 1, value, None, None, None)


def test_a_date_is_summarised_again_and_new_factories_are_numbered(spark, scratch):
    first = [reading("a", 0, 1.0), reading("b", 0, 3.0), reading("a", 1, 5.0), reading(None, 1, 6.0), reading("a", 1, float("nan"))]
    daily_summaries.summarise_dates(spark.createDataFrame(first, READINGS_SCHEMA), scratch)
    again = [reading("c", 1, 10.0), reading("a", 1, 20.0), reading("d", 3, 2.0)]
    daily_summaries.summarise_dates(spark.createDataFrame(again, READINGS_SCHEMA), scratch)
    ranges = spark.sql("SELECT DATE'2023-05-01' AS first, explode(array(DATE'2023-05-01', DATE'2023-05-02', DATE'2023-05-04')) AS last")
    found = {row.last.day: (row.n, row.factories, row.avg_value) for row in daily_summaries.over_ranges(spark, scratch, ranges).collect()}
    assert found == {1: (2, 2, 2.0), 2: (4, 3, 8.5), 4: (5, 4, 7.2)}


def bits(value: float) -> bytes:
    return struct.pack("<d", value)


def test_packing_keeps_every_bit():
    dice = np.random.default_rng(1)
    times = np.concatenate([[-(2**62), 2**62], np.sort(dice.integers(-(10**15), 10**15, 500))])
    assert (archive.unpack_times(archive.pack_times(times)) == times).all()
    values = np.concatenate([[0.0, -0.0, np.nan, np.inf, -np.inf, 5e-324], dice.normal(size=500)])
    assert archive.unpack_values(archive.pack_values(values)).tobytes() == values.tobytes()


@pytest.mark.parametrize("piece", [4, 4096])
def test_any_range_is_read_back_exactly(spark, scratch, monkeypatch, piece):
    monkeypatch.setattr(archive, "PIECE_POINTS", piece)
    odd = [0.0, -0.0, float("nan"), float("inf"), 1.5, 1.5]
    rows = [reading(name, day / 4, odd[day % 6]) for day in range(24) for name in ("a", None, "a")] + [reading("a", 1, None)]
    archive.write_archive(spark.createDataFrame(rows, READINGS_SCHEMA), f"{scratch}/archive")
    assert spark.read.parquet(f"{scratch}/archive").agg(F.max("points")).first()[0] <= piece
    for start, end in ((None, None), (1, 3), (2.25, 2.25), (5, None), (None, -1)):
        bounds = [None if day is None else START + dt.timedelta(days=day) for day in (start, end)]
        found = archive.read_archive(spark, f"{scratch}/archive", *bounds).collect()
        inside = [r for r in rows if r[6] is not None and (bounds[0] or r[4]) <= r[4] <= (bounds[1] or r[4])]
        assert sorted((r.factory or "", r.time.timestamp(), bits(r.value)) for r in found) == sorted((r[2] or "", r[4].timestamp(), bits(r[6])) for r in inside)


def test_whole_tables_come_back(spark, data_dir, scratch):
    readings = load_readings(spark, f"{data_dir}/sf0.01")
    archive.write_archive(readings, f"{scratch}/archive")
    want = readings.filter("measure_value_double is not null").selectExpr("factory", "measure_name", "time", "measure_value_double as value")
    found = archive.read_archive(spark, f"{scratch}/archive")
    assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()
