"""A load of many files that stops at any point ends as one that never stopped."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from tidemark.plans import tables
from tidemark.plans.runners import REPORT_TIME
from tidemark.sources import narrow_csv
from tidemark.sources.readings import load_table


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return load_table(spark, f"{data_dir}/sf0.001", "narrow_lines").select("file_name", "line_no", "line")


def loaded(spark, paths):
    found = [spark.read.parquet(path).drop("load", "date") for path in paths[:2]]
    return [sorted(map(str, frame.collect())) for frame in found]


def expected(lines):
    parsed = narrow_csv.parse_narrow(lines, REPORT_TIME)
    return [sorted(map(str, frame.collect())) for frame in (narrow_csv.accepted_rows(parsed), narrow_csv.rejected_lines(parsed))]


@pytest.mark.parametrize("stop", [1, 2, 3, 4])
def test_stopped_at_each_write(spark, lines, scratch, monkeypatch, stop):
    paths = [f"{scratch}/{name}" for name in ("rows", "refused", "progress")]
    run = lambda: tables.ingest_narrow_resumable(spark, lines, *paths, REPORT_TIME, block_lines=50)
    writes, write = 0, DataFrameWriter.parquet

    def failing(self, path, *args, **kwargs):
        nonlocal writes
        writes += 1
        if writes == stop:
            raise RuntimeError("stopped")
        write(self, path, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(DataFrameWriter, "parquet", failing)
        run()
    assert run() > 1
    assert loaded(spark, paths) == expected(lines)
    assert run() == 0


def test_files_that_grow_and_arrive_later(spark, lines, scratch):
    paths = [f"{scratch}/{name}" for name in ("rows", "refused", "progress")]
    first = lines.filter("line_no < 100")
    assert tables.ingest_narrow_resumable(spark, first, *paths, REPORT_TIME, max_blocks=1, block_lines=50) == 1
    tables.ingest_narrow_resumable(spark, first, *paths, REPORT_TIME, block_lines=50)
    tables.ingest_narrow_resumable(spark, lines, *paths, REPORT_TIME, block_lines=50)
    assert loaded(spark, paths) == expected(lines)
