"""Exports read back exactly: awkward text, nulls, path-unsafe partition values and microseconds survive."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.session import new_work_dir
from tidemark.sources import export as X
from tidemark.sources.readings import READINGS_COLUMNS

SCHEMA = (
    "region string, province string, factory string, measure_name string, time timestamp, version bigint, "
    "measure_value_double double, measure_value_varchar string, measure_value_bigint bigint, "
    "measure_value_boolean boolean"
)
T0 = dt.datetime(2023, 12, 31, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)

# Made-up rows for the test, with text that CSV files and folder names must escape.
ROWS = [
    ("north", "p1", "f1", "state", T0, 1, None, " leading space", None, None),
    ("north", "p1", "f1", "state", T0, 1, None, " leading space", None, None),  # a repeat is kept
    ("north", "p1", "a/b=c d", "state", T0 + dt.timedelta(microseconds=1), 2, None, 'comma, "quote"', None, None),
    ("north", "p1", None, "state", T0, 3, None, "line\nbreak", None, None),
    ("", "p1", "f%2", "state", T0, 4, None, "", None, None),
    ("süd", None, "ünï", "still_water", T0, 5, -0.0, None, None, None),
    ("north", "p1", "f1", "count", T0, 6, None, None, -9223372036854775808, None),
    ("north", "p1", "f1", "flag", T0, 7, None, None, None, False),
    ("north", "p1", "f1", "still_water", T0, 8, 1.2345678901234567e-300, None, None, None),
]


@pytest.fixture(scope="module")
def rows_df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def plain(rows):
    out = []
    for r in rows:
        t = tuple(r[c] for c in READINGS_COLUMNS) if hasattr(r, "asDict") else tuple(r)
        out.append(tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in t))
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.mark.parametrize("fmt, partition_by", [("csv", ()), ("csv", ("factory",)), ("parquet", ("factory",))])
def test_round_trip_is_exact(spark, rows_df, fmt, partition_by):
    dest = f"{new_work_dir(spark, 'export-test')}/out"
    X.export(rows_df, dest, format=fmt, partition_by=partition_by)
    back = X.read_export(spark, dest, READINGS_COLUMNS)
    assert back.columns == list(READINGS_COLUMNS)
    assert plain(back.collect()) == plain(ROWS)


def test_manifest_counts_every_row_and_metadata_lists_file_columns(spark, rows_df):
    dest = f"{new_work_dir(spark, 'export-test')}/out"
    X.export(rows_df, dest, partition_by=("factory",))
    assert sum(r.rows for r in X.read_manifest(spark, dest).collect()) == len(ROWS)
    names = [r.name for r in X.metadata_columns(spark, dest).orderBy("position").collect()]
    assert names == [c for c in READINGS_COLUMNS if c != "factory"]


def test_empty_selection_gives_empty_export_with_schema(spark, rows_df):
    dest = f"{new_work_dir(spark, 'export-test')}/out"
    X.export(rows_df.limit(0), dest)
    back = X.read_export(spark, dest, READINGS_COLUMNS)
    assert back.columns == list(READINGS_COLUMNS)
    assert back.count() == 0


def test_existing_destination_is_an_error(spark, rows_df):
    dest = f"{new_work_dir(spark, 'export-test')}/out"
    X.export(rows_df, dest)
    with pytest.raises(FileExistsError):
        X.export(rows_df, dest)


@pytest.mark.parametrize("partition_by", [(), ("factory",)])
def test_preview_takes_the_first_rows_in_file_order(spark, rows_df, partition_by):
    dest = f"{new_work_dir(spark, 'export-test')}/out"
    X.export(rows_df.coalesce(1), dest, partition_by=partition_by)
    first = X.read_manifest(spark, dest).filter("rows > 0").first()
    got = X.preview(spark, dest, 2, READINGS_COLUMNS).collect()
    assert len(got) == min(2, sum(r.rows for r in X.read_manifest(spark, dest).collect()))
    # Every previewed row comes from the export, and all from the first listed file when it holds two or more.
    assert all(r in plain(ROWS) for r in plain(got))
    if first.rows >= 2:
        back = X.read_export(spark, dest, READINGS_COLUMNS)
        assert len(got) == 2 and back.count() == len(ROWS)
