"""Narrow CSV parsing: every rejection rule, value conversion and the synthetic time, on hand-built lines."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.sources import narrow_csv

NOW = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
DIMS = "region,north,province,p1,factory,f1"

# Made-up lines for the test: (line, expected reason or None, expected typed value or None).
CASES = [
    (f"{DIMS},still_water,12.5,DOUBLE", None, ("measure_value_double", 12.5)),
    (f"{DIMS},still_water, 7 ,DOUBLE", None, ("measure_value_double", 7.0)),
    (f"{DIMS},still_water,-1.5e3,DOUBLE,extra,fields", None, ("measure_value_double", -1500.0)),
    (f"{DIMS},still_water,NaN,DOUBLE", "bad_value", None),
    (f"{DIMS},still_water,Infinity,DOUBLE", "bad_value", None),
    (f"{DIMS},still_water,1e400,DOUBLE", "bad_value", None),
    (f"{DIMS},still_water,0x1F,DOUBLE", "bad_value", None),
    (f"{DIMS},still_water,,DOUBLE", "bad_value", None),
    (f"{DIMS},bottles,9223372036854775807,BIGINT", None, ("measure_value_bigint", 9223372036854775807)),
    (f"{DIMS},bottles,9223372036854775808,BIGINT", "bad_value", None),
    (f"{DIMS},bottles,4.0,BIGINT", "bad_value", None),
    (f"{DIMS},running, TRUE ,BOOLEAN", None, ("measure_value_boolean", True)),
    (f"{DIMS},running,False,BOOLEAN", None, ("measure_value_boolean", False)),
    (f"{DIMS},running,yes,BOOLEAN", "bad_value", None),
    (f"{DIMS},state, idle ,VARCHAR", None, ("measure_value_varchar", " idle ")),
    (f"{DIMS},state,,VARCHAR", "bad_value", None),
    (f"{DIMS},still_water,12.5,double", "unknown_type", None),
    (f"{DIMS},still_water,12.5,FLOAT", "unknown_type", None),
    ("region,north,region,south,factory,f1,still_water,NaN,DOUBLE", "duplicate_dimension", None),
    ("region,north,province,p1,factory,f1,still_water,12.5", "malformed_line", None),
    ("", "malformed_line", None),
    (",north,province,p1,factory,f1,still_water,1,DOUBLE", "malformed_line", None),
    (f"{DIMS},,1,DOUBLE", "malformed_line", None),
    # Quotes have no meaning: the quoted comma splits the field, leaving 10 fields and "1 as the value.
    (f'{DIMS},still_water,"1,5",DOUBLE', "unknown_type", None),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("a.csv", i, text) for i, (text, _, _) in enumerate(CASES)]
    rows.append(("b.csv", 0, CASES[0][0]))
    rows.append(("b.csv", 0, CASES[0][0]))  # an exact repeat stays a separate row
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_reasons_follow_the_first_failing_rule(lines):
    got = {(r.file_name, r.line_no): r.reason for r in narrow_csv.parse_narrow(lines, NOW).collect()
           if r.file_name == "a.csv"}
    want = {("a.csv", i): reason for i, (_, reason, _) in enumerate(CASES)}
    assert got == want


def test_accepted_and_rejected_partition_all_lines(lines):
    parsed = narrow_csv.parse_narrow(lines, NOW)
    accepted = narrow_csv.accepted_rows(parsed).collect()
    rejected = narrow_csv.rejected_lines(parsed).collect()
    assert len(accepted) + len(rejected) == lines.count()
    assert sum(1 for r in accepted if r.file_name == "b.csv") == 2


def test_accepted_rows_are_typed_and_stamped(lines):
    slots = ("measure_value_double", "measure_value_varchar", "measure_value_bigint", "measure_value_boolean")
    rows = {r.line_no: r for r in narrow_csv.accepted_rows(narrow_csv.parse_narrow(lines, NOW)).collect()
            if r.file_name == "a.csv"}
    for i, (_, reason, value) in enumerate(CASES):
        if reason is not None:
            continue
        row = rows[i]
        slot, expected = value
        assert row[slot] == expected
        assert all(row[s] is None for s in slots if s != slot)
        assert (row.region, row.province, row.factory) == ("north", "p1", "f1")
        assert row.time.astimezone(dt.timezone.utc) == NOW - dt.timedelta(milliseconds=50 * i)


def test_dimensions_found_in_any_order(spark):
    lines = spark.createDataFrame(
        [("c.csv", 3, "factory,f9,region,west,province,p7,still_water,1,DOUBLE")],
        "file_name string, line_no long, line string",
    )
    row = narrow_csv.accepted_rows(narrow_csv.parse_narrow(lines, NOW)).first()
    assert (row.region, row.province, row.factory) == ("west", "p7", "f9")


# Lines refused for their names whose value still converts for its tag.
CONVERTIBLE_BUT_REFUSED = {",north,province,p1,factory,f1,still_water,1,DOUBLE", f"{DIMS},,1,DOUBLE"}


def test_cast_measures_marks_convertible_values(lines):
    got = {r.line_no: r for r in narrow_csv.cast_measures(lines).collect() if r.file_name == "a.csv"}
    for i, (text, reason, _) in enumerate(CASES):
        if len(text.split(",")) < 9:
            assert i not in got
            continue
        assert got[i].ok == (reason is None or text in CONVERTIBLE_BUT_REFUSED), text
        assert got[i].measure_type == text.split(",")[8]
