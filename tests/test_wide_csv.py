"""Wide CSV parsing: CSV quoting, headers, blank lines and every rejection rule, on hand-built lines."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.sources import wide_csv

NOW = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
HEADER = "store,country,channel,shopper,session,action,file_time,search_term,product,promo,amount"
DIMS = "st-1,es,app,u1,s1,view,1703971119338"

# Made-up shop export lines for the test: (line, expected reason or None, expected measures or None).
CASES = [
    (HEADER, "header", None),
    (f"{DIMS},shoes,,,", None, ("shoes", None, None, None)),
    (f'{DIMS},"red, blue",,,', None, ("red, blue", None, None, None)),
    (f'{DIMS},"say ""hi""",p-9,,', None, ('say "hi"', "p-9", None, None)),
    (f"{DIMS},,,, 12.5 ", None, (None, None, None, 12.5)),
    (f"{DIMS},,,,-3,extra,fields", None, (None, None, None, -3.0)),
    (f"{DIMS},,,,", "no_measures", None),
    (f"{DIMS},,,,abc", "bad_value", None),
    (f"{DIMS},,,,NaN", "bad_value", None),
    (f'{DIMS},,,,"1,5"', "bad_value", None),
    (f"{DIMS},,,", "malformed_line", None),
    ("   ", "blank", None),
    ("", "blank", None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [("w.csv", i, text) for i, (text, _, _) in enumerate(CASES)]
    rows.append(("w.csv", 1, CASES[1][0]))  # an exact repeat is judged on its own
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    return wide_csv.parse_wide(lines, NOW).collect()


def test_headers_and_blank_lines_are_neither_accepted_nor_rejected(parsed):
    seen = {r.line_no for r in parsed}
    assert seen == {i for i, (_, reason, _) in enumerate(CASES) if reason not in ("header", "blank")}


def test_reasons(parsed):
    got = {r.line_no: r.reason for r in parsed}
    for i, (_, reason, _) in enumerate(CASES):
        if reason not in ("header", "blank"):
            assert got[i] == reason, CASES[i][0]


def test_accepted_records(parsed):
    by_line = {}
    for r in parsed:
        by_line.setdefault(r.line_no, []).append(r)
    assert len(by_line[1]) == 2
    for i, (_, reason, measures) in enumerate(CASES):
        if reason is not None:
            continue
        for r in by_line[i]:
            assert (r.search_term, r.product, r.promo, r.amount) == measures
            assert (r.store, r.country, r.channel, r.shopper, r.session, r.action) == ("st-1", "es", "app", "u1", "s1",
                                                                                      "view")
            assert r.measure_name == "metrics"
            assert r.time.astimezone(dt.timezone.utc) == NOW - dt.timedelta(milliseconds=50 * i)


def test_file_counts(spark):
    rows = [("w.csv", i, text) for i, (text, _, _) in enumerate(CASES)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    counts = wide_csv.file_counts(lines, wide_csv.parse_wide(lines, NOW)).collect()
    accepted = sum(1 for _, reason, _ in CASES if reason is None)
    rejected = sum(1 for _, reason, _ in CASES if reason not in (None, "header", "blank"))
    assert [(c.file_name, c.lines, c.accepted, c.rejected) for c in counts] == [("w.csv", len(CASES), accepted,
                                                                                  rejected)]


def test_a_short_header_refuses_its_own_file_only(spark):
    line = f"{DIMS},shoes,,,"
    rows = [("good.csv", 0, HEADER), ("good.csv", 1, line), ("short.csv", 0, "store,country"), ("short.csv", 1, line), ("empty.csv", 0, ""), ("empty.csv", 1, line)]
    for files in (("good.csv", "short.csv", "empty.csv"), ("short.csv",)):
        lines = spark.createDataFrame([row for row in rows if row[0] in files], "file_name string, line_no long, line string")
        parsed = wide_csv.parse_wide(lines, NOW)
        assert {row.file_name: row.reason for row in parsed.collect()} == {f: None if f == "good.csv" else "bad_header" for f in files}
        assert [row.search_term for row in wide_csv.accepted_records(parsed).collect()] == ["shoes"] * ("good.csv" in files)
