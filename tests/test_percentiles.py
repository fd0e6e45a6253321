"""Whole-table percentiles meet their rank tolerance against an exact sort of every measure's values."""

from __future__ import annotations

import math

import duckdb

from tidemark.plans import runners as R


def test_percentiles_within_rank_tolerance(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = {r.measure_name: r for r in R.run_measure_percentiles(spark, base).collect()}
    con = duckdb.connect()
    values = {}
    for name, v in con.execute(
        f"SELECT measure_name, measure_value_double FROM read_parquet('{base}/readings.parquet') "
        "WHERE measure_value_double IS NOT NULL ORDER BY 1, 2"
    ).fetchall():
        values.setdefault(name, []).append(v)
    assert set(got) == set(values)
    for name, sorted_values in values.items():
        n = len(sorted_values)
        row = got[name]
        assert row.n == n
        assert math.isclose(row.avg_value, sum(sorted_values) / n, rel_tol=1e-12)
        tolerance = max(1, n / 1000)
        for p, value in ((0.9, row.p90_value), (0.95, row.p95_value), (0.99, row.p99_value)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= tolerance, (name, p, value)
