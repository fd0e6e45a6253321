"""Ordered folds against plain loops over made-up points, cut into slices shorter than the states they carry."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tidemark.operators import carry
from tidemark.sources.readings import READINGS_SCHEMA

START = dt.datetime(2023, 5, 1, tzinfo=dt.timezone.utc)


def test_values_are_carried_over_empty_slices_and_ties(spark):
    dice = random.Random(2)
    rows = [(dice.choice([None, "a", "b"]), dice.randrange(4000), n, dice.choice([None, None, None, n])) for n in range(900)]
    frame = spark.createDataFrame(rows, "k string, t bigint, n int, v int").withColumn("time", F.timestamp_seconds("t"))
    found = carry.carry_forward(
        frame, ["k"], ["time", "n"], latest={"now": F.col("v")}, earlier={"before": F.col("v")}, width=dt.timedelta(seconds=40)
    )
    state, want = {}, set()
    for key, t, n, value in sorted(rows, key=lambda row: (row[1], row[2])):
        before = state.get(key)
        if value is not None:
            state[key] = value
        want.add((key, n, state.get(key), before))
    assert {(row.k, row.n, row.now, row.before) for row in found.collect()} == want


def test_a_series_is_spread_over_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    hour = spark.range(50_000).select(F.lit("only").alias("k"), F.timestamp_seconds("id").alias("time"), "id")
    found = carry.carry_forward(hour, ["k"], ["time"], latest={"last": F.col("id")}, width=dt.timedelta(minutes=10))
    try:
        sizes = [row["count"] for row in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == 50_000 and max(sizes) < 30_000


def reading(factory, seconds, value, version=1, measure="still_water"):
    return ("r", "p", factory, measure, START + dt.timedelta(seconds=seconds), version, value, None, None, None)


def test_alarms_equal_a_plain_loop(spark):
    dice = random.Random(3)
    levels = [60.0, 64.99, 65.0, 68.0, 70.0, 70.01, 75.0]
    rows = [reading(dice.choice("xy"), dice.randrange(400_000), dice.choice(levels + [None, float("nan")])) for _ in range(1500)]
    rows += dice.sample(rows, 200) + [reading(None, 5, 99.0)]
    found = carry.alarms(spark.createDataFrame(rows, READINGS_SCHEMA), "still_water", 70, 65).collect()

    highest = {}
    for row in rows:
        if row[2] and row[6] is not None and row[6] == row[6]:
            highest[row[2], row[4]] = max(highest.get((row[2], row[4]), 0), row[6])
    want, open_alarm = [], {}
    for (factory, time), value in sorted(highest.items()):
        alarm = open_alarm.get(factory)
        if value < 65 and alarm:
            want.append((factory, alarm[0], time, *alarm[1:]))
            del open_alarm[factory]
        elif value > 70 or alarm:
            start, points, peak = alarm or (time, 0, 0)
            open_alarm[factory] = start, points + 1, max(peak, value)
    want += [(factory, alarm[0], None, *alarm[1:]) for factory, alarm in open_alarm.items()]
    instant = lambda t: t and t.timestamp()
    assert sorted((r.factory, instant(r.alarm_start), instant(r.alarm_end) or 0, r.points, r.peak_value) for r in found) == sorted(
        (f, instant(a), instant(b) or 0, n, p) for f, a, b, n, p in want
    )


def test_no_rows(spark):
    none = spark.createDataFrame([], READINGS_SCHEMA)
    assert carry.alarms(none, "still_water", 70, 65).collect() == []
    assert carry.state_report(none, "line_state", "still_water", START).collect() == []
