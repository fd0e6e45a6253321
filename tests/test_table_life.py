"""One measurement table from CSV lines through overwrites and repeated upserts."""

from __future__ import annotations

import contextlib
import datetime as dt
import os
import shutil
import uuid

import pytest

from tidemark.functions.time import lookback
from tidemark.plans import tables


def files_of(folder: str) -> set[str]:
    return {os.path.join(top, name) for top, _, names in os.walk(folder) for name in names if name.startswith("part-")}


PLANT = [("region", "north"), ("province", "p1"), ("factory", "plant-1")]
START = int(dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_time_filters_count_from_the_present(spark):
    now = dt.datetime.now(dt.timezone.utc)
    times = spark.createDataFrame([(now - dt.timedelta(hours=h),) for h in (1, 3)], "time timestamp")
    assert lookback(times, dt.timedelta(hours=2)).count() == 1


def scratch_of(spark, name: str) -> str:
    return f"{spark.conf.get('spark.checkpoint.dir')}/{name}-rows"
