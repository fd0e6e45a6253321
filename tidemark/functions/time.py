"""Time arithmetic on microsecond instants.

All bucketing and grid maths runs on ``unix_micros(time)`` as a long, so it is
exact, independent of the session time zone and stays inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def moment(now: dt.datetime | None) -> dt.datetime:
    """``now``, or the present where none is given."""
    return now if now is not None else dt.datetime.now(dt.timezone.utc)


def to_micros(value: dt.datetime | dt.timedelta | int | float) -> int:
    """A Python instant or duration as integer microseconds.

    Naive datetimes are taken as UTC; numbers are seconds.
    """
    if isinstance(value, dt.timedelta):
        return (value.days * 86_400 + value.seconds) * MICROS_PER_SECOND + value.microseconds
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return to_micros(value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
    return int(round(float(value) * MICROS_PER_SECOND))


def micros(col: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def ts(us: Column | int) -> Column:
    """A timestamp from microseconds since the epoch."""
    return F.timestamp_micros(us if isinstance(us, Column) else F.lit(int(us)))


def floor_to(us: Column, width_us: int) -> Column:
    """Largest multiple of ``width_us`` not above ``us`` (exact, also before 1970)."""
    return us - F.pmod(us, F.lit(int(width_us)))


def bin_time(col: Column | str, width: dt.timedelta | int | float) -> Column:
    """Epoch-aligned, half-open bucket start of a timestamp, like ``BIN(time, w)``."""
    return ts(floor_to(micros(col), to_micros(width)))


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    days = (floor_to(micros(col), MICROS_PER_DAY) / MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(col: Column | str) -> Column:
    """Timestamp floored to the UTC hour."""
    return ts(floor_to(micros(col), 3_600 * MICROS_PER_SECOND))


def lookback(df: DataFrame, duration: dt.timedelta, now: dt.datetime | None = None, col: str = "time") -> DataFrame:
    """Rows strictly newer than ``now - duration``, with no upper bound (``time > ago(d)``)."""
    earliest = to_micros(moment(now)) - to_micros(duration)
    return within_dates(df, col, earliest).filter(F.col(col) > ts(earliest))


def time_between(df: DataFrame, start: dt.datetime, end: dt.datetime, col: str = "time") -> DataFrame:
    """Rows in the closed range ``[start, end]``."""
    return within_dates(df, col, to_micros(start), to_micros(end)).filter(F.col(col).between(ts(to_micros(start)), ts(to_micros(end))))


def within_dates(df: DataFrame, col: str, first_us: int, last_us: int | None = None) -> DataFrame:
    """Bound the ``date`` partitions of a stored table to those that hold the wanted times.

    Stored tables are partitioned by the UTC date of ``time``. A frame without a date column is returned as it is.
    """
    if col != "time" or dict(df.dtypes).get("date") != "date":
        return df
    day = lambda us: F.date_from_unix_date(F.lit(us // MICROS_PER_DAY).cast("int"))
    df = df.filter(F.col("date") >= day(first_us))
    return df if last_us is None else df.filter(F.col("date") <= day(last_us))


def ordinal_time(position: Column, now: dt.datetime | None = None, spacing_ms: int = 50) -> Column:
    """Synthetic record time ``now - spacing * position`` used by the CSV loaders."""
    return ts(F.lit(to_micros(moment(now))) - position.cast("long") * F.lit(spacing_ms * 1000))
