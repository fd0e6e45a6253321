"""An archive of whole series in short packed pieces, from which any time range is read back exactly.

A piece holds up to some thousand points of one series on one UTC date, in order of
time. Regular times have equal steps and slow values few new bits, so times are kept
as differences of differences and values as what changed in their bits; the bytes of
each place stand together, where Parquet's compression finds long runs of zeros.
Beside them stand the first and last time of the piece: a range reads only the dates
and pieces that overlap it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import to_micros, ts, utc_date, within_dates

PIECE_POINTS = 4096
VALUE = "measure_value_double"
_PIECES = "factory string, measure_name string, first timestamp, last timestamp, points int, times binary, values binary, date date"


def _planes(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all 64-bit numbers, then the next ones, up to the highest."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<u8").reshape(-1)


def pack_times(times: np.ndarray) -> bytes:
    """Microseconds as differences of differences, with the sign in the lowest bit."""
    steps = np.diff(np.diff(times, prepend=0), prepend=0)
    return _planes(((steps << 1) ^ (steps >> 63)).view(np.uint64))


def unpack_times(planes: bytes) -> np.ndarray:
    folded = _numbers(planes)
    steps = (folded >> np.uint64(1)).view(np.int64) ^ -(folded & np.uint64(1)).view(np.int64)
    return np.cumsum(np.cumsum(steps))


def pack_values(values: np.ndarray) -> bytes:
    """The bits in which each value differs from the one before it."""
    bits = values.view(np.uint64)
    return _planes(bits ^ np.concatenate([[np.uint64(0)], bits[:-1]]))


def unpack_values(planes: bytes) -> np.ndarray:
    return np.bitwise_xor.accumulate(_numbers(planes)).view(np.float64)


def write_archive(readings: DataFrame, path: str) -> None:
    """Archive every point with a double value, repeats included; a missing factory is a series of its own."""
    points = readings.filter(F.col(VALUE).isNotNull()).select(
        "factory", "measure_name", utc_date("time").alias("date"), F.unix_micros("time").alias("time"), F.col(VALUE).alias("value")
    )
    series = ["date", "factory", "measure_name"]
    ordered = points.repartition(*series).sortWithinPartitions(*series, "time")
    names = ["factory", "measure_name", "first", "last", "points", "times", "values", "date"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(name).dictionary_encode().indices.fill_null(-1).to_numpy() for name in series]
            changes = np.flatnonzero(np.any([np.diff(key) != 0 for key in keys], axis=0)) + 1
            starts = np.array([s for a, b in zip([0, *changes], [*changes, len(batch)]) for s in range(a, b, PIECE_POINTS)])
            ends = np.array([*starts[1:], len(batch)])
            times, values = batch.column("time").to_numpy(), batch.column("value").to_numpy()
            at = pa.array(starts)
            yield pa.RecordBatch.from_arrays([
                batch.column("factory").take(at), batch.column("measure_name").take(at),
                pa.array(times[starts], pa.timestamp("us", "UTC")), pa.array(times[ends - 1], pa.timestamp("us", "UTC")),
                pa.array(ends - starts, pa.int32()),
                pa.array([pack_times(times[a:b]) for a, b in zip(starts, ends)], pa.binary()),
                pa.array([pack_values(values[a:b]) for a, b in zip(starts, ends)], pa.binary()),
                batch.column("date").take(at),
            ], names)

    ordered.mapInArrow(pack, _PIECES).write.partitionBy("date").option("compression", "zstd").parquet(path)


def read_archive(spark: SparkSession, path: str, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Archived points from ``start`` to ``end``, bounds included: ``factory, measure_name, time, value``."""
    pieces = spark.read.schema(_PIECES).parquet(path)
    lowest = to_micros(start) if start else -(2**63)
    highest = to_micros(end) if end else 2**63 - 1
    if start:
        pieces = within_dates(pieces, "time", lowest).filter(F.col("last") >= ts(lowest))
    if end:
        pieces = pieces.filter((F.col("date") <= utc_date(ts(highest))) & (F.col("first") <= ts(highest)))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for factory, measure, times, values in zip(*[batch.column(i) for i in range(4)]):
                found = unpack_times(times.as_py())
                inside = (found >= lowest) & (found <= highest)
                count = int(inside.sum())
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(factory, count), pa.repeat(measure, count), pa.array(found[inside], pa.timestamp("us", "UTC")),
                    pa.array(unpack_values(values.as_py())[inside], from_pandas=False),
                ], ["factory", "measure_name", "time", "value"])

    columns = pieces.select("factory", "measure_name", "times", "values")
    return columns.mapInArrow(unpack, "factory string, measure_name string, time timestamp, value double")
