"""Record identity, compaction and versioned upserts.

A record's identity is its dimensions, measure name and time (null equals
null). Taken in arrival order, a record against the current row of its
identity is inserted when there is none, replaces it when its version is
higher, is a no-op when version and typed value are equal, and is rejected
otherwise: ``version_conflict`` for an equal version with another value,
``stale_version`` for a lower version.

Because every accepted record raises the identity's version (or repeats the
current row), the current row before a record is simply the first item, in
arrival order, that reached the highest version seen so far. So:

* the final table keeps, per identity, the first row in the order
  (highest version, earliest arrival, greatest values): ``row_number() = 1``
  over a window per identity, which Spark plans with a partial group limit
  before the shuffle, so repeats are dropped map-side;
* each record's outcome is a running maximum over a window partitioned by
  identity, evaluated only for identities that the records touch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import utc_date, utc_hour
from tidemark.operators.likely import likely_among, surely_apart
from tidemark.sources.readings import IDENTITY, OTHER_DIMENSIONS, STORED_COLUMNS, with_other_dimensions

SLOTS = ("measure_value_double", "measure_value_bigint", "measure_value_varchar", "measure_value_boolean")


@dataclass(frozen=True)
class RecordShape:
    """The columns of a table's records, those that tell records apart, and those that hold values."""

    columns: tuple[str, ...]
    identity: tuple[str, ...]
    slots: tuple[str, ...]

    def complete(self, rows: DataFrame) -> DataFrame:
        """Rows with all identity columns; only ``other_dimensions`` may be missing from a frame."""
        return with_other_dimensions(rows) if OTHER_DIMENSIONS in self.identity else rows


READING = RecordShape(STORED_COLUMNS, IDENTITY, SLOTS)

INSERTED, REPLACED, UNCHANGED = "inserted", "replaced", "unchanged"
STALE = "stale_version"
CONFLICT = "version_conflict"

# Arrival position given to rows already stored: before every incoming record.
STORED_ORDER = -1


def _orders(order: str | Sequence[str]) -> list[str]:
    return [order] if isinstance(order, str) else list(order)


def _order_cols(n: int) -> list[str]:
    return [f"_order{i}" for i in range(n)]


def _preference(n: int, shape: RecordShape) -> list[Column]:
    """Order of preference among rows of one identity: highest version, earliest arrival, then greatest values."""
    return [
        F.col("version").desc_nulls_last(),
        *[F.col(o).asc_nulls_last() for o in _order_cols(n)],
        *[F.col(s).desc_nulls_last() for s in shape.slots],
    ]


def _stored_items(stored: DataFrame, n: int, shape: RecordShape) -> DataFrame:
    return shape.complete(stored).select(*shape.columns, *[F.lit(STORED_ORDER).cast("long").alias(o) for o in _order_cols(n)])


def _incoming_items(rows: DataFrame, orders: list[str], shape: RecordShape) -> DataFrame:
    ocols = _order_cols(len(orders))
    return shape.complete(rows).select(*shape.columns, *[F.col(o).cast("long").alias(a) for o, a in zip(orders, ocols)])


# Tasks that share the rows of one date, and so the most files that they write for it.
PARTS_OF_DATE = 32


def _together_by_date(rows: DataFrame, shape: RecordShape) -> DataFrame:
    """Rows dealt out by their UTC ``date`` and a ``_part`` of it, which all rows of an identity share."""
    # An hour of a series stays together, and rows are sorted before they are sent: both let them compress well.
    series = [c for c in shape.identity if c != "time"]
    part = F.pmod(F.xxhash64(*series, utc_hour("time")), F.lit(PARTS_OF_DATE))
    dated = rows.withColumns({"date": utc_date("time"), "_part": part})
    return dated.sortWithinPartitions(*shape.identity).repartition("date", "_part")


def compact(stored: DataFrame, shape: RecordShape = READING, by_date: bool = False) -> DataFrame:
    """One current row per identity: highest version, then greatest values in the order of the slots.

    With ``by_date`` the rows have their UTC ``date`` and lie together by it, ready to be stored without another shuffle.
    """
    return _resolve(_stored_items(stored, 1, shape), 1, shape, by_date)


def _resolve(items: DataFrame, n: int, shape: RecordShape, by_date: bool) -> DataFrame:
    together = ["date", "_part"] if by_date else []
    items = _together_by_date(items, shape) if by_date else items
    return _first(items, n, shape, together).select(*shape.columns, *together[:1])


def _first(items: DataFrame, n: int, shape: RecordShape, together: Sequence[str] = ()) -> DataFrame:
    w = Window.partitionBy(*together, *shape.identity).orderBy(*_preference(n, shape))
    return items.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def merge(
    stored: DataFrame, rows: DataFrame, order: str | Sequence[str] = "seq", shape: RecordShape = READING, by_date: bool = False
) -> DataFrame:
    """The table after applying ``rows`` (stored columns plus ``order``) to ``stored`` in arrival order.

    ``order`` names one or more columns; arrival order is their lexicographic order. ``by_date`` is as in :func:`compact`.
    """
    orders = _orders(order)
    incoming = _incoming_items(rows, orders, shape)
    # Rows dealt out by date meet in one task per identity. Of a busy identity's records only the best is sent there.
    incoming = _first(incoming, len(orders), shape) if by_date else incoming
    return _resolve(_stored_items(stored, len(orders), shape).unionByName(incoming), len(orders), shape, by_date)


def merge_into_dates(stored: DataFrame, rows: DataFrame, order: str | Sequence[str] = "seq", shape: RecordShape = READING) -> DataFrame:
    """As :func:`merge` with ``by_date``, for a stored table with a ``date`` and one row per identity.

    Stored rows that no record touches stay in the tasks that read them, and are neither shuffled nor sorted.
    """
    stored = shape.complete(stored)
    apart = surely_apart(stored, rows, shape.identity).select(*shape.columns, "date")
    return apart.unionByName(merge(likely_among(stored, rows, shape.identity), rows, order, shape, by_date=True))


def identity_match(left: DataFrame, right: DataFrame, identity: Sequence[str] = IDENTITY) -> Column:
    """Null-safe equality of the identity columns of two frames."""
    cond = None
    for c in identity:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def touched(stored: DataFrame, rows: DataFrame, shape: RecordShape = READING) -> DataFrame:
    """Stored rows whose identity occurs among ``rows``; also restricted to the rows' UTC dates for pruning."""
    stored, rows = shape.complete(stored), shape.complete(rows)
    keys = rows.select(*shape.identity).withColumn("date", utc_date("time")).dropDuplicates()
    s = stored.withColumn("date", utc_date("time")) if "date" not in stored.columns else stored
    # Records touch few of the stored rows; the others need not be shuffled to be told apart. Keys are distinct, so an inner
    # join repeats no row. A semi join would be moved in front of the filter.
    s = likely_among(s, keys, shape.identity)
    return s.join(keys, identity_match(s, keys, shape.identity) & (s["date"] == keys["date"])).select(*[s[c] for c in shape.columns])


# An identity's records are judged in runs of so many arrival positions, so that no task sorts all of a busy identity.
RUN_LENGTH = 50_000


def outcomes(
    stored: DataFrame, rows: DataFrame, order: str | Sequence[str] = "seq", keep: Sequence[str] = ("seq", "request_id"),
    run_length: int = RUN_LENGTH, shape: RecordShape = READING,
) -> DataFrame:
    """Each incoming row's outcome in arrival order.

    Output: identity columns, ``keep..., outcome, existing_version`` where outcome is
    ``inserted``, ``replaced``, ``unchanged``, ``version_conflict`` or ``stale_version``.

    What a run of records leaves behind is one current row. Each later run of
    the identity starts from the best of these, as if it were the stored row.
    """
    orders = _orders(order)
    ocols = _order_cols(len(orders))
    payload = F.struct(*[F.col(s) for s in shape.slots])
    run = F.floor(F.col(ocols[0]) / run_length)
    incoming = shape.complete(rows).select(
        *shape.columns, *[F.col(o).cast("long").alias(a) for o, a in zip(orders, ocols)], *keep
    ).withColumn("_run", run)
    current = _stored_items(compact(touched(stored, rows, shape), shape), len(orders), shape).withColumn("_run", run)

    # The current row after a run has its highest version and, of the rows with that version, came first.
    best = F.max(F.struct("version", *[(-F.col(o)).alias(o) for o in ocols], payload.alias("payload")))
    ends = current.select(*shape.columns, *ocols, "_run").unionByName(incoming.select(*shape.columns, *ocols, "_run"))
    ends = ends.groupBy(*shape.identity, "_run").agg(best.alias("_best"))
    earlier = Window.partitionBy(*shape.identity).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.withColumn("_best", F.max("_best").over(earlier)).filter("_best is not null").select(
        *shape.identity, "_run", "_best.version", "_best.payload.*", *[F.lit(None).cast("long").alias(o) for o in ocols],
        *[F.lit(None).cast(rows.schema[k].dataType).alias(k) for k in keep],
    )

    before = Window.partitionBy(*shape.identity, "_run").orderBy(*[F.col(o).asc_nulls_first() for o in ocols]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    items = incoming.unionByName(starts).withColumn("_prev_max", F.max("version").over(before))
    items = items.withColumn("_raises", F.col("_prev_max").isNull() | (F.col("version") > F.col("_prev_max")))
    items = items.withColumn("_cur", F.last(F.when(F.col("_raises"), payload), ignorenulls=True).over(before))
    prev, v = F.col("_prev_max"), F.col("version")
    outcome = (
        F.when(prev.isNull(), F.lit(INSERTED))
        .when(v > prev, F.lit(REPLACED))
        .when((v == prev) & F.col("_cur").eqNullSafe(payload), F.lit(UNCHANGED))
        .when(v == prev, F.lit(CONFLICT))
        .otherwise(F.lit(STALE))
    )
    return items.filter(F.col(ocols[0]).isNotNull()).select(
        *shape.identity, *keep, outcome.alias("outcome"), F.when(outcome.isin(CONFLICT, STALE), prev).alias("existing_version")
    )


def history(stored: DataFrame, rows: DataFrame, by_date: bool = False) -> DataFrame:
    """Every row that was ever current: stored columns, ``from_seq`` that wrote it and ``to_seq`` that replaced it.

    Rows of the compacted table have no ``from_seq``, rows that are still current no ``to_seq``. The table right
    after record s is what was written up to s and not replaced by then. ``by_date`` is as in :func:`compact`.
    """
    written = outcomes(stored, rows, keep=("seq",)).filter(F.col("outcome").isin(INSERTED, REPLACED)).select("seq")
    first = compact(stored).withColumn("from_seq", F.lit(None).cast("long"))
    later = with_other_dimensions(rows).join(written, "seq").select(*STORED_COLUMNS, F.col("seq").alias("from_seq"))
    # Only identities with several rows need their order; each of these rows is one accepted change.
    following = Window.partitionBy("date", "_part", *IDENTITY).orderBy(F.col("from_seq").asc_nulls_first())
    rows = _together_by_date(first.unionByName(later), READING).withColumn("to_seq", F.lead("from_seq").over(following))
    return rows.drop("_part") if by_date else rows.drop("date", "_part")


def fates(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Per identity among ``rows``: its final row, and how many records were accepted, unchanged, stale or conflicting."""
    groups = {"accepted": (INSERTED, REPLACED), "unchanged": (UNCHANGED,), "stale": (STALE,), "conflicting": (CONFLICT,)}
    counts = outcomes(stored, rows, keep=("seq",)).groupBy(*IDENTITY).agg(
        *[F.count_if(F.col("outcome").isin(*kinds)).alias(name) for name, kinds in groups.items()]
    )
    final = merge(touched(stored, rows), rows)
    return final.join(counts, identity_match(final, counts)).select(*[final[c] for c in STORED_COLUMNS], *groups)
