"""Folds over time whose state depends on order, for series of any length.

The state of an alarm, a machine or a shopping session is set by some rows and
left alone by all others. A slice of time therefore maps the state it starts
with to the one it ends with in one of two ways: it sets a state of its own, or
it passes on what it was given. Slices are worked on apart, each finds its own
map, and these few maps are combined in order to give every slice its start.
So no task holds a whole series, and a busy one is spread over many.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, floor_to, micros, to_micros, ts, utc_date
from tidemark.operators import upsert as U

SLICE = dt.timedelta(hours=6)


def carry_forward(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], latest: Mapping[str, Column] | None = None,
    earlier: Mapping[str, Column] | None = None, width: dt.timedelta = SLICE,
) -> DataFrame:
    """Adds to each row the last non-null value of each expression in its series so far.

    A series is the rows that share ``keys``, where null equals null; its order is that of ``order``, a timestamp column
    and columns that settle ties. Columns of ``latest`` take the row itself into account, those of ``earlier`` only the
    rows before it. They are null where nothing was set yet.
    """
    latest, earlier = dict(latest or {}), dict(earlier or {})
    time, names = order[0], [*latest, *earlier]
    sliced = rows.withColumns({
        "_key": F.struct(*keys),
        "_slice": floor_to(micros(time), to_micros(width)),
        **{f"_set_{name}": value for name, value in (latest | earlier).items()},
    }).repartition("_key", "_slice")
    window = Window.partitionBy("_key", "_slice").orderBy(*order)
    frames = {
        **{name: window.rowsBetween(Window.unboundedPreceding, 0) for name in latest},
        **{name: window.rowsBetween(Window.unboundedPreceding, -1) for name in earlier},
    }
    within = sliced.withColumns({f"_own_{name}": F.last(f"_set_{name}", ignorenulls=True).over(frames[name]) for name in names})
    place = F.struct(*order)
    ends = sliced.groupBy("_key", "_slice").agg(
        *[F.max_by(f"_set_{name}", F.when(F.col(f"_set_{name}").isNotNull(), place)).alias(f"_end_{name}") for name in names]
    )
    before = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select("_key", "_slice", *[F.last(f"_end_{name}", ignorenulls=True).over(before).alias(f"_start_{name}") for name in names])
    joined = within.join(starts, ["_key", "_slice"])
    return joined.select(*rows.columns, *[F.coalesce(f"_own_{name}", f"_start_{name}").alias(name) for name in names])


def _current_rows(readings: DataFrame, measure: str) -> DataFrame:
    """Current rows of one measure whose factory is known; older versions are dropped for this measure alone."""
    return U.compact(readings.filter((F.col("measure_name") == measure) & F.col("factory").isNotNull()))


def _is_number(value: str) -> Column:
    return F.col(value).isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))


def alarms(readings: DataFrame, measure: str, on_above: float, off_below: float) -> DataFrame:
    """Every alarm of every factory: ``factory, alarm_start, alarm_end, points, peak_value``.

    An alarm starts with a value above ``on_above`` and lasts until one below ``off_below``; values in between change
    nothing. Of several values at one time the highest counts. ``alarm_end`` is the time of the value that ended the
    alarm, null if none did; ``points`` and ``peak_value`` leave that value out.
    """
    value = "measure_value_double"
    points = _current_rows(readings, measure).filter(_is_number(value)).groupBy("factory", "time").agg(F.max(value).alias("value"))
    is_off = F.col("value") < off_below
    states = carry_forward(
        points, ["factory"], ["time"],
        latest={"is_on": F.when(F.col("value") > on_above, True).when(is_off, False)},
        earlier={"last_off": F.when(is_off, F.col("time"))},
    )
    # Between two values below the lower limit there is one alarm at most.
    return states.groupBy("factory", "last_off").agg(
        F.min(F.when(F.col("is_on"), F.col("time"))).alias("alarm_start"),
        F.max(F.when(is_off, F.col("time"))).alias("alarm_end"),
        F.count_if("is_on").alias("points"),
        F.max(F.when(F.col("is_on"), F.col("value"))).alias("peak_value"),
    ).filter(F.col("points") > 0).drop("last_off")


def state_report(readings: DataFrame, state_measure: str, measure: str, now: dt.datetime) -> DataFrame:
    """How long each factory was in each state on each date, and what was measured meanwhile.

    ``factory, date, state, seconds, readings, avg_value``. A text of ``state_measure`` sets the state until the next one,
    the last until ``now``; of several at one time the highest version counts, then the greatest text. Case and outer
    spaces of states do not matter. Readings at the moment of a change belong to the new state.
    """
    past = readings.filter(F.col("time") < ts(to_micros(now)))
    text, value = "measure_value_varchar", "measure_value_double"
    changes = _current_rows(past, state_measure).filter(F.col(text).isNotNull()).groupBy("factory", "time").agg(
        F.lower(F.trim(F.max(F.struct("version", text))[text])).alias("state")
    )
    # A last change without a state closes each factory's history.
    closing = changes.select("factory").distinct().select("factory", ts(to_micros(now)).alias("time"), F.lit(None).cast("string").alias("state"))
    changes = changes.unionByName(closing).withColumn("value", F.lit(None).cast("double"))
    measured = _current_rows(past, measure).filter(_is_number(value)).select("factory", "time", F.lit(None).cast("string").alias("state"), F.col(value).alias("value"))
    both = changes.withColumn("is_reading", F.lit(False)).unionByName(measured.withColumn("is_reading", F.lit(True)))
    set_by = F.when(F.col("state").isNotNull(), F.struct("state", "time"))
    known = carry_forward(both, ["factory"], ["time", "is_reading"], earlier={"since": set_by}).filter(F.col("since").isNotNull())

    # A change ends the state before it, which is cut at midnight.
    start, end = micros("since.time"), micros("time")
    days = F.explode(F.sequence(floor_to(start, MICROS_PER_DAY), floor_to(end - 1, MICROS_PER_DAY), F.lit(MICROS_PER_DAY)))
    spans = known.filter(~F.col("is_reading")).select("factory", F.col("since.state").alias("state"), start.alias("start"), end.alias("end"), days.alias("day"))
    length = F.least("end", F.col("day") + MICROS_PER_DAY) - F.greatest("start", "day")
    spans = spans.select("factory", utc_date(ts(F.col("day"))).alias("date"), "state", length.alias("length"), F.lit(None).cast("double").alias("value"))
    values = known.filter("is_reading").select("factory", utc_date("time").alias("date"), F.col("since.state").alias("state"), F.lit(0).cast("long").alias("length"), "value")
    return spans.unionByName(values).groupBy("factory", "date", "state").agg(
        (F.sum("length") / MICROS_PER_SECOND).alias("seconds"), F.count("value").alias("readings"), F.avg("value").alias("avg_value")
    )


def sales_by_search_term(shop: DataFrame) -> DataFrame:
    """Purchases credited to the last search before them in the same session: ``term, searches, purchases, revenue``.

    Takes the shop table; repeated rows count once. Terms are told apart without case and outer spaces. Purchases without
    an earlier search have a null term.
    """
    term, amount = F.lower(F.trim("search_term")), F.col("amount")
    is_search = (F.col("action") == "search") & F.col("search_term").isNotNull()
    is_sale = (F.col("action") == "buy") & _is_number("amount")
    events = shop.distinct().filter(F.col("session").isNotNull() & (is_search | is_sale)).select(
        "store", "session", "time", F.when(is_search, term).alias("searched"), F.when(is_sale, amount).alias("amount")
    )
    # At one time purchases come first, as nulls do, and the greatest term last.
    credited = carry_forward(events, ["store", "session"], ["time", "searched"], earlier={"credited": F.col("searched")})
    is_sale = F.col("searched").isNull()
    return credited.groupBy(F.when(is_sale, F.col("credited")).otherwise(F.col("searched")).alias("term")).agg(
        F.count("searched").alias("searches"), F.count_if(is_sale).alias("purchases"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue")
    )
