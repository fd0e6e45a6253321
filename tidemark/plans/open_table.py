"""A table made without columns: every dimension and measure gets its own when it first arrives.

The columns are listed beside the rows, so a reader knows them without opening
any data file. Files written before a column existed stay as they are and read
as null there. Rows are stored by UTC date and merged by version, as in the
tables with fixed columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.values import VALUE_SLOTS, typed_slots
from tidemark.operators.upsert import RecordShape
from tidemark.plans import tables
from tidemark.sources.metric_requests import check_metric_records
from tidemark.sources.readings import OTHER_DIMENSIONS
from tidemark.sources.write_requests import milliseconds_to_time

NO_COLUMN = "no_column"
DIMENSION, MEASURE = "dimension", "measure"
# Names beyond so many are refused, so that damaged names cannot widen the table without end.
MOST_COLUMNS = 1024
# Columns that every row has, and those that merging adds to rows.
FIXED = ("measure_name", "time", "version", "date", "seq", "request_id", "outcome", "existing_version", "reason", OTHER_DIMENSIONS)
USABLE_NAME = r"^[^_.`][^.`]*$"

COLUMNS_SCHEMA = "name string, role string, type string, position int"


def single_values(requests: DataFrame) -> DataFrame:
    """Checked records of one value each; the value is a measure named after the slot of its type."""
    slot = F.create_map(*[F.lit(part) for tag, (name, _) in VALUE_SLOTS.items() for part in (tag, name)])
    kind = F.col("measure_value_type")
    value = F.struct(slot[kind].alias("name"), F.col("measure_value").alias("value"), kind.alias("type"))
    return _checked(tables.validated_records(requests).withColumn("measures", F.array(value)))


def several_values(requests: DataFrame) -> DataFrame:
    """Checked records of several named measures each, whatever their names."""
    return _checked(check_metric_records(requests, any_name=True).withColumnRenamed("measure_values", "measures"))


def _checked(records: DataFrame) -> DataFrame:
    given = F.filter("dimensions", lambda d: d["value"].isNotNull())
    return records.select("seq", "request_id", given.alias("dimensions"), "measure_name", "measures", "time", "version", "reason")


def table_columns(spark: SparkSession, folder: str) -> list[Row]:
    """The ``name``, ``role`` and ``type`` of all columns that have arrived, in the order of their arrival."""
    path = f"{folder}/columns"
    return spark.read.schema(COLUMNS_SCHEMA).parquet(path).orderBy("position").collect() if tables.path_exists(spark, path) else []


def _add_columns(spark: SparkSession, folder: str, valid: DataFrame) -> list[Row]:
    """List the names that ``valid`` records bring for the first time, and return all columns.

    Names that differ only by case are one column; the record that came first decides how it is written and its type.
    """
    known = table_columns(spark, folder)
    named = F.concat(
        F.transform("dimensions", lambda d: F.struct(d["name"].alias("name"), F.lit(DIMENSION).alias("role"), F.lit("VARCHAR").alias("type"))),
        F.transform("measures", lambda m: F.struct(m["name"].alias("name"), F.lit(MEASURE).alias("role"), m["type"].alias("type"))),
    )
    found = valid.select("seq", F.explode(named).alias("c")).select("seq", "c.*").filter(F.col("name").rlike(USABLE_NAME))
    taken = [*FIXED, *(column.name.lower() for column in known)]
    first = found.groupBy(F.lower("name").alias("key")).agg(F.min(F.struct("seq", "name", "role", "type")).alias("first"))
    new = first.filter(~F.col("key").isin(taken)).select("first.*").orderBy("seq", "role", "name").limit(MOST_COLUMNS - len(known)).collect()
    if new:
        rows = [(column.name, column.role, column.type, len(known) + i) for i, column in enumerate(new)]
        spark.createDataFrame(rows, COLUMNS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/columns")
    return [*known, *new]


def _names(columns: Sequence[Row], role: str) -> list[str]:
    return [column.name for column in columns if column.role == role]


def _schema(columns: Sequence[Row]) -> T.StructType:
    types = {column.name: VALUE_SLOTS[column.type][1] for column in columns}
    listed = lambda role: [f"`{name}` {types[name]}" for name in _names(columns, role)]
    return T.StructType.fromDDL(", ".join([*listed(DIMENSION), "measure_name string, time timestamp, version bigint", *listed(MEASURE)]))


def _kind(columns: Sequence[Row], read: Callable[[DataFrame], DataFrame]) -> tables.TableKind:
    """The table as it is with these columns."""
    schema, dimensions, measures = _schema(columns), _names(columns, DIMENSION), _names(columns, MEASURE)

    def check(requests: DataFrame) -> DataFrame:
        fits = F.forall("dimensions", lambda d: d["name"].isin(dimensions)) & F.forall(
            "measures", lambda m: F.concat_ws(" ", m["type"], m["name"]).isin([f"{c.type} {c.name}" for c in columns if c.role == MEASURE])
        )
        return read(requests).withColumn("reason", F.coalesce("reason", F.when(~F.coalesce(fits, F.lit(False)), NO_COLUMN)))

    def value(pairs: str, name: str) -> Column:
        return F.get(F.filter(pairs, lambda pair: pair["name"] == name), 0)["value"]

    def to_rows(valid: DataFrame) -> DataFrame:
        slots = {c.name: dict(zip(VALUE_SLOTS, typed_slots(value("measures", c.name), F.lit(c.type))))[c.type] for c in columns if c.role == MEASURE}
        return valid.select(
            "seq", "request_id", *[value("dimensions", name).alias(name) for name in dimensions], "measure_name",
            milliseconds_to_time(F.col("time")).alias("time"), "version", *[slot.alias(name) for name, slot in slots.items()],
        )

    return tables.TableKind(schema, RecordShape(tuple(schema.names), (*dimensions, "measure_name", "time"), tuple(measures)), check, to_rows)


def upsert_open_table(
    spark: SparkSession, folder: str, requests: DataFrame, rejections_path: str, read: Callable[[DataFrame], DataFrame] = single_values
) -> None:
    """Merge records by version into the table in ``folder``, which need not exist yet, and store refused ones with their reason.

    ``read`` checks the records: ``single_values`` or ``several_values``. A record is refused with ``no_column`` if one of
    its names is already a column of another role or type or written in another case, is no usable column name,
    or comes after ``MOST_COLUMNS`` others. Sending records again changes nothing.
    """
    columns = _add_columns(spark, folder, read(requests).filter("reason is null"))
    rows, kind = f"{folder}/rows", _kind(columns, read)
    if not tables.path_exists(spark, rows):
        tables.write_by_date(spark.createDataFrame([], kind.schema), rows)
    tables.upsert_table(spark, rows, requests, rejections_path, kind=kind)


def read_open_table(spark: SparkSession, folder: str) -> DataFrame:
    """All rows with every column that has arrived: dimensions, measure name, time, version, measures, and ``date``."""
    return tables.read_stored(spark, f"{folder}/rows", _schema(table_columns(spark, folder)))
