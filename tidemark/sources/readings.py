"""The stored measurement table.

One single-measure record per row: three dimensions, the measure name, the
event time, a version and one typed value slot per value type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIMENSIONS = ("region", "province", "factory")

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("factory", T.StringType()),
        T.StructField("measure_name", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("version", T.LongType()),
        T.StructField("measure_value_double", T.DoubleType()),
        T.StructField("measure_value_varchar", T.StringType()),
        T.StructField("measure_value_bigint", T.LongType()),
        T.StructField("measure_value_boolean", T.BooleanType()),
    ]
)

READINGS_COLUMNS = tuple(f.name for f in READINGS_SCHEMA.fields)

# Dimensions beyond the usual three are stored as name/value pairs sorted by name, or null if a record has none.
OTHER_DIMENSIONS = "other_dimensions"
_PAIR = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
STORED_SCHEMA = T.StructType([*READINGS_SCHEMA.fields, T.StructField(OTHER_DIMENSIONS, T.ArrayType(_PAIR))])
STORED_COLUMNS = tuple(f.name for f in STORED_SCHEMA.fields)

# Identity of a stored record: all its dimensions, measure and time.
IDENTITY = ("region", "province", "factory", OTHER_DIMENSIONS, "measure_name", "time")


def with_other_dimensions(df: DataFrame) -> DataFrame:
    """Rows with ``other_dimensions``, null where the frame does not have the column."""
    if OTHER_DIMENSIONS in df.columns:
        return df
    return df.withColumn(OTHER_DIMENSIONS, F.lit(None).cast(STORED_SCHEMA[OTHER_DIMENSIONS].dataType))


def other_dimensions(pairs: Column) -> Column:
    """The name/value pairs that have no column of their own, sorted by name."""
    others = F.array_sort(F.filter(pairs, lambda p: F.coalesce(~p["name"].isin(*DIMENSIONS), F.lit(True))))
    return F.when(F.size(others) > 0, others)


def table_path(base_dir: str, name: str) -> str:
    """Location of a named Parquet table under a data folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A named Parquet table of a data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def load_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The measurement table of a data folder, in table column order."""
    return load_table(spark, base_dir, "readings").select(*READINGS_COLUMNS)


def scan(df: DataFrame) -> DataFrame:
    """Every stored row and column, unchanged (``SELECT * FROM table``)."""
    return df.select(*READINGS_COLUMNS)
