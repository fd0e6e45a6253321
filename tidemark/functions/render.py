"""Text rendering of result rows in the bracketed ``name=value`` format.

A row is ``{a=1, b=x}``; a null is ``a=NULL``; an array ``a=[1, 2]``; a
nested row ``{x=1}`` and a time series ``[{time=t, value=v}, ...]``, both
without a name prefix when not null. Scalars are written as Spark's cast to
string writes them (timestamps in the session zone, a fraction only when not
zero). The expression is built from the schema once and runs per row on the
JVM, so rendering scales like any projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "NULL"


def is_series(dtype: T.DataType) -> bool:
    """An array of ``(time, value)`` points."""
    return (
        isinstance(dtype, T.ArrayType)
        and isinstance(dtype.elementType, T.StructType)
        and [f.name for f in dtype.elementType.fields] == ["time", "value"]
    )


def render_value(col: Column, dtype: T.DataType) -> Column:
    """Text of one value of the given type; ``NULL`` for null."""
    if isinstance(dtype, T.StructType):
        parts = [F.concat(F.lit(f"{f.name}="), render_value(col[f.name], f.dataType)) for f in dtype.fields]
        text = F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}"))
    elif isinstance(dtype, T.ArrayType):
        inner = F.transform(col, lambda x: render_value(x, dtype.elementType))
        text = F.concat(F.lit("["), F.array_join(inner, ", "), F.lit("]"))
    else:
        text = col.cast("string")
    return F.when(col.isNull(), F.lit(NULL_TEXT)).otherwise(text)


def render_field(col: Column, field: T.StructField) -> Column:
    """``name=value``, or the bare value for a non-null nested row or series."""
    named = F.concat(F.lit(f"{field.name}="), render_value(col, field.dataType))
    if isinstance(field.dataType, T.StructType) or is_series(field.dataType):
        return F.when(col.isNull(), named).otherwise(render_value(col, field.dataType))
    return named


def render_rows(df: DataFrame, column: str = "text") -> DataFrame:
    """One text line per row: ``{`` + fields joined by ``, `` + ``}``."""
    parts = [render_field(F.col(f"`{f.name}`"), f) for f in df.schema.fields]
    return df.select(F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}")).alias(column))
