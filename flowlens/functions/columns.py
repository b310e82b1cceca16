"""Expressions over single columns and helpers that read a schema."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DataType, DecimalType, DoubleType,
                               FloatType, IntegerType, IntegralType, LongType,
                               NumericType, ShortType, StructField, StructType)

# White space removed around text by ``tidy_text``.
TIDY_WHITESPACE = " \t\r\n"


def col(name: str) -> Column:
    """Column by exact name, safe for names holding dots or slashes."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, (FloatType, DoubleType))


def is_numeric(data_type: DataType) -> bool:
    return isinstance(data_type, NumericType)


def missing(field: StructField) -> Column:
    """True where the value is missing: null, or NaN in a float column."""
    c = col(field.name)
    if is_floating(field.dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(field: StructField) -> Column:
    """The value where it is not missing, else null; aggregates skip it."""
    return F.when(~missing(field), col(field.name))


def numeric_columns(schema: StructType) -> list[str]:
    """Names of every numeric column, in schema order."""
    return [f.name for f in schema.fields if is_numeric(f.dataType)]


def string_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if f.dataType.typeName() == "string"]


def column_span(schema: StructType, first: str, last: str) -> list[str]:
    """Names from ``first`` to ``last`` inclusive, in schema order."""
    names = schema.fieldNames()
    if first not in names or last not in names:
        missing_names = [n for n in (first, last) if n not in names]
        raise ValueError(f"column span bounds not in schema: {missing_names}")
    start, end = names.index(first), names.index(last)
    if end < start:
        raise ValueError(f"{last} comes before {first} in the schema")
    return names[start:end + 1]


def tidy_text(c: Column) -> Column:
    """Strip surrounding spaces, tabs, carriage returns and line feeds, then
    lower-case; inner characters are kept and null stays null."""
    return F.lower(F.trim(c, F.lit(TIDY_WHITESPACE)))


_INTEGRAL_RANGES = {
    ByteType: (-2 ** 7, 2 ** 7 - 1),
    ShortType: (-2 ** 15, 2 ** 15 - 1),
    IntegerType: (-2 ** 31, 2 ** 31 - 1),
    LongType: (-2 ** 63, 2 ** 63 - 1),
}


def strictly_between(field: StructField, lower: float, upper: float) -> Column:
    """``lower < value < upper`` with the value present.

    For integer columns the bounds are turned into inclusive integer literals
    of the column's own type, so the comparison stays on the bare column and
    Parquet can push it down and skip row groups.
    """
    c = col(field.name)
    data_type = field.dataType
    if isinstance(data_type, IntegralType):
        lo_type, hi_type = _INTEGRAL_RANGES[type(data_type)]
        low = math.floor(lower) + 1
        high = math.ceil(upper) - 1
        if low > high or low > hi_type or high < lo_type:
            return c.isNotNull() & F.lit(False)
        condition = c.isNotNull()
        if low > lo_type:
            condition = condition & (c >= F.lit(low).cast(data_type))
        if high < hi_type:
            condition = condition & (c <= F.lit(high).cast(data_type))
        return condition
    if isinstance(data_type, DecimalType):
        return c.isNotNull() & (c.cast("double") > F.lit(lower)) & (c.cast("double") < F.lit(upper))
    condition = c.isNotNull() & (c > F.lit(lower)) & (c < F.lit(upper))
    if is_floating(data_type):
        condition = condition & ~F.isnan(c)
    return condition


def fill_literal(field: StructField, mean: float) -> Column:
    """The fill value for a column from its mean: the mean for float and
    decimal columns, the mean truncated toward zero for integer columns."""
    if isinstance(field.dataType, IntegralType):
        return F.lit(int(math.trunc(mean))).cast(field.dataType)
    return F.lit(mean).cast(field.dataType)
