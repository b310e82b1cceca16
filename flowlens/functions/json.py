"""JSON message expressions: building flat objects and reading numbers back.

Messages are read with Spark's VARIANT type, which keeps each value's JSON
type, so a key holding the string "1" or ``true`` is told apart from one
holding the number 1, and a key holding JSON null from an absent key.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from flowlens.functions.columns import is_floating

# Variant type names that are JSON numbers.
NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def number_text(c: Column, data_type: DataType) -> Column:
    """The value as JSON number text; null, NaN and infinities become
    ``null``."""
    if is_floating(data_type):
        bad = c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
        return F.when(bad, F.lit("null")).otherwise(c.cast("double").cast("string"))
    return F.coalesce(c.cast("string"), F.lit("null"))


def json_object(entries: list[tuple[str, Column, Column | None]]) -> Column:
    """A flat JSON object from ``(key, value_text, include)`` entries.

    ``value_text`` must already be JSON text (see ``number_text``); an entry
    whose ``include`` is false is left out, so rows of one table can carry
    different keys.
    """
    parts = []
    for key, text, include in entries:
        fragment = F.concat(F.lit(json.dumps(key, ensure_ascii=False) + ":"), text)
        parts.append(fragment if include is None else F.when(include, fragment))
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a bound variable.

    Spark inlines a column's expression at each place that uses it; inside a
    lambda that runs per array element this would repeat expensive work such
    as parsing a message. Binding through a one-element array keeps a single
    evaluation per row.
    """
    return F.transform(F.array(value), body).getItem(0)


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let the session read objects that repeat a key; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def single_object(text: Column) -> Column:
    """``map<string, variant>`` of a text that is exactly one JSON object, else
    null.

    The parser ignores what follows a complete value. So the text is parsed
    inside brackets and inside an object: any surplus breaks one of the two, or
    adds an element or a key.
    """
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    keyed = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))), "$", "map<string,variant>")
    return let(keyed, lambda k: F.when((F.size(listed) == 1) & (F.size(k) == 1), F.try_variant_get(
        F.try_element_at(k, F.lit("v")), "$", "map<string,variant>")))


def plain_numbers(text: Column, fields: list[tuple[str, str]]) -> Column:
    """A struct of the listed ``(key, type)`` members of a text that is one JSON
    object, named ``n0``, ``n1`` and so on; a key that is absent or null gives null.

    The whole struct is null if a listed key holds anything but a number that fits
    its type, if the text is not one object, or if it holds square brackets. Such a
    text needs ``single_object``, which is much slower.
    """
    names = ",".join("`{}` {}".format(key.replace("`", "``"), kind) for key, kind in fields)
    read = F.from_json(F.concat(F.lit('{"v":['), text, F.lit("]}")), f"v array<struct<{names}>>, problem string", {
        "columnNameOfCorruptRecord": "problem", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"})
    plain = ~text.contains("[") & ~text.contains("]")
    numbered = "struct<" + ",".join(f"n{i}:{kind}" for i, (_, kind) in enumerate(fields)) + ">"
    return F.when(plain, let(read, lambda r: F.when(
        r.getField("problem").isNull() & (F.size(r.getField("v")) == 1), r.getField("v").getItem(0).cast(numbered))))


def is_number(v: Column) -> Column:
    """True where the variant holds a JSON number."""
    kind = F.schema_of_variant(v)
    return kind.isin(*NUMBER_TYPES) | kind.startswith("DECIMAL")


def number_value(v: Column) -> Column:
    """The number as double, null unless the variant holds a number."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def integer_value(v: Column, sql_type: str = "bigint") -> Column:
    """The number as an integer type when it is integral, else null."""
    d = number_value(v)
    return F.when(d == F.floor(d), F.try_variant_get(v, "$", sql_type))
