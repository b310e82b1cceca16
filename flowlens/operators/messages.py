"""Flow messages: encoding rows as flat JSON, decoding message bodies, the
required-feature gate and the ordered feature vector."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import col, is_floating, is_numeric
from flowlens.functions.json import (allow_repeated_keys, integer_value, is_number, json_object,
                                     let, number_text, number_value, plain_numbers, single_object)
from flowlens.operators.features import Vocabulary, feature_name
from flowlens.schema import MESSAGE_NUMBERS

STATUS_MALFORMED = "malformed"
STATUS_MISSING = "missing_features"
STATUS_INVALID = "invalid_value"
STATUS_OK = "ok"
STATUSES = (STATUS_MALFORMED, STATUS_MISSING, STATUS_INVALID, STATUS_OK)

ISO_MICROS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def encode_rows(df: DataFrame) -> Column:
    """One flat JSON object per row holding every column, nulls kept.

    NaN becomes null, text is escaped as JSON requires, and timestamps are
    ISO-8601 text in UTC with microseconds.
    """
    fields = []
    for f in df.schema.fields:
        c = col(f.name)
        if is_floating(f.dataType):
            c = F.when(~F.isnan(c), c)
        fields.append(c.alias(f.name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false",
                                         "timestampFormat": ISO_MICROS_UTC,
                                         "timeZone": "UTC"})


def _indicator_text(vocabulary: Vocabulary, c: str) -> Column:
    """The members ``"<feature>":0.0`` or ``1.0`` of one block, in order. The text
    of a block without any category is fixed; the row's category changes one
    character of it."""
    text, places = "", []
    for category in vocabulary.categories[c]:
        text += f'{"," if text else ""}{json.dumps(feature_name(c, category), ensure_ascii=False)}:0.0'
        places.append(len(text) - 2)
    place = F.try_element_at(F.array(*[F.lit(p) for p in places]), vocabulary.position_expr(c) - vocabulary.offsets()[c])
    return F.coalesce(F.overlay(F.lit(text), F.lit("1"), place, F.lit(1)), F.lit(text))


def indicator_message(df: DataFrame, vocabulary: Vocabulary, key: str,
                      numeric_columns: list[str],
                      present_columns: Column | None = None,
                      carry: list[str] | None = None) -> DataFrame:
    """``(key, value)``: each row as one message with its key, the numeric
    columns (null, NaN or infinite give null) and one 0.0/1.0 indicator per
    vocabulary feature. A value outside the vocabulary gives an all-zero
    block.

    ``present_columns`` (``array<string>``) limits the numeric keys of each
    row to the columns its source actually had; ``carry`` columns are passed
    through beside the message.
    """
    carry = list(carry or [])
    indicators = F.concat_ws(",", *[_indicator_text(vocabulary, c) for c in vocabulary.columns
                                    if vocabulary.categories[c]])
    staged = df.select(*[col(c) for c in carry], col(key).alias("__key"),
                       *[col(c).alias(f"__num_{i}") for i, c in enumerate(numeric_columns)],
                       indicators.alias("__ind"),
                       *([present_columns.alias("__present")] if present_columns is not None else []))
    entries = [(key, number_text(F.col("__key"), df.schema[key].dataType), None)]
    for i, c in enumerate(numeric_columns):
        include = (F.array_contains(F.col("__present"), F.lit(c))
                   if present_columns is not None else None)
        entries.append((c, number_text(F.col(f"__num_{i}"), df.schema[c].dataType), include))
    head = json_object(entries)
    if vocabulary.size == 0:
        return staged.select(*[col(c) for c in carry], F.col("__key").alias(key),
                             head.alias("value"))
    return staged.select(*[col(c) for c in carry], F.col("__key").alias(key),
                         head.alias("__head"), "__ind").select(
        *[col(c) for c in carry], key,
        F.concat(F.expr("substring(__head, 1, length(__head) - 1)"), F.lit(","),
                 F.col("__ind"), F.lit("}")).alias("value"))


def message_numeric_columns(df: DataFrame, exclude: tuple[str, ...]) -> list[str]:
    """Numeric columns of ``df`` that a message carries, in schema order."""
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def _checks(value: Column, features: list[str]) -> Column:
    """One struct per message body with everything the gate and the decoder
    need, including the status. The body is parsed once and the result is a
    single expression, so a filter on the status that the optimizer pushes
    down re-evaluates it at most once.

    Sound messages hold plain numbers, which are read straight into typed fields.
    All others are read again key by key, to tell what is wrong with them.
    """
    keys = F.array(*[F.lit(k) for k in features])

    numbers = [*MESSAGE_NUMBERS, ("id", "bigint")]

    def from_text(text):
        if not features or {name for name, _ in numbers} & set(features):
            return by_key(text)
        plain = plain_numbers(F.when(F.is_valid_utf8(text), text), [*((f, "double") for f in features), *numbers])

        def from_plain(p):
            vals = F.array(*[p.getField(f"n{i}") for i in range(len(features))])
            read = {name: p.getField(f"n{i}") for i, (name, _) in enumerate(numbers, start=len(features))}
            sound = let(vals, lambda v: F.when(~F.exists(v, lambda x: x.isNull()), F.struct(
                F.lit(False).alias("malformed"), F.lit(STATUS_OK).alias("status"), F.lit(0).alias("missing"),
                read["id"].alias("flow_id"), v.alias("values"), *[read[n].alias(n) for n, _ in MESSAGE_NUMBERS])))
            return F.when(p.isNotNull(), sound)
        return F.coalesce(let(plain, from_plain), by_key(text))

    def by_key(text):
        utf8 = F.is_valid_utf8(text)
        members = single_object(F.when(utf8, text))

        def from_members(m):
            malformed = m.isNull()

            def from_values(vals):
                numbers = {}
                for name, sql_type in MESSAGE_NUMBERS:
                    v = F.try_element_at(m, F.lit(name))
                    numbers[name] = number_value(v) if sql_type == "double" else integer_value(v, sql_type)
                missing = F.size(F.filter(vals, lambda x: x.isNull()))
                invalid = F.exists(vals, lambda x: x.isNotNull() & ~is_number(x))
                status = (F.when(malformed, F.lit(STATUS_MALFORMED))
                          .when(missing > 0, F.lit(STATUS_MISSING))
                          .when(invalid, F.lit(STATUS_INVALID))
                          .otherwise(F.lit(STATUS_OK)))
                return F.struct(
                    malformed.alias("malformed"), status.alias("status"),
                    F.when(~malformed, missing).alias("missing"),
                    F.when(~malformed, integer_value(F.try_element_at(m, F.lit("id")))).alias("flow_id"),
                    F.when(status == STATUS_OK, F.transform(
                        vals, lambda x: F.try_variant_get(x, "$", "double"))).alias("values"),
                    *[F.when(~malformed, c).alias(n) for n, c in numbers.items()])
            return let(F.transform(keys, lambda k: F.try_element_at(m, k)), from_values)
        return let(members, from_members)

    return let(value.cast("string"), from_text)


def gate(records: DataFrame, features: list[str], value: str = "value") -> DataFrame:
    """Add the message checks to topic records.

    Adds ``malformed``, ``missing`` (catalog keys absent, null when
    malformed), ``status`` (the first of malformed, missing_features,
    invalid_value, ok that applies), ``flow_id`` (the integer ``id``, else
    null) and ``feature_values`` (``array<double>`` in feature order, null
    unless the status is ok). Only the listed feature keys are checked; other
    keys and key order do not matter.
    """
    allow_repeated_keys(records.sparkSession)
    staged = records.select("*", _checks(col(value), features).alias("__checks"))
    return staged.select(*records.columns, "__checks.malformed", "__checks.missing",
                         "__checks.status", "__checks.flow_id",
                         F.col("__checks.values").alias("feature_values"))


def decode(records: DataFrame, features: list[str], value: str = "value") -> DataFrame:
    """Add the decoded fields of each message body: ``malformed``,
    ``flow_id``, the passthrough numbers (null unless a number; integer
    fields null unless integral) and ``feature_keys``, the number of listed
    features present as keys whatever their values."""
    allow_repeated_keys(records.sparkSession)
    staged = records.select("*", _checks(col(value), features).alias("__checks"))
    return staged.select(
        *records.columns, "__checks.malformed", "__checks.flow_id",
        *[F.col(f"__checks.{n}").alias(n) for n, _ in MESSAGE_NUMBERS],
        (F.lit(len(features)) - F.col("__checks.missing")).cast("int").alias("feature_keys"))


def zero_filled(values: Column, size: int) -> Column:
    """The feature array, or zeros where it is null (rejected messages), so
    one vector column serves every row of a stream."""
    return F.coalesce(values, F.array_repeat(F.lit(0.0), size))
