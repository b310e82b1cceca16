"""CSV exports of flows: numbering the lines of a folder of files and
parsing them, each file by its own header.

Data files are those whose name starts with ``part-``; line 1 is the header
and names the columns, so files may order or omit columns differently.
Lines that cannot be read as flows are kept aside with a reason instead of
being dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.json import let
from flowlens.schema import EXPORT_COLUMNS, flow_type

DATA_FILE_PREFIX = "part-"
# One CSV field after its leading comma: a double-quoted field (quotes
# doubled inside) that ends the field, or any run of non-commas. The quantifiers
# never give back what they took, so a field may have any length.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
LINE_OK = "ok"
LINE_FIELD_COUNT = "field_count"
LINE_BAD_VALUE = "bad_value"


def read_lines(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """``(file_name, line_no, line)`` for every line of the files in
    ``folder`` whose names match ``glob``.

    Line numbers are 1-based per file. Files are read split by split; a
    line's number is its position inside its split plus the lines of the
    earlier splits of the same file, found from a small per-split count.
    """
    raw = (spark.read.option("pathGlobFilter", glob).option("lineSep", "\n").text(folder)
           .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("block_start"))
           .withColumn("rid", F.monotonically_increasing_id()))
    return number_lines(raw)


def number_lines(raw: DataFrame) -> DataFrame:
    """Line numbers for rows of ``(line, path, file_name, block_start, rid)``
    where ``rid`` grows along each split."""
    blocks = raw.groupBy("path", "block_start").agg(
        F.min("rid").alias("first_rid"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # One row for each split, so every executor can hold them all.
    numbered = raw.join(F.broadcast(blocks), ["path", "block_start"])
    return numbered.select(
        "file_name",
        (F.col("before") + F.col("rid") - F.col("first_rid") + 1).cast("int").alias("line_no"),
        "line")


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(text: Column) -> Column:
    """CSV fields of a line: commas outside double quotes separate fields,
    a quoted field loses its quotes and ``""`` inside it becomes ``"``.
    Fields are matched left to right in one linear scan."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(CSV_FIELD), 1)
    return F.transform(fields, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')).otherwise(f))


def _convert(raw: Column, sql_type: str) -> Column:
    if sql_type == "string":
        return raw
    if sql_type == "timestamp":
        # The export writes UTC wall-clock time; the zone is made explicit so
        # the session time zone plays no part.
        return F.concat(raw, F.lit("Z")).try_cast("timestamp")
    return raw.try_cast(sql_type)


def header_table(lines: DataFrame) -> DataFrame:
    """``(file_name, header_fields)`` of every data file."""
    return (lines.where(F.col("file_name").startswith(DATA_FILE_PREFIX) & (F.col("line_no") == 1))
            .select("file_name", split_fields(strip_cr(F.col("line"))).alias("header_fields")))


def parse_lines(lines: DataFrame, columns: tuple[str, ...] = EXPORT_COLUMNS,
                headers: DataFrame | None = None) -> DataFrame:
    """Every line of an export with its role and, for data lines, its parse.

    Output columns: ``file_name``, ``line_no``, ``line`` (as stored),
    ``is_data`` (the file is a data file), ``kind`` (``header``, ``empty``,
    ``data`` or ``other`` for lines of other files), ``header_fields``,
    ``status`` (``ok``, ``field_count`` or ``bad_value`` for data lines) and
    one typed column per name in ``columns``, null where the file lacks it.
    An empty field is null; ``NaN`` is a float NaN; text is kept exactly.

    Headers are joined to their lines by file name, and where each expected
    column lies is worked out once for each file. ``headers`` may give them as
    ``(file_name, header_fields)``; else they are taken from ``lines``.
    """
    wanted = F.array(*[F.lit(c) for c in columns])
    text = strip_cr(F.col("line"))
    is_data = F.col("file_name").startswith(DATA_FILE_PREFIX)
    base = lines.select("file_name", "line_no", "line", text.alias("text"), is_data.alias("is_data"))
    places = F.transform(wanted, lambda name: F.nullif(F.array_position("header_fields", name).cast("int"), F.lit(0)))
    known = (header_table(lines) if headers is None else headers).withColumn("places", places)
    # A file's lines stay where they were read: few files never mean few tasks.
    joined = base.join(F.broadcast(known), "file_name", "left")
    kind = (F.when(~F.col("is_data"), F.lit("other"))
            .when(F.col("line_no") == 1, F.lit("header"))
            .when(F.col("text") == "", F.lit("empty"))
            .otherwise(F.lit("data")))
    # Raw text of every expected column, aligned by header name: null where
    # the file lacks the column or the field is empty. The line is split
    # once, bound to a variable, and the whole result is one struct, so a
    # filter on the status that the optimizer pushes down repeats the parse
    # at most once instead of once per column.
    types = [flow_type(name) or "string" for name in columns]

    def from_fields(fields):
        def pick(place):
            return F.nullif(F.try_element_at(fields, place), F.lit(""))

        def from_raw(raw):
            values = [_convert(raw.getItem(i), sql_type) for i, sql_type in enumerate(types)]
            bad = F.lit(False)
            for i, value in enumerate(values):
                bad = bad | (raw.getItem(i).isNotNull() & value.isNull())
            status = (F.when(F.col("kind") != "data", F.lit(None).cast("string"))
                      .when(F.size(fields) != F.size(F.col("header_fields")), F.lit(LINE_FIELD_COUNT))
                      .when(bad, F.lit(LINE_BAD_VALUE))
                      .otherwise(F.lit(LINE_OK)))
            return F.struct(status.alias("status"),
                            *[v.alias(n) for n, v in zip(columns, values)])

        return let(F.transform(F.col("places"), pick), from_raw)

    staged = joined.select("*", kind.alias("kind"))
    result = let(split_fields(F.col("text")), from_fields).alias("__r")
    return staged.select("file_name", "line_no", "line", "is_data", "kind", "header_fields",
                         result).select(
        "file_name", "line_no", "line", "is_data", "kind", "header_fields",
        F.col("__r.status").alias("status"), *[F.col(f"__r.{c}").alias(c) for c in columns])


def parsed_rows(parsed: DataFrame, columns: tuple[str, ...] = EXPORT_COLUMNS) -> DataFrame:
    """Data lines that parse: ``(file_name, line_no, <columns>)``."""
    return parsed.where((F.col("kind") == "data") & (F.col("status") == LINE_OK)).select(
        "file_name", "line_no", *columns)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Data lines that do not parse: ``(file_name, line_no, line, reason)``."""
    return parsed.where((F.col("kind") == "data") & (F.col("status") != LINE_OK)).select(
        "file_name", "line_no", "line", F.col("status").alias("reason"))


def file_report(parsed: DataFrame, columns: tuple[str, ...] = EXPORT_COLUMNS) -> DataFrame:
    """One row per file: whether it is a data file, its header, field count,
    expected columns it lacks, and its good, bad and empty lines."""
    expected = F.array(*[F.lit(c) for c in columns])
    header_line = F.when(F.col("kind") == "header", strip_cr(F.col("line")))
    per_file = parsed.groupBy("file_name").agg(
        F.first("is_data").alias("is_data"),
        F.max(header_line).alias("header"),
        F.first("header_fields", ignorenulls=True).alias("header_fields"),
        F.count_if(F.col("status") == LINE_OK).alias("good_lines"),
        F.count_if(F.col("status").isin(LINE_FIELD_COUNT, LINE_BAD_VALUE)).alias("bad_lines"),
        F.count_if(strip_cr(F.col("line")) == "").alias("empty_lines"))
    data = F.col("is_data")
    missing = F.array_join(F.filter(expected, lambda c: ~F.array_contains(
        F.coalesce(F.col("header_fields"), F.array().cast("array<string>")), c)), ",")
    return per_file.select(
        "file_name", "is_data",
        F.when(data, F.col("header")).alias("header"),
        F.when(data, F.size("header_fields")).cast("int").alias("field_count"),
        F.when(data, missing).alias("missing_columns"),
        F.when(data, F.col("good_lines")).alias("good_lines"),
        F.when(data, F.col("bad_lines")).alias("bad_lines"),
        F.col("empty_lines").cast("bigint").alias("empty_lines"))


def present_columns(numeric: list[str]) -> Column:
    """``array<string>`` of the listed columns that a line's header names."""
    return F.filter(F.array(*[F.lit(c) for c in numeric]),
                    lambda c: F.array_contains(F.col("header_fields"), c))
