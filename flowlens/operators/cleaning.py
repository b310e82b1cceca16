"""Cleaning of labelled flows: imputation, de-duplication, outlier filtering,
text tidying and frequency indexing of categories."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark import StorageLevel

from flowlens.functions.columns import (col, fill_literal, missing, present,
                                        strictly_between, tidy_text)
from flowlens.functions.ranking import number_rows
from flowlens.session import checkpoint_root, new_run_id

DEFAULT_SIGMAS = 3.0
# Digests of repeated rows that every executor can hold (some 200 MB).
FEW_DIGESTS = 5_000_000
ROW_DIGEST = "__row_digest"


def drop_columns(df: DataFrame, names: list[str] | tuple[str, ...]) -> DataFrame:
    """Remove columns; names that are absent are ignored."""
    return df.drop(*names)


def column_means(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Mean of the non-missing values of each column, in one pass.

    NaN is skipped, so one NaN never turns a mean into NaN; a column without
    values has mean None.
    """
    if not columns:
        return {}
    fields = [df.schema[c] for c in columns]
    row = df.agg(*[F.avg(present(f)).alias(f"m{i}") for i, f in enumerate(fields)]).first()
    return {f.name: row[i] for i, f in enumerate(fields)}


def impute_mean(df: DataFrame, columns: list[str],
                means: dict[str, float | None] | None = None) -> DataFrame:
    """Replace missing values (null, and NaN in float columns) by the mean.

    Integer columns get the mean truncated toward zero. A column with no
    values at all is left as it is. ``means`` may be given to apply means
    computed on another table, such as the training side of a split.
    """
    if means is None:
        means = column_means(df, columns)
    replacements = {}
    for name in columns:
        mean = means.get(name)
        if mean is None or (isinstance(mean, float) and math.isnan(mean)):
            continue
        field = df.schema[name]
        replacements[name] = F.when(missing(field), fill_literal(field, mean)).otherwise(col(name))
    return df.withColumns(replacements) if replacements else df


def repeated_digests(df: DataFrame) -> DataFrame:
    """The digest of every row that may occur more than once: equal rows have
    equal digests, and few others do. Only the digests are shuffled."""
    digests = df.select(_row_digest(df).alias(ROW_DIGEST))
    return digests.groupBy(ROW_DIGEST).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(ROW_DIGEST)


def _row_digest(df: DataFrame) -> Column:
    return F.xxhash64(*[col(c) for c in df.columns])


def drop_duplicate_rows(df: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Keep one row of each group of rows equal in every column.

    Nulls match nulls, NaN matches NaN and 0.0 matches -0.0. The aggregation
    de-duplicates within each partition before the shuffle, so a row repeated
    many times costs one shuffled row per partition.

    With the stored ``repeated_digests`` of the same rows, only rows that share a
    digest are compared and shuffled; the others stay where they are. Where very
    many rows are repeated, all are compared.
    """
    if repeated is None or repeated.count() > FEW_DIGESTS:
        return df.dropDuplicates()
    few, same = F.broadcast(repeated), _row_digest(df) == F.col(ROW_DIGEST)
    return df.join(few, same, "left_anti").unionByName(df.join(few, same, "left_semi").dropDuplicates())


def duplicate_groups(df: DataFrame, key: str = "id") -> DataFrame:
    """Groups of two or more rows equal in every column but ``key``.

    Returns ``first_id`` (smallest key), ``row_count`` and ``id_count``
    (distinct keys). Counting is partial per partition before the shuffle,
    so a row repeated many times does not make a hot partition.
    """
    others = [c for c in df.columns if c != key]
    # NaN and -0.0 are normalised by Spark inside grouping keys, so equal
    # rows land in one group.
    grouped = (df.groupBy(*[col(c) for c in others])
               .agg(F.min(col(key)).alias("first_id"),
                    F.count(F.lit(1)).alias("row_count"),
                    F.count_distinct(col(key)).alias("id_count")))
    return grouped.where(F.col("row_count") >= 2).select("first_id", "row_count", "id_count")


@dataclass
class OutlierStep:
    """What one column's three-sigma step did."""

    column_name: str
    position: int
    rows_in: int
    mean: float | None
    sd: float | None
    skipped: bool
    lower: float | None
    upper: float | None
    rows_out: int | None = None


def _usable_sd(sd: float | None) -> bool:
    return sd is not None and math.isfinite(sd) and sd != 0.0


def filter_outliers_sequential(df: DataFrame, columns: list[str],
                               sigmas: float = DEFAULT_SIGMAS,
                               report: bool = False) -> tuple[DataFrame, list[OutlierStep]]:
    """Drop rows outside ``mean ± sigmas·sd``, one column at a time.

    Each column's mean and sample standard deviation come from the rows the
    earlier columns kept, so the order of ``columns`` matters. A column whose
    deviation is zero, null or not finite is skipped; otherwise rows missing
    the value are dropped too. The steps cannot be merged without changing
    the answer, so there is one aggregation pass per column; each pass applies
    the predicate accumulated so far as literal bounds, which the scan below
    can push down. Pass a table that is cheap to re-read (a Parquet scan or a
    written intermediate). With ``report`` the rows each step kept are
    counted as well.
    """
    keep = F.lit(True)
    steps: list[OutlierStep] = []
    # The statistics passes read only the filtered columns, kept once in
    # memory (spilling to disk) for all of them.
    narrow = df.select(*[col(c) for c in columns]).persist(StorageLevel.MEMORY_AND_DISK)
    for position, name in enumerate(columns, start=1):
        field = df.schema[name]
        value = present(field)
        row = (narrow.where(keep)
               .agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"),
                    F.stddev_samp(value).alias("sd"))
               .first())
        rows_in, mean, sd = row["n"], row["mean"], row["sd"]
        if steps:
            steps[-1].rows_out = rows_in
        if _usable_sd(sd) and mean is not None:
            lower, upper = mean - sigmas * sd, mean + sigmas * sd
            keep = keep & strictly_between(field, lower, upper)
            steps.append(OutlierStep(name, position, rows_in, mean, sd, False, lower, upper))
        else:
            steps.append(OutlierStep(name, position, rows_in, mean, sd, True, None, None))
    if report and steps:
        steps[-1].rows_out = narrow.where(keep).count()
    narrow.unpersist()
    return df.where(keep), steps


def outlier_bounds(df: DataFrame, columns: list[str],
                   sigmas: float = DEFAULT_SIGMAS) -> dict[str, tuple[float, float] | None]:
    """Bounds of every column from one pass over the whole table."""
    fields = [df.schema[c] for c in columns]
    aggs = []
    for i, f in enumerate(fields):
        aggs += [F.avg(present(f)).alias(f"m{i}"), F.stddev_samp(present(f)).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    bounds: dict[str, tuple[float, float] | None] = {}
    for i, f in enumerate(fields):
        mean, sd = row[f"m{i}"], row[f"s{i}"]
        bounds[f.name] = ((mean - sigmas * sd, mean + sigmas * sd)
                          if mean is not None and _usable_sd(sd) else None)
    return bounds


def filter_outliers_joint(df: DataFrame, columns: list[str],
                          sigmas: float = DEFAULT_SIGMAS) -> DataFrame:
    """Drop rows outside ``mean ± sigmas·sd`` in any column, with every
    column's bounds taken from one pass over the whole table. Column order
    does not matter. Columns with a zero, null or non-finite deviation are
    skipped."""
    keep = F.lit(True)
    for name, bound in outlier_bounds(df, columns, sigmas).items():
        if bound is not None:
            keep = keep & strictly_between(df.schema[name], *bound)
    return df.where(keep)


def normalize_strings(df: DataFrame, columns: list[str]) -> DataFrame:
    """Strip surrounding white space from text columns and lower-case them."""
    return df.withColumns({c: tidy_text(col(c)) for c in columns})


def category_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value, row_count)`` for every value of the columns,
    null included. Counting is partial per partition before the shuffle, so a
    value held by most rows does not make a hot partition."""
    long = df.select(*[col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def frequency_index(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency rank of each value of each column.

    ``category_index`` is 0.0 for the commonest non-null value, 1.0 for the
    next, with equal counts ordered by the value's code points; null gets the
    number of distinct non-null values. The ranking runs over the aggregated
    counts only, and a column with very many values is ranked by many tasks.
    """
    return _rank(category_counts(df, columns))


def _rank(counts: DataFrame) -> DataFrame:
    # Null comes last, so its number is that of the distinct values before it.
    order = [F.col("value").isNull().asc(), F.desc("row_count"), F.asc("value")]
    return number_rows(counts, "column_name", order).select(
        "column_name", "value", (F.col("row_number") - 1).cast("double").alias("category_index"), "row_count")


def add_frequency_indexes(df: DataFrame, columns: list[str], suffix: str = "_index") -> DataFrame:
    """Add ``<column><suffix>`` holding each value's frequency rank.

    The ranks are joined on the value, so a column may have any number of
    values. Each column's ranks are written first, which tells Spark their size:
    few are broadcast, and the rows of ``df`` stay where they are; many are
    shuffled, and adaptive execution splits a common value.
    """
    ranks = _rank(category_counts(df, columns))
    names = df.columns
    folder = f"{checkpoint_root(df.sparkSession)}/flowlens/ranks/{new_run_id()}"
    for i, name in enumerate(columns):
        mine = ranks.where(F.col("column_name") == name).select(
            F.col("value").alias(f"__value_{i}"), F.col("category_index").alias(name + suffix))
        mine.write.parquet(f"{folder}/{i}")
        mine = df.sparkSession.read.schema(mine.schema).parquet(f"{folder}/{i}")
        df = df.join(mine, col(name).cast("string").eqNullSafe(F.col(f"__value_{i}")), "left")
    return df.select(*[col(c) for c in names], *[col(c + suffix) for c in columns])
