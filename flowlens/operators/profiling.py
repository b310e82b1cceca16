"""Profiles of a table: missing values, moments, summary statistics with
exact or approximate quartiles, histograms, shapes and category counts."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField,
                               StructType)

from pyspark import StorageLevel

from flowlens.functions.columns import col, missing, present
from flowlens.functions.frames import small_frame

QUARTILES = (0.25, 0.5, 0.75)
DESCRIBE_SCHEMA = StructType([
    StructField("column_name", StringType()),
    StructField("count", LongType()),
    StructField("mean", DoubleType()),
    StructField("std", DoubleType()),
    StructField("min", DoubleType()),
    StructField("q25", DoubleType()),
    StructField("q50", DoubleType()),
    StructField("q75", DoubleType()),
    StructField("max", DoubleType()),
])


@contextmanager
def stored_columns(df: DataFrame, columns: list[str]) -> Iterator[DataFrame]:
    """The columns alone, stored while several passes read them. A table that is
    stored already is passed on as it is."""
    if df.storageLevel.useMemory or df.storageLevel.useDisk:
        yield df
        return
    narrow = df.select(*[col(c) for c in columns]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield narrow
    finally:
        narrow.unpersist()


def missing_counts(df: DataFrame) -> DataFrame:
    """``(column_name, missing)`` for every column, from one pass.

    Missing is null, or NaN in float and double columns; text is never tested
    for NaN.
    """
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(missing(f)).alias(f"c{i}") for i, f in enumerate(fields)])
    stacked = ", ".join(f"'{_sql_str(f.name)}', c{i}" for i, f in enumerate(fields))
    return counts.selectExpr(f"stack({len(fields)}, {stacked}) as (column_name, missing)")


def _sql_str(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def _moment_aggs(fields):
    aggs = []
    for i, f in enumerate(fields):
        value = present(f).cast("double")
        aggs += [F.count(value).alias(f"n{i}"), F.avg(value).alias(f"mean{i}"),
                 F.stddev_samp(value).alias(f"sd{i}"), F.min(value).alias(f"min{i}"),
                 F.max(value).alias(f"max{i}")]
    return aggs


def column_stats(df: DataFrame, columns: list[str]) -> dict[str, dict]:
    """``count``, ``mean``, ``std``, ``min`` and ``max`` of the non-missing values of
    each column, from one pass over ``df``."""
    found = {r["column_name"]: r for r in column_summaries(df, columns).collect()} if columns else {}
    nothing = {"count": 0, "mean": None, "std": None, "min": None, "max": None}
    return {c: {k: found[c][k] for k in nothing} if c in found else dict(nothing) for c in columns}


def column_summaries(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, count, mean, std, min, max)`` of a table with rows.

    Each value becomes a row of its own, so one short aggregation serves any number
    of columns. Every task sums up its own values before the shuffle.
    """
    value = F.col("value")
    values = df.select(*[present(df.schema[c]).cast("double").alias(c) for c in columns])
    return values.unpivot([], [col(c) for c in columns], "column_name", "value").groupBy("column_name").agg(
        F.count(value).alias("count"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"), F.max(value).alias("max"))


def column_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, n, mean, sd)`` over non-missing values, one pass.

    ``sd`` is the sample standard deviation, null below two values.
    """
    fields = [df.schema[c] for c in columns]
    row = df.agg(*_moment_aggs(fields))
    stacked = ", ".join(f"'{_sql_str(f.name)}', n{i}, mean{i}, sd{i}" for i, f in enumerate(fields))
    return row.selectExpr(f"stack({len(fields)}, {stacked}) as (column_name, n, mean, sd)")


@dataclass
class _Target:
    column: str
    rank: int            # 0-based rank among the sorted non-missing values
    lo: float            # the value at ``rank`` lies in [lo, hi]
    hi: float
    below: int           # number of values smaller than lo
    inside: int          # number of values in [lo, hi]

    @property
    def bracket(self):
        return (self.column, self.lo, self.hi)


def exact_order_statistics(df: DataFrame, requests: dict[str, list[int]],
                           bounds: dict[str, tuple[float, float, int]],
                           bins: int = 1024) -> dict[tuple[str, int], float]:
    """Values at given 0-based ranks of the sorted non-missing values.

    A distributed selection: each pass counts the values inside every open
    bracket in ``bins`` bins (with each bin's min and max) and narrows the
    bracket to the bin that holds the rank, until the bin's min equals its max.
    The least and the largest value of a bracket have bins of their own, so every
    pass narrows it. No task or driver ever holds the values of a column.
    ``bounds`` gives each column's min, max and count of non-missing values.
    """
    fields = {c: df.schema[c] for c in requests}
    targets = [_Target(c, r, bounds[c][0], bounds[c][1], 0, bounds[c][2])
               for c, ranks in requests.items() for r in sorted(set(ranks))]
    while open_targets := [t for t in targets if t.lo != t.hi]:
        found = _bracket_histograms(df, fields, sorted({t.bracket for t in open_targets}), bins)
        for t in open_targets:
            seen = t.below
            for _, n, lo, hi in found[t.bracket]:
                if seen + n > t.rank:
                    t.lo, t.hi, t.below, t.inside = lo, hi, seen, n
                    break
                seen += n
    return {(t.column, t.rank): t.lo for t in targets}


def _bracket_edges(lo: float, hi: float, bins: int) -> np.ndarray:
    """Lower edges of the bins of ``[lo, hi]``. The ends have bins of their own.

    A bracket spanning a wide range is binned on a logarithmic scale, so a
    heavy tail does not squeeze almost every value into the first bin; narrow
    brackets are binned linearly.
    """
    ends = np.nan_to_num(np.array([lo, hi]))
    logs = np.copysign(np.log1p(np.abs(ends)), ends)
    with np.errstate(over="ignore"):
        if ends[1] - ends[0] > 1e4 and logs[1] - logs[0] > 1e-6:
            inner = np.linspace(*logs, bins)
            inner = np.copysign(np.expm1(np.abs(inner)), inner)
        else:
            inner = np.linspace(*ends, bins)
    second = np.nextafter(lo, np.inf)
    return np.concatenate([[lo], np.sort(np.clip(inner, second, hi)), [hi]])


def _bracket_histograms(df, fields, brackets, bins):
    """Per bracket and bin: count, min and max of the values."""
    cells = [(fields[c], _bracket_edges(lo, hi, bins), hi) for c, lo, hi in brackets]
    hist: dict[tuple, list] = {b: [] for b in brackets}
    for r in count_between(df, cells).collect():
        hist[brackets[r["b"]]].append((r["cell"], r["n"], r["lo"], r["hi"]))
    for b in hist:
        hist[b].sort()
    return hist


def count_between(df: DataFrame, cells: list[tuple[StructField, np.ndarray, float]]) -> DataFrame:
    """``(b, cell, n, lo, hi)``: how many non-missing values of a column lie
    between two edges, with the least and the largest of them.

    Entry ``b`` of ``cells`` names a column, ascending lower edges, and the upper
    end of the last cell, which belongs to it. Cells without values have no row.
    Every task counts its own values, so what is shuffled depends on the number of
    cells alone.
    """
    fields = list({f.name: f for f, _, _ in cells}.values())
    place = {f.name: i for i, f in enumerate(fields)}
    wanted = [(place[f.name], edges, top) for f, edges, top in cells]
    values = df.select(*[present(f).cast("double").alias(f"c{i}") for i, f in enumerate(fields)])
    counted = values.mapInArrow(partial(_count_values, wanted=wanted), "b int, cell int, n long, lo double, hi double")
    return counted.groupBy("b", "cell").agg(F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def _count_values(batches: Iterable[pa.RecordBatch], wanted: list[tuple[int, np.ndarray, float]]) -> Iterator[pa.RecordBatch]:
    found = [(np.zeros(len(edges), dtype=np.int64), np.full(len(edges), np.inf), np.full(len(edges), -np.inf))
             for _, edges, _ in wanted]
    for batch in batches:
        ordered = [np.sort(column.drop_null().to_numpy(zero_copy_only=False)) for column in batch.columns]
        for (column, edges, top), (n, lo, hi) in zip(wanted, found):
            values = ordered[column]
            cuts = np.append(np.searchsorted(values, edges), np.searchsorted(values, top, side="right"))
            held = np.flatnonzero(cuts[1:] > cuts[:-1])
            n[held] += cuts[held + 1] - cuts[held]
            lo[held] = np.minimum(lo[held], values[cuts[held]])
            hi[held] = np.maximum(hi[held], values[cuts[held + 1] - 1])
    for b, (n, lo, hi) in enumerate(found):
        held = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(held), b, dtype=np.int32)), pa.array(held.astype(np.int32)), pa.array(n[held]),
             pa.array(lo[held]), pa.array(hi[held])], names=["b", "cell", "n", "lo", "hi"])


def describe(df: DataFrame, columns: list[str], exact: bool = True,
             accuracy: int = 10_000, stats: dict[str, dict] | None = None) -> DataFrame:
    """Summary statistics per column: count, mean, sample std, min,
    quartiles and max, all over non-missing values.

    Exact quartiles interpolate linearly between the order statistics at
    position ``p·(count-1)``, found by a distributed selection. Approximate
    quartiles use ``percentile_approx`` with the given accuracy, whose rank
    error is at most ``count/accuracy``. ``stats`` may hold the ``column_stats`` of
    the same rows, if they are known.
    """
    spark = df.sparkSession
    fields = [df.schema[c] for c in columns]
    if not fields:
        return small_frame(spark, [], DESCRIBE_SCHEMA)
    with stored_columns(df, columns) as narrow:
        return _describe(spark, narrow, fields, exact, accuracy, stats or column_stats(narrow, columns))


def _describe(spark, df, fields, exact, accuracy, stats):
    stats = {name: dict(found) for name, found in stats.items()}
    if not exact:
        row = df.agg(*[F.percentile_approx(present(f).cast("double"), list(QUARTILES), accuracy).alias(f"q{i}")
                       for i, f in enumerate(fields)]).first()
        for i, f in enumerate(fields):
            q = row[f"q{i}"]
            stats[f.name]["quartiles"] = list(q) if q is not None else [None, None, None]
    if exact:
        requests, positions = {}, {}
        for f in fields:
            n = stats[f.name]["count"]
            if n == 0:
                stats[f.name]["quartiles"] = [None, None, None]
                continue
            ranks = []
            for p in QUARTILES:
                pos = p * (n - 1)
                r = math.floor(pos)
                positions[(f.name, p)] = (r, pos - r)
                ranks.append(r)
                if pos - r > 0 and r + 1 < n:
                    ranks.append(r + 1)
            requests[f.name] = ranks
        bounds = {c: (stats[c]["min"], stats[c]["max"], stats[c]["count"]) for c in requests}
        values = exact_order_statistics(df, requests, bounds) if requests else {}
        for c in requests:
            quartiles = []
            for p in QUARTILES:
                r, frac = positions[(c, p)]
                v = values[(c, r)]
                if frac > 0 and (c, r + 1) in values:
                    v = v + frac * (values[(c, r + 1)] - v)
                quartiles.append(v)
            stats[c]["quartiles"] = quartiles
    rows = []
    for f in fields:
        s = stats[f.name]
        q = s["quartiles"]
        rows.append((f.name, int(s["count"]), _f(s["mean"]), _f(s["std"]), _f(s["min"]),
                     _f(q[0]), _f(q[1]), _f(q[2]), _f(s["max"])))
    return small_frame(spark, rows, DESCRIBE_SCHEMA)


def _f(value):
    return None if value is None else float(value)


HISTOGRAM_BINS = 20


def histograms(df: DataFrame, columns: list[str], bins: int = HISTOGRAM_BINS,
               stats: dict[str, dict] | None = None) -> DataFrame:
    """Equal-width histograms: ``(column_name, bin, lower, upper, count)``.

    Bins run from each column's min to max over non-missing values; the last
    bin also holds the max, a constant column spans its value ± 0.5, and
    empty bins are listed with count 0. A column without values has no rows.
    Two passes over one persisted projection of the columns: one for the ranges,
    one in which every task counts its values by bin. The result has bins × columns
    rows and is returned as a small table. ``stats`` may hold the ``column_stats`` of
    the same rows, which spares the first pass.
    """
    spark = df.sparkSession
    schema = "column_name string, bin int, lower double, upper double, count bigint"
    fields = [df.schema[c] for c in columns]
    if not fields:
        return small_frame(spark, [], schema)
    with stored_columns(df, columns) as narrow:
        if stats is None:
            row = narrow.agg(*[x for i, f in enumerate(fields) for value in [present(f).cast("double")]
                               for x in (F.min(value).alias(f"lo{i}"), F.max(value).alias(f"hi{i}"))]).first()
            stats = {f.name: {"min": row[f"lo{i}"], "max": row[f"hi{i}"]} for i, f in enumerate(fields)}
        ranges = []
        for f in fields:
            lo, hi = stats[f.name]["min"], stats[f.name]["max"]
            if lo is None:
                continue
            if lo == hi:
                lo, hi = lo - 0.5, hi + 0.5
            ranges.append((f, lo, hi))
        if not ranges:
            return small_frame(spark, [], schema)
        cells = [(f, np.array([lo + b * ((hi - lo) / bins) for b in range(bins)]), hi) for f, lo, hi in ranges]
        counted = {(r["b"], r["cell"]): r["n"] for r in count_between(narrow, cells).collect()}
    rows = []
    for i, (f, lo, hi) in enumerate(ranges):
        width = (hi - lo) / bins
        for b in range(bins):
            rows.append((f.name, b + 1, lo + b * width, lo + (b + 1) * width, counted.get((i, b), 0)))
    return small_frame(spark, rows, schema)


def table_shape(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count, column_count, column_names)`` per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count",
        F.lit(len(df.columns)).alias("column_count"),
        F.lit(",".join(df.columns)).alias("column_names")) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``order_by`` (null first), all columns.

    The ``n`` smallest keys are found from that column alone, so only rows up to
    the last of them are put together and sorted.
    """
    key = col(order_by)
    last = df.select(key.alias("key")).orderBy("key").limit(n).agg(F.max("key")).scalar()
    return df.where(key.isNull() | (key <= last)).orderBy(key).limit(n)


def value_distribution(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """``(table_name, <column>, row_count, share)``; null is its own row."""
    counts = df.groupBy(col(column)).agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.select(F.lit(table_name).alias("table_name"), col(column), "row_count",
                         (F.col("row_count") / total).alias("share"))


def category_cardinality(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: distinct non-null values, null rows, the commonest
    value (ties to the smallest by code points) and its count.

    Values are counted with a partial aggregation first, then summarised per
    column with ``min_by`` so that no column's values meet in one window.
    """
    long = df.select(*[col(c).alias(c) for c in columns]).unpivot([], columns, "column_name", "value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))
    non_null = F.col("value").isNotNull()
    return counts.groupBy("column_name").agg(
        F.count_if(non_null).alias("distinct_values"),
        F.coalesce(F.sum(F.when(~non_null, F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.min_by(F.when(non_null, F.col("value")), F.when(non_null, order)).alias("top_value"),
        F.min_by(F.when(non_null, F.col("n")), F.when(non_null, order)).alias("top_rows"))


def approx_cardinality(df: DataFrame, columns: list[str], table_name: str,
                       lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values per column, from mergeable HLL
    sketches (relative error about 0.8% at the default size). Sketches are
    built per partition and merged, so the cost is one pass and a few
    kilobytes per column whatever the data size."""
    counts = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(col(c), lg_config_k)).alias(f"c{i}")
                      for i, c in enumerate(columns)])
    stacked = ", ".join(f"'{_sql_str(c)}', c{i}" for i, c in enumerate(columns))
    return counts.selectExpr(f"'{_sql_str(table_name)}' as table_name",
                             f"stack({len(columns)}, {stacked}) as (column_name, approx_distinct)")
