"""Column summaries that can be added up.

The summary of a delivery holds counts, moments, extremes and a quantile sketch
of each column. Two summaries merge into that of all their rows, so the profile of
a growing table never needs its earlier rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import present

#: Size of a quantile sketch. Its rank error is below half a percent.
SKETCH_SIZE = 800


def summarize(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, count, mean, m2, min, max, sketch)`` in one pass.

    ``m2`` is the sum of squared deviations from the mean. Null and NaN are
    missing. A column without values has count 0 and nulls.
    """
    sums = []
    for i, name in enumerate(columns):
        value = present(df.schema[name]).cast("double")
        n = F.count(value)
        sums.append(F.struct(
            F.lit(name).alias("column_name"), n.alias("count"), F.avg(value).alias("mean"),
            (F.var_pop(value) * n).alias("m2"), F.min(value).alias("min"), F.max(value).alias("max"),
            F.when(n > 0, F.kll_sketch_agg_double(value, F.lit(SKETCH_SIZE))).alias("sketch")).alias(f"c{i}"))
    return df.agg(*sums).select(F.inline(F.array(*[f"c{i}" for i in range(len(columns))])))


def merge_summaries(one: DataFrame, other: DataFrame) -> DataFrame:
    """The summaries of the rows of both, by column."""
    a, b = one.alias("a"), other.alias("b")
    n_a, n_b = F.coalesce("a.count", F.lit(0)), F.coalesce("b.count", F.lit(0))
    n = n_a + n_b
    apart = F.col("b.mean") - F.col("a.mean")

    def both(merged, name):
        return F.when(n_a == 0, F.col(f"b.{name}")).when(n_b == 0, F.col(f"a.{name}")).otherwise(merged).alias(name)

    return a.join(b, "column_name", "full").select(
        "column_name", n.alias("count"), both(F.col("a.mean") + apart * n_b / n, "mean"),
        both(F.col("a.m2") + F.col("b.m2") + apart * apart * n_a * n_b / n, "m2"),
        F.least("a.min", "b.min").alias("min"), F.greatest("a.max", "b.max").alias("max"),
        both(F.kll_sketch_merge_double("a.sketch", "b.sketch"), "sketch"))


def describe_summaries(summaries: DataFrame) -> DataFrame:
    """Replace ``m2`` and ``sketch`` by the sample standard deviation and the
    approximate quartiles."""
    quartiles = {f"q{p}": F.when(F.col("count") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)))
                 for p in (25, 50, 75)}
    std = F.when(F.col("count") > 1, F.sqrt(F.col("m2") / (F.col("count") - 1)))
    kept = [c for c in summaries.columns if c not in ("count", "mean", "m2", "min", "max", "sketch")]
    return summaries.select(*kept, "count", "mean", std.alias("std"), "min",
                            *[q.alias(name) for name, q in quartiles.items()], "max")
