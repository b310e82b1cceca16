"""How far the values of two tables lie apart, column by column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import present


def value_counts(old: DataFrame, new: DataFrame, columns: list[str], kind: str) -> DataFrame:
    """``(column_name, value, old, new)``: how often each value occurs in either
    table, missing values as null. ``kind`` is the common type of the values."""
    def counted(df: DataFrame, side: str) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                   present(df.schema[c]).cast(kind).alias("value"))
                          for c in columns])
        one = {"old": F.lit(0), "new": F.lit(0), side: F.lit(1)}
        return df.select(F.explode(cells).alias("cell"), *[v.alias(k) for k, v in one.items()]).select(
            "cell.*", "old", "new")

    return (counted(old, "old").unionByName(counted(new, "new")).groupBy("column_name", "value")
            .agg(F.sum("old").alias("old"), F.sum("new").alias("new")))


def in_ranges(counts: DataFrame) -> DataFrame:
    """Deal the values out in order and number the ranges. Store the result
    before use, so that every reader sees the same ranges."""
    return counts.repartitionByRange("column_name", "value").withColumn("block", F.spark_partition_id())


def totals(counts: DataFrame) -> DataFrame:
    """Per column: rows with a value and share of missing values, of each table."""
    sides = [(F.sum(F.when(F.col("value").isNotNull(), F.col(s))).alias(f"{s}_present"),
              F.try_divide(F.sum(F.when(F.col("value").isNull(), F.col(s)).otherwise(0)), F.sum(s)).alias(f"{s}_missing"))
             for s in ("old", "new")]
    return counts.groupBy("column_name").agg(*reduce(lambda a, b: a + b, sides))


def _share_gap(old, new):
    return F.abs(F.try_divide(old, F.col("old_present")) - F.try_divide(new, F.col("new_present")))


def text_drift(counts: DataFrame) -> DataFrame:
    """``(column_name, drift)``: half the summed difference of value shares."""
    known = counts.where(F.col("value").isNotNull()).join(totals(counts), "column_name")
    return known.groupBy("column_name").agg(
        (F.sum(_share_gap(F.col("old"), F.col("new"))) / 2).alias("drift"))


def number_drift(ranged: DataFrame) -> DataFrame:
    """``(column_name, drift)``: the largest difference between the two
    distribution functions.

    Rows are summed up within each range; what lies before a range comes from
    the ranges' own sums, so no column is ever sorted in one task.
    """
    known = ranged.where(F.col("value").isNotNull())
    before = Window.partitionBy("column_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = known.groupBy("column_name", "block").agg(F.sum("old").alias("old"), F.sum("new").alias("new")).select(
        "column_name", "block", *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_before") for s in ("old", "new")])
    so_far = Window.partitionBy("column_name", "block").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    summed = known.select("column_name", "block", *[F.sum(s).over(so_far).alias(s) for s in ("old", "new")])
    placed = summed.join(blocks, ["column_name", "block"]).join(totals(ranged), "column_name")
    return placed.groupBy("column_name").agg(F.max(_share_gap(
        F.col("old") + F.col("old_before"), F.col("new") + F.col("new_before"))).alias("drift"))
