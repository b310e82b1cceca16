"""Numbering the rows of large groups without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.session import checkpoint_root, new_run_id


def number_rows(df: DataFrame, group: str, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add ``name``, which counts the rows of each ``group`` from 1 in ``order``.

    The rows are dealt out by ranges of group and order, so a group may span many
    tasks. Only the number of rows that each group has in each range is summed up,
    and every range then counts on from the ones before it. The ranges are written
    once, as a second look at them must find the same rows. Nulls form a group.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/flowlens/ranges/{new_run_id()}"
    keys = [F.col(group).asc(), *order]
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_at"))
     .write.parquet(path))
    ranges = spark.read.parquet(path)
    parts = ranges.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_part")).agg(
        F.min("_at").alias("_start"), F.count(F.lit(1)).alias("_n"))
    earlier = F.expr("coalesce(sum(_n) over (partition by _group order by _part "
                     "rows between unbounded preceding and 1 preceding), 0)")
    parts = parts.select("_group", "_part", (earlier - F.col("_start") + 1).alias("_shift"))
    found = ranges.join(parts, (F.col("_range") == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group")))
    return found.select(*df.columns, (F.col("_at") + F.col("_shift")).alias(name))
