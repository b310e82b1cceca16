"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(divisor: int, column: str = "doc_id") -> Column:
    """``crc32`` of the id written as text, modulo ``divisor``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int, least: int = 0) -> DataFrame:
    """``text`` and ``label`` of at most ``limit`` labelled documents.

    The ids are chosen by a hash, so a sample is the same in every run. The first
    ``least`` ids of every label come before all others, so that a rare label is
    not missed. At most ``limit`` ids are broadcast; all documents are read once,
    without a shuffle.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .select("doc_id", F.col(label).alias("label")).dropDuplicates(["doc_id"])
             .withColumn("at", F.xxhash64("doc_id", F.lit("sample"))))
    chosen = known.orderBy("at", "doc_id").limit(limit)
    if least:
        # Spark keeps only the first rows of a label in every task before it
        # brings them together.
        place = F.row_number().over(Window.partitionBy("label").orderBy("at", "doc_id"))
        rare = known.withColumn("place", place).where(F.col("place") <= least).orderBy("place", "at", "doc_id").limit(limit)
        chosen = (rare.drop("place").withColumn("first", F.lit(0)).unionByName(chosen.withColumn("first", F.lit(1)))
                  .groupBy("doc_id").agg(F.min_by("label", "first").alias("label"), F.min("first").alias("first"),
                                         F.min("at").alias("at"))
                  .orderBy("first", "at", "doc_id").limit(limit))
    chosen = chosen.select("doc_id", "label")
    return (documents.where("text is not null").select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id").select("text", "label"))
