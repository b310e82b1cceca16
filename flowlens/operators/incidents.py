"""Grouping flagged flows into incidents per source address."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INCIDENT_COLUMNS = ("srcip", "started", "ended", "flows", "targets", "main_class")


def slot_counts(flagged: DataFrame, gap_minutes: int) -> DataFrame:
    """Distinct flagged flows counted per source, time slot, target and class.

    A slot is as long as the allowed gap, so flows of one source in one slot
    always belong together. This leaves few rows for a source however many
    flows it has.
    """
    width = gap_minutes * 60_000_000
    micros = F.unix_micros("stime")
    return (flagged.dropDuplicates(["id"])
            .groupBy("srcip", (micros - F.pmod(micros, F.lit(width))).alias("slot"), "dstip", "predicted")
            .agg(F.count(F.lit(1)).alias("n"), F.min("stime").alias("first"), F.max("stime").alias("last")))


def incidents(counts: DataFrame, gap_minutes: int) -> DataFrame:
    """One row per incident from the rows of ``slot_counts``.

    A flow that starts more than the gap after the one before it from the same
    source begins a new incident. A null source is a source of its own, a null
    target is not counted, and ties for the main class go to the smallest name.
    """
    slots = counts.groupBy("srcip", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("srcip").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    numbered = slots.withColumn("begins", F.coalesce((pause > gap_minutes * 60_000_000).cast("int"), F.lit(0))) \
        .withColumn("incident", F.sum("begins").over(in_order))
    whole = Window.partitionBy("srcip", "incident")
    spans = numbered.select(F.col("srcip").alias("source"), F.col("slot").alias("at"),
                            F.min("first").over(whole).alias("started"), F.max("last").over(whole).alias("ended"))
    placed = counts.join(spans, F.col("srcip").eqNullSafe(F.col("source")) & (F.col("slot") == F.col("at")))
    key = ["srcip", "started", "ended"]
    classes = placed.groupBy(*key, "predicted").agg(F.sum("n").alias("n")).withColumn("targets", F.lit(0))
    targets = (placed.where(F.col("dstip").isNotNull()).select(*key, "dstip").distinct()
               .groupBy(*key).agg(F.count(F.lit(1)).alias("targets"))
               .select(*key, F.lit(None).cast("string").alias("predicted"), F.lit(0).alias("n"), "targets"))
    commonest = F.when(F.col("predicted").isNotNull(), F.struct(-F.col("n"), F.col("predicted")))
    return (classes.unionByName(targets).groupBy(*key)
            .agg(F.sum("n").alias("flows"), F.sum("targets").alias("targets"),
                 F.min_by("predicted", commonest).alias("main_class"))
            .select(*INCIDENT_COLUMNS))
