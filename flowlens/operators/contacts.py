"""Suspicious patterns of who contacts whom and when, found without labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds in a slot. The flows of a busy pair are sorted slot by slot.
SLOT = 3600


def _once(flows: DataFrame) -> DataFrame:
    """Each flow once: rows with the same id are copies."""
    return flows.select("id", "srcip", "dstip", "stime").dropDuplicates(["id"])


def beacons(flows: DataFrame, min_flows: int = 10) -> DataFrame:
    """How regularly each source contacts each server.

    Returns ``srcip, dstip, flows, mean_gap, irregularity`` for pairs with at least
    ``min_flows`` flows. ``mean_gap`` is in seconds; ``irregularity`` is the standard
    deviation of the gaps over their mean, 0 for a clockwork and near 1 for contact
    at random times. Gaps are summed within slots of time first and then across
    them, so no task sorts all flows of a busy pair.
    """
    pair = ["srcip", "dstip"]
    known = _once(flows.where("srcip is not null and dstip is not null")).select(*pair, F.unix_micros("stime").alias("at"))
    known = known.withColumn("slot", F.floor(F.col("at") / (SLOT * 1_000_000)))
    square = lambda gap: (gap.cast("decimal(19,0)") * gap.cast("decimal(19,0)")).cast("decimal(38,0)")
    gap = F.col("at") - F.lag("at").over(Window.partitionBy(*pair, "slot").orderBy("at"))
    slots = known.withColumn("gap", gap).groupBy(*pair, "slot").agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"),
        F.coalesce(F.sum(square(F.col("gap"))), F.lit(0)).alias("squares"))
    pause = F.col("first") - F.lag("last").over(Window.partitionBy(*pair).orderBy("slot"))
    pairs = slots.withColumn("pause", pause).groupBy(*pair).agg(
        F.sum("n").alias("flows"), (F.max("last") - F.min("first")).alias("span"),
        (F.sum("squares") + F.coalesce(F.sum(square(F.col("pause"))), F.lit(0))).cast("decimal(38,0)").alias("squares"))
    gaps = F.col("flows") - 1
    mean = F.col("span") / gaps
    # Whole microseconds leave no rounding, so that a clockwork gives exactly 0;
    # only sums beyond 38 digits are rounded.
    exact = F.expr("cast(try_subtract(try_multiply(squares, cast(flows - 1 as decimal(18,0))), "
                   "try_multiply(cast(span as decimal(19,0)), cast(span as decimal(19,0)))) as double)") / gaps
    rounded = F.greatest(F.col("squares").cast("double") - mean * F.col("span"), F.lit(0.0))
    deviation = F.sqrt(F.coalesce(exact, rounded) / (gaps - 1))
    return pairs.where(F.col("flows") >= max(min_flows, 2)).select(
        *pair, "flows", (mean / 1_000_000).alias("mean_gap"), F.when(F.col("span") > 0, deviation / mean).alias("irregularity"))


def floods(flows: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Hours in which far more sources than usual contact a server.

    Returns ``dstip, window_start, sources, usual_sources, flows`` for hours with at
    least two sources and more than the server's mean plus ``sigmas`` standard
    deviations. Both are taken over all hours of the table, also those without a
    flow to the server. A table that spans one hour gives no rows.
    """
    hour = F.floor(F.unix_seconds("stime") / 3600)
    seen = _once(flows).withColumn("hour", hour)
    span = flows.agg((F.max(hour) - F.min(hour) + 1).alias("hours"))
    # Counting by source first spreads a server that everyone contacts.
    per_hour = (seen.where("dstip is not null").groupBy("dstip", "hour", "srcip").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("dstip", "hour").agg(F.count("srcip").alias("sources"), F.sum("n").alias("flows")))
    usual = (per_hour.groupBy("dstip").agg(F.sum("sources").alias("total"), F.sum(F.expr("sources * sources")).alias("squares"))
             .join(F.broadcast(span)).where("hours > 1")  # a single row
             .select("dstip", (F.col("total") / F.col("hours")).alias("usual_sources"), F.expr(
                 "sqrt((squares * hours - total * total) / (hours * (hours - 1)))").alias("deviation")))
    return (per_hour.join(usual, "dstip").where(
        (F.col("sources") >= 2) & (F.col("sources") > F.col("usual_sources") + sigmas * F.col("deviation")))
        .select("dstip", F.timestamp_seconds(F.col("hour") * 3600).alias("window_start"), "sources", "usual_sources", "flows"))
