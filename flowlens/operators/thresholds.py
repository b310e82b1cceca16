"""What each alert threshold catches, and the choice of one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.operators.metrics import ratio


def alert_thresholds(scored: DataFrame, score: Column, attack: Column, max_false_alarms: float = 0.01) -> DataFrame:
    """Alerts, caught attacks and false alarms at thresholds of 0 to 100 percent.

    A row raises an alert where ``score`` exceeds the threshold. ``attack`` says
    which rows are attacks; the others are normal. A share of no rows is 0.
    ``chosen`` marks the lowest threshold at which at most ``max_false_alarms`` of
    the normal rows raise an alert.

    Every row is counted once, at the number of thresholds it exceeds. What follows
    handles 102 such counts, however many rows there are.
    """
    if max_false_alarms < 0:
        raise ValueError("max_false_alarms must not be negative")
    near = F.greatest(F.ceil(score * 100), F.lit(0))
    # Rounding may put the product on the wrong side of a whole number.
    exceeded = (F.when(score > near / 100, near + 1)
                .when((near > 0) & (score <= (near - 1) / 100), near - 1).otherwise(near))
    counts = scored.groupBy(exceeded.alias("exceeded")).agg(
        F.count_if(attack).alias("attacks"), F.count_if(~attack).alias("normal"))
    steps = scored.sparkSession.range(102).withColumnRenamed("id", "exceeded").join(counts, "exceeded", "left")
    above = "over (order by exceeded desc)"
    summed = steps.select(
        (F.col("exceeded") - 1).cast("int").alias("threshold_pct"),
        F.expr(f"coalesce(sum(attacks) {above}, 0)").alias("caught"),
        F.expr(f"coalesce(sum(normal) {above}, 0)").alias("false_alarms"),
        F.expr("coalesce(sum(attacks) over (), 0)").alias("attacks"),
        F.expr("coalesce(sum(normal) over (), 0)").alias("normal")).where("threshold_pct >= 0")
    shares = summed.select(
        "threshold_pct", (F.col("caught") + F.col("false_alarms")).alias("alerts"),
        ratio(F.col("caught"), F.col("attacks")).alias("caught_share"),
        ratio(F.col("false_alarms"), F.col("normal")).alias("false_alarm_share"))
    lowest = F.expr(f"min(if(false_alarm_share <= {float(max_false_alarms)!r}D, threshold_pct, null)) over ()")
    return shares.withColumn("chosen", F.col("threshold_pct") == lowest)
