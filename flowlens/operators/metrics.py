"""Classification quality: confusion counts and the per-class report.

Both work from the confusion table, whose size is bounded by the number of
classes squared, so only the first aggregation touches the scored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REPORT_COLUMNS = ("class", "precision", "recall", "f1", "support")


def confusion_counts(df: DataFrame, actual: Column, predicted: Column) -> DataFrame:
    """``(actual, predicted, row_count)`` for every pair that occurs."""
    return (df.groupBy(actual.alias("actual"), predicted.alias("predicted"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, then ``accuracy``,
    ``macro avg`` and ``weighted avg`` rows.

    A class appears if it occurs as truth or prediction; a ratio whose
    divisor is 0 counts as 0. The accuracy row holds accuracy in ``f1`` with
    null precision and recall; every summary row has the total as support.
    """
    truth = confusion.groupBy(F.col("actual").alias("class")).agg(
        F.sum("row_count").alias("support"))
    guessed = confusion.groupBy(F.col("predicted").alias("class")).agg(
        F.sum("row_count").alias("predicted_rows"))
    correct = confusion.where(F.col("actual") == F.col("predicted")).groupBy(
        F.col("actual").alias("class")).agg(F.sum("row_count").alias("correct"))
    per_class = (truth.join(guessed, "class", "full").join(correct, "class", "left")
                 .where(F.col("class").isNotNull())
                 .fillna(0, ["support", "predicted_rows", "correct"]))
    precision = ratio(F.col("correct"), F.col("predicted_rows"))
    recall = ratio(F.col("correct"), F.col("support"))
    classes = per_class.select(
        "class", precision.alias("precision"), recall.alias("recall"),
        ratio(2 * precision * recall, precision + recall).alias("f1"),
        F.col("support").cast("bigint").alias("support"), F.col("correct"))
    everything = Window.partitionBy()
    total = F.sum("support").over(everything)
    with_totals = classes.select("*", total.alias("total"),
                                 F.sum("correct").over(everything).alias("all_correct"))
    summary = with_totals.groupBy().agg(
        F.first("total").alias("total"), F.first("all_correct").alias("all_correct"),
        F.avg("precision").alias("macro_p"), F.avg("recall").alias("macro_r"),
        F.avg("f1").alias("macro_f1"),
        ratio(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("w_p"),
        ratio(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("w_r"),
        ratio(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("w_f1"))
    def row(name, p, r, f1):
        return F.struct(F.lit(name).alias("class"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        F.col("total").cast("bigint").alias("support"))

    totals = summary.select(F.explode(F.array(
        row("accuracy", F.lit(None), F.lit(None), ratio(F.col("all_correct"), F.col("total"))),
        row("macro avg", F.col("macro_p"), F.col("macro_r"), F.col("macro_f1")),
        row("weighted avg", F.col("w_p"), F.col("w_r"), F.col("w_f1")))).alias("r")).select("r.*")
    return classes.select(*REPORT_COLUMNS).unionByName(totals.where(F.col("support").isNotNull()))


def majority_predictor(df: DataFrame, keys: list[str], label: str) -> DataFrame:
    """``(keys..., predicted)``: the commonest label of each key combination,
    ties to the smallest label by code points. Nulls are keys of their own.

    Labels are counted per combination first, so the choice runs over one
    row per combination and label.
    """
    counts = df.groupBy(*[F.col(k) for k in keys], F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("n"))
    order = F.struct((-F.col("n")).alias("neg"), F.col("label").alias("label"))
    return counts.groupBy(*keys).agg(F.min_by("label", order).alias("predicted"))


def majority_confusion(df: DataFrame, keys: list[str], label: str) -> DataFrame:
    """Confusion counts of the majority predictor over ``df`` itself: each
    combination's rows of class c count as (c, the combination's majority).
    """
    counts = df.groupBy(*[F.col(k) for k in keys], F.col(label).alias("actual")).agg(
        F.count(F.lit(1)).alias("n"))
    order = F.struct((-F.col("n")).alias("neg"), F.col("actual").alias("label"))
    best = counts.groupBy(*keys).agg(F.min_by("actual", order).alias("predicted"))
    cond = None
    for k in keys:
        term = counts[k].eqNullSafe(best[k])
        cond = term if cond is None else cond & term
    joined = counts.join(best, cond, "inner")
    return (joined.groupBy(counts["actual"].alias("actual"), best["predicted"].alias("predicted"))
            .agg(F.sum("n").alias("row_count")))


def best_possible_accuracy(df: DataFrame, keys: list[str], label: str) -> DataFrame:
    """The accuracy ceiling of any classifier that sees only ``keys``:
    ``(row_count, groups, best_accuracy, majority_share)``."""
    counts = df.groupBy(*[F.col(k) for k in keys], F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("n"))
    per_group = counts.groupBy(*keys).agg(F.max("n").alias("top"), F.sum("n").alias("rows"))
    per_class = counts.groupBy("label").agg(F.sum("n").alias("class_rows"))
    both = per_group.select("rows", "top", F.lit(None).cast("bigint").alias("class_rows")).unionByName(
        per_class.select(F.lit(None).cast("bigint").alias("rows"),
                         F.lit(None).cast("bigint").alias("top"), "class_rows"))
    totals = both.agg(F.sum("rows").alias("row_count"), F.count("rows").alias("groups"),
                      F.sum("top").alias("top"), F.max("class_rows").alias("majority"))
    return totals.select(
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.col("groups").cast("bigint").alias("groups"),
        (F.col("top") / F.col("row_count")).alias("best_accuracy"),
        (F.col("majority") / F.col("row_count")).alias("majority_share"))


def daily_quality(verdicts: DataFrame, truth: DataFrame, normal: str) -> DataFrame:
    """How right the ``verdicts (flow_id, predicted)`` were, by day.

    ``truth (id, attack_cat, stime)`` arrives later. A flow counts if one row alone
    has its id and names its class; a verdict delivered twice counts once. Returns
    ``day`` (UTC, null where the start is unknown), ``flows``, ``attacks``, ``caught``
    (attacks given any attack class), ``false_alarms`` and ``correct``.
    """
    known = (truth.where("id is not null").groupBy("id")
             .agg(F.count(F.lit(1)).alias("n"), F.first("attack_cat").alias("actual"), F.first("stime").alias("stime"))
             .where("n = 1 and actual is not null"))
    given = verdicts.where("flow_id is not null").groupBy(F.col("flow_id").alias("id")).agg(F.min("predicted").alias("predicted"))
    attack, alarm = F.col("actual") != normal, F.col("predicted") != normal
    day = F.date_from_unix_date(F.floor(F.unix_seconds("stime") / 86400).cast("int"))
    return known.join(given, "id").groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("flows"), F.count_if(attack).alias("attacks"), F.count_if(attack & alarm).alias("caught"),
        F.count_if(~attack & alarm).alias("false_alarms"), F.count_if(F.col("actual") == F.col("predicted")).alias("correct"))
