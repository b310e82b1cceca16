import math

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from flowlens.functions.split import is_test_side, side
from flowlens.operators.features import Vocabulary
from flowlens.operators.metrics import (best_possible_accuracy, classification_report,
                                        confusion_counts, majority_confusion)
from flowlens.plans.training import evaluate


def test_vocabulary_sorts_by_code_points_with_null_last(spark):
    df = spark.createDataFrame([("b", "x"), ("a", None), ("Z", "x"), ("c", "y"), ("c", "x")],
                               "p string, q string")
    vocab = Vocabulary.fit(df, ["p", "q"])
    assert vocab.categories == {"p": ["Z", "a", "b", "c"], "q": ["x", "y", None]}
    assert vocab.features == ["p_Z", "p_a", "p_b", "p_c", "q_x", "q_y", "q_None"]


def test_encoder_gives_zero_block_for_unseen(spark):
    vocab = Vocabulary(["p"], {"p": ["Z", "a", "b", "c"]})
    df = spark.createDataFrame([("Z",), ("c",), ("new",), (None,)], "p string")
    out = vocab.encoder(df).transform(df).select(vector_to_array("features").alias("v")).collect()
    assert [r.v for r in out] == [[1.0, 0, 0, 0], [0, 0, 0, 1.0], [0.0] * 4, [0.0] * 4]


def test_encoder_handles_punctuation_and_null_category(spark):
    vocab = Vocabulary(["proto", "service"], {"proto": ["a/n", "ax.25", "tp++"],
                                              "service": ["-", None]})
    df = spark.createDataFrame([("ax.25", None), ("tp++", "-"), ("qz-77", "imap")],
                               "proto string, service string")
    out = vocab.encoder(df).transform(df).select(vector_to_array("features").alias("v")).collect()
    assert [r.v for r in out] == [[0, 1.0, 0, 0, 1.0], [0, 0, 1.0, 1.0, 0], [0.0] * 5]
    positions = df.select(vocab.position_expr("proto").alias("p"),
                          vocab.position_expr("service").alias("s")).collect()
    assert [(r.p, r.s) for r in positions] == [(2, 5), (3, 4), (None, None)]
    arrays = df.select(vocab.indicator_array().alias("a")).collect()
    assert [sum(r.a) for r in arrays] == [2.0, 2.0, 0.0]


def test_split_is_repeatable_and_about_a_fifth(spark):
    ids = spark.range(20_000).withColumnRenamed("id", "k")
    a = {r.k: r.s for r in ids.select("k", side("k").alias("s")).collect()}
    b = {r.k: r.s for r in ids.repartition(7).select("k", side("k").alias("s")).collect()}
    assert a == b
    share = sum(1 for s in a.values() if s == "test") / len(a)
    assert abs(share - 0.2) < 0.01
    assert ids.where(is_test_side("k")).count() + ids.where(~is_test_side("k")).count() == 20_000


def test_classification_report_small_case(spark):
    pairs = [("A", "A"), ("A", "A"), ("A", "B"), ("B", "B"), ("B", "A"), ("C", "A")]
    df = spark.createDataFrame(pairs, "t string, p string")
    report = {r["class"]: r for r in classification_report(
        confusion_counts(df, F.col("t"), F.col("p"))).collect()}
    close = lambda a, b: math.isclose(a, b, abs_tol=1e-4)
    assert close(report["A"].precision, 0.5) and close(report["A"].recall, 2 / 3)
    assert close(report["A"].f1, 0.5714)
    assert close(report["B"].f1, 0.5) and report["C"].f1 == 0.0 and report["C"].support == 1
    assert close(report["accuracy"].f1, 0.5) and report["accuracy"].precision is None
    assert close(report["weighted avg"].f1, 0.4524) and report["weighted avg"].support == 6
    assert close(report["macro avg"].precision, (0.5 + 0.5 + 0.0) / 3)


def test_majority_confusion_ties_and_nulls(spark):
    rows = [("x", "A"), ("x", "B"), ("y", "B"), ("y", "B"), (None, "C"), (None, "A"), (None, "C")]
    df = spark.createDataFrame(rows, "k string, label string")
    conf = {(r.actual, r.predicted): r.row_count
            for r in majority_confusion(df, ["k"], "label").collect()}
    assert conf == {("A", "A"): 1, ("B", "A"): 1, ("B", "B"): 2, ("C", "C"): 2, ("A", "C"): 1}
    best = best_possible_accuracy(df, ["k"], "label").first()
    assert (best.row_count, best.groups) == (7, 3)
    assert math.isclose(best.best_accuracy, 5 / 7) and math.isclose(best.majority_share, 3 / 7)


def test_each_category_is_looked_up_once(spark):
    vocab = Vocabulary(["proto"], {"proto": ["tcp", "udp", None]})
    assert "lambda" not in str(vocab.indicator_array())


def test_evaluation_scores_the_rows_once(spark):
    scored = spark.sparkContext.accumulator(0)

    def guess(proto):
        scored.add(1)
        return "Normal" if proto == "tcp" else "DoS"

    class Guesses:
        def score(self, rows):
            return rows.withColumn("predicted", F.udf(guess)("proto"))

    flows = spark.createDataFrame([("tcp", "Normal"), ("udp", "DoS"), ("udp", "Normal"), ("arp", None)],
                                  "proto string, attack_cat string")
    report = {r["class"]: r for r in evaluate(Guesses(), flows).collect()}
    assert report["DoS"].precision == 0.5 and report["Normal"].support == 2 and report["accuracy"].support == 3
    assert scored.value == 3
