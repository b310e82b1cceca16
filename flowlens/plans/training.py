"""Feature, training and evaluation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.split import is_test_side, side
from flowlens.operators.features import Vocabulary, vocabulary_table
from flowlens.operators.metrics import (classification_report as report_from,
                                        confusion_counts as confusion_of,
                                        majority_confusion)
from flowlens.operators.model import Detector, train_detector
from flowlens.operators.recent import recent_counts
from flowlens.plans.cleaning import clean
from flowlens.plans.common import (DETECTOR, FOREST_AS_GIVEN, RETRAINED, catalog_vocabulary,
                                   input_tag, measurements, saved_detector,
                                   tables, write_table)
from flowlens.plans.profiling import profile
from flowlens.schema import CATEGORICAL, KEY, LABEL
from flowlens.session import mark_complete, write_tag
from flowlens.tables import FlowTables
from flowlens.functions.frames import small_frame


def onehot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-hot vocabulary of proto, service and state fitted on the
    training flows, saved for later jobs."""
    t = tables(spark, data_dir)
    return write_table(vocabulary_table(t.train_flows(), CATEGORICAL), t.workspace.fresh("tables", "vocabulary"))


def onehot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog positions of each test flow's proto, service and state; null
    for values outside the catalog."""
    t = tables(spark, data_dir)
    vocab = catalog_vocabulary(t)
    return t.test_flows().select(
        KEY, *[vocab.position_expr(c).alias(f"{c}_position") for c in CATEGORICAL])


def feature_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector's configured features against the vocabulary fitted on
    the training flows: which names each side has and at what position."""
    t = tables(spark, data_dir)
    catalog = t.feature_catalog().select("feature", F.col("position").alias("catalog_position"))
    fitted = vocabulary_table(t.train_flows(), CATEGORICAL).select(
        "feature", F.col("position").alias("vocabulary_position"))
    both = catalog.join(fitted, "feature", "full")
    status = (F.when(F.col("catalog_position").isNotNull() & F.col("vocabulary_position").isNotNull(),
                     F.lit("both"))
              .when(F.col("catalog_position").isNotNull(), F.lit("catalog_only"))
              .otherwise(F.lit("vocabulary_only")))
    same = F.coalesce(F.col("catalog_position") == F.col("vocabulary_position"), F.lit(False))
    return both.select("feature", F.col("catalog_position").cast("int"),
                       F.col("vocabulary_position").cast("int"), status.alias("status"),
                       same.alias("same_position"))


def derive_connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two connection counts of every training flow, worked out from the flows
    alone: how many of the last 100 have its service and source, or its target.
    Captures recorded without these columns can be completed in this way."""
    return recent_counts(tables(spark, data_dir).train_flows(), KEY, "stime",
                         {"ct_srv_src": ["service", "srcip"], "ct_dst_ltm": ["dstip"]})


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training flow as its indicator array and attack class."""
    t = tables(spark, data_dir)
    df = t.train_flows()
    vocab = Vocabulary.fit(df, CATEGORICAL)
    return df.select(KEY, vocab.indicator_array().alias("features"), LABEL)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side (train or test) of every training flow, from its id."""
    return tables(spark, data_dir).train_flows().select(KEY, side(KEY).alias("side"))


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each attack class on both sides of the split."""
    df = tables(spark, data_dir).train_flows()
    test = is_test_side(KEY)
    return df.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~test).alias("train_rows"),
        F.count_if(test).alias("test_rows")).select(
        LABEL, "total_rows", "train_rows", "test_rows",
        (F.col("test_rows") / F.col("total_rows")).alias("test_share"))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """True against predicted class for the majority-per-combination
    predictor over the training flows."""
    df = tables(spark, data_dir).train_flows()
    return majority_confusion(df, list(CATEGORICAL), LABEL)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class report of the majority-per-combination predictor."""
    df = tables(spark, data_dir).train_flows()
    return report_from(majority_confusion(df, list(CATEGORICAL), LABEL))


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    test = is_test_side(KEY)
    return df.where(~test), df.where(test)


def evaluate(detector: Detector, rows: DataFrame) -> DataFrame:
    """Classification report of ``detector`` on labelled ``rows``.

    The rows are scored once: the report is made from the counted pairs of classes.
    """
    scored = detector.score(rows.where(F.col(LABEL).isNotNull()))
    counts = confusion_of(scored, F.col(LABEL), F.col("predicted"))
    return report_from(small_frame(rows.sparkSession, [tuple(r) for r in counts.collect()],
                                   "actual string, predicted string, row_count bigint"))


def run_clean_profile_train(t: FlowTables) -> tuple[DataFrame, str]:
    """The whole training job; returns the hold-out report and the folder
    of the saved detector.

    Cleans and profiles the training flows (tables written under the run
    folder), splits the cleaned rows 80/20 by id, encodes proto, service and
    state with the catalog's vocabulary, fits a 100-tree forest on the
    training side, reports on the hold-out side and saves the detector with
    its feature order, classes and feature importances.
    """
    tag = input_tag(t, ["train_flows", "feature_catalog"])
    run = t.workspace.fresh("runs", "train")
    cleaned = clean(t, run)
    profile(cleaned, run)
    train_side, test_side = _split(cleaned)
    detector = train_detector(train_side, catalog_vocabulary(t), LABEL, KEY)
    folder = t.workspace.fresh("models", DETECTOR)
    detector.save(t.spark, folder, tag)
    write_table(detector.importances(t.spark), f"{run}/feature_importance")
    report = write_table(evaluate(detector, test_side), f"{run}/report")
    write_tag(t.spark, run, tag)
    mark_complete(t.spark, run)
    return report, folder


def cleaned_flows(t: FlowTables) -> DataFrame:
    """The cleaned training flows that the last training job on the current inputs
    wrote and learned from; cleaned now if there are none."""
    run = t.workspace.latest_complete("runs", "train", tag=input_tag(t, ["train_flows", "feature_catalog"]))
    if run is None:
        return clean(t, t.workspace.fresh("runs", "retrain"))
    return t.spark.read.parquet(f"{run}/cleaned")


def clean_profile_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out classification report of the full training job."""
    return run_clean_profile_train(tables(spark, data_dir))[0]


def detector(t: FlowTables) -> Detector:
    """The detector the training job saved from the current inputs,
    training it first when there is none."""
    return saved_detector(t, DETECTOR, ["train_flows", "feature_catalog"],
                          lambda tt: run_clean_profile_train(tt)[1])


def fit_forest_as_given(t: FlowTables) -> tuple[Detector, str, DataFrame]:
    """Fit the forest on the training side of the flows as stored, with the
    vocabulary fitted on that side, and save it. Returns the detector, its
    folder and the hold-out side."""
    tag = input_tag(t, ["train_flows"])
    train_side, test_side = _split(t.train_flows())
    vocab = Vocabulary.fit(train_side, CATEGORICAL)
    fitted = train_detector(train_side, vocab, LABEL, KEY)
    folder = t.workspace.fresh("models", FOREST_AS_GIVEN)
    fitted.save(t.spark, folder, tag)
    write_table(fitted.importances(t.spark), f"{folder}/importance")
    return fitted, folder, test_side


def forest_as_given(t: FlowTables) -> Detector:
    return saved_detector(t, FOREST_AS_GIVEN, ["train_flows"],
                          lambda tt: fit_forest_as_given(tt)[1])


def train_evaluate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out report of the forest trained on the flows as stored."""
    fitted, _, test_side = fit_forest_as_given(tables(spark, data_dir))
    return evaluate(fitted, test_side)


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the forest; one row per tree with its size and depth."""
    fitted, folder, _ = fit_forest_as_given(tables(spark, data_dir))
    trees = fitted.forest_model.trees
    return small_frame(spark, 
        [(i, tree.numNodes, tree.depth, folder) for i, tree in enumerate(trees)],
        "tree int, num_nodes int, depth int, model_path string")


def predict_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved forest's class for every training flow beside the true one."""
    t = tables(spark, data_dir)
    scored = forest_as_given(t).score(t.train_flows())
    return scored.select(KEY, LABEL, "predicted")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each feature of the saved forest."""
    return forest_as_given(tables(spark, data_dir)).importances(spark)


def save_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a fitted detector, load it back as a later job would, and score
    the training flows with both: ``(id, predicted, reloaded_predicted)``."""
    t = tables(spark, data_dir)
    fitted, folder, _ = fit_forest_as_given(t)
    reloaded = Detector.load(spark, folder)
    first = fitted.score(t.train_flows().select(KEY, *CATEGORICAL))
    both = reloaded.score(first.withColumnRenamed("predicted", "original"))
    return both.select(KEY, F.col("original").alias("predicted"),
                       F.col("predicted").alias("reloaded_predicted"))


def train_forest_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out report of a forest that also sees every measurement."""
    t = tables(spark, data_dir)
    df = t.train_flows()
    train_side, test_side = _split(df)
    vocab = Vocabulary.fit(train_side, CATEGORICAL)
    fitted = train_detector(train_side, vocab, LABEL, KEY, numeric_columns=measurements(df))
    return evaluate(fitted, test_side)


def retrain_with_new_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of the current detector and of one retrained with the labelled
    test flows added, on the same unseen flows.

    The retrained detector learns from the cleaned training side and the new
    flows' training side. It is saved under a name of its own, so the current
    one stays in use until someone replaces it.
    """
    t = tables(spark, data_dir)
    current = detector(t)
    columns = [KEY, *CATEGORICAL, LABEL]
    known, _ = _split(cleaned_flows(t))
    added, unseen = _split(t.test_flows().where(F.col(LABEL).isNotNull()))
    rows = known.select(columns).unionByName(added.select(columns))
    retrained = train_detector(rows, Vocabulary.fit(rows, CATEGORICAL), LABEL, KEY)
    retrained.save(spark, t.workspace.fresh("models", RETRAINED),
                   input_tag(t, ["train_flows", "test_flows", "feature_catalog"]))
    reports = [evaluate(model, unseen).select(F.lit(name).alias("model"), "*")
               for name, model in (("current", current), ("retrained", retrained))]
    return reports[0].unionByName(reports[1])
