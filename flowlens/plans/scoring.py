"""Batch scoring of flows with the saved detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.incidents import incidents, slot_counts
from flowlens.operators.model import ATTACK_SCORE
from flowlens.operators.thresholds import alert_thresholds
from flowlens.operators.unusual import NormalTraffic, learn_normal_traffic
from flowlens.plans.common import ALERT_THRESHOLD, NORMAL_TRAFFIC, input_tag, measurements, tables, write_table
from flowlens.plans.export import parse_export
from flowlens.plans.training import detector, evaluate
from flowlens.schema import KEY, LABEL, NORMAL_CLASS
from flowlens.session import mark_complete, write_tag
from flowlens.sources.csv_export import parsed_rows, rejected_lines
from flowlens.tables import FlowTables


def anomaly_flag(predicted: str = "predicted") -> F.Column:
    """True where the predicted class is not the normal class."""
    return F.col(predicted) != F.lit(NORMAL_CLASS)


def scored_test_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test flow with its predicted class and anomaly flag; flows are
    never cleaned, de-duplicated or filtered, since odd flows may be the
    attacks."""
    t = tables(spark, data_dir)
    flows = t.test_flows().drop(LABEL, "label")
    return detector(t).score(flows).withColumn("anomaly", anomaly_flag())


def score_test_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, predicted, anomaly)`` for every test flow."""
    return scored_test_flows(spark, data_dir).select(KEY, "predicted", "anomaly")


def evaluate_test_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of the saved detector on labelled test flows."""
    t = tables(spark, data_dir)
    return evaluate(detector(t), t.test_flows())


_THRESHOLD_INPUTS = ["train_flows", "test_flows", "feature_catalog"]


def choose_alert_threshold(spark: SparkSession, data_dir: str, max_false_alarms: float = 0.01) -> DataFrame:
    """What the saved detector catches on the labelled test flows, and how many
    false alarms it raises, at every alert threshold in percent.

    The lowest threshold with at most ``max_false_alarms`` is marked. The table is
    saved, and live detection takes the threshold from the newest one.
    """
    t = tables(spark, data_dir)
    flows = t.test_flows().where(F.col(LABEL).isNotNull())
    scored = detector(t).score(flows, normal=NORMAL_CLASS)
    found = alert_thresholds(scored, F.col(ATTACK_SCORE), F.col(LABEL) != NORMAL_CLASS, max_false_alarms)
    folder = t.workspace.fresh("models", ALERT_THRESHOLD)
    saved = write_table(found.coalesce(1), f"{folder}/thresholds")
    write_tag(spark, folder, input_tag(t, _THRESHOLD_INPUTS))
    mark_complete(spark, folder)
    return saved


def alert_threshold(t: FlowTables) -> float:
    """The threshold chosen last for the current inputs, between 0 and 1;
    chosen now if there is none."""
    folder = t.workspace.latest_complete("models", ALERT_THRESHOLD, tag=input_tag(t, _THRESHOLD_INPUTS))
    found = (choose_alert_threshold(t.spark, t.data_dir) if folder is None
             else t.spark.read.parquet(f"{folder}/thresholds"))
    return found.where("chosen").first()["threshold_pct"] / 100


def anomalies_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows and flagged flows per source address of the test flows."""
    scored = scored_test_flows(spark, data_dir)
    return scored.groupBy("srcip").agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(F.col("anomaly")).alias("anomalies")).select(
        "srcip", "flows", "anomalies", (F.col("anomalies") / F.col("flows")).alias("anomaly_share"))


def attack_incidents(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Flagged test flows grouped into incidents: a source's flows with no
    pause of more than ``gap_minutes`` between them."""
    flagged = scored_test_flows(spark, data_dir).where("anomaly").select(
        KEY, "srcip", "dstip", "stime", "predicted")
    run = tables(spark, data_dir).workspace.fresh("runs", "incidents")
    return incidents(write_table(slot_counts(flagged, gap_minutes), f"{run}/slots"), gap_minutes)


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many test flows the detector puts in each class."""
    scored = scored_test_flows(spark, data_dir)
    total = tables(spark, data_dir).test_flows().count()
    return scored.groupBy("predicted").agg(F.count(F.lit(1)).alias("flows")).select(
        "predicted", "flows", (F.col("flows") / F.lit(total)).alias("share"),
        (F.col("predicted") != F.lit(NORMAL_CLASS)).alias("anomaly"))


def normal_traffic(t: FlowTables) -> NormalTraffic:
    """The description of normal flows learned from the current training flows
    and saved, learning it first when there is none."""
    tag = input_tag(t, ["train_flows"])
    folder = t.workspace.latest_complete("models", NORMAL_TRAFFIC, tag=tag)
    if folder is None:
        flows = t.train_flows()
        columns = measurements(flows)
        model = learn_normal_traffic(flows.where(F.col(LABEL) == NORMAL_CLASS).select(*columns), columns)
        folder = model.save(t.spark, t.workspace.fresh("models", NORMAL_TRAFFIC), tag)
    return NormalTraffic.load(t.spark, folder)


def flag_unusual_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every test flow is from normal traffic, and whether it is further
    than all but 1% of normal flows. No knowledge of attacks is used."""
    t = tables(spark, data_dir)
    return normal_traffic(t).score(t.test_flows(), [KEY])


def score_export_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed rows of the CSV export with predicted class and anomaly
    flag; lines that do not parse are written to a quarantine table."""
    t = tables(spark, data_dir)
    run = t.workspace.fresh("runs", "score_export")
    parsed = parse_export(t, run)
    write_table(rejected_lines(parsed), f"{run}/quarantine")
    rows = parsed_rows(parsed)
    scored = detector(t).score(rows).withColumn("anomaly", anomaly_flag())
    return scored.select("file_name", "line_no", KEY, "predicted", "anomaly")
