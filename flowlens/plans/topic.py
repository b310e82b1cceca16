"""Batch jobs over the topic's records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.messages import STATUS_OK, decode, gate
from flowlens.plans.common import catalog_vocabulary, tables
from flowlens.schema import MESSAGE_NUMBERS

DECODED_COLUMNS = ["topic_partition", "topic_offset", "event_ts", "malformed", "flow_id",
                   *[n for n, _ in MESSAGE_NUMBERS], "feature_keys"]


def decode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's body decoded into flow id, passthrough numbers and the
    count of catalog features present."""
    t = tables(spark, data_dir)
    return decode(t.topic_records(), catalog_vocabulary(t).features).select(*DECODED_COLUMNS)


def feature_gate_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's status and number of absent catalog keys."""
    t = tables(spark, data_dir)
    return gate(t.topic_records(), catalog_vocabulary(t).features).select(
        "topic_partition", "topic_offset", "status", "missing")


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered feature array of every valid record."""
    t = tables(spark, data_dir)
    gated = gate(t.topic_records(), catalog_vocabulary(t).features)
    return gated.where(F.col("status") == STATUS_OK).select(
        "topic_partition", "topic_offset", "flow_id", F.col("feature_values").alias("features"))
