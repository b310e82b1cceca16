"""Detection over topic records, the same code for streams and batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.messages import STATUS_OK, gate, zero_filled
from flowlens.operators.model import ATTACK_SCORE, Detector
from flowlens.schema import NORMAL_CLASS
from flowlens.streaming.sinks import ChangeLog

DETECT_COLUMNS = ["topic_partition", "topic_offset", "event_ts", "flow_id", "status",
                  "predicted", "anomaly"]


def require_same_features(detector: Detector, features: list[str]) -> None:
    """Refuse to score when the detector's feature order differs from the
    configured feature list, which would silently shift every feature."""
    if list(detector.features) != list(features):
        only_model = [f for f in detector.features if f not in features][:5]
        only_list = [f for f in features if f not in detector.features][:5]
        raise ValueError("detector features differ from the feature list: "
                         f"model-only {only_model}, list-only {only_list}")


def detect(records: DataFrame, detector: Detector, features: list[str] | None = None,
           normal: str | None = None) -> DataFrame:
    """Status, predicted class and anomaly flag for every record.

    Records that fail the gate get a zero vector for the forest and a null
    prediction afterwards, so one query serves every status and never stops
    on bad data. The forest is applied per record, statelessly. With the name of
    the ``normal`` class, valid records also get their ``attack_score``.
    """
    features = list(features or detector.features)
    require_same_features(detector, features)
    gated = gate(records, features)
    scored = detector.classify_arrays(gated, zero_filled(F.col("feature_values"), len(features)), normal)
    ok = F.col("status") == STATUS_OK
    predicted = F.when(ok, F.col("predicted"))
    if normal is not None:
        scored = scored.withColumn(ATTACK_SCORE, F.when(ok, F.col(ATTACK_SCORE)))
    return scored.withColumn("predicted", predicted).withColumn(
        "anomaly", F.col("predicted") != F.lit(NORMAL_CLASS))


def detect_above(records: DataFrame, detector: Detector, threshold: float,
                 features: list[str] | None = None) -> DataFrame:
    """As ``detect``, with ``attack_score``; here a valid record is an anomaly
    where its score exceeds ``threshold``, whichever class is the likeliest."""
    scored = detect(records, detector, features, normal=NORMAL_CLASS)
    return scored.withColumn("anomaly", F.col(ATTACK_SCORE) > F.lit(threshold))


def alerts(detected: DataFrame) -> DataFrame:
    """Valid records classed as an attack."""
    return detected.where((F.col("status") == STATUS_OK) & F.col("anomaly")).select(
        "topic_partition", "topic_offset", "event_ts", "flow_id", "predicted")


def rejects(gated: DataFrame) -> DataFrame:
    """Records that fail the gate, with their raw body."""
    return gated.where(F.col("status") != STATUS_OK).select(
        "topic_partition", "topic_offset", "event_ts", "status", "value")


def first_copies(records: DataFrame) -> DataFrame:
    """Per distinct message body: its earliest copy (event time, then lower
    partition, then lower offset) and how many copies exist.

    Bodies are keyed by their SHA-256 digest, so the state holds 32 bytes
    per distinct message instead of the message itself.
    """
    first = F.min(F.struct("event_ts", "topic_partition", "topic_offset")).alias("first")
    return records.groupBy(F.sha2(F.col("value"), 256).alias("digest")).agg(
        first, F.count(F.lit(1)).alias("copies"))


def status_counts(gated: DataFrame) -> DataFrame:
    return gated.groupBy("status").agg(F.count(F.lit(1)).alias("records"))


def anomalies_per_minute(detected: DataFrame, lateness: str = "31 minutes") -> DataFrame:
    """Valid records and predicted attacks per minute of event time. The
    watermark waits ``lateness`` for late records before a minute's state
    may be dropped."""
    ok = detected.where(F.col("status") == STATUS_OK)
    if detected.isStreaming:
        ok = ok.withWatermark("event_ts", lateness)
    return ok.groupBy(F.window("event_ts", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("ok_records"),
        F.count_if(F.col("anomaly")).alias("anomalies")).select(
        F.col("w.start").alias("window_start"), "ok_records", "anomalies")


def latest_verdicts(detected: DataFrame) -> DataFrame:
    """Per flow id, the valid verdict with the latest event time; ties go to
    the higher partition, then the higher offset. Only the ordering key and
    the predicted class enter the aggregation state; the anomaly flag is
    derived from the class afterwards."""
    ok = detected.where((F.col("status") == STATUS_OK) & F.col("flow_id").isNotNull()).select(
        "flow_id", F.struct("event_ts", "topic_partition", "topic_offset", "predicted").alias("v"))
    latest = ok.groupBy("flow_id").agg(F.max("v").alias("v"))
    return latest.select("flow_id", F.struct(
        "v.event_ts", "v.topic_partition", "v.topic_offset", "v.predicted",
        (F.col("v.predicted") != F.lit(NORMAL_CLASS)).alias("anomaly")).alias("v"))


class VerdictTable(ChangeLog):
    """The latest verdict of every flow. Each batch adds the latest of its own
    verdicts; no state is kept between batches, and late or repeated messages
    change nothing that is newer."""

    def append(self, batch: DataFrame, batch_id: int) -> None:
        super().append(latest_verdicts(batch), batch_id)
