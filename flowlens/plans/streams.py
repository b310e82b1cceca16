"""Streaming jobs over the topic records of a dataset folder.

Each job reads the stored record table as a file stream, processes all
available records and returns the table its sink wrote. With ``output``, a
folder that lasts, the job goes on where its last run stopped and adds to the
same table; without it, the run has a table and a checkpoint of its own. With
``source`` it reads another topic, such as one in Kafka.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.messages import STATUS_OK, decode, gate
from flowlens.operators.metrics import daily_quality
from flowlens.plans.common import catalog_vocabulary, tables, write_table
from flowlens.plans.scoring import alert_threshold
from flowlens.plans.topic import DECODED_COLUMNS
from flowlens.plans.training import detector
from flowlens.schema import NORMAL_CLASS
from flowlens.session import path_exists
from flowlens.sources.csv_export import DATA_FILE_PREFIX, parse_lines, parsed_rows, read_lines
from flowlens.sources.topic import TopicSink, TopicSource, table_source
from flowlens.streaming import detect as ops
from flowlens.streaming.publish import ExportPublisher, export_file_stream
from flowlens.streaming.sinks import ChangeLog, run_to_table, start_table, take_messages
from flowlens.tables import FlowTables

DEFAULT_MAX_MESSAGES = 100


def _records(t: FlowTables, source: TopicSource | None = None) -> DataFrame:
    return (source or table_source(t.path("topic_records"))).stream(t.spark)


def _folders(t: FlowTables, name: str, output: str | None = None) -> tuple[str, str]:
    run = output or t.workspace.fresh("streams", name)
    return f"{run}/table", f"{run}/checkpoint"


def detect_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                  source: TopicSource | None = None) -> DataFrame:
    """Status, predicted class and anomaly flag of every record, written
    exactly once to a table partitioned by status."""
    t = tables(spark, data_dir)
    model = detector(t)
    detected = ops.detect(_records(t, source), model, catalog_vocabulary(t).features)
    path, checkpoint = _folders(t, "detect", output)
    out = run_to_table(detected.select(*ops.DETECT_COLUMNS), path, checkpoint, ["status"])
    return out.select(*ops.DETECT_COLUMNS)


def apply_alert_threshold(spark: SparkSession, data_dir: str, output: str | None = None,
                          source: TopicSource | None = None) -> DataFrame:
    """Live detection that raises an alert where a message's attack score exceeds
    the threshold saved by ``choose_alert_threshold``, written exactly once."""
    t = tables(spark, data_dir)
    detected = ops.detect_above(_records(t, source), detector(t), alert_threshold(t), catalog_vocabulary(t).features)
    columns = ["topic_partition", "topic_offset", "event_ts", "flow_id", "status", "attack_score", "anomaly"]
    return run_to_table(detected.select(*columns), *_folders(t, "detect_above", output)).select(*columns)


def detect_arrivals(spark: SparkSession, data_dir: str, output: str, source: TopicSource) -> DataFrame:
    """One run of scheduled detection: score what arrived since the last run,
    add it to the table in ``output`` with the number of the run, and end.

    A run that finds nothing new adds nothing, and rows of earlier runs stay
    as they are. Returns the whole table.
    """
    t = tables(spark, data_dir)
    path, checkpoint = _folders(t, "arrivals", output)
    run = 1
    if path_exists(spark, f"{path}/_spark_metadata"):
        run += spark.read.schema("run int").parquet(path).agg(F.max("run")).first()[0] or 0
    detected = ops.detect(source.stream(spark), detector(t), catalog_vocabulary(t).features)
    columns = [*ops.DETECT_COLUMNS[:3], "run", *ops.DETECT_COLUMNS[3:]]
    return run_to_table(detected.withColumn("run", F.lit(run)).select(*columns), path, checkpoint)


def detect_stream_capped(spark: SparkSession, data_dir: str,
                         max_messages: int = DEFAULT_MAX_MESSAGES,
                         output: str | None = None, source: TopicSource | None = None) -> DataFrame:
    """Detection over at most ``max_messages`` records, rejected ones
    included, with a checkpoint of its own."""
    t = tables(spark, data_dir)
    model = detector(t)
    features = catalog_vocabulary(t).features
    columns = ["topic_partition", "topic_offset", "flow_id", "status", "predicted", "anomaly"]
    path, checkpoint = _folders(t, "detect_capped", output)
    taken = take_messages(_records(t, source), max_messages,
                          lambda records: ops.detect(records, model, features).select(*columns), path, checkpoint)
    return write_table(taken, f"{path}_by_status", ["status"]).select(*columns) if output is None else taken


def stream_decode(spark: SparkSession, data_dir: str, output: str | None = None,
                  source: TopicSource | None = None) -> DataFrame:
    """Decoded fields of every streamed record."""
    t = tables(spark, data_dir)
    decoded = decode(_records(t, source), catalog_vocabulary(t).features).select(*DECODED_COLUMNS)
    path, checkpoint = _folders(t, "decode", output)
    return run_to_table(decoded, path, checkpoint).select(*DECODED_COLUMNS)


def stream_feature_gate(spark: SparkSession, data_dir: str, output: str | None = None,
                        source: TopicSource | None = None) -> DataFrame:
    """Status and absent-key count of every streamed record."""
    t = tables(spark, data_dir)
    columns = ["topic_partition", "topic_offset", "status", "missing"]
    gated = gate(_records(t, source), catalog_vocabulary(t).features).select(*columns)
    path, checkpoint = _folders(t, "gate", output)
    return run_to_table(gated, path, checkpoint).select(*columns)


def stream_limit(spark: SparkSession, data_dir: str,
                 max_messages: int = DEFAULT_MAX_MESSAGES,
                         output: str | None = None, source: TopicSource | None = None) -> DataFrame:
    """At most ``max_messages`` records, whatever their content."""
    t = tables(spark, data_dir)
    path, checkpoint = _folders(t, "limit", output)
    return take_messages(_records(t, source), max_messages,
                         lambda records: records.select("topic_partition", "topic_offset"), path, checkpoint)


def stream_predict(spark: SparkSession, data_dir: str, output: str | None = None,
                   source: TopicSource | None = None) -> DataFrame:
    """Predicted class of every valid streamed record."""
    t = tables(spark, data_dir)
    detected = ops.detect(_records(t, source), detector(t), catalog_vocabulary(t).features)
    columns = ["topic_partition", "topic_offset", "flow_id", "predicted"]
    valid = detected.where(F.col("status") == STATUS_OK).select(*columns)
    path, checkpoint = _folders(t, "predict", output)
    return run_to_table(valid, path, checkpoint).select(*columns)


def stream_flag_anomalies(spark: SparkSession, data_dir: str, output: str | None = None,
                          source: TopicSource | None = None) -> DataFrame:
    """Alert feed: valid records the detector classes as attacks."""
    t = tables(spark, data_dir)
    detected = ops.detect(_records(t, source), detector(t), catalog_vocabulary(t).features)
    path, checkpoint = _folders(t, "alerts", output)
    return run_to_table(ops.alerts(detected), path, checkpoint)


def stream_quarantine_rejects(spark: SparkSession, data_dir: str, output: str | None = None,
                              source: TopicSource | None = None) -> DataFrame:
    """Records that fail the gate with their raw bodies, partitioned by
    status."""
    t = tables(spark, data_dir)
    gated = gate(_records(t, source), catalog_vocabulary(t).features)
    columns = ["topic_partition", "topic_offset", "event_ts", "status", "value"]
    path, checkpoint = _folders(t, "quarantine", output)
    return run_to_table(ops.rejects(gated), path, checkpoint, ["status"]).select(*columns)


def stream_status_counts(spark: SparkSession, data_dir: str, output: str | None = None,
                         source: TopicSource | None = None) -> DataFrame:
    """Running record counts per status; the final counts."""
    t = tables(spark, data_dir)
    gated = gate(_records(t, source), catalog_vocabulary(t).features)
    path, checkpoint = _folders(t, "status_counts", output)
    return ChangeLog(path, ["status"]).run(ops.status_counts(gated), checkpoint)


def stream_dedupe_redeliveries(spark: SparkSession, data_dir: str, output: str | None = None,
                               source: TopicSource | None = None) -> DataFrame:
    """One row per distinct message body: its first copy and copy count."""
    t = tables(spark, data_dir)
    path, checkpoint = _folders(t, "dedupe", output)
    current = ChangeLog(path, ["digest"]).run(ops.first_copies(_records(t, source)), checkpoint)
    return current.select("first.topic_partition", "first.topic_offset", "first.event_ts",
                          "copies")


def stream_anomalies_per_minute(spark: SparkSession, data_dir: str, output: str | None = None,
                                source: TopicSource | None = None) -> DataFrame:
    """Valid records and predicted attacks per event-time minute."""
    t = tables(spark, data_dir)
    detected = ops.detect(_records(t, source), detector(t), catalog_vocabulary(t).features)
    path, checkpoint = _folders(t, "per_minute", output)
    return ChangeLog(path, ["window_start"]).run(ops.anomalies_per_minute(detected), checkpoint)


def upsert_flow_verdicts(spark: SparkSession, data_dir: str, output: str | None = None,
                         source: TopicSource | None = None) -> DataFrame:
    """The latest valid verdict of every flow id."""
    t = tables(spark, data_dir)
    detected = ops.detect(_records(t, source), detector(t), catalog_vocabulary(t).features)
    path, checkpoint = _folders(t, "verdicts", output)
    current = ops.VerdictTable(path, ["flow_id"], "v").run(detected, checkpoint, "append")
    return current.select("flow_id", "v.event_ts", "v.topic_partition", "v.topic_offset",
                          "v.predicted", "v.anomaly")


def resume_detect_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection that is stopped after its first batch and started again from
    its checkpoint; the table is that of an uninterrupted run."""
    t = tables(spark, data_dir)
    run = t.workspace.fresh("streams", "resume")
    write_table(t.topic_records(), f"{run}/records", ["topic_partition"])
    source = TopicSource(kind="files", folder=f"{run}/records", max_files_per_trigger=1)
    model, features = detector(t), catalog_vocabulary(t).features
    path, checkpoint = _folders(t, "resume", run)

    def start(every: str | None = None):
        detected = ops.detect(source.stream(spark), model, features)
        return start_table(detected.select(*ops.DETECT_COLUMNS), path, checkpoint, ["status"], every=every)

    stop_after_first_batch(start)
    start().awaitTermination()
    return spark.read.parquet(path).select(*ops.DETECT_COLUMNS)


def stop_after_first_batch(start) -> None:
    """Start a stream and stop it as soon as a batch is done. The next batch would
    begin an hour later, so there is always input left."""
    query = start(every="1 hour")
    while query.isActive and not any(p.numInputRows for p in query.recentProgress):
        time.sleep(0.2)
    query.stop()
    if query.exception() is not None:
        raise query.exception()


def _publisher(t: FlowTables, folder: str, output: str, sink: TopicSink | None):
    """A function that starts or goes on publishing the part files of ``folder``: file
    by file at a fixed interval, or all that are there."""
    publisher = ExportPublisher(catalog_vocabulary(t), sink or TopicSink(folder=f"{output}/topic"), f"{output}/quarantine")

    def start(every: str | None = None):
        lines = export_file_stream(t.spark, folder, max_files_per_trigger=1 if every else None)
        return publisher.start(lines, f"{output}/checkpoint", every=every)

    return start


def _published(t: FlowTables, output: str) -> DataFrame:
    records = t.spark.read.option("recursiveFileLookup", "true").parquet(f"{output}/topic")
    return records.select("id", F.col("value").cast("string").alias("value"))


def publish_export_folder(spark: SparkSession, data_dir: str, folder: str, output: str | None = None,
                          sink: TopicSink | None = None, interrupted: bool = False) -> DataFrame | None:
    """Publish the part files that are in ``folder`` and not yet on the topic.

    With ``output``, a folder that lasts, a later run goes on where the last one
    stopped. ``interrupted`` stops the job after its first file and starts it
    again, as an operator would. Returns ``(id, value)`` of all messages on the
    topic, or nothing where ``sink`` is a broker.
    """
    t = tables(spark, data_dir)
    output = output or t.workspace.fresh("streams", "publish_export")
    start = _publisher(t, folder, output, sink)
    if interrupted:
        stop_after_first_batch(start)
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return _published(t, output) if sink is None else None


def live_quality(spark: SparkSession, data_dir: str, folder: str, output: str | None = None) -> DataFrame:
    """Quality of the live detector by day: its verdicts on the flows published
    from ``folder`` against the classes that the export holds."""
    t = tables(spark, data_dir)
    output = output or t.workspace.fresh("streams", "live_quality")
    verdicts = detect_published_export(spark, data_dir, folder, output)
    lines = read_lines(spark, folder, f"{DATA_FILE_PREFIX}*")
    return daily_quality(verdicts, parsed_rows(parse_lines(lines)), NORMAL_CLASS)


def detect_published_export(spark: SparkSession, data_dir: str, folder: str, output: str | None = None,
                            sink: TopicSink | None = None, source: TopicSource | None = None) -> DataFrame:
    """The live path from end to end: publish the part files of ``folder`` and
    classify every message as it is read back from the topic.

    ``sink`` and ``source`` may name a broker; by default the topic is a folder.
    With ``output``, both jobs go on where they stopped, and each flow is
    published and classified once.
    """
    t = tables(spark, data_dir)
    output = output or t.workspace.fresh("streams", "replay_export")
    publish_export_folder(spark, data_dir, folder, f"{output}/publish", sink)
    return detect_stream(spark, data_dir, f"{output}/detect", source or TopicSink(folder=f"{output}/publish/topic").source()).select(
        "flow_id", "status", "predicted", "anomaly")
