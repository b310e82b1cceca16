import datetime
import time

import pytest
from pyspark.sql import functions as F

from flowlens.operators.features import Vocabulary
from flowlens.operators.messages import indicator_message
from flowlens.operators.model import train_detector
from flowlens.sources.topic import TopicSink, TopicSource, table_source
from flowlens.streaming import detect as ops
from flowlens.streaming.sinks import ChangeLog, run_to_table, start_table, take_messages


@pytest.fixture(scope="module")
def detector(spark):
    rows = [(i, ["tcp", "udp", "arp"][i % 3], ["-", "dns"][i % 2], "FIN",
             ["Normal", "DoS", "Generic"][i % 3]) for i in range(600)]
    flows = spark.createDataFrame(rows, "id long, proto string, service string, state string, "
                                        "attack_cat string")
    vocab = Vocabulary.fit(flows, ["proto", "service", "state"])
    return train_detector(flows, vocab, "attack_cat", "id", trees=10)


def _stage(spark, detector, folder):
    """Write topic record files, one per partition: encoded flows plus
    redeliveries and bad bodies made up for the test."""
    flows = spark.createDataFrame(
        [(i, ["tcp", "udp", "arp", "new"][i % 4], ["-", "dns"][i % 2], "FIN", 1.0) for i in range(40)],
        "id long, proto string, service string, state string, dur double")
    messages = indicator_message(flows, detector.vocabulary, "id", ["dur"]).collect()
    bodies = [m.value.encode() for m in messages] + [b"{oops", b"[1]", b'{"id": 1}',
                                                     messages[0].value.encode()]
    rows = [("flow-features", i % 4, i, f"2026-03-02 00:{i % 60:02d}:00", b) for i, b in enumerate(bodies)]
    records = spark.createDataFrame(rows, "topic string, topic_partition int, topic_offset long, "
                                          "event_ts string, value binary").withColumn(
        "event_ts", F.col("event_ts").cast("timestamp"))
    for p in range(4):
        records.where(F.col("topic_partition") == p).coalesce(1).write.parquet(f"{folder}/p{p}")
    return records


def _source(folder):
    return TopicSource(kind="files", folder=folder, glob="*.parquet", max_files_per_trigger=1,
                       options={"recursiveFileLookup": "true"})


def test_stream_detection_equals_batch(spark, detector, tmp_path):
    folder = str(tmp_path / "records")
    records = _stage(spark, detector, folder)
    stream = ops.detect(_source(folder).stream(spark), detector).select(*ops.DETECT_COLUMNS)
    out = run_to_table(stream, str(tmp_path / "out"), str(tmp_path / "ck"), ["status"])
    batch = ops.detect(records, detector).select(*ops.DETECT_COLUMNS)
    key = lambda r: (r.topic_partition, r.topic_offset)
    got = sorted([(key(r), r.status, r.predicted) for r in out.collect()])
    want = sorted([(key(r), r.status, r.predicted) for r in batch.collect()])
    assert got == want
    statuses = {s for _, s, _ in got}
    assert statuses == {"ok", "malformed", "missing_features"}


def test_restart_adds_no_duplicates(spark, detector, tmp_path):
    folder = str(tmp_path / "records")
    records = _stage(spark, detector, folder)
    path, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream = lambda: ops.detect(_source(folder).stream(spark), detector).select(*ops.DETECT_COLUMNS)
    first = start_table(stream(), path, ck, ["status"])
    while first.isActive and first.lastProgress is None:
        time.sleep(0.1)
    first.stop()
    second = start_table(stream(), path, ck, ["status"])
    second.awaitTermination()
    out = spark.read.parquet(path)
    assert out.count() == records.count()
    assert out.select("topic_partition", "topic_offset").distinct().count() == records.count()


def test_taking_messages_leaves_later_files_unread(spark, detector, tmp_path):
    folder = str(tmp_path / "records")
    _stage(spark, detector, folder)
    # The last file is deliberately broken: reading it would fail the stream.
    (tmp_path / "records" / "p9").mkdir()
    (tmp_path / "records" / "p9" / "z.parquet").write_bytes(b"not a table")
    out = take_messages(_source(folder).stream(spark), 15, lambda r: r.select("topic_partition", "topic_offset"),
                        str(tmp_path / "out"), str(tmp_path / "ck"))
    assert out.count() == 15 and out.distinct().count() == 15


def test_a_table_may_be_one_file_or_a_folder(spark, detector, tmp_path):
    records = _stage(spark, detector, str(tmp_path / "records"))
    one, many = tmp_path / "one.parquet", tmp_path / "many.parquet"
    records.coalesce(1).write.parquet(str(tmp_path / "single"))
    next((tmp_path / "single").glob("part-*.parquet")).rename(one)
    records.repartition(3).write.parquet(str(many))
    counts = [run_to_table(table_source(str(path), 1).stream(spark), str(tmp_path / f"{path.name}-out"),
                           str(tmp_path / f"{path.name}-ck")).count() for path in (one, many)]
    assert counts == [records.count()] * 2


def test_published_batches_can_be_replayed(spark, tmp_path):
    sink = TopicSink(kind="files", folder=str(tmp_path / "topic"))
    messages = spark.createDataFrame([("a",), ("b",)], "value string")
    for batch_id in (0, 1, 1, 0):
        sink.publish_batch(messages, batch_id)
    assert spark.read.parquet(sink.folder).count() == 4


def test_verdicts_keep_the_latest_message_whatever_the_order(spark, tmp_path):
    verdict = "status string, flow_id long, event_ts timestamp, topic_partition int, topic_offset long, predicted string"
    batch = lambda rows: spark.createDataFrame([("ok", *r) for r in rows], verdict)
    t = lambda second: datetime.datetime(2026, 3, 2, 0, 0, second)
    table = ops.VerdictTable(str(tmp_path / "verdicts"), ["flow_id"], "v")
    table.append(batch([(1, t(5), 0, 7, "DoS"), (2, t(5), 1, 1, "Normal"), (1, t(4), 3, 9, "Worms")]), 0)
    table.append(batch([(1, t(3), 0, 8, "Normal"), (2, t(5), 1, 4, "Generic"), (3, t(1), 0, 9, "Normal")]), 1)
    once = sorted(table.current(spark).collect())
    table.append(batch([(1, t(3), 0, 8, "Normal"), (2, t(5), 1, 4, "Generic"), (3, t(1), 0, 9, "Normal")]), 1)
    assert sorted(table.current(spark).collect()) == once
    assert [(r.flow_id, r.v.predicted, r.v.anomaly) for r in once] == [
        (1, "DoS", True), (2, "Generic", True), (3, "Normal", False)]


def test_change_log_keeps_latest_counts(spark, detector, tmp_path):
    folder = str(tmp_path / "records")
    records = _stage(spark, detector, folder)
    from flowlens.operators.messages import gate
    gated = gate(_source(folder).stream(spark), detector.features)
    counts = ChangeLog(str(tmp_path / "log"), ["status"]).run(ops.status_counts(gated),
                                                               str(tmp_path / "ck"))
    got = {r.status: r.records for r in counts.collect()}
    want = {r.status: r["count"] for r in gate(records, detector.features).groupBy("status").count().collect()}
    assert got == want
    dedupe = ChangeLog(str(tmp_path / "log2"), ["digest"]).run(
        ops.first_copies(_source(folder).stream(spark)), str(tmp_path / "ck2"))
    assert dedupe.count() == records.select("value").distinct().count()
    assert dedupe.agg(F.sum("copies")).first()[0] == records.count()
