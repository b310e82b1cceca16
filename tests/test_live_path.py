"""Publishing, limits and logs across stops, repeats and restarts."""

import pytest
from pyspark.sql import functions as F

from flowlens.operators.features import Vocabulary
from flowlens.plans.streams import publish_export_folder, stop_after_first_batch
from flowlens.sources.topic import TopicSink
from flowlens.streaming.publish import ExportPublisher, export_file_stream
from flowlens.streaming.sinks import ChangeLog, run_to_table, take_messages


def test_published_messages_have_places_and_are_read_once(spark, tmp_path):
    sink = TopicSink(folder=str(tmp_path / "topic"))
    batch = lambda low, high: spark.range(low, high).select("id", F.col("id").cast("string").alias("value")).repartition(9)
    read = lambda: run_to_table(sink.source().stream(spark), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    first = sink.publish(batch(0, 50), keep=("id",))
    assert first.where("id = cast(value as string)").count() == 50
    assert read().count() == 50
    sink.publish_batch(batch(0, 50), 0)  # the same batch again, as after a failure
    sink.publish_batch(batch(50, 80), 1)
    got = read().collect()
    assert sorted(int(r.value) for r in got) == list(range(80))
    assert len({(r.topic_partition, r.topic_offset) for r in got}) == 80
    assert not any(None in r for r in got) and {r.topic_partition for r in got} == set(range(6))
    last = {r.topic_partition: r.topic_offset for r in sorted(got, key=lambda r: r.topic_offset) if int(r.value) < 50}
    assert all(r.topic_offset > last[r.topic_partition] for r in got if int(r.value) >= 50)


def test_broker_settings_reach_the_writer(spark, monkeypatch):
    """No broker here: only the options passed on are looked at."""
    from pyspark.sql import DataFrameWriter
    seen = {}
    monkeypatch.setattr(DataFrameWriter, "options", lambda self, **options: seen.update(options) or self)
    monkeypatch.setattr(DataFrameWriter, "format", lambda self, name: seen.update(format=name) or self)
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: None)
    sink = TopicSink(kind="kafka", servers="a:9092", topic="t", options={"kafka.acks": "all"})
    assert sink.publish(spark.createDataFrame([("x",)], "value string")) is None
    assert seen == {"format": "kafka", "kafka.bootstrap.servers": "a:9092", "topic": "t", "kafka.acks": "all"}


def test_a_limit_holds_for_all_starts_together(spark, tmp_path):
    sink = TopicSink(folder=str(tmp_path / "topic"))
    take = lambda limit: take_messages(
        sink.source(1).stream(spark), limit,
        lambda records: records.select("value"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    for k in range(4):
        sink.publish(spark.createDataFrame([(f"{k}-{i}",) for i in range(10)], "value string").coalesce(1))
    for _ in range(3):
        assert take(15).count() == 15 and take(15).distinct().count() == 15
        sink.publish(spark.createDataFrame([("more",)], "value string"))


def test_a_log_stays_near_the_number_of_keys(spark, tmp_path):
    path = tmp_path / "log"
    log = ChangeLog(str(path), ["k"], compact_every=5)
    for batch_id in range(23):
        log.append(spark.createDataFrame([(k, batch_id) for k in range(batch_id % 3, 40, 3)], "k int, n int"), batch_id)
        if batch_id % 6 == 0:  # repeated, also where it ended in a snapshot
            log.append(spark.createDataFrame([(k, batch_id) for k in range(batch_id % 3, 40, 3)], "k int, n int"), batch_id)
    for reader in (log, ChangeLog(str(path), ["k"])):
        assert {r.k: r.n for r in reader.current(spark).collect()} == {k: 22 - (1 - k) % 3 for k in range(40)}
    read = sum(spark.read.parquet(f"{path}/{part}").count() for part in log._parts(spark))
    assert read <= 40 + 5 * 14
    assert len([p for p in path.iterdir() if p.is_dir()]) <= 14


@pytest.fixture
def export(tmp_path):
    # A CSV export made up for the test, with bad lines, repeats and another file.
    folder = tmp_path / "export"
    folder.mkdir()
    (folder / "part-0.csv").write_bytes(b"id,proto,dur\n1,tcp,0.5\n1,tcp,0.5\n2,udp\n3,new,\n")
    (folder / "part-1.csv").write_bytes(b"dur,id,proto\r\n7,4,udp\r\n\r\nx,5,udp\r\n")
    (folder / "part-2.csv").write_bytes(b"id,proto,dur\n6,tcp,1\n")
    (folder / "capture.log").write_bytes(b"id,proto,dur\n9,tcp,1\n")
    return folder


def test_publishing_goes_on_after_a_stop(spark, export, tmp_path):
    topic = str(tmp_path / "topic")
    vocabulary = Vocabulary(["proto"], {"proto": ["tcp", "udp"]})

    def start(every=None):
        publisher = ExportPublisher(vocabulary, TopicSink(folder=topic), str(tmp_path / "quarantine"))
        return publisher.start(export_file_stream(spark, str(export), 1), str(tmp_path / "checkpoint"), every=every)

    stop_after_first_batch(start)
    published = lambda: sorted(r.id for r in spark.read.option("recursiveFileLookup", "true").parquet(topic).collect())
    assert 1 <= len(published()) < 5
    for _ in range(2):
        start().awaitTermination()
        assert published() == [1, 1, 3, 4, 6]
    (export / "part-3.csv").write_bytes(b"id,proto,dur\n8,tcp,1\n")
    start().awaitTermination()
    assert published() == [1, 1, 3, 4, 6, 8]
    rejected = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert sorted((r.file_name, r.line_no, r.reason) for r in rejected) == [
        ("part-0.csv", 4, "field_count"), ("part-1.csv", 4, "bad_value")]


def test_files_that_have_gathered_are_published_together(spark, export, tmp_path):
    topic = tmp_path / "topic"
    publisher = ExportPublisher(Vocabulary(["proto"], {"proto": ["tcp", "udp"]}), TopicSink(folder=str(topic)),
                                str(tmp_path / "quarantine"))
    start = lambda: publisher.start(export_file_stream(spark, str(export)), str(tmp_path / "checkpoint"))
    start().awaitTermination()
    (export / "part-3.csv").write_bytes(b"id,proto,dur\n8,tcp,1\n")
    start().awaitTermination()
    published = {p.name: sorted(r.id for r in spark.read.parquet(str(p)).collect()) for p in topic.iterdir()}
    assert published == {"batch_id=0": [1, 1, 3, 4, 6], "batch_id=1": [8]}


def test_publishing_a_folder_takes_one_batch(spark, export, tmp_path):
    spark.createDataFrame([(1, "proto_tcp", "proto", "tcp")], "position int, feature string, source_column string, category string"
                          ).write.parquet(str(tmp_path / "data" / "feature_catalog.parquet"))
    messages = publish_export_folder(spark, str(tmp_path / "data"), str(export), str(tmp_path / "out"))
    assert sorted(r.id for r in messages.collect()) == [1, 1, 3, 4, 6]
    assert [p.name for p in (tmp_path / "out" / "topic").iterdir()] == ["batch_id=0"]
