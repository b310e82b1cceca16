"""The feature topic as a source and a sink.

A topic record has ``topic``, ``topic_partition``, ``topic_offset``,
``event_ts`` and ``value`` (the message body). In production the topic lives
in Kafka; offline it is a folder of Parquet record files, which a file
stream reads as they arrive. Publishing writes unkeyed ``value`` records to
either.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.schema import FEATURE_TOPIC, RECORD_COLUMNS, ddl
from flowlens.session import list_children, path_exists
from flowlens.tables import stream_path

RECORD_SCHEMA = ddl(RECORD_COLUMNS)
BATCH_FOLDER = "batch_id="


@dataclass
class TopicSource:
    """Where topic records come from.

    ``kind`` is ``kafka`` (``servers``, ``topic``, ``starting_offsets``) or
    ``files`` (``folder`` holding record files matching ``glob``;
    ``max_files_per_trigger`` bounds each micro-batch). What a ``TopicSink`` wrote
    is read by its ``source``.
    """

    kind: str = "files"
    folder: str | None = None
    glob: str = "*.parquet"
    max_files_per_trigger: int | None = None
    servers: str | None = None
    topic: str = FEATURE_TOPIC
    starting_offsets: str = "earliest"
    options: dict[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Records as a streaming DataFrame with the record columns."""
        if self.kind == "kafka":
            reader = (spark.readStream.format("kafka")
                      .option("kafka.bootstrap.servers", self.servers)
                      .option("subscribe", self.topic)
                      .option("startingOffsets", self.starting_offsets))
            for k, v in self.options.items():
                reader = reader.option(k, v)
            return reader.load().select(
                "topic", F.col("partition").alias("topic_partition"),
                F.col("offset").alias("topic_offset"), F.col("timestamp").alias("event_ts"),
                "value")
        reader = spark.readStream.schema(RECORD_SCHEMA).option("pathGlobFilter", self.glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        for k, v in self.options.items():
            reader = reader.option(k, v)
        return reader.parquet(self.folder)

    def batch(self, spark: SparkSession) -> DataFrame:
        """The records available now, as a batch DataFrame."""
        if self.kind == "kafka":
            return (spark.read.format("kafka").option("kafka.bootstrap.servers", self.servers)
                    .option("subscribe", self.topic).option("startingOffsets", "earliest")
                    .load().select("topic", F.col("partition").alias("topic_partition"),
                                   F.col("offset").alias("topic_offset"),
                                   F.col("timestamp").alias("event_ts"), "value"))
        return (spark.read.schema(RECORD_SCHEMA).option("pathGlobFilter", self.glob)
                .options(**self.options).parquet(self.folder))


def table_source(table_path: str, max_files_per_trigger: int | None = None) -> TopicSource:
    """A source reading a stored record table: one file, or a folder of files."""
    return TopicSource(kind="files", folder=stream_path(table_path), max_files_per_trigger=max_files_per_trigger)


#: Partitions of a topic that is kept as files.
FILE_PARTITIONS = 6


@dataclass
class TopicSink:
    """Where published messages go: ``kafka`` (``servers``) or ``files``.

    The files of a topic lie in ``folder``, in one folder for each batch, and
    hold whole records: every message has a partition and an offset that no other
    one has. Offsets ascend in a partition, as a broker's do, and may have gaps.
    ``source`` reads them as they arrive.
    """

    kind: str = "files"
    folder: str | None = None
    servers: str | None = None
    topic: str = FEATURE_TOPIC
    partitions: int = FILE_PARTITIONS
    options: dict[str, str] = field(default_factory=dict)

    def source(self, max_files_per_trigger: int | None = None) -> TopicSource:
        """A source of the records in this sink's folder."""
        return TopicSource(folder=self.folder, max_files_per_trigger=max_files_per_trigger,
                           options={"recursiveFileLookup": "true"})

    def _batches(self, spark: SparkSession) -> list[int]:
        """Numbers of the batches that are on the topic in full."""
        names = [n for n in list_children(spark, self.folder) if n.startswith(BATCH_FOLDER)]
        return sorted(int(n.removeprefix(BATCH_FOLDER)) for n in names
                      if path_exists(spark, f"{self.folder}/{n}/_SUCCESS"))

    def publish(self, messages: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame | None:
        """Write each row's ``value`` as one unkeyed message, as a new batch."""
        batches = self._batches(messages.sparkSession) if self.kind == "files" else []
        return self.publish_batch(messages, max(batches, default=-1) + 1, value, keep)

    def publish_batch(self, messages: DataFrame, batch_id: int, value: str = "value",
                      keep: tuple[str, ...] = ()) -> DataFrame | None:
        """Publish one batch and return its records, with the columns ``keep``
        beside them; a broker takes the messages only and returns nothing.

        A batch that is on the topic already is left as it is, so a job that
        repeats it after a failure adds no message, and no reader sees one twice.
        """
        spark, body = messages.sparkSession, F.col(value).cast("binary").alias("value")
        if self.kind == "kafka":
            writer = messages.select(F.lit(self.topic).alias("topic"), body).write.format("kafka")
            writer.options(**{"kafka.bootstrap.servers": self.servers, "topic": self.topic, **self.options}).save()
            return None
        path = f"{self.folder}/{BATCH_FOLDER}{batch_id}"
        done = self._batches(spark)
        if batch_id not in done:
            earlier = [b for b in done if b < batch_id]
            first = 0
            if earlier:
                last = spark.read.parquet(f"{self.folder}/{BATCH_FOLDER}{earlier[-1]}")
                first = last.agg(F.max("next_offset")).first()[0] or 0
            # Each task writes to one partition, in the order of its rows.
            offset = F.lit(first) + F.monotonically_increasing_id()
            messages.select(
                F.lit(self.topic).alias("topic"), (F.spark_partition_id() % self.partitions).alias("topic_partition"),
                offset.alias("topic_offset"), F.current_timestamp().alias("event_ts"), body, *keep,
            ).withColumn("next_offset", F.col("topic_offset") + 1).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).drop("next_offset")
