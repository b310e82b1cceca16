"""Publishing a CSV export as its lines arrive, parsed and encoded exactly as
the batch job does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.operators.features import Vocabulary
from flowlens.operators.messages import indicator_message, message_numeric_columns
from flowlens.schema import BINARY_LABEL, KEY, LABEL
from flowlens.sources.csv_export import (DATA_FILE_PREFIX, number_lines, parse_lines, parsed_rows,
                                         present_columns, rejected_lines)
from flowlens.sources.topic import TopicSink


#: Files that have gathered are published together up to this many bytes.
BATCH_SIZE = 1 << 30


def export_file_stream(spark: SparkSession, folder: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new part files in ``folder`` with their file and split.

    A batch takes the files that have arrived since the last one, at most
    ``max_files_per_trigger`` of them or ``BATCH_SIZE`` bytes. So a folder of very
    many files needs few batches, and a file that arrives alone is not kept waiting.
    """
    reader = spark.readStream.option("pathGlobFilter", f"{DATA_FILE_PREFIX}*").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_SIZE))
    return reader.text(folder).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"))


def line_messages(parsed: DataFrame, vocabulary: Vocabulary, carry: list[str] | None = None) -> DataFrame:
    """One encoded message per parsed data line, with the numeric columns that
    the header of its file names."""
    rows = parsed.where((F.col("kind") == "data") & (F.col("status") == "ok"))
    numeric = [c for c in message_numeric_columns(parsed_rows(parsed), (KEY, BINARY_LABEL, "line_no"))
               if c != LABEL]
    return indicator_message(rows, vocabulary, KEY, numeric, present_columns=present_columns(numeric), carry=carry)


class ExportPublisher:
    """Parses each micro-batch of lines, keeps unparseable ones in a quarantine
    table, and publishes the encoded messages to the topic.

    Whatever a batch writes goes to a folder named for the batch. A batch that is
    repeated after a failure finds its messages published or writes them once. A
    file is always read as a whole in one batch, with its header.
    """

    def __init__(self, vocabulary: Vocabulary, sink: TopicSink, quarantine_path: str):
        self.vocabulary = vocabulary
        self.sink = sink
        self.quarantine_path = quarantine_path

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch.withColumn("rid", F.monotonically_increasing_id()))
        parsed = parse_lines(lines).persist()
        try:
            rejected_lines(parsed).write.mode("overwrite").parquet(f"{self.quarantine_path}/batch_id={batch_id}")
            messages = line_messages(parsed, self.vocabulary, ["file_name", "line_no"])
            self.sink.publish_batch(messages, batch_id, keep=("id", "file_name", "line_no"))
        finally:
            parsed.unpersist()

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = True,
              every: str | None = None) -> StreamingQuery:
        writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.process)
        if every:
            writer = writer.trigger(processingTime=every)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()
