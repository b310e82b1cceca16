"""Stream sinks: exactly-once Parquet tables for appended rows, and an
append-only change log for results that are updated as batches arrive."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.session import list_children, path_exists, remove_own


def start_table(stream: DataFrame, path: str, checkpoint: str,
                partition_by: list[str] | None = None, available_now: bool = True,
                every: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table. The file sink records committed
    files in its own log, so a restart from ``checkpoint`` writes each row
    once and readers never see a half-written batch. ``every`` starts a batch
    at that interval instead of one after the other until nothing is left."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if every:
        writer = writer.trigger(processingTime=every)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_table(stream: DataFrame, path: str, checkpoint: str,
                 partition_by: list[str] | None = None) -> DataFrame:
    """Process everything available, then return the written table."""
    query = start_table(stream, path, checkpoint, partition_by)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return stream.sparkSession.read.parquet(path)


def _written(spark: SparkSession, path: str, before: int | None = None) -> int:
    """Rows in the batch folders of ``path``, or in those before a batch."""
    numbers = [int(name.removeprefix("batch_id=")) for name in list_children(spark, path) if name.startswith("batch_id=")]
    folders = [f"{path}/batch_id={n}" for n in numbers if before is None or n < before]
    return spark.read.parquet(*folders).count() if folders else 0


def take_messages(stream: DataFrame, limit: int, transform, path: str, checkpoint: str) -> DataFrame:
    """Write ``transform`` of the first ``limit`` rows of a stream, then stop it.

    Batches are taken until the limit is reached; input that arrives later is
    never read, so this ends on a live topic too as soon as enough has come. What
    counts is what ``path`` holds, so the limit is for all runs from one
    ``checkpoint`` together, wherever one of them stopped. A checkpoint is for one
    limit: rows that a batch held beyond it are passed over.
    """
    spark = stream.sparkSession
    enough = False

    def take(batch: DataFrame, batch_id: int) -> None:
        nonlocal enough
        left = limit - _written(spark, path, batch_id)
        if left > 0:
            transform(batch.limit(left)).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        enough = _written(spark, path) >= limit

    if _written(spark, path) < limit:
        query = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(take)
                 .trigger(availableNow=True).start())
        while not enough and not query.awaitTermination(1):
            pass
        query.stop()
    return spark.read.parquet(path).drop("batch_id")


@dataclass
class ChangeLog:
    """An updated result kept as a log of changed rows.

    Each micro-batch writes its changed rows to a folder named for the batch;
    a batch replayed after a failure writes its folder anew. The current result
    is the row of each key with the largest ``newest``: by default that of the
    latest batch.

    After every ``compact_every`` batches, the current result is written as a
    snapshot. It takes effect in one step, when its last file is in place, and
    stands for all batches before it. So reading takes one row for each key and
    the changes since, however many batches there were. What a run wrote itself
    and two snapshots have replaced is removed.
    """

    path: str
    keys: list[str]
    newest: str = "batch_id"
    compact_every: int = 20
    _own: set[str] = field(default_factory=set, repr=False)

    def _parts(self, spark: SparkSession) -> list[str]:
        """Folders that make up the result: the last snapshot and later batches."""
        names = [n.partition("=") for n in list_children(spark, self.path)]
        snapshots = [int(n) for kind, _, n in names if kind == "through_batch"
                     and path_exists(spark, f"{self.path}/through_batch={n}/_SUCCESS")]
        last = max(snapshots, default=-1)
        later = sorted(int(n) for kind, _, n in names if kind == "batch_id" and int(n) > last)
        return [f"through_batch={last}"] * bool(snapshots) + [f"batch_id={n}" for n in later]

    def append(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        self._own.add(f"batch_id={batch_id}")
        parts = self._parts(spark)
        if len(parts) > self.compact_every:
            snapshot = f"through_batch={batch_id}"
            self._latest(spark, parts).write.mode("overwrite").parquet(f"{self.path}/{snapshot}")
            # Readers that began before this snapshot still find what it replaces.
            for name in [n for n in self._own if n not in parts]:
                remove_own(spark, f"{self.path}/{name}")
                self._own.remove(name)
            self._own.add(snapshot)

    def start(self, stream: DataFrame, checkpoint: str, output_mode: str = "update",
              available_now: bool = True) -> StreamingQuery:
        writer = (stream.writeStream.outputMode(output_mode)
                  .option("checkpointLocation", checkpoint)
                  .foreachBatch(self.append))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run(self, stream: DataFrame, checkpoint: str, output_mode: str = "update") -> DataFrame:
        query = self.start(stream, checkpoint, output_mode)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return self.current(stream.sparkSession)

    def _latest(self, spark: SparkSession, parts: list[str]) -> DataFrame:
        log = spark.read.parquet(*[f"{self.path}/{part}" for part in parts])
        values = [c for c in log.columns if c not in self.keys]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(self.newest)).alias("row"))
        return latest.select(*self.keys, *[F.col("row")[c].alias(c) for c in values])

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest row of every key."""
        return self._latest(spark, self._parts(spark)).drop("batch_id")
