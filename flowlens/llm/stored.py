"""Intermediate tables and text identities shared by the corpus operators."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.session import checkpoint_root, new_run_id

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _freeing_shuffles(spark: SparkSession):
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and
    return it as read from there.

    A later step then never repeats the work, whichever executor is lost, and
    the shuffle files of the work are freed as soon as the table is written.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/flowlens/corpus/{name}-{new_run_id()}"
    with _freeing_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_mark(column: str = "text") -> Column:
    """A 32-bit hash that, beside ``doc_id``, tells apart rows repeating an id.

    Rows equal in both id and text count as the same document and share their
    results.
    """
    return F.hash(F.coalesce(F.col(column), F.lit("")))


def document_key(column: str = "doc_id") -> Column:
    """The id as a never-null long; a missing id sorts before all others."""
    return F.coalesce(F.col(column).cast("long"), F.lit(-(1 << 63)))


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder, as a full address that
    other file clients understand too."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/flowlens/corpus/{name}-{new_run_id()}")
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    system.mkdirs(path)
    address = str(system.makeQualified(path).toString())
    return address if "://" in address else address.replace(":/", ":///", 1)
