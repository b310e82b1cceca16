"""From raw documents to packed training sequences.

STAGES run in order; each takes all that the one before it kept. A stage is a
function of ``(spark, docs, data_dir)``. All but the last return the columns of
``documents``. Between stages the documents are written and read again, so a
stage never repeats the work of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.overlap import remove_contaminated
from flowlens.llm.packing import pack_sequences
from flowlens.llm.quality import keep_good, learn_quality
from flowlens.llm.repeats import remove_repeated_passages
from flowlens.llm.similar import keep_one_of_each
from flowlens.llm.stored import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the line model, fitted to all labels, calls bad."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return keep_good(docs, learn_quality(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group that shares 80% of its 5-word shingles."""
    return keep_one_of_each(docs, words=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut 100-byte strings that an earlier document holds too."""
    rest = F.struct(*[F.col(c) for c in docs.columns if c not in ("doc_id", "text")]).alias("rest")
    cut = remove_repeated_passages(docs.select("doc_id", "text", rest), length=100, carry=["rest"])
    changed = cut.select("doc_id", "text", "rest.*").withColumn("n_chars", F.length("text").cast("long"))
    return changed.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, cut into sequences of 2048."""
    return pack_sequences(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
