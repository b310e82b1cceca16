"""Corpus jobs over a folder of tables, as functions of ``(spark, data_dir)``.

``data_dir`` holds ``documents (doc_id, text, lang, source, n_chars)``,
``labels (doc_id, quality, toxic)``, ``benchmark (item_id, text)`` and
``pages (page_id, url, html)`` as ``<name>.parquet``. Every job reads its whole
table. Models learn from labelled rows outside the held-out fold only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.alignment import align_tokens
from flowlens.llm.fingerprints import fingerprint_components
from flowlens.llm.labelled import fold
from flowlens.llm.language import fit_language_model, identify_languages
from flowlens.llm.licences import licences
from flowlens.llm.manifest import fold as fold_witness
from flowlens.llm.manifest import manifest, row_digest, siblings
from flowlens.llm.overlap import contaminated_words
from flowlens.llm.packing import pack_sequences
from flowlens.llm.quality import learn_quality, score_quality
from flowlens.llm.repeats import remove_repeated_passages
from flowlens.llm.repetition import repetition_rules
from flowlens.llm.similar import similar_documents
from flowlens.llm.toxicity import learn_toxicity, score_toxicity
from flowlens.llm.warc import page_of, read_archives, write_archives


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles are 85% alike."""
    return similar_documents(_table(spark, data_dir, "documents"), words=4, percent=85)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    documents, held_out = _table(spark, data_dir, "documents"), fold(5) == 0
    model = learn_toxicity(documents, _table(spark, data_dir, "labels").where(~held_out), documents)
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.expr("if(score >= 0.5, 1, 0)").alias("predicted"))


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document and the verdict of the rules."""
    return repetition_rules(_table(spark, data_dir, "documents"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences recognised in every document."""
    return licences(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a 10-word window of a benchmark item."""
    found = contaminated_words(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out."""
    documents, held_out = _table(spark, data_dir, "documents"), fold(3) == 1
    model = learn_quality(documents, _table(spark, data_dir, "labels").where(~held_out))
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        F.expr("if(quality_score >= 0.5, 1, 0)").alias("predicted"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies in sequences of 2048."""
    return pack_sequences(_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written as web archives and read back."""
    records = read_archives(write_archives(_table(spark, data_dir, "pages"))).where("problem is null")
    return records.select(page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page_of("refers_to").alias("refers_to"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings seen before."""
    return remove_repeated_passages(_table(spark, data_dir, "documents"), length=100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the known languages is held out."""
    documents, held_out = _table(spark, data_dir, "documents"), fold(4) == 2
    model = fit_language_model(documents, documents.where(~held_out).select("doc_id", "lang"))
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document."""
    aligned, _ = align_tokens(_table(spark, data_dir, "documents"))
    return aligned


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word fingerprints differ in at most 4 bits."""
    return fingerprint_components(_table(spark, data_dir, "documents"), words=4, distance=4)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs of all documents, tried on a copy in which half of the documents
    have lost their line feeds."""
    documents = _table(spark, data_dir, "documents")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = row_digest(*columns, F.translate("text", "\n", ""))
    leaves = documents.select("doc_id", "source", row_digest(*columns, F.col("text")).alias("leaf"),
                              F.when(fold(2) == 0, altered).alias("altered"))
    proven = manifest(leaves, "source", ["doc_id"]).withColumn(
        "folded_root", fold_witness(F.coalesce("altered", "leaf"), F.col("witness")))
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("witness")), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
