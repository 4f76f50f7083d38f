"""Each operator of this package applied to all of a folder's ``documents``.

Every function takes ``(spark, folder)`` and returns one row per document, with
digests in place of long texts.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    byte_bpe,
    collocations,
    fingerprints,
    importance_resampling,
    jaccard_join,
    line_dedup,
    mixing,
    quality_classifier,
    quality_rules,
    substring_dedup,
    token_counts,
    toxicity,
    vector_search,
)
from tidemark.llm.components import small_batches


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A file of the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of each document under links of 90 % similarity in 3-word shingles."""
    return jaccard_join.near_duplicate_classes(_documents(spark, folder), words=3, percent=90)


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that an earlier 20-word window has too, and a digest of the rest."""
    kept = substring_dedup.drop_repeated_passages(_documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 150 % mix takes of each document, sources weighted 3, 1, 2 in turn.

    Rows are range-sorted by position, documents that aren't taken last.
    """
    order = F.col("position").asc_nulls_last(), F.col("doc_id").asc_nulls_last()
    return mixing.mix(_documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", "taken", "position", "second_position",
    ).repartitionByRange(*order).sortWithinPartitions(*order)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of each document and the text decoded from them, as digests."""
    model = byte_bpe.sentencepiece_model(tokenizer_file("byte_bpe_50k.tiktoken").read_bytes())
    decoded = byte_bpe.decode(byte_bpe.encode(_documents(spark, folder), model), model)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy that ends like the next document begins."""
    rows = fingerprints.with_next(_documents(spark, folder))
    n_chars = F.char_length("text")
    changed = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n_chars - changed),
                      F.substring(F.col("next_text"), F.lit(1), changed))
    rows = (rows.withColumn("edited", edited)
            .withColumn("edited_hashes", fingerprints.sketch(F.col("edited"))))
    return rows.select(
        "doc_id", n_chars.cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.to_text(F.col("hashes")).alias("fingerprint"),
        fingerprints.to_text(F.col("edited_hashes")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        fingerprints.likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of each document."""
    return toxicity.toxicity_scores(_documents(spark, folder), _labels(spark, folder))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that an earlier one has too, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(_documents(spark, folder))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of each document."""
    return quality_classifier.quality_scores(_documents(spark, folder), _labels(spark, folder))


def check_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether it stays."""
    return quality_rules.quality_rules(_documents(spark, folder), _labels(spark, folder))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of each document, and whether it exceeds 2048."""
    return token_counts.token_counts(_documents(spark, folder), tokenizer_file("word_bpe_49k.json").read_text())


def resample_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of each document for the benchmark texts, and the quarter that is drawn."""
    return importance_resampling.resample(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most similar vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vector_search.most_similar(vectors, vectors.where("vec_id % 20 = 0"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(_documents(spark, folder))
