"""The corpus operators applied to a folder of tables.

Each job takes (spark, folder) and reads ``<table>.parquet`` there. Vocabulary
files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from landfall.llm import (
    decontaminate,
    exact_duplicates,
    html_text,
    line_quality,
    near_duplicates,
    neural_lm,
    perplexity_filter,
    pieces,
    repeated_text,
    shards,
    token_counts,
    vector_codes,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and verdict of every document, with lines that many documents of its source share."""
    return line_quality.judge(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_line_words"
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur again."""
    return repeated_text.remove_repeats(_table(spark, folder, "documents"))


def perplexity_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled good, and whether it passes."""
    return perplexity_filter.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, of eight, and its place there."""
    return shards.assign_shards(_table(spark, folder, "documents"), 8)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every place where a document holds a benchmark item, with up to one edit in twenty characters."""
    return decontaminate.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document, its size, and the one document to keep."""
    return near_duplicates.classes(_table(spark, folder, "documents")).select("doc_id", "class_id", "n_docs", "kept")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The exact number of tokens of every document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), vocabulary_file("word_bpe_49k.json"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document under a neural model of the training share of the corpus."""
    return neural_lm.score_texts(_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, with the scores of its two best segmentations."""
    return pieces.encode_pieces(_table(spark, folder, "documents"), vocabulary_file("piece_bpe_32k.model"))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and the one document of each group that stays."""
    return exact_duplicates.duplicate_groups(_table(spark, folder, "documents"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A code of 16 bytes for every embedding, with its error."""
    return vector_codes.compress(_table(spark, folder, "embeddings"))
