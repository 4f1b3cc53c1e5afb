"""From raw documents to encoded training text, in five stages.

Each stage is written as Parquet and read again by the next, so a failed run loses
one stage at most. When a stage begins, the result of the one before has been
written, and the working tables behind it are removed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from landfall.llm import decontaminate, line_quality, near_duplicates, pieces, repeated_text
from landfall.llm.jobs import vocabulary_file
from landfall.runtime import WorkingTables, materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_tables = WorkingTables()
#: Bytes of a passage that may occur only once: 50 words of four letters and a blank.
PASSAGE = 250


def _tidy(stage: Stage) -> Stage:
    """The stage, after removing the last one's working tables unless ``docs`` still reads them."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if not _tables.read_by(docs):
            _tables.remove(spark)
        with _tables:
            return stage(spark, docs, sf_dir)

    return run


@_tidy
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of poor text and cuts lines that many documents of a source share."""
    return line_quality.apply_rules(docs)


@_tidy
def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


@_tidy
def repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of about 50 words or more that occur again anywhere."""
    return repeated_text.without_repeats(docs, PASSAGE)


@_tidy
def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


@_tidy
def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the texts as SentencePiece ids."""
    return pieces.encode_pieces(docs, vocabulary_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("repeated strings", repeated_strings),
    ("benchmark decontamination", benchmark_decontamination),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
