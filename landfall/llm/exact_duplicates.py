"""Groups of equal texts, found in three steps that no hot text can overload.

1. Each task combines the equal texts that it reads.
2. What is left is dealt out by digest and salt, so copies of one text meet in
   several tasks.
3. The winners of all salts are combined per digest.

Every step groups by the whole text, not by its digest alone. Only Spark functions
are used.

Defined results: texts are equal when they are the same after lower-casing A-Z;
NULL is equal to empty text. The largest id of a group stays. Rows that repeat this
id all stay, as do all rows of a group without any id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.runtime import materialize

SALTS = 16
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; empty for NULL.

    ``lower`` is several times faster than ``translate``, and gives the same where
    all letters beyond ASCII are small ones already.
    """
    text = F.coalesce(text, F.lit(""))
    plain = (F.octet_length(text) == F.char_length(text)) | ~text.rlike("[^\\x00-\\x7F\\p{Ll}]")
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def duplicate_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per document: the id that stays of its group, the group's size, and whether this row stays."""
    rows = docs.select("doc_id", normalised(F.col("text")).alias("text")).withColumn("digest", digest(F.col("text")))
    # All rows of a task have one salt, so a task sends each text once.
    salted = rows.withColumn("salt", F.spark_partition_id() % salts)
    winners = salted.groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = winners.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    by_digest = materialize(groups.drop("text"), "equal-texts")
    if by_digest.groupBy("digest").count().where("count > 1").isEmpty():
        found = rows.drop("text").join(by_digest, "digest")
    else:  # two texts share a digest
        found = rows.join(groups, ["digest", "text"])
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )
