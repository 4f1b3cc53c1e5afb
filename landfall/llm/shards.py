"""Sharding of documents by jump consistent hashing.

A stable key and the number of shards decide a row's shard; no ring or table of
shards is kept. When a shard is appended, a row either stays or moves to the
new shard, so only the necessary fraction moves. Only Spark functions are used.

Defined results: a NULL id is a key like any other; rows with equal ids share a
shard; NULL text has size 1; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import stored_rows


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key``, 0 to ``shards`` - 1.

    From shard b the key jumps to floor((b + 1) / r) with r uniform in (0, 1],
    until that lies beyond the last shard. The draws are a chain of hashes that
    starts at the key, so they don't depend on the number of shards. About
    ln(shards) jumps happen; over 128 have a chance below 1e-50.
    """
    draw = lambda state: (F.shiftrightunsigned(state, 33) + 1) / F.lit(float(1 << 31))
    start = F.struct(F.lit(0).cast("double").alias("b"), F.lit(0.0).alias("next"), F.xxhash64(key).alias("s"))

    def jump(a: Column, _: Column) -> Column:
        moved = F.struct(a["next"].alias("b"), F.floor((a["next"] + 1) / draw(a["s"])).cast("double").alias("next"), F.xxhash64(a["s"]).alias("s"))
        return F.when(a["next"] < shards, moved).otherwise(a)

    rounds = F.sequence(F.lit(1), F.lit(min(shards, 128)))
    return F.aggregate(rounds, start, jump, lambda a: a["b"].cast("int"))


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document: size, checksum, shard, place in the shard, and shard if one more were appended.

    Places run from 0 without gaps. Each written part numbers its own rows per
    shard and starts where the parts before it end, so no task sorts a whole shard.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    placed = stored_rows(rows, "shards").withColumn("part", F.expr("_row >> 32"))
    counts = placed.groupBy("part", "shard").agg(F.count("*").alias("n"))
    starts = counts.selectExpr("part as p", "shard as s", "sum(n) over (partition by shard order by part) - n as start")
    local = placed.selectExpr("*", "row_number() over (partition by part, shard order by _row) - 1 as place")
    return local.join(starts, (F.col("part") == F.col("p")) & (F.col("shard") == F.col("s"))).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        (F.col("start") + F.col("place")).cast("long").alias("slot"),
        "grown_shard",
    )
