"""Quality rules: text statistics and lines that many documents of a host share.

A line that stands in many different documents of one host (a licence note, a
menu, a footer) is no content. Such lines are removed, and documents of which
little else is left are rejected. Copies of one text count as one document. Texts that
many others share for the most part don't count: their lines are frequent because the
whole text was copied with small edits. Only Spark functions are used.

Defined results: NULL text is an empty text (no words, so rejected); a NULL host
is a host of its own; repeated rows each get the same verdict; an empty table
gives an empty result. Other columns of the input are not read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import ROW, SPACES, packed, stored_rows, unpacked, words
from landfall.llm.near_duplicates import text_digest
from landfall.runtime import materialize

SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Word windows that stand for a text (those with the smallest hashes) when edited copies are told.
SKETCH = 8


def _lines(text: Column) -> Column:
    """For each line of the text, a hash ``h`` and the number ``n`` of its words.

    Lines are compared in lower case, with each run of anything but letters as
    one blank. Lines without letters have a NULL hash.
    """
    plain = F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\n]+", " "), "\n")
    blanks = lambda x: F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit("")))
    return F.transform(
        F.transform(plain, lambda x: F.trim(x)),
        lambda x: F.struct(F.when(x != "", F.xxhash64(x)).alias("h"), F.when(x != "", blanks(x) + 1).otherwise(0).alias("n")),
    )


def text_statistics(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per document: counts of words, symbols, repeated lines and repeated word windows,
    and what the line rule needs (``lines`` with the words of each, ``print`` and ``sketch`` of the text)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select(
        "doc_id",
        F.col(host).alias("host"),
        text.alias("text"),
        words(text).alias("w"),
        F.split(text, "\n").alias("raw"),
    )
    coded = base.select("*", F.transform("w", lambda x: F.xxhash64(x)).alias("c"))
    symbols = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), SYMBOLS, F.col("text"))
    filled = F.filter("raw", lambda x: F.btrim(x, F.lit(" " + SPACES)) != "")
    hashed = coded.select(
        "doc_id",
        "host",
        F.size("c").cast("long").alias("n_words"),
        F.char_length(F.array_join("w", "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(symbols)).cast("long").alias("n_symbols"),
        F.slice(
            F.transform("c", lambda x, i: F.xxhash64(x, *[F.get("c", i + k) for k in range(1, WINDOW)])),
            F.lit(1),
            F.greatest(F.size("c") - (WINDOW - 1), F.lit(0)),
        ).alias("windows"),
        F.transform(filled, lambda x: F.xxhash64(x)).alias("full"),
        _lines(F.col("text")).alias("lines"),
        text_digest(F.col("text")).alias("print"),
    )
    # Most texts repeat no window: only the others have their windows sorted.
    by_hash = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    paired = hashed.withColumn("sorted", F.when(repeats, by_hash))
    twice = lambda x, k: F.when(
        F.coalesce(x["h"] == F.get("sorted", k - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get("sorted", k + 1)["h"], F.lit(False)),
        x["i"],
    )
    placed = paired.withColumn("at", F.sort_array(F.array_compact(F.transform("sorted", twice))))
    covered = F.aggregate(
        F.transform("at", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("at", k + 1) - p, F.lit(WINDOW)))),
        F.lit(0),
        lambda a, x: a + x,
    )
    return placed.select(
        "doc_id",
        "host",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("full") - F.size(F.array_distinct("full"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        "lines",
        "print",
        F.slice(F.sort_array(F.array_distinct("windows")), 1, SKETCH).alias("sketch"),
    )


def _same(host: str, of: str) -> Column:
    return F.col(host).eqNullSafe(F.col(of))


def own_texts(stats: DataFrame, min_docs: int) -> DataFrame:
    """One row per host and different text, without the texts that are edited copies.

    These share over half of their sketch with at least ``min_docs`` texts of the host.
    """
    texts = materialize(stats.groupBy("host", "print").agg(F.first("lines").alias("lines"), F.first("sketch").alias("sketch")), "line-texts")
    windows = texts.select("host", "print", F.size("sketch").alias("n"), F.explode("sketch").alias("w"))
    common = windows.groupBy(F.col("host").alias("on"), F.col("w").alias("window")).count().where(F.col("count") >= min_docs)
    shared = windows.join(common, (F.col("w") == F.col("window")) & _same("host", "on")).groupBy("host", "print", "n").count()
    copied = shared.where(2 * F.col("count") > F.col("n")).select(F.col("host").alias("on"), F.col("print").alias("of"))
    return texts.join(copied, (F.col("print") == F.col("of")) & _same("host", "on"), "left_anti")


def frequent_lines(stats: DataFrame, min_docs: int = 20, share: float = 0.002) -> DataFrame:
    """(on, line) of the lines that at least ``min_docs`` texts and ``share`` of all texts of a host hold.

    Counts combine before the shuffle, so a line of a third of all documents is no
    load on one task.
    """
    texts = own_texts(stats, min_docs)
    lines = texts.select("host", F.explode(F.array_distinct("lines.h")).alias("h")).where("h is not null")
    counts = lines.groupBy("host", "h").agg(F.count("*").alias("docs")).where(F.col("docs") >= min_docs)
    hosts = texts.groupBy(F.col("host").alias("of")).agg(F.count("*").alias("all"))
    return counts.join(hosts, _same("host", "of")).where(F.col("docs") >= share * F.col("all")).select(F.col("host").alias("on"), F.col("h").alias("line"))


def judge(docs: DataFrame, host: str = "source", min_docs: int = 20, share: float = 0.002, min_left: float = 0.3) -> DataFrame:
    """One row per document with its statistics and verdict.

    ``base_failed``: under 10 words, or over a fifth of the words in windows that
    repeat. ``kept``: not that, and at least ``min_left`` of the words are left
    without the frequent lines. ``dropped`` has the hashes of those lines.
    """
    stats = stored_rows(text_statistics(docs, host), "line-quality")
    lines = stats.select(ROW, "host", F.explode("lines").alias("x")).select(ROW, "host", "x.h", "x.n")
    gone = (
        lines.join(frequent_lines(stats, min_docs, share), (F.col("h") == F.col("line")) & _same("host", "on"))
        .groupBy(F.col(ROW).alias("at"))
        .agg(F.sum("n").alias("n_line_words"), F.collect_set("h").alias("dropped"))
    )
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    removed = F.coalesce("n_line_words", F.lit(0))
    return (
        stats.drop("lines", "print", "sketch")
        .join(gone, F.col(ROW) == F.col("at"), "left")
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            base_failed.alias("base_failed"),
            (~base_failed & (F.col("n_words") - removed >= min_left * F.col("n_words"))).alias("kept"),
            removed.cast("long").alias("n_line_words"),
            "dropped",
            ROW,
        )
    )


def apply_rules(docs: DataFrame, host: str = "source", **limits: float) -> DataFrame:
    """The documents that pass, with the frequent lines cut from their texts and all other columns as they were."""
    kept = stored_rows(packed(docs), "line-quality-docs")
    named = kept.select(F.col(ROW).alias("doc_id"), F.col("doc.text").alias("text"), F.col("doc")[host].alias("host"))
    verdict = judge(named, "host", **limits).where("kept").select(F.col("doc_id").alias("_of"), F.col("dropped").alias("_dropped"))
    out = kept.join(verdict, F.col(ROW) == F.col("_of"))
    pairs = F.arrays_zip(F.split("doc.text", "\n").alias("raw"), _lines(F.col("doc.text")).alias("line"))
    left = F.filter(pairs, lambda x: ~F.coalesce(F.array_contains("_dropped", x["line"]["h"]), F.lit(False)))
    text = F.when(F.col("_dropped").isNull(), F.col("doc.text")).otherwise(F.array_join(F.transform(left, lambda x: x["raw"]), "\n"))
    return unpacked(out, docs.columns, text)
