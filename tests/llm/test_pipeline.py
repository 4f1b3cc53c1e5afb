"""The whole corpus pipeline over small made-up documents."""

import os
import random

import corpus_pipeline
from landfall.runtime import materialize

ITEM = "which river flows past the old glass works north of the winter road and how long is it"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(n))


def test_all_stages(spark, tmp_path):
    shared = prose(99, 120)
    near = prose(3, 200).split()
    near[100] = "changed"
    rows = [(k, prose(k, 200)) for k in range(6)]
    rows += [(10, prose(3, 200)), (11, " ".join(near)), (12, "too short"), (13, None), (None, prose(13, 80))]
    rows += [(20, prose(20, 60) + " " + shared), (21, shared + " " + prose(21, 60)), (22, prose(22, 50) + " " + ITEM + " " + prose(23, 50))]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], columns).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) - {3, 10, 11} == {0, 1, 2, 4, 5, None, 20, 21}
    assert len(set(got) & {3, 10, 11}) == 1
    assert all(r["lossless"] and r["n_pieces"] > 0 for r in got.values())
    assert got[20]["n_pieces"] < got[0]["n_pieces"]


def test_working_tables_go_when_the_next_stage_begins(spark):
    rows = [(k, prose(k, 60), "en", "s") for k in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    first = corpus_pipeline.quality_rules(spark, docs, "")
    # Not written yet, so the next stage leaves its tables alone.
    second = corpus_pipeline.near_dedup(spark, first, "")
    assert first.count() == second.count() == 5
    folders = list(corpus_pipeline._tables.folders)
    exists = lambda folder: os.path.exists(folder.removeprefix("file:"))
    assert folders and all(map(exists, folders))
    corpus_pipeline.quality_rules(spark, docs, "")
    assert not any(map(exists, folders))


def test_working_tables_are_written_with_zstd(spark):
    assert all(".zstd." in file for file in materialize(spark.range(5), "numbers").inputFiles())


def test_repeated_passages_of_fifty_words_go(spark):
    passage = " ".join(f"{k:05}" for k in range(52))
    # The signs beside the passage differ, so that it ends where it seems to.
    parts = [(prose(k, 60) + sign, sign + prose(k + 50, 60)) for k, sign in enumerate("xyz")]
    rows = [(k, f"{a} {passage} {b}") for k, (a, b) in enumerate(parts)] + [(9, prose(9, 120))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.repeated_strings(spark, docs, "").collect()}
    assert left == {k: a + b for k, (a, b) in enumerate(parts)} | {9: prose(9, 120)}
