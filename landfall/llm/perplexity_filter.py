"""A quality classifier: perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over characters. It learns
from documents that are labelled good, about ``FITTED`` of them at most, drawn by a
hash of their ids. A document passes if its perplexity is not above a quantile of
all trusted documents of its language.

Counts and probabilities are tables keyed by n-gram, and joins between them smooth
the model, so no process holds all of it. Documents are scored in parts: a part
asks the model for the n-grams that its documents contain, each once.

Characters are lower-cased UTF-16 units of any script, so four of them fill a long.

Defined results: NULL and empty texts have no perplexity and don't pass; a NULL
language is a language of its own; languages without trusted documents use the
quantile over all; without any trusted document nothing with text is rejected;
repeated rows are judged each. Other columns are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.hashing import parts
from landfall.runtime import bucketed, materialize

ORDER, UNIT = 4, 16
QUANTILE, SLACK = 0.99, 1.1
#: Labelled documents that the model is fitted on. Their ids are sent to every executor.
FITTED = 100_000
#: Characters of the documents that ask for their n-grams together.
PART = 1 << 24


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each character, and the number of characters of each text.

    Before the first character stand line feeds.
    """
    lead = "\n" * (ORDER - 1)
    coded = [(lead + t.lower()).encode("utf-16-le") for t in texts]
    size = np.array([len(c) // 2 - len(lead) for c in coded], np.int64)
    raw = np.frombuffer(b"".join(coded), "<u2").astype(np.uint64)
    gram = np.zeros(max(0, len(raw) - len(lead)), np.uint64)
    for k in range(ORDER):
        gram = gram << np.uint64(UNIT) | raw[k : k + len(gram)]
    return gram[np.arange(size.sum()) + np.repeat(np.arange(len(texts)), size) * len(lead)].view(np.int64), size


def _packed(number: np.ndarray, n: np.ndarray) -> bytes:
    """Ascending numbers with their counts; steps are small, so most of the bytes are zeros, which stand together."""
    return zlib.compress(np.column_stack([np.diff(number, prepend=0), n]).astype("<u4").view(np.uint8).T.tobytes(), 1)


def _unpacked(bag: bytes) -> tuple[np.ndarray, np.ndarray]:
    step, n = np.frombuffer(zlib.decompress(bag), np.uint8).reshape(8, -1).T.copy().view("<u4").T
    return np.cumsum(step, dtype=np.int64), n


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document with its n-grams as numbers, and after each part one with the n-grams they stand for.

    That one also has the count of each n-gram in the documents that the model is fitted on.
    """
    part, number, fitted, total = TaskContext.get().partitionId() << 32, {}, np.zeros(0, np.int64), 0
    names = ["doc_id", "lang", "part", "size", "bag", "grams", "n"]
    longs = pa.list_(pa.int64())

    def listed() -> pa.RecordBatch:
        none = [pa.nulls(1, kind) for kind in (*kinds, pa.int64(), pa.int64(), pa.binary())]
        none[2] = pa.array([part], pa.int64())
        return pa.RecordBatch.from_arrays([*none, pa.array([list(number)], longs), pa.array([fitted], longs)], names)

    for batch in batches:
        texts, fits = batch["text"].to_pylist(), batch["fits"].to_numpy(zero_copy_only=False)
        kinds = batch["doc_id"].type, batch["lang"].type
        for cut in parts(texts):
            gram, size = _grams(texts[cut])
            different, place = np.unique(gram, return_inverse=True)
            numbers = np.array([number.setdefault(g, len(number)) for g in different.tolist()], np.int64)
            cell, n = np.unique(np.repeat(np.arange(len(size)), size) << 32 | numbers[place], return_counts=True)
            text, cell = cell >> 32, cell & 0xFFFFFFFF
            learnt = fits[cut][text]
            counts = np.bincount(cell[learnt], n[learnt], len(number)).astype(np.int64)
            counts[: len(fitted)] += fitted
            fitted, ends = counts, np.searchsorted(text, np.arange(len(size) + 1))
            bags = [_packed(cell[a:b], n[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            ids = [batch[c].slice(cut.start, len(size)) for c in ("doc_id", "lang")]
            rest = [pa.array(np.full(len(size), part)), pa.array(size), pa.array(bags, pa.binary()), pa.nulls(len(size), longs), pa.nulls(len(size), longs)]
            yield pa.RecordBatch.from_arrays([*ids, *rest], names)
            total += len(gram)
            if total >= PART:
                yield listed()
                part, number, fitted, total = part + 1, {}, np.zeros(0, np.int64), 0
    if number:
        yield listed()


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What counts of 0, 1, 2, and 3 or more lose, from how many n-grams have a count of 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(1, n) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 0.9, 1.9, 2.9])


def smoothed(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """The probability ``p`` of the last character of each n-gram in ``counts`` (gram, n), which may have counts of 0.

    The highest order uses counts, lower ones the number of different characters
    before. Counts of 1, 2, and 3 or more have discounts of their own, and what they
    free goes to the next lower order.
    """
    counts = materialize(counts, "gram-counts")
    n_grams, *few = counts.agg(F.count("*"), *[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
    cut = F.get(F.array(*[F.lit(float(d)) for d in _discounts(*few)]), F.least("n", F.lit(3)).cast("int"))
    before = Window.partitionBy(F.shiftrightunsigned("gram", UNIT))
    shares = counts.select("gram", "n", cut.alias("cut"), F.sum("n").over(before).alias("total"), F.sum(cut).over(before).alias("freed"))
    if order == 1:
        shares = shares.withColumn("below", F.lit(1 / max(1, n_grams)))
    else:
        end = F.col("gram").bitwiseAND(F.lit((1 << UNIT * (order - 1)) - 1))
        lower = smoothed(counts.groupBy(end.alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n")), order - 1)
        shares = shares.join(lower.select(F.col("gram").alias("end"), F.col("p").alias("below")), end == F.col("end"))
    p = F.when(F.col("total") > 0, (F.col("n") - F.col("cut") + F.col("freed") * F.col("below")) / F.col("total"))
    return shares.select("gram", F.coalesce(p, "below").alias("p"))


def kneser_ney_probabilities(counts: np.ndarray) -> np.ndarray:
    """What ``smoothed`` gives, for a full table of counts with one axis per place, of an alphabet that is small enough."""
    if counts.ndim == 1:
        below = np.full(counts.shape, 1 / counts.size)
    else:
        below = kneser_ney_probabilities((counts > 0).sum(0))
    cut = _discounts(*(int((counts == k).sum()) for k in (1, 2, 3, 4)))[np.minimum(counts, 3)]
    total = counts.sum(-1, keepdims=True)
    freed = cut.sum(-1, keepdims=True)
    return np.where(total > 0, (counts - cut + freed * below) / np.maximum(total, 1), below)


def fitting_ids(good: DataFrame, limit: int) -> DataFrame:
    """The ids in ``good``, or about ``limit`` of them if there are more, the same ones at every run."""
    share = min(1.0, limit / max(1, good.count()))
    return good.where(F.pmod(F.xxhash64("good"), F.lit(1 << 30)) < int(share * (1 << 30)))


def _perplexities(bags: pa.Table, model: pa.Table) -> pa.Table:
    """The perplexity of each document of a part, from the log probabilities of the part's n-grams."""
    logs = np.zeros(len(model))
    logs[model["number"].to_numpy()] = model["log"].to_numpy()
    totals = [logs[number] @ n for number, n in map(_unpacked, bags["bag"].to_pylist())]
    size = bags["size"].to_numpy()
    perplexity = pa.array(10 ** (-np.array(totals, np.float64) / np.maximum(size, 1)), mask=size == 0)
    return pa.table({"doc_id": bags["doc_id"], "lang": bags["lang"], "perplexity": perplexity})


def perplexities(docs: DataFrame, good: DataFrame) -> DataFrame:
    """doc_id, language and perplexity for each character of all ``docs``, under a model of those with an id in ``good``."""
    ids = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in ("doc_id", "lang"))
    texts = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(good), F.col("doc_id") == F.col("good"), "left")
    bags = texts.select("doc_id", "lang", "text", F.col("good").isNotNull().alias("fits")).mapInArrow(
        _bags, f"{ids}, part long, size long, bag binary, grams array<bigint>, n array<bigint>"
    )
    stored = bucketed(bags, "gram-bags", "part")
    listed = stored.where("grams is not null").select("part", F.posexplode(F.arrays_zip("grams", "n")).alias("number", "of"))
    asked = listed.select("part", "number", F.col("of.grams").alias("gram"), F.col("of.n").alias("n"))
    model = smoothed(asked.groupBy("gram").agg(F.sum("n").alias("n")))
    logs = asked.join(model, "gram").select(F.col("part").alias("of"), "number", F.log10("p").alias("log"))
    documents = stored.where("bag is not null").select("doc_id", "lang", "part", "size", "bag")
    return documents.groupBy("part").cogroup(logs.groupBy("of")).applyInArrow(_perplexities, f"{ids}, perplexity double")


def judge(docs: DataFrame, labels: DataFrame, fitted: int = FITTED) -> DataFrame:
    """doc_id, language, perplexity for each character, the limit of the language, and whether the document is kept."""
    good = labels.where("quality = 1").select(F.col("doc_id").alias("good")).distinct()
    scored = materialize(perplexities(docs, fitting_ids(good, fitted)), "perplexities")
    trusted = scored.join(good, F.col("doc_id") == F.col("good"), "left_semi")
    limit = F.percentile_approx("perplexity", QUANTILE, 10_000) * SLACK
    by_language = trusted.groupBy(F.col("lang").alias("of")).agg(limit.alias("own"))
    overall = trusted.agg(limit).first()[0]
    return scored.join(by_language, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "doc_id",
        "lang",
        "perplexity",
        F.coalesce("own", F.lit(overall).cast("double")).alias("limit"),
        F.coalesce(F.col("perplexity") <= F.coalesce("own", F.lit(overall).cast("double"), F.col("perplexity")), F.lit(False)).alias("kept"),
    )
