"""A log-bilinear language model, trained with noise-contrastive estimation.

The model predicts an output class from a weighted sum of the vectors of the words
before it. The most frequent words have a class each; every other word belongs to
the class of its last two bytes and takes its share of that class by its count in
the training texts. So probabilities add up to 1 over all words, known or not.

Training is one pass of every task over its own texts from the same start; the
parameters are then averaged, weighted by tokens. All corpus counts are exact.

Defined results: NULL text is an empty text with only its end token; a NULL id
belongs to the training texts; repeated rows are scored each. Other columns are
not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import ROW, stored_rows
from landfall.llm.hashing import parts, words_of

TOP, TAILS = 127, 128
SIZE = TOP + 1 + TAILS  # outputs: frequent words, end of text, tail classes
DIM, CONTEXT, NOISE, BATCH = 16, 4, 64, 1024
RATE = 0.1
#: Words whose counts every task holds; the counts of others are joined.
HELD = 100_000
END = np.uint64(1)


@dataclass
class Vocabulary:
    """Counts of the ``HELD`` most frequent words, sorted by hash, and totals over all words."""

    code: np.ndarray
    count: np.ndarray
    output: np.ndarray  # the class of a frequent word, else -1
    share: np.ndarray  # log10 of the weight of each tail class
    noise: np.ndarray
    tokens: int
    words: int


def in_training(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 != 2, F.lit(True))


def _tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and tail class of each token, with an end token after each text."""
    words = words_of(texts)
    ends = np.searchsorted(words.text, np.arange(len(texts)), "right")
    tail = (words.tail.astype(np.uint32) * np.uint32(2654435761) >> np.uint32(25)).astype(np.int64)
    return np.insert(words.code, ends, END), np.insert(words.text, ends, np.arange(len(texts))), np.insert(tail, ends, 0)


def count_words(texts: DataFrame) -> DataFrame:
    """Hash ``h``, tail class and count of each token of the training texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            code, _, tail = _tokens(batch["text"].tolist())
            h, first, n = np.unique(code, return_index=True, return_counts=True)
            yield pd.DataFrame({"h": h.view(np.int64), "tail": tail[first], "n": n})

    return texts.select("text").mapInPandas(count, "h long, tail long, n long").groupBy("h").agg(F.first("tail").alias("tail"), F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """What tasks need of the counts: at most ``HELD`` words and one weight per tail class."""
    held = counts.orderBy(F.desc("n"), "h").limit(HELD).toPandas()
    end = held["h"] == int(END)
    frequent = held.index[~end][:TOP]
    output = np.full(len(held), -1)
    output[frequent] = np.arange(len(frequent))
    output[end.to_numpy()] = TOP
    alone = [int(h) for h in held["h"][output >= 0]]
    sums = counts.where(~F.col("h").isin(alone or [0])).groupBy("tail").agg(F.sum(F.col("n") + 1).alias("weight"), F.sum("n").alias("n")).toPandas()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    weight, noise = np.ones(TAILS), np.ones(SIZE)
    weight[sums["tail"]] += sums["weight"]
    noise[TOP + 1 + sums["tail"]] += sums["n"]
    noise[output[output >= 0]] += held["n"].to_numpy()[output >= 0]
    order = np.argsort(held["h"].to_numpy(np.int64).view(np.uint64))
    code = held["h"].to_numpy(np.int64).view(np.uint64)[order]
    return Vocabulary(code, held["n"].to_numpy(np.int64)[order], output[order], np.log10(weight), noise / noise.sum(), int(total[0]), int(total[1]))


def _look_up(vocab: Vocabulary, code: np.ndarray, tail: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Output class and count of each token; the count is 0 where the vocabulary doesn't hold the word."""
    if not len(vocab.code):
        return TOP + 1 + tail, np.zeros(len(code), np.int64)
    at = np.minimum(np.searchsorted(vocab.code, code), len(vocab.code) - 1)
    held = vocab.code[at] == code
    output = np.where(held, vocab.output[at], -1)
    return np.where(output >= 0, output, np.where(code == END, TOP, TOP + 1 + tail)), np.where(held, vocab.count[at], 0)


def _contexts(output: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The classes of the ``CONTEXT`` tokens before each one; ``SIZE`` where the text has none."""
    before = np.full((len(output), CONTEXT), SIZE)
    for k in range(1, CONTEXT + 1):
        same = text[k:] == text[:-k]
        before[k:, k - 1][same] = output[:-k][same]
    return before


class LogBilinear:
    """Vectors ``seen`` of context words, ``wanted`` of outputs, weights by distance, and a bias."""

    def __init__(self, noise: np.ndarray) -> None:
        random = np.random.default_rng(0)
        self.seen = random.normal(0, 0.1, (SIZE + 1, DIM)).astype(np.float32)
        self.wanted = random.normal(0, 0.1, (SIZE, DIM)).astype(np.float32)
        self.near = np.ones((CONTEXT, DIM), np.float32)
        self.bias = np.log(noise).astype(np.float32)
        self.noise = noise

    def parameters(self) -> list[np.ndarray]:
        return [self.seen, self.wanted, self.near, self.bias]

    def load(self, flat: np.ndarray) -> LogBilinear:
        for p in self.parameters():
            p[...] = flat[: p.size].reshape(p.shape)
            flat = flat[p.size :]
        return self

    def predicted(self, before: np.ndarray) -> np.ndarray:
        return sum(self.seen[before[:, k]] * self.near[k] for k in range(CONTEXT))

    def train(self, before: np.ndarray, target: np.ndarray, random: np.random.Generator, squares: list[np.ndarray]) -> None:
        """A step on one batch: tell each target from noise words, which the batch shares."""
        drawn = random.choice(SIZE, NOISE, p=self.noise)
        rate = np.log(NOISE * self.noise).astype(np.float32)
        state = self.predicted(before)
        vector = self.wanted[target]
        right = 1 / (1 + np.exp(-((state * vector).sum(1) + self.bias[target] - rate[target])))
        wrong = 1 / (1 + np.exp(-(state @ self.wanted[drawn].T + self.bias[drawn] - rate[drawn])))
        pull = 1 - right
        back = pull[:, None] * vector - wrong @ self.wanted[drawn]
        hot = np.zeros((SIZE, len(target)), np.float32)
        hot[target, np.arange(len(target))] = pull
        steps = [np.zeros_like(p) for p in self.parameters()]
        steps[1] += hot @ state
        np.add.at(steps[1], drawn, -(wrong.T @ state))
        steps[3] += hot.sum(1)
        np.add.at(steps[3], drawn, -wrong.sum(0))
        for k in range(CONTEXT):
            word = np.zeros((SIZE + 1, len(target)), np.float32)
            word[before[:, k], np.arange(len(target))] = 1
            steps[0] += word @ (back * self.near[k])
            steps[2][k] = (back * self.seen[before[:, k]]).sum(0)
        for p, step, square in zip(self.parameters(), steps, squares, strict=True):
            step /= len(target)
            square += step * step
            p += RATE * step / np.sqrt(square + 1e-8)

    def log_probabilities(self, before: np.ndarray, target: np.ndarray) -> np.ndarray:
        """log10 of each target's normalised probability."""
        out = np.empty(len(target))
        for k in range(0, len(target), BATCH * 4):
            part = slice(k, k + BATCH * 4)
            score = self.predicted(before[part]) @ self.wanted.T + self.bias
            chosen = score[np.arange(len(score)), target[part]]
            top = score.max(1)
            out[part] = chosen - top - np.log(np.exp(score - top[:, None]).sum(1))
        return out / np.log(10)


def fit(texts: DataFrame, vocab: Vocabulary) -> LogBilinear:
    """The average of the models that the tasks train on their own texts."""
    shared = texts.sparkSession.sparkContext.broadcast(vocab)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, random, seen = LogBilinear(shared.value.noise), np.random.default_rng(1), 0
        squares = [np.zeros_like(p) for p in model.parameters()]
        for batch in batches:
            rows = batch["text"].tolist()
            for part in parts(rows):
                code, text, tail = _tokens(rows[part])
                target = _look_up(shared.value, code, tail)[0]
                before = _contexts(target, text)
                order = random.permutation(len(target))
                for k in range(0, len(order), BATCH):
                    model.train(before[order[k : k + BATCH]], target[order[k : k + BATCH]], random, squares)
                seen += len(target)
        if seen:
            yield pd.DataFrame({"n": [seen], "p": [np.concatenate([p.ravel() for p in model.parameters()])]})

    fits = texts.select("text").mapInPandas(train, "n long, p array<float>")
    mean = fits.select("n", F.posexplode("p")).groupBy("pos").agg((F.sum(F.col("col") * F.col("n")) / F.sum("n")).alias("mean")).orderBy("pos").toPandas()
    model = LogBilinear(vocab.noise)
    return model.load(mean["mean"].to_numpy()) if len(mean) else model


def score_texts(docs: DataFrame) -> DataFrame:
    """The log10 probability of every text under the model, and under counts of single words."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), in_training(F.col("doc_id")).alias("train"))
    learning = texts.where("train")
    counts = stored_rows(count_words(learning), "lm-counts").drop(ROW)
    vocab = vocabulary(counts)
    shared = docs.sparkSession.sparkContext.broadcast((vocab, fit(learning, vocab)))

    # Ids stay in Arrow: pandas would turn whole numbers beside a NULL into floating point.
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, model = shared.value
        for batch in batches:
            rows = batch["text"].to_pylist()
            for part in parts(rows):
                code, text, tail = _tokens(rows[part])
                output, count = _look_up(vocab, code, tail)
                size = len(rows[part])
                single, rare = output > TOP, count == 0
                log_count = np.log10(count + 1.0)
                total = model.log_probabilities(_contexts(output, text), output)
                total[single] += log_count[single] - vocab.share[output[single] - TOP - 1]
                add = lambda x: np.bincount(text, x, size)
                ends = np.searchsorted(text[rare], np.arange(size + 1))
                left = code[rare].view(np.int64)
                own = batch.slice(part.start, size)
                columns = {
                    "doc_id": own["doc_id"],
                    "train": own["train"],
                    "n_tokens": pa.array(np.bincount(text, minlength=size), pa.int64()),
                    "n_held": pa.array(add(~rare).astype(np.int64)),
                    "held_log": pa.array(add(log_count)),
                    "part_score": pa.array(add(total)),
                    "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(left)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, train boolean, n_tokens long, n_held long, held_log double, part_score double, rare array<long>"
    partial = stored_rows(texts.mapInArrow(score, schema), "lm-scores")
    rare = partial.select(ROW, F.explode("rare").alias("w")).groupBy(ROW, "w").agg(F.count("*").alias("times"))
    found = rare.join(counts, F.col("w") == F.col("h")).groupBy(F.col(ROW).alias("of")).agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("log"))
    log = F.coalesce("log", F.lit(0.0))
    return partial.join(found, F.col(ROW) == F.col("of"), "left").select(
        "doc_id",
        (~F.col("train")).alias("held_out"),
        "n_tokens",
        (F.col("n_held") + F.coalesce("more", F.lit(0))).cast("long").alias("n_known"),
        F.lit(vocab.tokens).cast("long").alias("train_tokens"),
        (F.col("held_log") + log - F.col("n_tokens") * F.lit(float(np.log10(vocab.tokens + vocab.words + 1)))).alias("base_score"),
        (F.col("part_score") + log).alias("score"),
    )
