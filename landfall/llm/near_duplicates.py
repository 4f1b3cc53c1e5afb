"""Near-duplicate texts by BagMinHash.

A text is the multiset of its five-word windows. Its signature keeps, for each
component, the first point of Poisson processes that run over the windows'
weights. Two texts agree in a component with a probability equal to their
weighted Jaccard similarity. Texts that agree in a whole band are candidates,
and the overlap of their multisets then decides.

Defined results: NULL text is an empty text; equal texts are one class, also
empty ones; texts without words are only equal or not; rows are told apart even
if ids are missing or repeated. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import ROW, packed, stored_rows, unpacked
from landfall.llm.components import components
from landfall.llm.hashing import BASE, mix, parts, shingles, words_of
from landfall.runtime import bucketed, materialize

BANDS, DEPTH = 25, 5
#: Texts of one band that a task compares at once with as many others.
CELL = 512


def signatures(items: np.ndarray, weights: np.ndarray, text: np.ndarray, n_texts: int, size: int = BANDS * DEPTH) -> np.ndarray:
    """One row of ``size`` values per text, from its items with whole-number weights.

    The weight axis is cut into [0, 1), [1, 2), [2, 4), [4, 8) ... Each item has an
    independent Poisson process on each piece up to its weight. A point has a time,
    a component and a place on the axis, and counts if the place lies below the
    weight. Points come in order of time, so an item stops as soon as its next
    point is later than every component's first one.
    """
    first = np.full(n_texts * size, np.inf)
    pieces = [(0, 1, np.arange(len(items)))]
    low = 1
    while len(more := np.flatnonzero(weights > low)):
        pieces.append((low, low, more))
        low *= 2
    item = np.concatenate([p[2] for p in pieces])
    start = np.concatenate([np.full(len(p[2]), p[0], np.float64) for p in pieces])
    length = np.concatenate([np.full(len(p[2]), p[1], np.float64) for p in pieces])
    state = mix(items[item] + start.astype(np.uint64) * np.uint64(BASE))
    limit, owner, time = weights[item].astype(np.float64), text[item], np.zeros(len(item))
    while len(state):
        state = mix(state + np.uint64(BASE))
        time = time - np.log1p(-((state >> np.uint64(11)) * 2.0**-53)) / length
        other = mix(state ^ np.uint64(0xD6E8FEB86659FD93))
        slot = owner * size + (((other >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)).astype(np.int64)
        counts = start + length * ((other & np.uint64(0xFFFFFFFF)) * 2.0**-32) < limit
        np.minimum.at(first, slot[counts], time[counts])
        going = time < first.reshape(n_texts, size).max(axis=1)[owner]
        state, time, length, start, limit, owner = (x[going] for x in (state, time, length, start, limit, owner))
    return first.reshape(n_texts, size)


def _bags(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the keys of its bands, and its windows as a set: the k-th copy of a window is an element of its own."""
    code, text = shingles(*words_of(texts)[:2])
    order = np.lexsort((code, text))
    code, text = code[order], text[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    copies = np.diff(np.append(at, len(code)))
    nth = np.arange(len(code)) - np.repeat(at, copies)
    bag = (mix(code + nth.astype(np.uint64) * np.uint64(BASE)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    sign = signatures(code[at], copies, text[at], len(texts)).view(np.uint64)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(texts), 1))
    for k in range(DEPTH):
        keys = mix(keys * np.uint64(BASE) + sign[:, k::DEPTH])
    ends = np.searchsorted(text, np.arange(len(texts) + 1))
    for k in range(len(texts)):
        yield (keys[k].view(np.int64) if ends[k + 1] > ends[k] else keys[k, :0].view(np.int64)), bag[ends[k] : ends[k + 1]]


def _cell_links(cell: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links (a, b) between the askers and the other rows of one cell that are of different classes."""
    asks = cell["asks"].to_numpy()
    others, askers = cell[~asks], cell[asks]
    ids, labels, bags = others[ROW].to_numpy(), others["label"].to_numpy(), others["bag"].tolist()
    size = np.array([len(x) for x in bags], np.int64)
    item = np.concatenate([*bags, np.zeros(0, np.int32)])
    order = np.argsort(item, kind="stable")
    item, owner = item[order], np.repeat(np.arange(len(bags)), size)[order]
    found = [np.zeros((0, 2), np.int64)]
    for row, label, bag in zip(askers[ROW], askers["label"], askers["bag"], strict=True):
        bag = np.unique(bag)
        low, high = np.searchsorted(item, bag), np.searchsorted(item, bag, "right")
        n = high - low
        at = np.repeat(high - np.cumsum(n), n) + np.arange(n.sum())
        common = np.bincount(owner[at], minlength=len(bags))
        near = ids[(common >= similarity * (size + len(bag) - common)) & (labels != label)]
        found.append(np.column_stack([np.full(len(near), row), near]))
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"])


def _bags_of(ids: DataFrame, bags: DataFrame, home: str) -> DataFrame:
    """The bags of the texts in ``ids``, found by the column ``home`` that they are stored by, so that only ids are shuffled."""
    homes = bags.select(F.col(ROW).alias("of"), F.col(home).alias("at"))
    wanted = ids.distinct().join(homes, F.col("id") == F.col("of")).select("at")
    return materialize(bags.join(wanted, F.col(home) == F.col("at"), "left_semi").select(ROW, "bag"), "shared-bags")


def _links(bags: DataFrame, similarity: float, home: str = ROW) -> DataFrame:
    """Links (a, b) that join all texts of one band whose overlap is large enough.

    First each text of a band is compared with one of them, the one that shares most
    bands with others: among many edited copies this is the least edited one, to
    which the others are closest. So most texts of a large band need one comparison.
    Then every pair of a band that these links leave in different classes is compared:
    the texts outside the largest class of the band ask all texts of the band.

    Most texts share no band with another, so their bags stay where they are stored.
    """
    members = materialize(bags.select(F.explode("keys").alias("key"), F.col(ROW).alias("id")), "band-members")
    sizes = members.groupBy(F.col("key").alias("k")).agg(F.count("*").alias("n")).where("n > 1")
    shared = members.join(sizes, F.col("key") == F.col("k")).select("key", "id", "n")
    weights = shared.groupBy(F.col("id").alias("of")).agg(F.sum("n").alias("weight"))
    members = materialize(shared.join(weights, F.col("id") == F.col("of")).select("key", "id", "n", F.struct("weight", "id").alias("rank")), "band-members")
    bags = _bags_of(members.select("id"), bags, home)
    sets = bags.select(F.col(ROW).alias("of"), "bag")
    centres = members.groupBy(F.col("key").alias("k")).agg(F.max("rank")["id"].alias("centre"))
    near = members.join(centres, F.col("key") == F.col("k")).where("id <> centre")
    pairs = near.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()
    left = pairs.join(sets.withColumnRenamed("bag", "x"), F.col("a") == F.col("of")).drop("of")
    sized = left.join(sets.withColumnRenamed("bag", "y"), F.col("b") == F.col("of")).select(
        "a", "b", F.size(F.array_intersect("x", "y")).alias("common"), (F.size("x") + F.size("y")).alias("total")
    )
    central = materialize(sized.where(F.col("common") >= similarity * (F.col("total") - F.col("common"))).select("a", "b"), "near-links")
    return central.union(_open_links(members.where("n > 2").select("key", "id"), central, bags, similarity))


def _open_links(members: DataFrame, links: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """Links between texts of one band that ``links`` leave in different classes.

    The pairs of a band form a table of askers by texts. It is cut into cells of about
    ``CELL`` of each, so no task holds more of a band, however large that is.
    """
    label = components(links).select(F.col("id").alias("of"), "label")
    placed = materialize(members.join(label, F.col("id") == F.col("of"), "left").select("key", "id", F.coalesce("label", "id").alias("label")), "band-classes")
    counts = placed.groupBy(F.col("key").alias("k"), "label").agg(F.count("*").alias("n"))
    split = counts.groupBy("k").agg(F.max_by("label", F.struct("n", "label")).alias("largest"), F.sum("n").alias("n"), F.max("n").alias("most")).where("n > most")
    wide, high = F.ceil(F.col("n") / CELL), F.ceil((F.col("n") - F.col("most")) / CELL)
    open_bands = placed.join(split, F.col("key") == F.col("k")).select("key", "id", "label", (F.col("label") != F.col("largest")).alias("outside"), wide.alias("wide"), high.alias("high"))
    place = lambda n: F.pmod(F.xxhash64("id"), n)
    texts = open_bands.select("key", "id", "label", F.lit(False).alias("asks"), place(F.col("wide")).alias("x"), F.explode(F.sequence(F.lit(0), F.col("high") - 1)).alias("y"))
    askers = open_bands.where("outside").select("key", "id", "label", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.col("wide") - 1)).alias("x"), place(F.col("high")).alias("y"))
    cells = texts.union(askers).join(bags.select(ROW, "bag"), F.col("id") == F.col(ROW)).select("key", "x", "y", "asks", "label", ROW, "bag")
    found = cells.groupBy("key", "x", "y").applyInPandas(lambda rows: _cell_links(rows, similarity), "a long, b long")
    return materialize(found.distinct(), "near-links")


def text_digest(text: Column) -> Column:
    """What equal texts share; NULL is an empty text."""
    return F.unhex(F.md5(F.encode(F.coalesce(text, F.lit("")), "UTF-8")))


def text_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per different text: its digest ``d`` and its ``class``.

    Equal texts are first joined to one, which combines before the shuffle, so
    any number of copies is compared once. That shuffle deals them by digest, and
    their bags are stored the same way.
    """

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = batch["text"].tolist()
            for part in parts(texts):
                keys, bags = zip(*_bags(texts[part]), strict=True)
                yield pd.DataFrame({"digest": batch["digest"].iloc[part], "keys": keys, "bag": bags, ROW: np.arange(row, row + len(keys))})
                row += len(keys)

    text = F.coalesce("text", F.lit(""))
    distinct = docs.select(text_digest(F.col("text")).alias("digest"), text.alias("text")).groupBy("digest").agg(F.first("text").alias("text"))
    bags = bucketed(distinct.mapInPandas(sketch, f"digest binary, keys array<bigint>, bag array<int>, {ROW} bigint"), "near-bags", "digest")
    label = components(_links(bags, similarity, "digest")).select(F.col("id").alias("of"), "label")
    return bags.select("digest", ROW).join(label, F.col(ROW) == F.col("of"), "left").select(F.col("digest").alias("d"), F.coalesce("label", ROW).alias("class"))


def classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per document: doc_id, its class, and whether it is the one that stands for the class."""
    rows = stored_rows(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "near-rows")
    labelled = text_classes(docs, similarity)
    placed = materialize(rows.join(labelled, F.col("digest") == F.col("d")).select("doc_id", "class", ROW), "near-classes")
    first = placed.groupBy(F.col("class").alias("c")).agg(F.min_by(ROW, F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)), ROW)).alias("first"), F.count("*").alias("n_docs"))
    return placed.join(first, F.col("class") == F.col("c")).select("doc_id", F.col("class").alias("class_id"), "n_docs", (F.col(ROW) == F.col("first")).alias("kept"), ROW)


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One document of each class, the one with the least id, with all columns as they were."""
    stored = stored_rows(packed(docs), "near-docs")
    kept = classes(stored.select(F.col(ROW).alias("doc_id"), F.col("doc.text").alias("text")), similarity).where("kept").select(F.col("doc_id").alias("_of"))
    return unpacked(stored.join(kept, F.col(ROW) == F.col("_of"), "left_semi"), docs.columns)
