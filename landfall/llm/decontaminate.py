"""Documents that hold benchmark items, found by q-gram filtering.

An item of m characters that occurs with at most k edits shares at least
m - q + 1 - kq of its q-grams with the text, and their diagonals (place in the
text less place in the item) lie within 2k + 1 of each other. So shared q-grams are
counted in overlapping diagonal bands, and only bands with enough are aligned.

Texts are compared in lower case with white space as one blank. Defined results:
NULL texts and items shorter than a q-gram match nothing; equal items are searched
once for each id; repeated documents are each reported. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.hashing import BASE, mix, parts

Q = 12
EDIT_SHARE = 0.05
#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 8_000_000
_FOLD = np.array([ord(c.lower()) if len(c.lower()) == 1 else i for i, c in enumerate(map(chr, range(0xD800)))], np.uint32)
_FOLD[[9, 10, 11, 12, 13, 0xA0]] = 32


def _plain(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points in lower case with single blanks, and the place of each in ``text``."""
    low = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    low = np.where(low < len(_FOLD), _FOLD[np.minimum(low, len(_FOLD) - 1)], low)
    blank = low == 32
    keep = np.flatnonzero(~(blank & np.concatenate([[False], blank[:-1]])))
    return low[keep], keep


def _grams(codes: np.ndarray) -> np.ndarray:
    """A hash of each run of Q = 12 code points, from those of 4 and 8."""
    if len(codes) < Q:
        return np.zeros(0, np.uint64)
    x = codes.astype(np.uint64)
    power = lambda k: np.uint64(pow(BASE, k, 1 << 64))
    x = x[:-1] * power(1) + x[1:]
    four = x[:-2] * power(2) + x[2:]
    eight = four[:-4] * power(4) + four[4:]
    return mix(eight[:-4] * power(4) + four[8:])


class Items(NamedTuple):
    """Benchmark items with an index of their q-grams."""

    ids: list
    codes: list[np.ndarray]
    edits: np.ndarray
    needed: np.ndarray
    gram: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray
    seen: np.ndarray


def index_items(rows: list[tuple[object, str]]) -> Items:
    kept = [(i, c) for i, c in ((i, _plain((t or "").strip())[0]) for i, t in rows) if len(c) >= Q]
    size = np.array([len(c) for _, c in kept], np.int64)
    edits = np.minimum((EDIT_SHARE * size).astype(np.int64), (size - Q) // Q)
    grams = [_grams(c) for _, c in kept]
    code = np.concatenate([*grams, np.zeros(0, np.uint64)])
    item = np.repeat(np.arange(len(kept)), size - Q + 1)
    place = np.concatenate([*map(np.arange, map(len, grams)), np.zeros(0, np.int64)]).astype(np.int64)
    order = np.argsort(code, kind="stable")
    gram, first = np.unique(code[order], return_index=True)
    seen = np.zeros(1 << 22, bool)
    seen[gram >> np.uint64(42)] = True
    return Items([i for i, _ in kept], [c for _, c in kept], edits, size - Q + 1 - edits * Q, gram, np.append(first, len(code)), item[order], place[order], seen)


def _align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest edits of ``item`` against any part of ``text``, and where the first such part ends."""
    exact = text.tobytes().find(item.tobytes())
    if exact >= 0 and exact % 4 == 0:
        return 0, exact // 4 + len(item)
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for k, c in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = k
        new[1:] = np.minimum(row[:-1] + (text != c), row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min()), int(row.argmin())


def find_items(texts: list[str], items: Items) -> Iterator[tuple[int, object, int, int, int]]:
    """(index of the text, item id, start, end, edits) of each place where an item occurs."""
    plain = [_plain(t) for t in texts]
    if not plain or not items.ids:
        return
    # A code point that no text has keeps q-grams inside one text.
    codes = np.concatenate([np.append(c, np.uint32(0xFFFFFFFF)) for c, _ in plain])
    begins = np.cumsum([0] + [len(c) + 1 for c, _ in plain])
    grams = _grams(codes)
    at = np.flatnonzero(items.seen[grams >> np.uint64(42)])
    slot = np.minimum(np.searchsorted(items.gram, grams[at]), len(items.gram) - 1)
    match = items.gram[slot] == grams[at]
    at, slot = at[match], slot[match]
    times = items.first[slot + 1] - items.first[slot]
    hit = np.repeat(items.first[slot] - np.cumsum(times) + times, times) + np.arange(times.sum())
    item, diagonal = items.item[hit], np.repeat(at, times) - items.place[hit]
    step = 2 * items.edits[item] + 1
    band = diagonal // step
    keys = np.concatenate([item * (1 << 40) + band + 1, item * (1 << 40) + band])  # bands are two steps wide
    key, count = np.unique(keys, return_counts=True)
    which = key >> 40
    enough = count >= items.needed[which]
    seen = set()
    for k, low in zip(which[enough], (key[enough] & ((1 << 40) - 1)) - 1, strict=True):
        code, most = items.codes[k], int(items.edits[k])
        width = 2 * most + 1
        start, stop = int(low) * width - most, (int(low) + 2) * width + len(code) + most
        # A band can reach into neighbouring texts; each of them is aligned alone.
        for doc in range(max(0, int(np.searchsorted(begins, start, "right")) - 1), min(len(plain), int(np.searchsorted(begins, stop)))):
            own, places = plain[doc]
            from_, to = max(0, start - begins[doc]), min(len(own), stop - begins[doc])
            if to - from_ < len(code) - most:
                continue
            edits, end = _align(code, own[from_:to])
            if edits > most:
                continue
            end += from_
            _, length = _align(code[::-1], own[max(from_, end - len(code) - most) : end][::-1])
            found = (doc, items.ids[k], int(places[end - length]), int(places[end - 1]) + 1, edits)
            if found not in seen:
                seen.add(found)
                yield found


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[Items]:
    """The items in blocks of bounded size, so one pass never needs more memory for a larger benchmark."""
    rows = benchmark.select("item_id", "text").where("text is not null").distinct()
    n = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    for k in range(n):
        yield index_items([tuple(r) for r in rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()])


def contaminated(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """doc_id, item_id, start, end and edits of each benchmark item in a document."""

    def searched(items: Items) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch["text"].to_pylist()
                for part in parts(texts):
                    doc, item, *places = list(zip(*find_items(texts[part], shared.value), strict=True)) or [[]] * 5
                    ids = batch["doc_id"].take(pa.array([part.start + k for k in doc], pa.int64()))
                    columns = [pa.array(c, t) for c, t in zip(places, (pa.int64(), pa.int64(), pa.int32()), strict=True)]
                    yield pa.RecordBatch.from_arrays([ids, pa.array(item, item_type), *columns], ["doc_id", "item_id", "start", "end", "edits"])

        return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(search, schema)

    # Ids stay in Arrow: pandas would turn whole numbers beside a NULL into floating point.
    item_type = benchmark.select("item_id").limit(0).toArrow().schema.field(0).type
    types = [docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]
    schema = "doc_id {}, item_id {}, start long, end long, edits int".format(*types)
    return reduce(DataFrame.union, map(searched, _blocks(benchmark, block_chars)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents without any benchmark item, with all columns as they were."""

    def cleaned(left: DataFrame, items: Items) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                texts, out = batch.tolist(), np.ones(len(batch), bool)
                for part in parts(texts):
                    out[[part.start + f[0] for f in find_items(texts[part], shared.value)]] = False
                yield pd.Series(out)

        return left.where(F.pandas_udf(clean, "boolean")(F.coalesce("text", F.lit(""))))

    return reduce(cleaned, _blocks(benchmark, block_chars), docs)
