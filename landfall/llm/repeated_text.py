"""Removal of long byte strings that occur more than once in a corpus.

Two equal strings of ``LENGTH`` bytes have the same least hash of their short parts.
That hash sends them to the same task. Each text is cut into fragments, runs of
string starts with one such hash. Only fragments whose hash occurs again are
gathered. Equal fragments count as one, and those that differ from all others on
both sides of the short part hold no repeated string. Suffix arrays with common
prefixes find the equal strings in the rest.

A hash of very many fragments is split over tasks by text. Each task then also
reports one hash for each different string of them, and counts of these join
what the split has parted.

Defined results: NULL text is an empty text; texts shorter than ``LENGTH`` lose
nothing; a text that occurs twice is lost as a whole if it is long enough; rows
are told apart even if ids are missing or repeated. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import ROW, packed, stored_rows, unpacked
from landfall.llm.hashing import BASE, mix
from landfall.llm.suffix_array import common_prefixes, suffix_array
from landfall.runtime import materialize

LENGTH, GRAM = 400, 16
#: Bytes of fragments in one suffix array, and fragments of one hash that one task takes.
ARRAY_BYTES, GROUP = 1 << 21, 2_000


def _part_hashes(raw: np.ndarray) -> np.ndarray:
    x = raw.astype(np.uint64) + np.uint64(1)
    for step in (1, 2, 4, 8):
        x = x[:-step] * np.uint64(pow(BASE, step, 1 << 64)) + x[step:]
    return mix(x)


def _least_of(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, from running minima of blocks in both directions."""
    blocks = np.concatenate([x, np.full(-len(x) % width, np.uint64(2**64 - 1))]).reshape(-1, width)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    n = len(x) - width + 1
    return np.minimum(to_end[:n], from_start[width - 1 : width - 1 + n])


def fragments(text: bytes, length: int = LENGTH) -> list[tuple[int, int, int, int]]:
    """Hash, first start and number of starts of each fragment, and where in it the part with this hash stands (-1: in several places)."""
    if len(text) < length:
        return []
    width = length - GRAM + 1
    x = _part_hashes(np.frombuffer(text, np.uint8))
    least = _least_of(x, width)
    start = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    end = np.append(start[1:], len(least))
    codes = least[start].view(np.int64).tolist()
    found = []
    for h, a, b in zip(codes, start.tolist(), end.tolist(), strict=True):
        places = np.flatnonzero(x[a : b + width - 1] == least[a])
        found.append((h, a, b - a, int(places[0]) if len(places) == 1 else -1))
    return found


def repeated_starts(pieces: list[bytes], length: int = LENGTH) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each piece, which of its string starts occur again in any piece, and which are the first of their kind in order."""
    sizes = np.array([len(p) + 1 for p in pieces])
    s = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + 1
    begins = np.concatenate([[0], np.cumsum(sizes)])
    s[begins[1:] - 1] = 0
    order = suffix_array(s)
    previous, shared = common_prefixes(s, order)
    left = np.repeat(begins[1:] - 1, sizes) - np.arange(len(s))  # bytes to the end of the piece
    whole = left >= length
    same = whole & (shared >= length)
    again = same.copy()
    again[previous[same]] = True
    first = whole & ~same
    cut = begins[1:-1]
    return np.split(again, cut), np.split(first, cut)


def _to_sort(held: list[tuple], length: int) -> tuple[list[int], np.ndarray]:
    """The fragments that a suffix array must tell apart, and how many equal ones each fragment has, itself included.

    A string of ``length`` bytes around the short part holds at least half of the other
    bytes on one side of it. So two fragments share a string only if they agree in that
    many bytes before or after the part. This says nothing where the part stands in
    several places of a fragment, or where other tasks hold fragments of the same hash.
    """
    half = (length - GRAM + 1) // 2
    first: dict[tuple[int, bytes], int] = {}
    same = np.array([first.setdefault((h[1], h[3]), k) for k, h in enumerate(held)])
    unclear = {h[1] for h in held if h[4] or h[5] < 0}
    sides: dict[int, list[tuple]] = {}
    for k in first.values():
        _, code, _, piece, _, at = held[k]
        if code not in unclear:
            before = [(code, 0, piece[at - half : at])] if at >= half else []
            after = [(code, 1, piece[at + GRAM : at + GRAM + half])] if at + GRAM + half <= len(piece) else []
            sides[k] = before + after
    times = Counter(side for both in sides.values() for side in both)
    chosen = [k for k in first.values() if k not in sides or any(times[side] > 1 for side in sides[k])]
    return chosen, np.bincount(same, minlength=len(held))[same]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edge[::2], edge[1::2]


def _search(length: int, bins: int):
    """A task's search: rows (row, hash, first, piece, split, anchor) in order of hash to spans.

    For split groups it also gives the hashes of their different strings with
    their places, dealt over ``bins``, one row for each.
    """

    def found(held: list[tuple]) -> pd.DataFrame:
        spans, strings, rows, places = [], [], [], []
        chosen, copies = _to_sort(held, length)
        spans.extend((h[0], h[2], h[2] + len(h[3])) for h, n in zip(held, copies.tolist(), strict=True) if n > 1)
        again, first = repeated_starts([held[k][3] for k in chosen], length) if chosen else ([], [])
        for k, here, new in zip(chosen, again, first, strict=True):
            row, _, at, piece, split, _ = held[k]
            if copies[k] > 1:
                here[: len(piece) - length + 1] = True
            else:
                begin, end = _runs(here)
                spans.extend((row, at + a, at + b - 1 + length) for a, b in zip(begin.tolist(), end.tolist(), strict=True))
            if split:
                open_starts = np.flatnonzero(new | (~here & (np.arange(len(here)) <= len(piece) - length)))
                strings.extend(xxhash.xxh3_128_digest(piece[a : a + length]) for a in open_starts.tolist())
                rows.append(np.full(len(open_starts), row))
                places.append(open_starts + at)
        out = pd.DataFrame(spans, columns=["row", "start", "end"]).assign(bin=None, strings=None, rows=None, places=None)
        if not strings:
            return out
        code = np.frombuffer(b"".join(strings), np.int64).reshape(-1, 2)
        bin_of = code[:, 0] % bins
        order = np.argsort(bin_of, kind="stable")
        used, begin = np.unique(bin_of[order], return_index=True)
        deal = lambda x: np.split(x[order], begin[1:])
        columns = {"bin": used, "strings": [x.ravel() for x in deal(code)], "rows": deal(np.concatenate(rows)), "places": deal(np.concatenate(places))}
        return pd.concat([out.astype(object), pd.DataFrame(columns).assign(row=None, start=None, end=None).astype(object)])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for item in batch.itertuples(index=False, name=None):
                if size > ARRAY_BYTES and item[1] != held[-1][1]:
                    yield found(held)
                    held, size = [], 0
                held.append(item)
                size += len(item[3])
        if held:
            yield found(held)

    return search


def _join_split(length: int):
    """Spans of the strings that several parts of split groups report, for one bin."""

    def join(group: pd.DataFrame) -> pd.DataFrame:
        code = np.concatenate([np.asarray(x).reshape(-1, 2) for x in group["strings"]])
        row, place = (np.concatenate([*group[c]]) for c in ("rows", "places"))
        _, kind, times = np.unique(code, axis=0, return_inverse=True, return_counts=True)
        twice = times[kind.ravel()] > 1
        row, place = row[twice], place[twice]
        order = np.lexsort((place, row))
        row, place = row[order], place[order]
        new = np.append(True, (row[1:] != row[:-1]) | (place[1:] > place[:-1] + length))[: len(row)]
        last = np.append(new[1:], True)[: len(row)]
        return pd.DataFrame({"row": row[new], "start": place[new], "end": place[last] + length})

    return join


def _cut(text: bytes, spans: list) -> tuple[bytes, int, int]:
    """The text without the spans, the number of bytes removed, and of separate runs removed."""
    kept, at, runs, lost = [], 0, 0, 0
    reach = -1
    for a, b in sorted((s["start"], s["end"]) for s in spans):
        if a > reach:
            runs += 1
            kept.append(text[max(at, 0) : a])
            lost += b - a
            reach = at = b
        elif b > reach:
            lost += b - reach
            reach = at = b
    kept.append(text[at:])
    return b"".join(kept), lost, runs


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """For each different text its ``digest``, figures, and the whole characters that are left (NULL if nothing is cut)."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    texts = docs.select(F.unhex(F.md5(text)).alias("digest"), text.alias("text")).groupBy("digest").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    texts = stored_rows(texts, "repeat-texts")

    def list_fragments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(row, *f) for row, text in zip(batch[ROW], batch["text"], strict=True) for f in fragments(text, length)]
            yield pd.DataFrame(rows, columns=["row", "hash", "first", "n", "anchor"])

    listed = materialize(texts.where(F.octet_length("text") >= length).select(ROW, "text").mapInPandas(list_fragments, "row long, hash long, first long, n long, anchor long"), "fragments")
    common = listed.groupBy(F.col("hash").alias("h")).agg(F.count("*").alias("times"), F.max(F.col("anchor") < 0).alias("within")).where("times > 1 or within")
    spots = listed.join(common, F.col("hash") == F.col("h")).groupBy("row").agg(F.collect_list(F.struct("hash", "first", "n", "anchor", "times")).alias("spots"))
    piece = F.substring("text", F.col("s.first").cast("int") + 1, (F.col("s.n") + (length - 1)).cast("int"))
    groups = F.floor(F.col("s.times") / GROUP)
    gathered = (
        texts.select(ROW, "text")
        .join(spots, F.col(ROW) == F.col("row"))
        .select("row", "text", F.explode("spots").alias("s"))
        .select("row", F.col("s.hash").alias("hash"), F.col("s.first").alias("first"), piece.alias("piece"), (groups > 0).alias("split"), F.col("s.anchor").alias("anchor"), F.pmod(F.xxhash64("row"), groups + 1).alias("part"))
    )
    ordered = gathered.repartition("hash", "part").sortWithinPartitions("hash", "part").drop("part")
    # About 200 strings start in a fragment; a bin gets some 500,000 of them.
    hot = common.where(F.col("times") >= GROUP).agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    schema = "row long, start long, end long, bin long, strings array<long>, rows array<long>, places array<long>"
    found = materialize(ordered.mapInPandas(_search(length, 1 + hot // 2_500), schema), "repeat-spans")
    parted = found.where("bin is not null").select("bin", "strings", "rows", "places")
    joined = parted.groupBy("bin").applyInPandas(_join_split(length), "row long, start long, end long")
    spans = found.where("bin is null").select("row", "start", "end").union(joined)
    by_text = spans.groupBy(F.col("row").alias("of")).agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for digest, text, copies, spans in batch[["digest", "text", "copies", "spans"]].itertuples(index=False, name=None):
                if copies > 1 and len(text) >= length:
                    spans = [{"start": 0, "end": len(text)}]
                left, lost, runs = (text, 0, 0) if spans is None else _cut(text, spans)
                rows.append((digest, len(text), lost, runs, hashlib.sha256(left).hexdigest(), left.decode("utf-8", "ignore") if lost else None))
            yield pd.DataFrame(rows, columns=["digest", "n_bytes", "n_removed", "n_spans", "kept_sha256", "left"])

    schema = "digest binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string, left string"
    return texts.join(by_text, F.col(ROW) == F.col("of"), "left").select("digest", "text", "copies", "spans").mapInPandas(cut, schema)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, bytes, removed bytes and runs, and the SHA-256 of what is left, for every document."""
    cut = cut_repeats(docs, length).drop("left")
    rows = docs.select("doc_id", F.unhex(F.md5(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))).alias("of"))
    return rows.join(cut, F.col("of") == F.col("digest")).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with the repeated strings cut from their texts, and all other columns as they were.

    Where a cut splits a character, its remaining bytes go too.
    """
    cut = materialize(cut_repeats(docs, length).where("n_removed > 0").select(F.col("digest").alias("_digest"), F.col("left").alias("_left")), "cut-texts")
    own = F.unhex(F.md5(F.encode(F.coalesce("doc.text", F.lit("")), "UTF-8")))
    text = F.when(F.col("_digest").isNull(), F.col("doc.text")).otherwise(F.col("_left"))
    return unpacked(packed(docs).join(cut, own == F.col("_digest"), "left"), docs.columns, text)
