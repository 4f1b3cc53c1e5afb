"""Runs of repeated words in texts, and texts with each run cut to one period.

A run is a stretch of words in which words ``period`` apart are the same, at least
twice as long as its smallest period, that no neighbouring word extends. Scraped
menus, broken templates and looping generators leave such stretches.

All runs of a text are maximal pairs: two places from which the same words follow,
with different words before and after. Those places are at most as far apart as
they share words, so the pair itself gives start, length and period, and nothing
has to be extended. Pairs are read from the tree of common prefixes, bottom-up.

Defined results: words are cut at ASCII white space and compare exactly; NULL,
empty and blank texts have no words and no runs; every row has its own result,
repeated ones too.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORTEST = 12
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _ranked(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Ranks of pairs: how many others are smaller."""
    pair = major * (len(major) + int(minor.max(initial=0)) + 1) + minor
    order = np.argsort(pair, kind="stable")
    new = np.append(True, np.diff(pair[order]) != 0)[: len(pair)]
    rank = np.empty(len(pair), np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(pair)), 0))
    return rank


def repeated_prefixes(letters: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places from which ``width`` letters occur again, in the order of what follows them,
    and how many letters each shares with the place before it in that order.

    Ranks of windows double in width until all differ. A window that occurs once
    has its rank for good, so only repeated ones are ranked further.
    """
    n = len(letters)
    rank = np.append(letters, letters.max(initial=0) + 1)  # the end differs from all letters
    after = lambda step: np.append(rank[step:], np.full(min(step, n + 1), rank[-1]))
    levels, step = [(1, rank)], 1
    while 2 * step <= width:
        rank, step = _ranked(rank, after(step)), 2 * step
        levels.append((step, rank))
    rank = _ranked(rank, after(width - step))
    again = lambda places: places[np.bincount(rank[places], minlength=1)[rank[places]] > 1]
    open_places = repeated = again(np.arange(n + 1))
    step = width
    levels.append((step, rank))
    while len(open_places):
        # Places with the same rank take up the ranks from there on.
        group, ahead = rank[open_places], rank[np.minimum(open_places + step, n)]
        found = _ranked(group, ahead)
        rank, step = rank.copy(), 2 * step
        rank[open_places] = group + found - _ranked(group, np.zeros(1, np.int64))
        levels.append((step, rank))
        open_places = again(open_places)
    order = repeated[np.argsort(rank[repeated])]
    first, second = order[:-1].copy(), order[1:].copy()
    for step, rank in reversed(levels):
        same = rank[first] == rank[second]
        first[same] += step
        second[same] += step
    return order, np.append(0, first - order[:-1])[: len(order)]


def _merge(one: list[int], other: list[int], shared: int, before: list[int], shortest: int, runs: dict) -> list[int]:
    """The places of two branches that share ``shared`` words, after noting the runs between them.

    The smallest period lies between neighbouring places, so each place of the
    smaller branch is held only against its two neighbours in the larger one.
    """
    small, large = (one, other) if len(one) < len(other) else (other, one)
    for place in small:
        k = bisect_left(large, place)
        for near in large[max(0, k - 1) : k + 1]:
            start, period = min(place, near), abs(place - near)
            if period <= shared and period + shared >= shortest and before[place] != before[near]:
                span = start, period + shared
                runs[span] = min(period, runs.get(span, period))
    if 8 * len(small) > len(large):
        large += small
        large.sort()
    else:
        for place in small:
            insort(large, place)
    return large


def find_runs(letters: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of at least ``shortest`` letters, in order."""
    # Both places of a run's pair share at least half of it.
    width = (shortest + 1) // 2
    if len(letters) < shortest:
        return []
    order, shared = repeated_prefixes(letters, width)
    before = [-1, *letters[:-1].tolist()]
    runs: dict[tuple[int, int], int] = {}
    open_nodes: list[tuple[int, list[int]]] = []
    branch: list[int] = []
    for place, depth in zip([*order.tolist(), 0], [*shared.tolist(), 0], strict=True):
        while open_nodes and open_nodes[-1][0] > depth:
            inner, places = open_nodes.pop()
            branch = _merge(places, branch, inner, before, shortest, runs)
        if open_nodes and open_nodes[-1][0] == depth:
            open_nodes[-1] = depth, _merge(open_nodes[-1][1], branch, depth, before, shortest, runs)
        elif depth >= width:
            open_nodes.append((depth, branch))
        branch = [place]
    return sorted((start, length, period) for (start, length), period in runs.items())


def _may_repeat(codes: np.ndarray, width: int) -> bool:
    """Whether some window of ``width`` words may occur twice; never wrong when it says no."""
    windows = np.zeros(len(codes) - width + 1, np.int64)
    for k in range(width):
        windows = windows * 0x5851F42D4C957F2D + codes[k : len(windows) + k]
    windows.sort()
    return bool((windows[1:] == windows[:-1]).any())


def runs_of(words: list[bytes], shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """The runs of a list of words, see ``find_runs``."""
    if len(words) < shortest or not _may_repeat(np.fromiter(map(hash, words), np.int64, len(words)), (shortest + 1) // 2):
        return []
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    return find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), shortest)


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, without those that a run holds after its first period."""
    keep = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        keep[start + period : start + length] = bytes(length - period)
    return b" ".join(compress(words, keep) if runs else words)


def word_runs(text: Column, shortest: int = SHORTEST) -> Column:
    """A struct of the text's runs, in order, and the text with each run cut to one period."""

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        found, ends, left = [], [0], []
        for value in texts:
            words = (value.as_py() or "").encode().split()
            runs = runs_of(words, shortest)
            found += runs
            ends.append(len(found))
            left.append(collapse(words, runs).decode())
        columns = zip(*found, strict=True) if found else [[]] * 3
        runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(RUN))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs), pa.array(left, pa.string())], ["runs", "collapsed"])

    return search(text)


def collapse_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``docs`` with each run cut to one period; white space becomes single blanks."""
    return docs.select(*[word_runs(F.col("text"), shortest)["collapsed"].alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns])


def summarise_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Per document: number of runs, the longest one (the first of equally long ones) and digests of all runs and of the text left.

    ``exponent_milli`` is the number of periods in the longest run, times 1,000.
    """
    runs, run = F.col("found.runs"), F.col("longest")
    line = lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))
    rank = lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))
    found = docs.select("doc_id", word_runs(F.col("text"), shortest).alias("found"))
    return found.withColumn("longest", F.array_max(F.transform(runs, rank))).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        (-run["start"]).alias("start"),
        run["length"].alias("length"),
        (-run["period"]).alias("period"),
        F.floor(run["length"] * 1000 / -run["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(runs, line), ""), 256).alias("runs_sha256"),
        F.sha2(F.col("found.collapsed"), 256).alias("collapsed_sha256"),
    )
