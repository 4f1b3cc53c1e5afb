"""Suffix arrays by induced sorting, and permuted common prefixes, with numpy.

Instead of one suffix at a time, all suffixes that a bucket holds are handled at
once; they induce the suffixes before them in the same order.
"""

from __future__ import annotations

import numpy as np

from landfall.llm.hashing import BASE, mix


def _types(s: np.ndarray) -> np.ndarray:
    """True for suffixes smaller than the next one; the last is greater than the empty suffix."""
    n = len(s)
    differs = np.append(s[1:] != s[:-1], True)
    less = np.append(s[:-1] < s[1:], False)
    at = np.where(differs, np.arange(n), n)
    return less[np.minimum.accumulate(at[::-1])[::-1]]


def _induce(s: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller suffixes in order."""
    size = int(s.max()) + 1
    by_seed = np.argsort(s[seeds], kind="stable")
    seed = np.split(seeds[by_seed], np.cumsum(np.bincount(s[seeds], minlength=size))[:-1])
    large: list[list[np.ndarray]] = [[] for _ in range(size)]
    less: list[list[np.ndarray]] = [[] for _ in range(size)]

    def deal(found: np.ndarray, into: list[list[np.ndarray]]) -> None:
        letter = s[found]
        found = found[np.argsort(letter.astype(np.uint16), kind="stable")]
        count = np.bincount(letter, minlength=size)
        end = np.cumsum(count)
        for c in np.flatnonzero(count):
            into[c].append(found[end[c] - count[c] : end[c]])

    def before(at: np.ndarray, kind: bool) -> np.ndarray:
        at = at[at > 0] - 1
        return at[small[at] == kind]

    def deal_bucket(held: list[np.ndarray], kind: bool, into: list[list[np.ndarray]]) -> None:
        """All of a bucket at once, and then what this adds to the same bucket."""
        done = 0
        while done < len(held):
            waiting = np.concatenate(held[done:])
            done = len(held)
            deal(before(waiting, kind), into)

    deal(np.array([len(s) - 1]), large)
    for c in range(size):
        deal_bucket(large[c], False, large)
        if len(seed[c]):
            deal(before(seed[c], False), large)
    for c in range(size - 1, -1, -1):
        deal_bucket(less[c], True, less)
        if large[c]:
            deal(before(np.concatenate(large[c])[::-1], True), less)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *(p for c in range(size) for p in (*large[c], *(x[::-1] for x in reversed(less[c]))))])


def _by_rank(name: np.ndarray) -> np.ndarray:
    """Suffixes of a string over a large alphabet in order, by ranks of twice the length each time."""
    rank, step = name.astype(np.int64) + 1, 1
    while True:
        ahead = np.zeros(len(rank), np.int64)
        ahead[: max(0, len(rank) - step)] = rank[step:]
        pair = rank * (len(rank) + 2) + ahead
        order = np.argsort(pair, kind="stable")
        new = np.empty(len(rank), np.int64)
        new[order] = np.cumsum(np.append(True, np.diff(pair[order]) != 0))
        if new.max() == len(rank):
            return order
        rank, step = new, step * 2


def _prefix_hashes(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and inverse powers from which the hash of any part follows."""
    up = np.full(len(s), BASE, np.uint64)
    down = np.full(len(s) + 1, pow(BASE, -1, 1 << 64), np.uint64)
    up[:1] = down[0] = 1
    letters = mix((s.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE))
    return np.append(np.uint64(0), np.cumsum(letters * np.multiply.accumulate(up))), np.multiply.accumulate(down)


def suffix_array(s: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``s`` (small whole numbers) in order."""
    if len(s) < 2:
        return np.arange(len(s))
    small = _types(s)
    seeds = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(seeds) > 1:
        # The first pass sorts the parts between seeds; equal parts share a name.
        total, down = _prefix_hashes(s)
        end = np.append(seeds[1:] + 1, len(s))
        part = mix((total[end] - total[seeds]) * down[seeds]) + (end - seeds).astype(np.uint64)
        is_seed = np.zeros(len(s), bool)
        is_seed[seeds] = True
        order = _induce(s, small, seeds)
        order = order[is_seed[order]]
        place = np.searchsorted(seeds, order)
        name = np.empty(len(seeds), np.int64)
        name[place] = np.cumsum(np.append(False, part[place][1:] != part[place][:-1]))
        seeds = seeds[_by_rank(name)]
    return _induce(s, small, seeds)


def common_prefixes(s: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place in the text, the suffix before it in order (-1: none) and the length that both share.

    Where the letters before both are equal too, the length is one less than that of
    the place before. Only the other places are compared, by halving on part hashes.
    """
    n = len(s)
    previous = np.full(n, -1)
    previous[order[1:]] = order[:-1]
    at = np.arange(n)
    follows = (at > 0) & (previous > 0)
    follows[follows] = (previous[at[follows] - 1] == previous[follows] - 1) & (s[at[follows] - 1] == s[previous[follows] - 1])
    start = np.flatnonzero(~follows & (previous >= 0))
    other = previous[start]
    total, down = _prefix_hashes(s)
    shared = np.zeros(len(start), np.int64)
    most = n - np.maximum(start, other)
    for bit in range(int(n).bit_length(), -1, -1):
        longer = shared + (1 << bit)
        fits = np.flatnonzero(longer <= most)
        a, b, size = start[fits], other[fits], longer[fits]
        same = (total[a + size] - total[a]) * down[a] == (total[b + size] - total[b]) * down[b]
        shared[fits[same]] = size[same]
    length = np.zeros(n, np.int64)
    length[start] = shared
    anchor = np.maximum.accumulate(np.where(follows, 0, at))
    return previous, np.where(previous >= 0, length[anchor] - (at - anchor), 0)
