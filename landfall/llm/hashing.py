"""Hashes of words and word windows for whole batches of texts, with numpy.

They are the same in every process, so tasks can compare them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 21
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit integers (the finishing step of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_UP = _powers(BASE, BLOCK + 1)
_DOWN = _powers(pow(BASE, -1, 1 << 64), BLOCK + 1)


def parts(texts: Sequence[str], size: int = BLOCK) -> Iterator[slice]:
    """Consecutive slices of ``texts`` with about ``size`` characters each, at least one text."""
    start = total = 0
    for k, text in enumerate(texts):
        if total and total + len(text) > size:
            yield slice(start, k)
            start, total = k, 0
        total += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


class Words(NamedTuple):
    """The words of some texts: hash, index of the text, and the last two bytes."""

    code: np.ndarray
    text: np.ndarray
    tail: np.ndarray


def _block_words(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and last two bytes of each word in lower-cased bytes that begin and end with a blank."""
    edge = np.flatnonzero(np.diff(_IS_SPACE[raw].view(np.int8)))
    start, end = edge[::2] + 1, edge[1::2] + 1
    up, down = (_UP, _DOWN) if len(raw) <= BLOCK else (_powers(BASE, len(raw) + 1), _powers(pow(BASE, -1, 1 << 64), len(raw) + 1))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTER[raw] * up[: len(raw)])])
    code = mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
    return start, code, raw[end - 2].astype(np.uint16) << np.uint16(8) | raw[end - 1]


def words_of(texts: Sequence[str]) -> Words:
    """All words of all texts.

    Words are runs of anything but ASCII white space; A-Z count as a-z.
    """
    coded = [t.encode("utf-8", "replace") for t in texts]
    starts = np.cumsum([1] + [len(c) + 1 for c in coded])[:-1] if coded else np.zeros(0, np.int64)
    raw = _LOWER[np.frombuffer(b" " + b" ".join(coded) + b" ", np.uint8)]
    found, begin = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint16))], 0
    while begin < len(raw) - 1:
        end = min(len(raw), begin + BLOCK)
        while end < len(raw) and not (blank := np.flatnonzero(_IS_SPACE[raw[begin + 1 : end]])).size:
            end = min(len(raw), end + BLOCK)  # a word longer than the block
        if end < len(raw):
            end = begin + 2 + int(blank[-1])
        start, code, tail = _block_words(raw[begin:end])
        found.append((start + begin, code, tail))
        begin = end - 1
    place, code, tail = map(np.concatenate, zip(*found, strict=True))
    return Words(code, np.searchsorted(starts, place, "right") - 1, tail)


def shingles(words: np.ndarray, text: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words inside one text; a shorter text is one window."""
    if not len(words):
        return words, text
    size = np.bincount(text)
    first = np.concatenate([[0], np.cumsum(size)])[:-1]
    left = (first + size)[text] - np.arange(len(words))  # words from here to the end of the text
    code = np.zeros(len(words), np.uint64)
    for k in range(width):
        part = np.zeros(len(words), np.uint64)
        part[: max(0, len(words) - k)] = words[k:]
        code = mix(code + np.where(left > k, part, np.uint64(k + 1)) + np.uint64(BASE))
    whole = (left >= width) | ((size[text] < width) & (left == size[text]))
    return code[whole], text[whole]
