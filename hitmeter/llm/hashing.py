"""Vectorised word and shingle hashes of whole texts.

A word is a run of bytes other than space and the control characters 9 to 13,
with ``A``-``Z`` lower-cased.  Word hashes come from differences of one running
polynomial sum over the bytes, so a batch of texts is hashed by a few array
operations and no Python loop over words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 1 << 20  # bytes hashed at once
_BLANK = re.compile(rb"[\x20\x09-\x0d]")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    folded = np.arange(256)
    folded[65:91] += 32
    blank = np.zeros(256, bool)
    blank[[9, 10, 11, 12, 13, 32]] = True
    return mix((folded + 1).astype(np.uint64) * np.uint64(_BASE)), blank


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _pieces(data: bytes) -> Iterator[tuple[int, int]]:
    """Stretches of about ``_STEP`` bytes that end between words."""
    at = 0
    while at < len(data):
        cut = _BLANK.search(data, min(at + _STEP, len(data)))
        end = cut.end() if cut else len(data)
        yield at, end
        at = end


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words start.

    The second array has one entry more than there are texts.
    """
    codes, blank = _tables()
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    firsts = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    data = b"\n".join(encoded)
    hashes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for at, end in _pieces(data):
        raw = np.frombuffer(data, np.uint8, end - at, at)
        size = max(_STEP * 2, len(raw) + 1)
        edges = np.diff(np.concatenate(([True], blank[raw], [True])).astype(np.int8))
        starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(codes[raw] * _powers(_BASE, size)[: len(raw)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, size)[starts]))
        places.append(starts + at)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), firsts)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of ``width`` consecutive words; none if there are fewer."""
    n = len(words) - width + 1
    if n < 1:
        return np.empty(0, np.uint64)
    total = np.full(n, width, np.uint64)
    for j in range(width):
        total = total * np.uint64(_BASE) + words[j : j + n]
    return mix(total)


def shingle_sets(texts: Sequence[str | None], width: int) -> list[np.ndarray]:
    """Each text's distinct ``width``-word shingles as a sorted array of hashes.

    A text of fewer words has its whole word sequence as its one shingle; a
    text without words has an empty set.
    """
    words, at = word_hashes(texts)
    return [
        np.unique(window_hashes(words[a:b], min(width, b - a))) if b > a else words[:0]
        for a, b in zip(at[:-1], at[1:])
    ]


def slices(sizes: Sequence[int], most: int = 4 << 20) -> Iterator[slice]:
    """Cut a batch so that each slice holds about ``most`` characters, or one text."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))
