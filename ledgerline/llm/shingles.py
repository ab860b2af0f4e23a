"""Hashed word shingles of many texts at once, with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, with A-Z lower-cased. Words and shingles are
named by 64-bit hashes; a text's shingle set is a sorted array of them.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_weights() -> np.ndarray:
    """A fixed pseudo-random 64-bit weight for each byte; capitals weigh as their small letters."""
    weights = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    weights[ord("A"):ord("Z") + 1] = weights[ord("a"):ord("z") + 1]
    return weights


_WEIGHTS = _byte_weights()
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all input bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers(factor: int, count: int) -> np.ndarray:
    steps = np.full(count, factor, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def word_hashes(data: bytes) -> np.ndarray:
    """One hash per word of a UTF-8 text, in order."""
    raw = np.frombuffer(data, dtype=np.uint8)
    if not len(raw):
        return np.empty(0, dtype=np.uint64)
    inside = np.concatenate(([False], ~_SPACE[raw], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    sums = np.concatenate((np.zeros(1, dtype=np.uint64),
                           np.cumsum(_WEIGHTS[raw] * _powers(_BASE, len(raw)), dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(raw))[starts] + (ends - starts).astype(np.uint64))


def shingle_set(data: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of `words` words.

    A text with fewer words is one shingle, its whole sequence; one without
    words has the empty set.
    """
    hashes = word_hashes(data) if data else np.empty(0, dtype=np.uint64)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    joined = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for place in range(width):
        joined = mix(joined * np.uint64(_BASE) + hashes[place:len(hashes) - width + 1 + place])
    return np.unique(joined)
