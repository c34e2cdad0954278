"""Vectorised word and shingle hashes of a text.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. All hashes are 64-bit and the
same in every process, so they can be compared across tasks and runs.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240607)).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_POWERS = {"n": 0, "up": np.empty(0, np.uint64), "down": np.empty(0, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2^64."""
    if _POWERS["n"] < n:
        size = max(n, 1 << 16)
        for key, factor in (("up", BASE), ("down", _INVERSE)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _POWERS[key] = np.cumprod(steps, dtype=np.uint64)
        _POWERS["n"] = size
    return _POWERS["up"][:n], _POWERS["down"][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in UTF-8 bytes."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[0::2], edges[1::2]


def word_hashes(text: str) -> np.ndarray:
    """One hash per word of ``text``, in order."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    starts, ends = word_spans(data)
    up, down = powers(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up, dtype=np.uint64, out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] if len(starts) else np.empty(0, np.uint64))


def shingle_hashes(text: str, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of ``text``.

    A text of one to ``size`` - 1 words has one shingle, all its words; a text
    without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    joined = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        joined = joined * BASE + words[i : i + n]
    return np.unique(mix(joined))
