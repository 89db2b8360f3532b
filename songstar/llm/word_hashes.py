"""Hashes of the words and word shingles of many texts at once.

Words are what lies between ASCII white space, with A-Z in lower case. Hashes
have 64 bits; two different words or shingles are taken as equal with a
probability of about 1 in 10^19.
"""

from __future__ import annotations

import numpy as np

IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_RANDOM = np.random.default_rng(20)
CODES = _RANDOM.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS = _RANDOM.integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 1 << 19


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of a hash over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the place of each text's first word (one more for the end).

    Works in blocks of half a megabyte, so that a very long text needs little more memory than itself.
    """
    data = np.frombuffer(("\n".join(texts) + "\n").encode(), np.uint8)
    ends = np.cumsum([len(t) + 1 if t.isascii() else len(t.encode()) + 1 for t in texts])
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        while not IS_SPACE[data[end - 1]]:  # the last byte is white space
            end += 1
        inside = ~IS_SPACE[data[at:end]]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        first, length = edges[::2], edges[1::2] - edges[::2]
        if len(first):
            before = np.cumsum(length) - length
            place = np.arange(length.sum()) - np.repeat(before, length)
            powers = np.cumprod(np.full(length.max(), BASE))
            values = CODES[LOWER[data[at:end][inside]]] * powers[place]
            hashes.append(mixed(np.add.reduceat(values, before)))
            starts.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.append(0, np.searchsorted(np.concatenate(starts), ends))


def windows(words: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """For every start in ``words``, the hash of the words at these places after it."""
    n = max(0, len(words) - places[-1])
    total = np.zeros(n, np.uint64)
    for k, p in enumerate(places):
        total += words[p : p + n] * FACTORS[k]
    return mixed(total)


def shingle_sets(texts: list[str], size: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingles of each text: runs of ``size`` words, or all words if there are fewer."""
    words, first = hash_words(texts)
    runs = windows(words, tuple(range(size)))
    sets = []
    for a, b in zip(first, first[1:]):
        if b - a >= size or a == b:
            sets.append(np.unique(runs[a : max(a, b - size + 1)]))
        else:
            sets.append(mixed((words[a:b] * FACTORS[size : size + b - a]).sum(keepdims=True)))
    return sets
