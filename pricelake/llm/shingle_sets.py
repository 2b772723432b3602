"""Sets of word shingles as 64-bit hashes, and the MinHash values drawn from them."""

from __future__ import annotations

import numpy as np

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _B
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """One hash per word, in order. Words are separated by blanks and the characters 09 to 0D; A-Z count as a-z."""
    b = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    inside = ~((b == 32) | ((b >= 9) & (b <= 13)))
    first = inside & ~np.concatenate([[False], inside[:-1]]) if len(b) else inside
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(b)) - starts[np.maximum(np.cumsum(first) - 1, 0)]
    place[~inside] = 0
    powers = np.multiply.accumulate(np.full(int(place.max()) + 1, _A))
    letters = (b + np.where((b >= 65) & (b <= 90), 33, 1)).astype(np.uint64)
    return mix(np.add.reduceat(np.where(inside, letters * powers[place], np.uint64(0)), starts))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; of the whole text if it has fewer; empty without words."""
    words = word_hashes(text or "")
    size = min(size, len(words))
    if not size:
        return words
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = mix(runs * _A + words[i : len(words) - size + 1 + i])
    return np.unique(runs)


def min_hashes(members: np.ndarray, functions: int) -> np.ndarray:
    """The least value of each of ``functions`` hash functions over a non-empty set."""
    seeds = mix(np.arange(1, functions + 1, dtype=np.uint64) * _A)[:, None]
    least = np.full(functions, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(members), 1 << 14):
        np.minimum(least, ((members[None, start : start + (1 << 14)] ^ seeds) * _B).min(axis=1), out=least)
    return mix(least)
