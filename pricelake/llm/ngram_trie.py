"""A trie of word n-grams in a few compact arrays that are read in place from one memory-mapped file.

Level 1 lists the words by hash; a word's number is its place. Every deeper level is one Elias-Fano coded sequence of rising
keys (context, successor). A context is the entry of the level above that the n-gram extends, and a successor is numbered
relative to it: by its place among the successors of the context's last word, of which there are few. The high bits of a
sequence are pointers that never fall, the low bits have a fixed width, so an entry takes two or three bytes. Each entry has
one byte for its smoothed probability and one for what its own successors leave over. Beside them stand the exact count and
the exact sum of what the successors take, for contexts that also have successors outside the trie. The deepest level has no
successors and needs none of these, and it usually has most entries.

All lookups work on arrays of queries: the key's high bits give the short run of entries to look at, and a binary search in
that run finds the successor.
"""

from __future__ import annotations

import json

import numpy as np

#: Decades of probability that a byte tells apart; rounding is always down, so probabilities never add up to more than 1.
DECADES = 8.0
DISCOUNT = 0.75
#: Queries answered at once, few enough to stay in the processor's cache.
QUERIES = 1 << 14


def quantised(shares: np.ndarray) -> np.ndarray:
    steps = np.ceil(-np.log10(np.maximum(shares, 1e-30)) * (254 / DECADES) - 1e-9)
    return np.where(shares > 0, np.clip(steps, 0, 254), 255).astype(np.uint8)


#: The value of each byte; the last stands for 0.
VALUES = np.append(10.0 ** (-np.arange(255) * (DECADES / 254)), 0.0)


def _code(keys: np.ndarray) -> dict[str, np.ndarray]:
    """Rising ``keys`` as low bits, unary coded high bits in 64-bit words, and the zeros before each word."""
    ratio = int(keys[-1]) // len(keys) if len(keys) else 0
    width = next(w for w in (8, 16, 32) if ratio >> w == 0 or w == 32)
    high = (keys >> width).astype(np.int64)
    bits = np.zeros((int(high[-1]) + len(keys) + 2 if len(keys) else 1) // 64 * 64 + 64, np.uint8)
    bits[high + np.arange(len(keys))] = 1
    words = np.packbits(bits, bitorder="little").view("<u8")
    zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(words).astype(np.int64))])
    return {"low": keys.astype(f"<u{width // 8}"), "high": words, "zeros": zeros.astype("<u4" if zeros[-1] < 1 << 32 else "<u8")}


def _zero(level: dict[str, np.ndarray], number: np.ndarray) -> np.ndarray:
    """Position of the zero bit with each ``number`` (from 0) in the high bits."""
    at = np.searchsorted(level["zeros"], number, side="right") - 1
    word, left, place = ~level["high"][at], number - level["zeros"][at], np.zeros(len(number), np.uint64)
    for step in (32, 16, 8, 4, 2, 1):
        below = np.bitwise_count((word >> place) & np.uint64((1 << step) - 1))
        go = below <= left
        left = left - np.where(go, below, 0)
        place += np.where(go, np.uint64(step), np.uint64(0))
    return 64 * at + place.astype(np.int64)


def _find(level: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The entry of each key, or -1."""
    low, width = level["low"], 8 * level["low"].itemsize
    high = keys >> width
    able = np.flatnonzero(high < int(level["zeros"][-1]))
    high, wanted = high[able], (keys[able] & ((1 << width) - 1)).astype(low.dtype)
    # Before the zero with number h stand all entries whose high part is at most h.
    end = _zero(level, high) - high
    first, last = np.where(high > 0, _zero(level, np.maximum(high - 1, 0)) - high + 1, 0), end
    while (open_ := first < last).any():
        middle = (first + last) >> 1
        less = open_ & (low[np.minimum(middle, len(low) - 1)] < wanted)
        first, last = np.where(less, middle + 1, first), np.where(less, last, np.minimum(middle, last))
    found = np.full(len(keys), -1)
    found[able] = np.where((first < end) & (low[np.minimum(first, len(low) - 1)] == wanted), first, -1)
    return found


class NgramTrie:
    """Reads a trie from its bytes, without copying them."""

    def __init__(self, data):
        size = int(np.frombuffer(data, "<u8", 1)[0])
        head = json.loads(bytes(data[8 : 8 + size]))
        self.tokens, self.known, self.order, self.spans = head["tokens"], head["known"], head["order"], head["spans"]
        self.arrays = {n: np.frombuffer(data, kind, count, start + 8 + size) for n, kind, count, start in head["arrays"]}

    def level(self, k: int) -> dict[str, np.ndarray]:
        return {n.split("/")[1]: a for n, a in self.arrays.items() if n.startswith(f"{k}/")}

    def words(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of words, -1 for those not in the trie."""
        listed = self.arrays["1/hash"]
        at = np.searchsorted(listed, hashes)
        return np.where(np.append(listed, 0)[at] == hashes, at, -1) if len(listed) else np.full(len(hashes), -1)

    def extend(self, k: int, context: np.ndarray, successor: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Entries of level ``k`` for entries ``context`` followed by ``successor``; -1 where there is none.

        ``successor`` is an entry of level k - 1, and ``last`` the context without its first word, one level further up.
        """
        level, span = self.level(k), self.spans[k]
        found = np.full(len(context), -1, np.int32)
        able = np.flatnonzero((context >= 0) & (successor >= 0)) if len(level["low"]) else []
        for start in range(0, len(able), QUERIES):
            at = able[start : start + QUERIES]
            relative = successor[at].astype(np.int64)
            if k > 2:
                relative -= self.arrays[f"{k - 1}/first"][last[at]]
            # A successor past the span is no successor of any context.
            inside = relative < span
            found[at[inside]] = _find(level, context[at[inside]].astype(np.int64) * span + relative[inside])
        return found


def _narrow(values: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 on, in the smallest type that holds them all."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def build(hashes: np.ndarray, counts: np.ndarray, tokens: int, known: int, levels: list[tuple[np.ndarray, ...]]) -> bytes:
    """A trie over words with ``counts``; ``levels`` has (context, successor, count) arrays from level 2 on, in key order.

    ``tokens`` and ``known`` (distinct words) describe the whole corpus.
    """
    deepest = len(levels) + 1
    arrays, spans, above, last = {"1/hash": hashes.astype("<u8")}, {}, counts, None
    for k, (context, successor, n) in enumerate(levels, 2):
        share = (n - DISCOUNT) / above[context]
        rest = 1 - np.bincount(context, share, len(above))
        arrays[f"{k - 1}/rest"] = quantised(np.maximum(rest, 0))
        # In quarters, as DISCOUNT is three of them.
        arrays[f"{k - 1}/taken"] = _narrow(np.bincount(context, 4 * n - 4 * DISCOUNT, len(above)))
        if k < deepest:
            arrays[f"{k}/count"] = _narrow(n)
        relative = successor if k == 2 else successor - arrays[f"{k - 1}/first"][last[context]]
        spans[k] = int(relative.max(initial=0)) + 2
        arrays |= {f"{k}/{name}": a for name, a in _code(context * spans[k] + relative).items()}
        arrays[f"{k}/share"] = quantised(share)
        if k < deepest:
            arrays[f"{k}/first"] = np.searchsorted(context, np.arange(len(above))).astype("<u4")
        above, last = n, successor
    placed, start = [], 0
    for name, a in arrays.items():
        placed.append((name, a.dtype.str, len(a), start))
        start += -(-a.nbytes // 8) * 8
    head = json.dumps({"tokens": tokens, "known": known, "order": deepest, "spans": [spans.get(k, 0) for k in range(len(levels) + 2)], "arrays": placed}).encode()
    head += b" " * (-len(head) % 8)
    return len(head).to_bytes(8, "little") + head + b"".join(a.tobytes() + b"\0" * (-a.nbytes % 8) for a in arrays.values())
