"""Elias-Fano coding of non-decreasing integers: near-minimal space, with direct access to any entry.

Each value is split into ``low`` fixed-width bits and a high part. High parts are stored as gaps in unary in one
bit array, where the i-th set bit stands at position ``high(i) + i``. The position of every ``SAMPLE``-th set bit
is kept as well, so looking up one entry reads a few bytes of the bit array instead of decoding all of it.

Layout, little-endian: count u64, low width u8, length of the bit array in bytes u64, samples u32 each, bit
array, low bits.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 256
_HEAD = "<QBQ"


def encode(values: np.ndarray) -> bytes:
    """``values`` (non-negative, non-decreasing) as bytes."""
    values = np.asarray(values, np.uint64)
    count = len(values)
    if count and (np.diff(values.astype(np.int64)) < 0).any():
        raise ValueError("values must not decrease")
    width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
    ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
    bits = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
    bits[ones] = 1
    high = np.packbits(bits, bitorder="little").tobytes()
    low = ((values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    samples = ones[::SAMPLE].astype("<u4").tobytes()
    return struct.pack(_HEAD, count, width, len(high)) + samples + high + np.packbits(low.ravel(), bitorder="little").tobytes()


class EliasFano:
    """Reads an encoded sequence."""

    def __init__(self, data: bytes):
        self.count, self.width, length = struct.unpack_from(_HEAD, data)
        start = struct.calcsize(_HEAD)
        sampled = -(-self.count // SAMPLE)
        self.samples = np.frombuffer(data, "<u4", sampled, start)
        start += 4 * sampled
        self.high = np.frombuffer(data, np.uint8, length, start)
        self.low = np.frombuffer(data, np.uint8, -1, start + length)

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        """The entry at ``index``, found from the nearest sampled bit before it."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        place, left = int(self.samples[index // SAMPLE]), index % SAMPLE
        byte = place // 8
        bits = np.unpackbits(self.high[byte : byte + 1], bitorder="little")
        bits[: place % 8] = 0
        while (ones := int(bits.sum())) <= left:
            left -= ones
            byte += 1
            bits = np.unpackbits(self.high[byte : byte + 1], bitorder="little")
        place = 8 * byte + int(np.flatnonzero(bits)[left])
        first = index * self.width
        window = self.low[first // 8 : (first + self.width + 7) // 8]
        low = int.from_bytes(window.tobytes(), "little") >> first % 8 & (1 << self.width) - 1
        return place - index << self.width | low

    def to_array(self) -> np.ndarray:
        """All entries."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        high = (ones - np.arange(self.count)).astype(np.uint64) << np.uint64(self.width)
        if not self.width:
            return high
        bits = np.unpackbits(self.low, bitorder="little")[: self.count * self.width].reshape(self.count, self.width)
        return high | (bits.astype(np.uint64) << np.arange(self.width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
