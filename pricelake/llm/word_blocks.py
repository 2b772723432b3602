"""Blocks of texts as numbered words: the occurrence relation that phrase statistics are counted from.

A block holds a bounded number of words of consecutive documents. Its distinct words are listed once; each occurrence is
a pair (place, item): a place in the block, and the number of its word in the list. Occurrences are sorted by place, and
only neighbours within a piece of text have places that differ by one. Blocks are the unit that later steps regroup by,
so no task ever holds more than a block and what the corpus says about that block's own words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.shingle_sets import mix

#: Words after which a block is closed, and bytes of text looked at in one go.
BLOCK_WORDS, WINDOW = 1 << 21, 1 << 20
#: Bits for an item's number in a mark, which tells all items of all blocks apart.
MARK_BITS = 26
#: Items handed on at once.
LISTED = 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Codes of bytes with A-Z as a-z; none is 0.
_LETTERS = np.arange(1, 257, dtype=np.uint64)
_LETTERS[65:91] += np.uint64(32)


def byte_set(characters: str) -> np.ndarray:
    """A table that tells for each byte whether it is one of the ASCII ``characters``."""
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    return table


def pack(values: np.ndarray, size: int = 4) -> bytes:
    """Integers of ``size`` bytes, compressed by byte plane: small or rising values leave planes that hardly vary."""
    planes = np.ascontiguousarray(values.astype(f"<u{size}").view(np.uint8).reshape(-1, size).T)
    return zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes, size: int = 4) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(f"<u{size}").ravel().astype(np.int64 if size == 4 else np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (with the end as last entry); NULL texts are empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    if pa.types.is_string(texts.type):
        texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(texts) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(data: np.ndarray, begins: np.ndarray, between: np.ndarray, breaks: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(start, length, hash, place) of all words in ``data``, window by window.

    ``between`` tells which bytes separate words, ``breaks`` which of them also end a piece. Texts, whose first bytes are at
    ``begins``, never share a word or piece. Windows are cut between words, so a word may be of any length.
    """
    edge = np.zeros(len(data) + 1, bool)
    edge[begins] = True
    start = place = 0
    while start < len(data):
        end = min(start + WINDOW, len(data))
        while end < len(data):
            cuts = np.flatnonzero(between[data[start:end]] | edge[start + 1 : end + 1])
            if len(cuts):
                end = start + int(cuts[-1]) + 1
                break
            end = min(start + 2 * (end - start), len(data))
        part, edges = data[start:end], edge[start:end]
        inside = ~between[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1] | edges[1:]
        begun = np.flatnonzero(first)
        broken = np.cumsum(breaks[part] | edges)
        if len(begun):
            within = np.arange(len(part)) - begun[np.maximum(np.cumsum(first) - 1, 0)]
            within[~inside] = 0
            powers = np.multiply.accumulate(np.full(int(within.max()) + 1, _BASE))
            hashes = np.add.reduceat(np.where(inside, _LETTERS[part] * powers[within], np.uint64(0)), begun)
            lengths = np.add.reduceat(inside, begun, dtype=np.int64)
            yield begun + start, lengths, mix(hashes), place + np.arange(len(begun)) + broken[begun]
        place += len(begun) + int(broken[-1])
        start = end


def cut_strings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The stretches of ``data`` as strings, A-Z lower-cased."""
    ends = np.cumsum(lengths)
    offsets = np.concatenate([[0], ends])
    taken = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
    taken = np.where((taken >= 65) & (taken <= 90), taken + 32, taken).astype(np.uint8)
    buffers = [None, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(taken.tobytes())]
    return pa.Array.from_buffers(pa.large_string(), len(starts), buffers)


class WordBlock:
    """Gathers the words of documents until it is closed."""

    def __init__(self):
        self.size = self.next_place = 0
        self.hashes: list[np.ndarray] = []
        self.places: list[np.ndarray] = []
        self.known: list[tuple[np.ndarray, pa.Array, np.ndarray]] = []

    def add(self, data, begins, between, breaks, groups: np.ndarray) -> None:
        """Adds texts. The same word counts as another one in a document of another of the ``groups`` (numbers)."""
        for starts, lengths, hashes, places in find_words(data, begins, between, breaks):
            group = groups[np.searchsorted(begins, starts, side="right") - 1]
            hashes = mix(hashes ^ mix(group.astype(np.uint64) + np.uint64(1)))
            unique, first = np.unique(hashes, return_index=True)
            self.known.append((unique, cut_strings(data, starts[first], lengths[first]), group[first]))
            self.hashes.append(hashes)
            self.places.append(places + self.next_place)
            self.size += len(hashes)
        if self.places:
            self.next_place = int(self.places[-1][-1]) + 2

    def close(self) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
        """(places, items, words, group of each word); frequent words have small numbers."""
        hashes = np.concatenate([k[0] for k in self.known])
        unique, first = np.unique(hashes, return_index=True)
        items = np.concatenate([np.searchsorted(unique, h).astype(np.int32) for h in self.hashes])
        order = np.argsort(-np.bincount(items), kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        words = pa.concat_arrays([k[1] for k in self.known]).take(pa.array(first[order]))
        return np.concatenate(self.places), rank[items], words, np.concatenate([k[2] for k in self.known])[first[order]]


def block_rows(schema: pa.Schema, block: int, places: np.ndarray, items: np.ndarray, about: list[pa.Array]) -> Iterator[pa.RecordBatch]:
    """A block as rows of ``schema``: one with its occurrences, then one per item.

    Columns: block; places (as gaps) and items, packed; item, n (its occurrences) and what ``about`` says of each item.
    """
    empty = lambda fields, rows: [pa.nulls(rows, field.type) for field in fields]
    cells = [pa.array([block], pa.int64()), pa.array([pack(np.diff(places, prepend=places[0]))]), pa.array([pack(items)])]
    yield pa.RecordBatch.from_arrays(cells + empty(list(schema)[3:], 1), schema=schema)
    n = np.bincount(items)
    for start in range(0, len(n), LISTED):
        rows = min(LISTED, len(n) - start)
        counted = [pa.array(np.arange(start, start + rows, dtype=np.int32)), pa.array(n[start : start + rows])]
        cells = [pa.array(np.full(rows, block)), *empty(list(schema)[1:3], rows), *counted]
        yield pa.RecordBatch.from_arrays(cells + [a.slice(start, rows) for a in about], schema=schema)


def first_block(partition: int) -> int:
    """Number of a task's first block; later ones count on from it."""
    return partition << 14


def split_rows(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(occurrences, items) of a stored table of ``block_rows``; items have a ``mark`` instead of block and item."""
    head, item = stored.columns[:3], stored.columns[4:]
    mark = (F.shiftleft("block", MARK_BITS) + F.col("item")).alias("mark")
    return stored.filter("places is not null").select(*head), stored.filter("item is not null").select(mark, *item)


def with_totals(seen: DataFrame, *key: str) -> DataFrame:
    """Adds to each block's groups the ``total`` over all blocks, and an ``id`` that is the same in all.

    The id is the least mark the group has in any block, so the row with that mark stands for the group.
    """
    same = Window.partitionBy(*key)
    return seen.withColumn("total", F.sum("n").over(same)).withColumn("id", F.min("mark").over(same)).drop("n")


def marked_places(items: DataFrame) -> DataFrame:
    """(of, item, id): the block and number of each row's ``mark``, with its ``id``."""
    of = F.shiftright("mark", MARK_BITS)
    return items.select(of.alias("of"), (F.col("mark") - F.shiftleft(of, MARK_BITS)).cast("int").alias("item"), "id")


def places_and_items(relation: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The occurrences of the only block in ``relation``, or none."""
    if not len(relation):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.cumsum(unpack(relation["places"][0].as_py())), unpack(relation["items"][0].as_py())
