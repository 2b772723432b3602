"""Sums over all blocks of a corpus, told to each block for the keys that it asks about.

A block sends its keys in rising order with its own share of each sum, cut into slices by the keys' first bits. All slices of one
part meet in one group, which adds them up and returns the sums in the order of the keys. Keys are hashes, so parts are even,
and as a block sends each key once, a frequent one weighs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricelake.llm import word_blocks as wb

#: Columns of ``slices``.
SLICE = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("sums", pa.binary())])
_ANSWER = pa.schema([("part", pa.int32()), ("of", pa.int64()), ("sums", pa.binary())])


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, starts, inverse): the places of ``keys`` sorted by key, where each distinct key starts there, and its number by place."""
    order = np.argsort(keys)
    new = np.diff(keys[order], prepend=np.uint64(0)) != 0
    new[:1] = True
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(new) - 1
    return order, np.flatnonzero(new), inverse


class Question:
    """Distinct ``keys`` of a block, rising, with the sums of their values.

    ``inverse`` has the number of the key at each given place, ``place`` one place of each key.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order, starts, self.inverse = _grouped(keys)
        self.place = order[starts]
        self.keys, self.sums = keys[self.place], np.add.reduceat(values[order].astype(np.int64), starts)


def slices(block: int, question: Question, bits: int) -> Iterator[pa.RecordBatch]:
    """Rows (part, block, keys, sums) of a question, in up to ``2 ** bits`` parts."""
    parts = (question.keys >> np.uint64(64 - bits)).astype(np.int64)
    edges = np.searchsorted(parts, np.arange((1 << bits) + 1))
    for part in np.flatnonzero(np.diff(edges)):
        cut = slice(edges[part], edges[part + 1])
        cells = [pa.array([part], pa.int32()), pa.array([block], pa.int64()), pa.array([wb.pack(question.keys[cut], 8)]), pa.array([wb.pack(question.sums[cut], 8)])]
        yield pa.RecordBatch.from_arrays(cells, schema=SLICE)


def _added(slices: pa.Table) -> pa.Table:
    """The sums of one part for each block; the lowest bit marks keys for which the block stands in the whole corpus."""
    keys = [wb.unpack(k.as_py(), 8) for k in slices["keys"]]
    order, starts, inverse = _grouped(np.concatenate(keys))
    values = np.concatenate([wb.unpack(s.as_py(), 8) for s in slices["sums"]]).astype(np.int64)
    sums = 2 * np.add.reduceat(values[order], starts)[inverse]
    sums[order[starts]] += 1
    told = [wb.pack(s, 8) for s in np.split(sums, np.cumsum([len(k) for k in keys])[:-1])]
    return pa.Table.from_arrays([slices["part"], slices["block"], pa.array(told, pa.binary())], schema=_ANSWER)


def add_up(asked: DataFrame) -> DataFrame:
    """Answers (part, of, sums) to the ``slices`` of all blocks, ``of`` being the block."""
    return asked.groupBy("part").applyInArrow(_added, "part int, of bigint, sums binary")


def answer_of(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(sums, marks) in the order of a block's keys, from all rows of its answer."""
    told = [wb.unpack(s.as_py(), 8).astype(np.int64) for s in answers.sort_by("part")["sums"]]
    sums = np.concatenate([np.zeros(0, np.int64), *told])
    return sums >> 1, (sums & 1).astype(bool)
