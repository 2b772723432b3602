"""Exact nearest neighbours among binary codes by incremental multi-index hashing.

A vector's code has one bit per component: whether it is positive. Codes are cut into 16-bit segments, and each segment
has an index from value to rows. Two codes that differ in fewer than ``m * (r + 1)`` bits differ in at most ``r`` bits in
one of their ``m`` segments. So a query looks up all segment values within radius r = 0, 1, 2, ... and stops once its k-th
best verified distance is below that bound: no row it has not seen can be nearer.

Rows are dealt into shards, each with an index of its own; every query visits each shard, and the shards' best are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENT = 16
#: Rows of a shard and queries handled with it at once; both bound a task's memory.
SHARD_ROWS, BLOCK_QUERIES = 1 << 15, 1 << 15


def _rings() -> list[np.ndarray]:
    """For each number of bits, all 16-bit masks with so many bits set."""
    masks = np.arange(1 << SEGMENT, dtype=np.uint32)
    return [masks[np.bitwise_count(masks) == n].astype(np.uint16) for n in range(SEGMENT + 1)]


class SegmentIndex:
    """Codes (rows of 16-bit segments) with one lookup table per segment."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        self.rings = _rings()
        order = np.argsort(ids, kind="stable")
        self.codes, self.ids = codes[order], ids[order]
        self.rows = [np.argsort(column, kind="stable") for column in self.codes.T]
        self.starts = [
            np.concatenate([[0], np.cumsum(np.bincount(column, minlength=1 << SEGMENT))]) for column in self.codes.T
        ]

    def search(self, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest rows, ties by id."""
        segments = len(code)
        seen = np.zeros(len(self.ids), bool)
        near, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(SEGMENT + 1):
            for segment in range(segments):
                values = self.rings[radius] ^ code[segment]
                first, last = self.starts[segment][values], self.starts[segment][values.astype(np.int64) + 1]
                sizes = last - first
                filled = sizes > 0
                first, sizes = first[filled], sizes[filled]
                places = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
                seen[self.rows[segment][places]] = True
            found = np.flatnonzero(seen)
            if len(found) < min(k, len(self.ids)):
                continue
            distances = np.bitwise_count(self.codes[found] ^ code).sum(axis=1, dtype=np.int64)
            best = np.argsort(distances, kind="stable")[:k]  # rows are in order of id
            near, distances = found[best], distances[best]
            if not len(near) or distances[-1] < segments * (radius + 1) or len(found) == len(self.ids):
                break
        return self.ids[near], distances


def _codes(vectors: DataFrame) -> DataFrame:
    """vec_id, bits and code (bytes, one bit per component) of rows that have both an id and a vector."""

    def run(batches):
        for batch in batches:
            packed = [np.packbits(np.nan_to_num(np.array([x or 0 for x in v], np.float32)) > 0).tobytes() for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(v) for v in batch.column(1)], pa.int32()), pa.array(packed, pa.binary())],
                names=["vec_id", "bits", "code"],
            )

    known = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").filter("vec_id is not null and size(embedding) > 0")
    return known.mapInArrow(run, "vec_id bigint, bits int, code binary")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) nearest to each of ``queries`` (the same columns).

    Returns query_id, rank, vec_id and distance (differing bits), ties by vec_id. A query does not find its own id. Only
    vectors of equal length are compared. Rows without id or vector are left out; NULL components count as not positive.
    Repeated rows count once.
    """
    rows, asked = _codes(vectors).distinct().checkpoint(), _codes(queries).distinct().checkpoint()
    shards, parts = (max(1, math.ceil(df.count() / most)) for df, most in ((rows, SHARD_ROWS), (asked, BLOCK_QUERIES)))
    number = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    rows = rows.withColumn("shard", number(shards)).withColumn("part", every(parts))
    asked = asked.withColumn("part", number(parts)).withColumn("shard", every(shards))

    def search(table: pa.Table, wanted: pa.Table) -> pa.Table:
        def codes(of: pa.Table) -> np.ndarray:
            raw = np.array([np.frombuffer(c + b"\0" * (len(c) % 2), "<u2") for c in of["code"].to_pylist()])
            return raw.reshape(len(of), -1)

        out = []
        if len(table) and len(wanted):
            index = SegmentIndex(codes(table), table["vec_id"].to_numpy())
            for query, code in zip(wanted["vec_id"].to_pylist(), codes(wanted), strict=True):
                ids, distances = index.search(code, k + 1)
                out += [(query, i, d) for i, d in zip(ids.tolist(), distances.tolist(), strict=True) if i != query]
        columns = list(zip(*out, strict=True)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "distance"), columns, strict=True)})

    key = ["bits", "shard", "part"]
    found = rows.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(search, "query_id bigint, vec_id bigint, distance bigint")
    best = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "distance")
