"""A corpus as token ids on disk: blocks of concatenated ids with Elias-Fano coded document boundaries.

Documents are stored in ascending doc_id order. A stored row is a block of consecutive documents:

- ``part``, ``block``: place of the block in the order;
- ``start``: ids before the block within its part;
- ``ids``: the ids of all its documents, little-endian, ``width`` bytes each (2 where the vocabulary allows);
- ``ends``: Elias-Fano coded end offset of each document within the block, so any document's slice is two lookups;
- ``doc_ids``: the doc_ids as signed 64-bit integers, with ``nulls`` rows without one in front.

Blocks are rows of Parquet, so a lost executor's files are never half visible and any shared storage will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.bpe import shared_encoder
from pricelake.llm.elias_fano import EliasFano, encode

STORE = (
    "part int, block int, start bigint, n_tokens bigint, width int, ids binary, ends binary, nulls int, doc_ids binary"
)
#: A block is closed once it holds so many ids.
BLOCK_TOKENS = 1 << 20


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, block_tokens: int = BLOCK_TOKENS) -> None:
    """Encodes every whole text of ``docs`` (doc_id, text), ends each with ``end_id`` and stores them at ``path``.

    NULL texts count as empty. Rows without doc_id come first; rows that share a doc_id are ordered by a hash of
    their text, which also keeps a much repeated doc_id from landing in one task.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_path)
        width = 2 if max(end_id, encoder.tokenizer.get_vocab_size(with_added_tokens=True)) < 1 << 16 else 4
        part, block, start = TaskContext.get().partitionId(), 0, 0
        held: list[bytes] = []
        lengths: list[int] = []
        doc_ids: list[int | None] = []

        def close() -> pa.RecordBatch:
            nonlocal block, start, held, lengths, doc_ids
            known = np.array([i for i in doc_ids if i is not None], "<i8").tobytes()
            row = [part, block, start, sum(lengths), width, b"".join(held), encode(np.cumsum(lengths)), doc_ids.count(None), known]
            block, start, held, lengths, doc_ids = block + 1, start + row[3], [], [], []
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=[c.split()[0] for c in STORE.split(", ")]
            )

        filled = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist()), strict=True):
                    held.append(np.append(ids, end_id).astype(f"<u{width}").tobytes())
                    lengths.append(len(ids) + 1)
                    doc_ids.append(doc_id)
                    filled += len(ids) + 1
                    if filled >= block_tokens:
                        yield close()
                        filled = 0
        if lengths:
            yield close()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(pack, STORE).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    ``ids_crc32`` is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, width, ids, ends, nulls, doc_ids = (c[row].as_py() for c in batch.columns)
                tokens = np.frombuffer(ids, f"<u{width}").astype("<u4")
                ends = EliasFano(ends).to_array().astype(np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                crc = [zlib.crc32(tokens[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
                names = [None] * nulls + np.frombuffer(doc_ids, "<i8").tolist()
                columns = [[part] * len(ends), names, starts + start, ends - starts, crc]
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    names=["part", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    blocks = spark.read.schema(STORE).parquet(path)
    found = blocks.select("part", "start", "width", "ids", "ends", "nulls", "doc_ids").mapInArrow(
        unpack, "part int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
    # One row per part, of which there are as many as the writing job had tasks.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__before")
    )
    return found.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("start") + F.col("__before")).alias("start"), "n_tokens", "ids_crc32"
    )


def read_slice(spark: SparkSession, path: str, doc_id: int) -> list[list[int]]:
    """The ids of the documents called ``doc_id``, each found through two boundary lookups in its block."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in range(batch.num_rows):
                width, ids, ends, nulls, doc_ids = (c[row].as_py() for c in batch.columns)
                names, ends = np.frombuffer(doc_ids, "<i8"), EliasFano(ends)
                for at in range(*(int(np.searchsorted(names, doc_id, side)) + nulls for side in ("left", "right"))):
                    tokens = np.frombuffer(ids, f"<u{width}")[ends[at - 1] if at else 0 : ends[at]]
                    out.append(tokens.astype(np.int64).tolist())
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.list_(pa.int64()))], names=["ids"])

    blocks = spark.read.schema(STORE).parquet(path).select("width", "ids", "ends", "nulls", "doc_ids")
    return [r.ids for r in blocks.mapInArrow(find, "ids array<bigint>").collect()]
