"""The stored corpus must give back exactly what was encoded, in doc_id order."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricelake.llm.elias_fano import EliasFano, encode
from pricelake.llm.token_store import read_documents, read_slice, write_tokens


@pytest.mark.parametrize("top", [0, 1, 300, 10**6, 2**40])
def test_elias_fano_round_trip(top):
    rng = random.Random(top)
    for count in (0, 1, 2, 255, 256, 257, 2000):
        values = sorted(rng.randint(0, top) for _ in range(count))
        read = EliasFano(encode(values))
        assert read.to_array().tolist() == values
        assert [read[i] for i in range(0, count, 7)] == values[::7]


def test_elias_fano_rejects_disorder_and_bad_places():
    with pytest.raises(ValueError):
        encode([3, 2])
    with pytest.raises(IndexError):
        EliasFano(encode([1]))[1]


def test_store_round_trip(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "one two", "Ünï cödé " * 40, "x" * 3000, " lead", "one two"]
    rows = [(9 * i % 7 - 3, t, i) for i, t in enumerate(texts)] + [(None, "no name", 1), (2, "again", 0), (2, "again", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start int").repartition(3)
    write_tokens(docs, f"{scratch}/store", path, end_id=2, block_tokens=50)
    found = sorted(map(tuple, read_documents(spark, f"{scratch}/store").collect()), key=lambda r: r[1])
    library = Tokenizer.from_file(path)
    ids = lambda t: library.encode(t or "", add_special_tokens=False).ids + [2]
    at = 0
    for _, start, n_tokens, _ in found:
        assert start == at
        at += n_tokens
    assert [r[0] for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    crc = lambda t: zlib.crc32(np.array(ids(t), "<u4").tobytes())
    assert sorted((str(r[0]), r[2], r[3]) for r in found) == sorted((str(r[0]), len(ids(r[1])), crc(r[1])) for r in rows)
    assert sorted(read_slice(spark, f"{scratch}/store", 2)) == sorted(ids(t) for i, t, _ in rows if i == 2)
    write_tokens(docs.limit(0), f"{scratch}/none", path, end_id=2)
    assert read_documents(spark, f"{scratch}/none").count() == 0
