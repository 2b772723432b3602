"""Encoding must equal the tokenizers library's own, whatever the text."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from pricelake.llm.bpe import PLAIN_WORD, BpeEncoder, decode_documents, encode_documents, encoding_digests

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts() -> list[str]:
    rng = random.Random(5)
    letters = "abcdeeeeiittthhnnoäßéñ"
    long_word = "".join(rng.choice(letters) for _ in range(5000))
    mixed = "".join(rng.choice(letters + "0123456789'!?.<|>́") for _ in range(4000))
    return [
        "", " ", "\n\n", "  a  b\n\n c ", "Don't STOP, it's 12 o'clock!!  ", "tab\there\xa0and　there ", "á ́b",
        "x<|endoftext|>y <|startoftext|>", "a" * 3000, "ab" * 2500, long_word, mixed, f"start {long_word} <|endoftext|>{mixed}  end",
        "İSTANBUL ΑΣ Σ", "\x00\x1f weird", "漢字かな交じり文" * 300, "😀👩‍👩‍👧 ok",
    ]


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_the_library(name):
    library = Tokenizer.from_file(tokenizer_path(name))
    encoder = BpeEncoder(tokenizer_path(name), long_piece=200, leaf=37)
    for text, ids in zip(odd_texts(), encoder.encode(odd_texts()), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text[:60]


def test_long_pieces_are_not_remembered():
    """Tables and code with tabs are encoded whole, and would otherwise fill a worker's memory."""
    encoder = BpeEncoder(tokenizer_path(FILES[0]))
    encoder.encode([f"column\t{i}" + " word" * 500 for i in range(50)] + ["x" * 5000])
    assert sum(map(len, encoder.seen)) < 100


def test_few_pieces_are_remembered_if_asked():
    library, encoder = Tokenizer.from_file(tokenizer_path(FILES[0])), BpeEncoder(tokenizer_path(FILES[0]), remembered=50)
    for n in range(30):
        text = " ".join(f"word{(n * 7 + i) % 90}" for i in range(20))
        assert encoder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(encoder.seen) + len(encoder.older) <= 100


@pytest.mark.parametrize("name", FILES)
def test_joined_words_equal_the_library(name):
    """Made-up words over every letter and mark that may be joined for the merge model."""
    library, encoder, rng = Tokenizer.from_file(tokenizer_path(name)), BpeEncoder(tokenizer_path(name)), random.Random(7)
    letters = [c for c in map(chr, range(65, 0x250)) if PLAIN_WORD.fullmatch(" " + c)]
    marks = [c for c in map(chr, range(33, 127)) if not c.isalpha() and PLAIN_WORD.fullmatch(" a" + c)]
    word = lambda: "".join(rng.choices(letters if rng.random() < 0.5 else "etaoinshr", k=rng.randint(1, 9)))
    words = [rng.choice(" \n") + word() + "".join(rng.choices(marks, k=rng.choice([0, 0, 1, 3]))) for _ in range(20_000)]
    assert encoder.joins_words and all(map(PLAIN_WORD.fullmatch, words))
    text = "".join(words)
    assert encoder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_documents_keep_nulls_and_repeats(spark):
    path = tokenizer_path(FILES[0])
    rows = [(1, None, "x"), (1, None, "x"), (None, "Hello  World", "y"), (3, "", None), (4, "long" * 3000, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    library = Tokenizer.from_file(path)
    expected = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        sha = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))]
        expected.append((doc_id, len(ids), *sha))
    key = lambda r: str(tuple(r))
    assert sorted(map(tuple, encoding_digests(docs, path).collect()), key=key) == sorted(expected, key=key)
    decoded = {(r.doc_id, r.text) for r in decode_documents(encode_documents(docs, path), path).collect()}
    assert (None, "hello</w> world</w>") in decoded and (1, "") in decoded
    assert encoding_digests(docs.limit(0), path).count() == 0
