"""Collocations against a plain count of every phrase."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pricelake.llm import word_blocks
from pricelake.llm.collocations import mine_collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def by_hand(rows, longest, least, top):
    counts, words_in = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            words_in[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, n in words_in.items():
        c = counts[lang]
        frequent = [p for p in c if len(p) > 1 and c[p] >= least]
        inside = {p[i : i + s] for p in frequent for s in range(2, len(p)) for i in range(len(p) - s + 1) if c[p] >= c[p[i : i + s]]}
        scored = []
        for p in set(frequent) - inside:
            score, k = min((1000 * c[p] * n // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def invented_texts(rng, texts):
    """Made-up texts with few words, so that phrases repeat, overlap and tie."""
    words = ["a", "B", "b", "é", "Zu", "x y", "0"]
    between = [" ", " ", " ", "\t ", ", ", ".\n", "\r"]
    return ["".join(rng.choice(words) + rng.choice(between) for _ in range(rng.integers(0, 60))) for _ in range(texts)]


@pytest.mark.parametrize("block_words, window", [(1 << 22, 1 << 20), (50, 16)])
def test_equals_a_count_of_every_phrase(spark, monkeypatch, block_words, window):
    monkeypatch.setattr(word_blocks, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(word_blocks, "WINDOW", window)
    rng = np.random.default_rng(5)
    rows = [(text, [None, "de", "en"][i % 3]) for i, text in enumerate(invented_texts(rng, 90))]
    rows += [(None, "en"), ("", "fr"), (" .. ", None), ("one", None)] + [("over and over and over", "en")] * 20
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, words int")
    for top in (5, 1000):
        got = mine_collocations(docs, longest=4, least=5, top=top).collect()
        assert sorted(map(tuple, got)) == by_hand(rows, 4, 5, top)


def test_word_longer_than_a_window(spark, monkeypatch):
    monkeypatch.setattr(word_blocks, "WINDOW", 8)
    rows = [("x" * 50 + " " + "y" * 30, "en")] * 3
    got = mine_collocations(spark.createDataFrame(rows, "text string, lang string"), least=3).collect()
    assert [(r.phrase, r.a, r.l, r.r, r.n) for r in got] == [(rows[0][0], 3, 3, 3, 6)]


def test_no_documents(spark):
    assert mine_collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
