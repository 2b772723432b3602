"""The language model against one that keeps all n-grams in dictionaries."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pricelake.llm import word_blocks
from pricelake.llm.language_model import train_and_score
from pricelake.llm.ngram_trie import NgramTrie, build

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id bigint, held_out boolean, text string, hashes string"
END = "</end>"


def words_of(text):
    return re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER)) + [END]


def scored_by_hand(rows, order, least):
    """(n_tokens, n_known, train_tokens, base_score, score) per row."""
    taught = [words_of(text) for _, held, text, _ in rows if not held]
    single = Counter(w for words in taught for w in words)
    tokens, known = single.total(), len(single)
    grams = {1: Counter({(w,): n for w, n in single.items() if n >= least})}
    for k in range(2, order + 1):
        c = Counter(tuple(([END] + words)[i : i + k]) for words in taught for i in range(len(words) + 2 - k))
        grams[k] = Counter({g: n for g, n in c.items() if n >= least and g[1:] in grams[k - 1] and g[:-1] in grams[k - 1]})
    rest = defaultdict(lambda: 1.0)
    for k in range(2, order + 1):
        for g, n in grams[k].items():
            rest[g[:-1]] -= (n - 0.75) / grams[k - 1][g[:-1]]

    def chance(context, word):
        if not context:
            return (single[word] + 1) / (tokens + known + 1)
        own = grams[len(context) + 1][*context, word]
        return (own - 0.75) / grams[len(context)][context] * (own > 0) + rest[context] * chance(context[1:], word) if context in grams[len(context)] else chance(context[1:], word)

    for _, _, text, _ in rows:
        words = [END, *words_of(text)]
        base = sum(math.log10(chance((), w)) for w in words[1:])
        score = sum(math.log10(chance(tuple(words[max(0, i - order + 1) : i]), words[i])) for i in range(1, len(words)))
        yield len(words) - 1, sum(single[w] > 0 for w in words[1:]), tokens, base, score


# With the larger shares most repeated n-grams are too rare for the trie, and with the largest one all are.
@pytest.mark.parametrize("order, block_words, share", [
    (1, 1 << 21, 1e-7), (2, 1 << 21, 1e-7), (3, 1 << 21, 1e-7), (4, 200, 1e-7), (2, 1 << 21, 0.02), (3, 200, 0.02), (4, 200, 0.05), (3, 200, 1.0),
])
def test_equals_dictionaries(spark, monkeypatch, order, block_words, share):
    monkeypatch.setattr(word_blocks, "BLOCK_WORDS", block_words)
    rng = np.random.default_rng(order)
    made_up = ["the", "The", "cat", "dog", "sat", "ran", "é", "x" * 60]
    texts = [" ".join(rng.choice(made_up, rng.integers(0, 30), p=[0.3, 0.1, 0.2, 0.1, 0.1, 0.1, 0.05, 0.05])) for _ in range(80)]
    rows = [(i % 70, bool(i % 5 == 0), text, "x") for i, text in enumerate(texts)]
    rows += [(None, False, None, None), (1, False, "\n\t ", "x"), (2, True, "never seen before", "x")]
    got = train_and_score(spark.createDataFrame(rows, SCHEMA), order=order, share=share, least=3).collect()
    want = [(*row[:2], *found) for row, found in zip(rows, scored_by_hand(rows, order, 3), strict=True)]
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[2], round(r[5], 6))
    for have, wish in zip(sorted(map(tuple, got), key=key), sorted(want, key=key), strict=True):
        assert have[:5] == wish[:5] and have[5] == pytest.approx(wish[5])
        # Each byte of the trie rounds down by at most a 32nd of a decade.
        assert wish[6] - order * wish[2] / 31 <= have[6] <= wish[6] + 1e-6


def test_nothing_to_learn_from(spark):
    assert train_and_score(spark.createDataFrame([], SCHEMA)).collect() == []
    got = train_and_score(spark.createDataFrame([(1, True, "one two", "x")], SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(1, True, 3, 0, 0, 0.0, 0.0)]


@pytest.mark.parametrize("words, pairs", [(3, 4), (300, 5000), (5000, 20_000)])
def test_lookups(words, pairs):
    rng = np.random.default_rng(words)
    hashes = np.unique(rng.integers(0, 1 << 63, words).astype(np.uint64))
    keys = np.unique(rng.integers(0, len(hashes) ** 2, pairs))
    context, successor = keys // len(hashes), keys % len(hashes)
    trie = NgramTrie(build(hashes, np.full(len(hashes), 9 * pairs), 1, 1, [(context, successor, np.full(len(keys), 2))]))
    assert (trie.words(hashes) == np.arange(len(hashes))).all() and (trie.words(hashes + np.uint64(1)) == -1).mean() > 0.9
    asked = np.concatenate([keys, rng.integers(0, len(hashes) ** 2, pairs), [0, len(hashes) ** 2 - 1]])
    place = {int(k): i for i, k in enumerate(keys)}
    found = trie.extend(2, asked // len(hashes), asked % len(hashes), asked)
    assert found.tolist() == [place.get(int(k), -1) for k in asked]


def test_trie_takes_few_bytes():
    """Every executor fetches each trie, so its size counts many times."""
    hashes = np.arange(1000, dtype=np.uint64)
    pairs = np.arange(0, 1_000_000, 10)
    triples = np.repeat(np.arange(len(pairs)), 2)
    successor = pairs[triples] % 1000 * 100 + np.tile([3, 70], len(pairs))
    levels = [(pairs // 1000, pairs % 1000, np.full(len(pairs), 9)), (triples, successor, np.full(len(triples), 3))]
    assert len(build(hashes, np.full(1000, 10_000), 10**7, 1000, levels)) < 6 * (len(pairs) + len(triples))
