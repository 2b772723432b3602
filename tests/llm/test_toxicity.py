"""Held-out accuracy on made-up texts with made-up insults."""

import random
import zlib

from pricelake.llm.toxicity import LEXICON, find_voters, predict_toxicity, train


def corpus(n: int):
    """Toxic texts hold a lexicon word or an inflected form of an invented one."""
    rng = random.Random(4)
    syllables = ["ba", "to", "mi", "lor", "en", "ska", "du", "pri"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
    texts, marks = [], []
    for _ in range(n):
        words = [word() for _ in range(rng.randint(5, 200))]
        toxic = rng.random() < 0.2
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["idiot", "Worthless", "grumf" + word(), "grumf" + word()])
        texts.append(" ".join(words))
        marks.append(int(toxic))
    return texts, marks


def test_held_out_documents(spark):
    texts, marks = corpus(1500)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "an idiot", "x"), (5000, None, None), (5001, "", "")], "doc_id bigint, text string, toxic string")
    labels = spark.createDataFrame([(i, m, 1) for i, m in enumerate(marks) if i % 3] + [(7, None, None), (None, 1, 1), (8, marks[8], 1)], "doc_id bigint, toxic int, text int")
    found = {r.doc_id: r for r in predict_toxicity(docs, labels).collect()}
    assert len(found) == len(texts) + 3
    held = [i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(found[i].held_out for i in held)
    assert sum(found[i].predicted == marks[i] for i in held) / len(held) > 0.99
    assert found[None].predicted == 1 and found[5000].predicted == found[5001].predicted == 0
    assert predict_toxicity(docs.limit(0), labels.limit(0)).count() == 0


def test_voters_need_evidence():
    clean = [{"good", f"word{i}"} for i in range(50)]
    assert find_voters([{"good", "odd"}] * 2, clean, ()) == []
    assert train([{"fine"}, {"idiot"}], __import__("numpy").array([-1, -1])).score("What an IDIOT!") > 0.5
    assert "idiot" in LEXICON
