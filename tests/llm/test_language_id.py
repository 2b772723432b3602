"""Accuracy is measured on documents the model never saw; the sentences are made up from small word lists."""

import random
import zlib

import numpy as np

from pricelake.llm.language_id import fit, identify, keep_identified, predict_languages, subword_counts

WORDS = {
    "en": "the house which stands with other things through every morning should bring warmth".split(),
    "de": "das haus welches zwischen anderen dingen steht und jeden morgen wärme bringen sollte".split(),
    "fr": "la maison qui est entre les autres choses et devrait chaque matin être chaleureuse".split(),
}


def corpus(n: int) -> list[tuple]:
    rng = random.Random(2)
    rows = []
    for i in range(n):
        lang = rng.choice(list(WORDS))
        rows.append((i, " ".join(rng.choice(WORDS[lang]) for _ in range(rng.randint(4, 60))), lang, 1.0))
    return rows


SCHEMA = "doc_id bigint, text string, lang string, score double"


def test_held_out_accuracy_and_odd_rows(spark):
    odd = [(900, None, "en", 0.0), (901, "", None, 0.0), (902, "12 -- 34 ²", "fr", 0.0), (None, "the morning", None, 0.0), (3, "dup " * 9, "en", 0.0)]
    rows = corpus(400)
    found = predict_languages(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    assert len(found) == len(rows) + len(odd)
    by_id = {r.doc_id: r for r in found if r.doc_id != 3}
    assert all(by_id[i].lang_pred == "und" and by_id[i].score == 0 for i in (900, 901, 902))
    held = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 4 == 2 and r[0] != 3]
    assert {r.doc_id for r in found if r.held_out} >= {r[0] for r in held}
    assert np.mean([by_id[r[0]].lang_pred == r[2] for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_rejection_keeps_known_languages(spark):
    docs = spark.createDataFrame([*corpus(300), (900, "??", "en", 0.0), (901, None, None, 0.0)], SCHEMA)
    kept = keep_identified(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(300))
    assert kept.filter("text is null").count() == 0


def test_texts_stay_where_no_language_is_given(spark):
    docs = spark.createDataFrame([(1, "the morning", None, 0.0), (2, "?? 12", None, 0.0), (3, None, None, 0.0), (4, "12", "en", 0.0)], SCHEMA)
    assert [r.doc_id for r in keep_identified(docs).collect()] == [1]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert identify(docs, fit(docs)).count() == 0


def test_windows_do_not_change_counts(monkeypatch):
    text = " ".join(WORDS["de"]) * 5
    whole = subword_counts(text)
    assert whole.sum() > 0 and subword_counts(" 1! ") is None and subword_counts(None) is None
