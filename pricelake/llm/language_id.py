"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text's letters are cut into overlapping groups of one to three, with word edges marked. Each group hashes to a row of
an embedding table; the text is the average of its rows, and a linear layer turns that into one probability per
language. Embeddings and layer are trained together by stochastic gradient descent. Probabilities are calibrated on
documents kept out of training, and texts less certain than nearly all of those are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.frames import add_text_columns, keep_texts
from pricelake.llm.samples import fold, sample_per_label

BUCKETS, DIMENSIONS = 1 << 12, 16
UNKNOWN = "und"
#: Characters counted at once.
WINDOW = 1 << 20


#: Whether each code point is a letter, as far as texts have needed it.
_LETTERS = [np.zeros(0, bool)]


def _only_letters(codes: np.ndarray) -> np.ndarray:
    """``codes`` with all but letters set to 0."""
    top = int(codes.max(initial=0)) + 1
    if top > len(_LETTERS[0]):
        _LETTERS[0] = np.fromiter((chr(c).isalpha() for c in range(top)), bool, top)
    return np.where(_LETTERS[0][codes], codes, 0)


def subword_counts(text: str | None) -> np.ndarray | None:
    """How often each bucket is hit by the letter groups of the whole text; None if it has no letter."""
    counts = np.zeros(BUCKETS, np.int64)
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    any_letter = False
    for start in range(0, len(codes), WINDOW):
        part = codes[max(0, start - 2) : start + WINDOW]
        part = np.pad(_only_letters(part), 1)  # other characters count as word edges
        any_letter |= bool(part.any())
        one = part * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ part[1:]) * np.uint32(0x85EBCA6B)
        three = (two[:-1] ^ part[2:]) * np.uint32(0xC2B2AE35)
        for groups, inside in ((one, part > 0), (two, (part[:-1] > 0) | (part[1:] > 0)), (three, part[1:-1] > 0)):
            counts += np.bincount(groups[inside] >> np.uint32(20), minlength=BUCKETS)
    return counts if any_letter else None


@dataclass
class LanguageModel:
    """``weights`` is embeddings times linear layer: one row per bucket, one column per language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        share = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
        z = (share @ self.weights + self.bias) / self.temperature
        z = np.exp(z - z.max(axis=-1, keepdims=True))
        return z / z.sum(axis=-1, keepdims=True)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, probability, accepted); ``und``, 0 and False without letters."""
        counts = subword_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, False
        p = self.probabilities(counts)
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] >= self.reject_below)


def train(counts: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 12, seed: int = 0) -> LanguageModel:
    """Stochastic gradient descent (with per-weight step sizes) on rows of bucket counts and label numbers."""
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    layer += rng.normal(0, 0.1, layer.shape)
    weights = [table, layer, bias]
    steps = [np.full(w.shape, 1e-8, np.float32) for w in weights]
    target = np.eye(len(languages), dtype=np.float32)
    # Frequent languages do not outweigh the rest.
    balance = (len(labels) / np.maximum(np.bincount(labels, minlength=len(languages)), 1) / len(languages)).astype(np.float32)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for chosen in np.array_split(order, max(1, len(order) // 32)):
            x = counts[chosen].astype(np.float32)
            x /= np.maximum(x.sum(axis=1, keepdims=True), 1)
            mean = x @ table
            z = mean @ layer + bias
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            error = (p - target[labels[chosen]]) * balance[labels[chosen], None] / len(chosen)
            gradients = (x.T @ (error @ layer.T), mean.T @ error, error.sum(axis=0))
            for w, s, g in zip(weights, steps, gradients, strict=True):
                s += g * g
                w -= 0.2 * g / np.sqrt(s)
    return LanguageModel(languages, (table @ layer).astype(np.float64), bias.astype(np.float64))


def calibrate(model: LanguageModel, counts: np.ndarray, labels: np.ndarray, reject_rate: float) -> None:
    """Sets the temperature of least log loss, and the probability under which ``reject_rate`` of known documents lie."""

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(np.maximum(model.probabilities(counts)[np.arange(len(labels)), labels], 1e-12)).mean()

    model.temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    sure = model.probabilities(counts).max(axis=1)
    # Half of the least certain known document's probability still passes: rejection is for texts unlike all of them.
    model.reject_below = float(min(np.quantile(sure, reject_rate), 1.0) / 2)


def fit(docs: DataFrame, per_language: int = 1500, reject_rate: float = 0.001) -> LanguageModel:
    """A model of the languages in ``docs`` (doc_id, text, lang), from at most about ``per_language`` documents of each.

    Rows without lang or letters teach nothing. A fifth of the sample calibrates instead of training. Only sparse
    bucket counts of the sample reach the driver, never texts.
    """
    rows = sample_per_label(docs.filter("lang is not null and text is not null").select("doc_id", "text", "lang"), "lang", per_language, "doc_id")

    def compute(texts):
        found = [subword_counts(t) for t in texts]
        places = [None if c is None else np.flatnonzero(c) for c in found]
        return [places, [None if c is None else c[p] for c, p in zip(found, places, strict=True)]]

    sample = add_text_columns(rows, "text", lambda: compute, "places array<int>, hits array<int>", ["doc_id", "lang"])
    sample = sample.filter("places is not null").toArrow()
    languages = sorted(set(sample["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    counts = np.zeros((len(sample), BUCKETS), np.float32)
    for row, places, hits in zip(counts, sample["places"], sample["hits"], strict=True):
        row[places.values.to_numpy()] = hits.values.to_numpy()
    labels = np.searchsorted(languages, sample["lang"].to_pylist())
    kept_out = np.random.default_rng(1).random(len(labels)) < 0.2
    if kept_out.all() or not kept_out.any():
        kept_out = np.arange(len(labels)) % 5 == 4
    model = train(counts[~kept_out], labels[~kept_out], languages)
    if kept_out.any():
        calibrate(model, counts[kept_out], labels[kept_out], reject_rate)
    return model


def identify(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (doc_id by default) plus lang_pred, score and accepted of each whole text.

    ``lang_pred`` is ``und`` with score 0 for NULL texts and texts without a letter. ``accepted`` is false for those and
    for texts the model is too unsure about.
    """

    def compute(texts):
        return [list(c) for c in zip(*map(model.predict, texts), strict=True)] if texts else [[], [], []]

    return add_text_columns(docs, "text", lambda: compute, "lang_pred string, score double, accepted boolean", keep or ["doc_id"])


def predict_languages(docs: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Languages of all documents by a model that never saw fold ``held_out``, so that fold measures its accuracy."""
    model = fit(docs.filter(fold("doc_id", folds) != held_out))
    found = identify(docs, model)
    return found.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "lang_pred", "score", "accepted")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language the model can tell, with their columns unchanged.

    NULL texts and texts without letters go, as do those unlike every language in ``docs.lang``. If no row has both lang
    and letters, there is no language to compare with, and all texts with letters stay.
    """
    model = fit(docs)
    if not model.languages:
        return keep_texts(docs, "text", lambda: lambda text: subword_counts(text) is not None)
    return keep_texts(docs, "text", lambda: lambda text: model.predict(text)[2])
