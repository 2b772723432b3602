"""Toxicity scores from weak supervision.

Many simple voters each recognise one sign of toxic language: the words of a lexicon, and word beginnings that stand out
in documents marked toxic (which find inflected and invented words in any language). A generative model of how voters
fire in toxic and clean documents estimates their accuracies without trusting any single one; voters that fire together
more than that explains are merged first, so they do not count twice. It gives every sampled document a posterior
probability, and a linear classifier learns those posteriors from the words' beginnings.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.frames import add_text_columns
from pricelake.llm.samples import fold, sample_per_label

#: Common English insults, the starting lexicon.
LEXICON = ("clown", "disgusting", "dumb", "garbage", "idiot", "imbecile", "jerk", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
WORD = re.compile(r"[^\W\d_]+")
PREFIXES = range(3, 9)


def signs(word: str) -> set[str]:
    """A word's features: the word itself (marked by a final blank) and its beginnings of three to eight letters."""
    return {word + " ", *(word[:n] for n in PREFIXES if n <= len(word))}


@dataclass
class ToxicityModel:
    """Weight per sign; a document's score is the logistic of the bias and the weights of the signs it has."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -2.0
    known: dict[str, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def _signs(self, word: str) -> tuple[str, ...]:
        found = tuple(s for s in signs(word) if s in self.weights)
        if len(self.known) > 500_000:
            self.known.clear()
        self.known[word] = found
        return found

    def score(self, text: str | None) -> float:
        found: set[str] = set()
        known = self.known
        for word in set(WORD.findall((text or "").lower())):
            hit = known.get(word)
            found.update(self._signs(word) if hit is None else hit)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + sum(self.weights[s] for s in sorted(found))))))


def find_voters(toxic: list[set[str]], clean: list[set[str]], lexicon: tuple[str, ...], depth: int = 3) -> list[str]:
    """Signs that vote for toxicity: the lexicon's words, and signs much more common in ``toxic`` than in ``clean``.

    A sign must stand out beyond what as many random signs would show (likelihood ratio against their number). Signs
    are taken best first until each toxic document that has any is covered ``depth`` times.
    """
    in_toxic = Counter(s for words in toxic for s in {s for w in words for s in signs(w)})
    candidates = {s for s, a in in_toxic.items() if a >= 3}
    of_word: dict[str, tuple[str, ...]] = {}

    def found(words: set[str]) -> set[str]:
        for w in words:
            if w not in of_word:
                of_word[w] = tuple(s for s in signs(w) if s in candidates)
        return set().union(*(of_word[w] for w in words))

    in_clean = Counter(s for words in clean for s in found(words))
    n, m = len(toxic), len(clean)
    share = n / max(n + m, 1)

    def stands_out(a: int, b: int) -> float:
        total = a + b
        return 2 * sum(x * math.log(x / (total * p)) for x, p in ((a, share), (b, 1 - share)) if x)

    limit = 2 * math.log(max(len(in_toxic), 2)) - 4
    scored = []
    for sign in candidates:
        a, b = in_toxic[sign], in_clean[sign]
        if a >= 50 * b and (gain := stands_out(a, b)) > limit:
            scored.append((-gain, len(sign), sign))
    owners: dict[str, list[int]] = {s: [] for _, _, s in scored}
    for i, words in enumerate(toxic):
        for s in found(words) & owners.keys():
            owners[s].append(i)
    covered, voters = np.zeros(n, int), [w + " " for w in lexicon]
    for _, _, sign in sorted(scored):
        if (covered[owners[sign]] < depth).any():
            covered[owners[sign]] += 1
            voters.append(sign)
    return list(dict.fromkeys(voters))


def merge_dependent(votes: np.ndarray, toxic_share: np.ndarray, limit: float = 0.5) -> list[list[int]]:
    """Groups of voters whose votes correlate above ``limit`` among documents of the same presumed class."""
    n = votes.shape[1]
    groups = list(range(n))
    rest = votes - np.outer(toxic_share, (votes * toxic_share[:, None]).sum(0) / max(toxic_share.sum(), 1e-9))
    spread = np.sqrt((rest**2).sum(0)) + 1e-9
    close = (rest.T @ rest) / np.outer(spread, spread) > limit
    for i in range(n):
        for j in np.flatnonzero(close[i, :i]):
            old, new = groups[i], groups[j]
            groups = [new if g == old else g for g in groups]
    return [[i for i in range(n) if groups[i] == g] for g in dict.fromkeys(groups)]


def posterior(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each document is toxic, from voters that fire (1) or not (0), by expectation maximisation.

    The model estimates how much more often each voter fires in toxic than in clean documents. A voter that does not
    fire abstains: insults of one language say nothing about documents in another. That no voter fires at all counts as
    a voter of its own. Marked documents (1 or 0) anchor the two classes, so that these are toxic and clean, not
    whatever else makes voters fire together; marks are trusted to 98 %.
    """
    votes = np.column_stack([votes, ~votes.any(axis=1)])
    marked = np.where(labels == 1, 0.98, 0.02)
    p = np.where(labels >= 0, marked, np.where(votes[:, -1] > 0, 0.02, 0.9))
    for _ in range(rounds):
        in_toxic, in_clean = ((q @ votes + 0.01) / (q.sum() + 0.01) for q in (p, 1 - p))
        share = np.clip(p.mean(), 0.001, 0.999)
        odds = votes @ np.log(in_toxic / in_clean) + math.log(share / (1 - share))
        odds += np.where(labels >= 0, np.log(marked / (1 - marked)), 0)
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return p


def regress(votes: np.ndarray, p: np.ndarray, ridge: float = 0.05, rounds: int = 25) -> np.ndarray:
    """Weights and (last) bias of a logistic regression on probabilities ``p``, by Newton's method."""
    x = np.column_stack([votes, np.ones(len(votes))])
    pull = np.full(x.shape[1], ridge)
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        q = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (q * (1 - q) + 1e-6)) @ x + np.diag(pull), x.T @ (p - q) - pull * w)
        w += step / max(1.0, np.abs(step).max() / 2)
    return w


def train(documents: list[set[str]], labels: np.ndarray, lexicon: tuple[str, ...] = LEXICON) -> ToxicityModel:
    """A model from distinct lower-case words per document and labels: 1 toxic, 0 clean, -1 not marked."""
    if not documents:
        return ToxicityModel({word + " ": 4.0 for word in lexicon})
    toxic = [d for d, y in zip(documents, labels, strict=True) if y == 1]
    clean = [d for d, y in zip(documents, labels, strict=True) if y == 0]
    voters = find_voters(toxic, clean, lexicon)
    place = {v: i for i, v in enumerate(voters)}
    votes = np.zeros((len(documents), len(voters)), np.float64)
    for row, words in zip(votes, documents, strict=True):
        row[[place[s] for w in words for s in signs(w) if s in place]] = 1
    groups = merge_dependent(votes, np.where(votes.any(axis=1), 0.9, 0.0))
    merged = np.stack([votes[:, g].max(axis=1) for g in groups], axis=1)
    *weights, bias = regress(votes, posterior(merged, labels)).tolist()
    return ToxicityModel(dict(zip(voters, weights, strict=True)), bias)


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> ToxicityModel:
    """A model from about ``per_label`` documents of each label (toxic, clean, not marked), by their distinct words.

    ``labels`` has doc_id and toxic (1, 0 or NULL). Of a doc_id marked several times the highest mark counts.
    """
    marks = labels.groupBy("doc_id").agg(F.max("toxic").alias("__mark"))
    rows = docs.select("doc_id").distinct().join(marks, "doc_id", "left").select("doc_id", F.coalesce("__mark", F.lit(-1)).alias("__mark"))
    chosen = sample_per_label(rows, "__mark", per_label, "doc_id")  # at most per_label rows of three kinds
    texts = docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    compute = lambda found: [[list(set(WORD.findall(t.lower()))) for t in found]]
    sample = add_text_columns(texts, "text", lambda: compute, "words array<string>", ["doc_id", "__mark"]).toArrow()
    order = np.argsort(sample["doc_id"].to_numpy(), kind="stable")
    words = [set(w) for w in sample["words"].to_pylist()]
    marks = sample["__mark"].to_numpy()
    return train([words[i] for i in order], marks[order])


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, score and predicted (1 from a score of 0.5). NULL counts as empty."""

    def compute(texts):
        scores = [model.score(t) for t in texts]
        return [scores, [int(s >= 0.5) for s in scores]]

    return add_text_columns(docs, "text", lambda: compute, "score double, predicted int", ["doc_id"])


def predict_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Scores of all documents by a model that never saw the marks of fold ``held_out``."""
    model = fit(docs, labels.filter(fold("doc_id", folds) != held_out))
    found = score_documents(docs, model)
    return found.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "score", "predicted")
