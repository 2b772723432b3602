"""Groups must equal those of a brute-force comparison of all pairs (made-up words)."""

import random
import re

import pytest

from pricelake.operators.components import components
from pricelake.llm.near_dedup import drop_near_copies, link_near_copies


def brute_force(rows, shingle, percent):
    def grams(text):
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i : i + shingle]) for i in range(max(1, len(w) - shingle + 1))} if w else set()

    sets = [grams(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in set(group)}
    return sorted((r[0], len(s), least[g], r[0] == least[g]) for r, s, g in zip(rows, sets, group))


@pytest.mark.parametrize(("shingle", "percent"), [(3, 85), (5, 80)])
def test_equals_brute_force(spark, shingle, percent):
    rng = random.Random(shingle)
    word = lambda: "".join(rng.choice("abÉdeK") for _ in range(4))
    texts = [None, "", " \n", "one", "ONE", "one two", "é É"]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(30, 250))]
        for _ in range(rng.choice([1, 2, 12])):  # edits add up, so some copies only link through others
            if rng.random() < 0.8:
                base[rng.randrange(len(base))] = word()
            texts.append(rng.choice([" ", "\n", "  "]).join(base))
    passage = [word() for _ in range(60)]
    texts += [" ".join(passage + [word() for _ in range(40)]) for _ in range(20)]
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, node int")
    found = sorted(map(tuple, link_near_copies(docs, shingle, percent).collect()))
    assert found == brute_force(rows, shingle, percent)


def test_copies_that_miss_their_leader(spark):
    """Copies of one text whose edits put about half of them beyond the threshold; some share edits with others."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(150):
        words = list(base)
        for place in rng.sample(range(0, 120, 6), rng.randint(0, 6)):
            words[place] = rng.choice("xyz")
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows[60:] + rows[:60], "doc_id bigint, text string")
    assert sorted(map(tuple, link_near_copies(docs, 3, 85).collect())) == brute_force(rows, 3, 85)


def test_different_texts_with_one_id_both_stay(spark):
    rows = [(1, "a b c d e f"), (1, "u v w x y z"), (2, "u v w x y z"), (1, "a b c d e f")]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, kept.collect())) == [(1, "a b c d e f"), (1, "u v w x y z")]


def test_dropping_copies(spark):
    text = "a b c d e f g h i j"
    rows = [(3, text, "x"), (1, text, "y"), (1, text, "y"), (None, text, None), (7, None, "x"), (8, "", "x"), (9, "else", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n string")
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "7", "8", "9", "None"]
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_components_of_long_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(60, 59), (5, 5), (300, 299)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()))
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [7, *range(20, 61)]}, 299: 299, 300: 299}
