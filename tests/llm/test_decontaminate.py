"""Leaks found must equal those of a brute-force comparison of every window with every item (made-up words)."""

import random
import re
from collections import Counter

from pricelake.llm.decontaminate import drop_leaks, find_leaks


def brute_force(docs, items, threshold=0.8):
    words = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    grams = lambda w: Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    found = set()
    for doc_id, text, *_ in docs:
        w = words(text)
        for item_id, passage in items:
            item = words(passage)
            target = grams(item)
            for start in range(-len(item), len(w)):
                window = grams(w[max(start, 0) : start + len(item)])
                if window & target and (window & target).total() / (window | target).total() >= threshold:
                    found.add((doc_id, item_id))
    return found


def test_equals_brute_force(spark):
    rng = random.Random(8)
    word = lambda: rng.choice("ka lo mi ne su ta ré bo".split()) + rng.choice("ka lo mi ne su ta po".split())
    text = lambda n: [word() for _ in range(n)]
    items = [text(rng.choice([15, 15, 22, 40, 60])) for _ in range(12)] + [text(4), []]
    docs = []
    for i in range(60):
        passage = list(rng.choice(items))
        if i % 3 == 1 and passage:  # a changed word at the edge or inside
            passage[rng.choice([0, -1, len(passage) // 2])] = "changed"
        if i % 3 == 2:
            passage = passage[: len(passage) * 4 // 5] if i % 2 else passage[3:]
        docs.append((i, " ".join(text(rng.randint(0, 80)) + [", ".join(passage).upper()] + text(rng.randint(0, 80))), "x"))
    docs += [(100, None, "x"), (101, "", None), (None, " ".join(items[0]), "x"), (5, docs[5][1], "x"), (102, " ".join(items[1] * 3), "x")]
    named = [(i, " ".join(t)) for i, t in enumerate(items)] + [(50, None), (0, " ".join(items[0]))]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, item_id string")
    benchmark = spark.createDataFrame(named, "item_id bigint, text string")
    found = find_leaks(frame, benchmark).collect()
    expected = brute_force(docs, named)
    assert len(expected) > 25 and len(found) == len(expected)
    assert {(r.doc_id, r.item_id) for r in found} == expected
    clean = drop_leaks(frame, benchmark)
    assert clean.columns == frame.columns
    leaked = {d for d, _ in expected}
    assert sorted(str(r.doc_id) for r in clean.collect()) == sorted(str(d[0]) for d in docs if d[0] not in leaked)
    assert find_leaks(frame.limit(0), benchmark).count() == find_leaks(frame, benchmark.limit(0)).count() == 0


def test_changed_ends_at_the_threshold(spark):
    """A tenth of the words may differ, also where they are one word said many times."""
    rng = random.Random(3)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    items = [text(45) + (["ha"] * 5 if i % 2 else text(5)) for i in range(40)]
    docs = [(i, " ".join(text(20) + item[:45] + (["no"] * 5 if i % 2 else text(5)) + text(20))) for i, item in enumerate(items)]
    named = [(i, " ".join(item)) for i, item in enumerate(items)]
    found = find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(named, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == brute_force(docs, named) == {(i, i) for i in range(40)}


def test_clean_rows_stay_beside_leaks_of_the_same_id(spark):
    item = "one two three four five six seven"
    docs = spark.createDataFrame([(None, item), (None, "clean"), (1, item), (1, "also clean"), (2, None)], "doc_id bigint, text string")
    kept = drop_leaks(docs, spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    assert {tuple(r) for r in kept.collect()} == {(None, "clean"), (1, "also clean"), (2, None)}
