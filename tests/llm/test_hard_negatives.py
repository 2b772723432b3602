"""Hard negatives against a search of every window by itself."""

import math

import numpy as np
import pytest

from pricelake.llm import hard_negatives
from pricelake.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<double>, score int, own string"


def by_hand(rows, anchors, positives=5, negatives=3):
    known = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, label, v, *_ in rows if usable(i, label, v)}
    score = lambda a, b: sum(x * y for x, y in zip(a, b, strict=True))
    found = []
    for anchor, own, v in sorted(k for k in known if k[0] in anchors):
        ranked = sorted((-score(v, w), i, label) for i, label, w in known if len(w) == len(v))
        for p, positive, _ in [r for r in ranked if r[2] == own and r[1] != anchor][:positives]:
            window = [r for r in ranked if r[2] != own and -50 * p <= -100 * r[0] <= -95 * p][:negatives]
            found += [(anchor, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(window, 1)]
    return sorted(found)


def usable(i, label, v):
    return i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)


@pytest.mark.parametrize("components, scale", [(1 << 21, 1.0), (90, 1.0), (200, 1e6)])
def test_equals_a_search_of_every_window(spark, monkeypatch, components, scale):
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", components)
    monkeypatch.setattr(hard_negatives, "SCORES", components)
    rng = np.random.default_rng(3)
    # Coarse components, so that many scores tie.
    rows = [(i, int(rng.integers(3)), (rng.integers(-1, 3, 4) * scale / 16).tolist(), i, "x") for i in range(120)]
    rows += rows[:7] + [(200 + i, 1, [0.25 * scale, 0.0], 0, "y") for i in range(3)] + [(210, 2, [0.2 * scale, 0.0], 0, None)]
    bad = [None, [], [None, 1.0, 1.0, 1.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0]]
    rows += [(300 + i, 0, v, 0, "z") for i, v in enumerate(bad)] + [(None, 1, [1.0] * 4, 0, "z"), (400, None, [1.0] * 4, 0, "z")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = mine_hard_negatives(vectors, vectors.filter("vec_id % 10 = 0")).collect()
    want = by_hand(rows, set(range(0, 500, 10)))
    assert want and sorted(map(tuple, got)) == want


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, empty).collect() == []
