import random

from pricelake.llm import hamming_search


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hamming_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(hamming_search, "BLOCK_QUERIES", 20)
    rng = random.Random(9)
    centres = [[rng.gauss(0, 1) for _ in range(40)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, rng.choice([0, 0.3, 2])) for x in rng.choice(centres)], "x") for i in range(500)]
    odd = [(900, None, "x"), (None, centres[0], "x"), (901, [1.0, -1.0], "x"), (902, [2.0, 1.0], "x"), (903, [], None), rows[0], (40, centres[1], "x")]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, code string")
    queries = vectors.filter("vec_id % 20 = 0 or vec_id = 901")
    found = {}
    for r in hamming_search.nearest(vectors, queries.filter("vec_id <> 40"), 7).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.distance, r.vec_id))
    sign = lambda v: [x > 0 for x in v]
    every = {(i, tuple(sign(v))) for i, v, _ in rows + odd if i is not None and v}
    for query, vector, _ in rows[::20] + [odd[2]]:
        if query == 40:
            continue
        code = sign(vector)
        near = {(sum(a != b for a, b in zip(code, c)), i) for i, c in every if i != query and len(c) == len(code)}
        expected = sorted({(min(d for d, j in near if j == i), i) for _, i in near} if query < 0 else near)[:7]
        assert [x[1:] for x in sorted(found[query])] == expected
    assert hamming_search.nearest(vectors.limit(0), queries).count() == 0
