"""Vector search against scoring all pairs."""

from __future__ import annotations

import math
import random

from riskatlas.llm import topk_search as t


def test_same_as_all_pairs(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(8)]) for i in range(400)]
    rows = [(i, rows[7][1] if i % 3 == 0 else v) for i, v in rows]
    odd = [(500, None), (550, [0.1, None] * 4), (600, [math.nan] * 8), (650, [math.inf] * 8), (700, [0.5] * 3), (None, [0.1] * 8)]
    table = spark.createDataFrame([(i, v, "q") for i, v in rows + odd + rows[:5]], "vec_id long, embedding array<double>, query string")
    vectors = t.integer_vectors(table)
    got = {}
    for r in t.search(vectors, vectors.filter("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    for q in range(0, 400, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        assert sorted(got.pop(q)) == [(k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])]
    assert not got
    assert t.search(vectors.limit(0), vectors.limit(0)).count() == 0
