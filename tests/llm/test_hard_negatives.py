"""Hard negatives against scoring every row with every anchor."""

from __future__ import annotations

import numpy as np
import pytest

from riskatlas.llm import hard_negatives


def by_scoring_all(rows, anchors, low=30, high=90):
    """(anchor, positive, rank, negative, positive score, negative score)."""
    rows = {(i, label, tuple(v)) for i, label, v in rows if None not in (i, label, v)}
    found = set()
    for a, own, x in rows:
        if a not in anchors:
            continue
        scored = sorted((-int(np.dot(x, v)), i, label) for i, label, v in rows if i != a and len(v) == len(x))
        for p, positive, _ in [s for s in scored if s[2] == own][:5]:
            fits = [s for s in scored if s[2] != own and -low * p <= -100 * s[0] <= -high * p][:10]
            found |= {(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("spread", [0.2, 3.0])
def test_same_as_scoring_all(spark, monkeypatch, spread):
    """Clustered and scattered vectors with copies, over several blocks, tasks and parts of batches."""
    for name, value in (("ANCHORS", 9), ("ROWS", 50), ("ROWS_PER_TASK", 100)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(4)
    centers = rng.normal(0, 40, (6, 8))
    vectors = (centers[rng.integers(0, 6, 400)] + rng.normal(0, 40 * spread, (400, 8))).astype(int)
    vectors[100:140] = vectors[0]
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [rows[5], rows[20], (500, None, [1] * 8), (None, 1, [1] * 8), (510, 1, None), (520, 1, [3, 4]), (530, 1, [3, 3]), (540, 2, [2, 2]), (550, 1, [])]
    anchors = {i for i, _, _ in rows if i is not None and i % 20 == 0}
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    got = hard_negatives.mine(table, table.filter("vec_id % 20 = 0")).collect()
    assert len(got) > 300
    assert sorted(tuple(r) for r in got) == sorted(by_scoring_all(rows, anchors))


def test_bounds_spare_rows_far_from_the_window():
    """With anchors close together, few rows need exact scores."""
    rng = np.random.default_rng(2)
    anchors = 1000 + rng.integers(-3, 4, (50, 16))
    rows = rng.integers(-1000, 1000, (1000, 16))
    tree = hard_negatives.spanning_tree(np.arange(50), np.zeros(50), anchors)
    top = np.sort(rows @ anchors[0])[-20]
    scored = [len(found) for _, found, _ in hard_negatives.bounded_scores(tree, rows, lambda at, low, high: high >= top)]
    assert len(scored) == 50 and sum(scored) < 0.1 * 50 * 1000


def test_empty_table_and_no_anchor(spark):
    table = spark.createDataFrame([(1, 1, [1, 2])], "vec_id long, label int, vector array<long>")
    assert hard_negatives.mine(table.limit(0), table).count() == 0
    assert hard_negatives.mine(table, table.limit(0)).count() == 0
    assert hard_negatives.mine(table, table).count() == 0
