"""Mixing: targets by hand, totals near targets, stable choices."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest_llm import make_docs
from riskatlas.llm import mixing


def expected_targets(sizes, weights=(5, 2, 1), share=1.5):
    """Deal the budget by weight, cap at twice the size, deal the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, open_, budget = {}, set(order), share * sum(sizes.values())
    while open_:
        left = budget - sum(target.values())
        part = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if part[s] > 2 * sizes[s]}
        if not full:
            return target | part
        target |= {s: 2.0 * sizes[s] for s in full}
        open_ -= full
    return target


def mixed(docs):
    sizes = mixing.document_sizes(docs)
    return mixing.plan_mix(sizes).apply(sizes)


def test_odd_rows(odd_docs, odd_rows):
    rows = mixed(odd_docs).collect()
    assert len(rows) == len(odd_rows)
    sizes = {}
    for _, text, source in odd_rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = expected_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert 0 <= r.copies <= 2


def test_words_taken_come_near_targets(spark):
    docs = make_docs(spark, [(i, "w " * (i % 50 + 1), "abcd"[min(i % 7, 3)]) for i in range(3000)])
    by = mixed(docs).groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")
    )
    for r in by.collect():
        assert abs(r.taken - r.target) <= 25
    again = lambda: sorted(map(tuple, mixed(docs).select("doc_id", "copies").collect()))
    assert again() == again()


def test_larger_budget_keeps_what_a_smaller_kept(spark):
    sizes = mixing.document_sizes(make_docs(spark, [(i, "w w", "s") for i in range(500)]))
    kept = [
        {r.doc_id for r in mixing.plan_mix(sizes, share=share).apply(sizes).filter("copies > 0").collect()}
        for share in (0.2, 0.5)
    ]
    assert len(kept[0]) == 100 and len(kept[1]) == 250 and kept[0] < kept[1]


def test_mixture_repeats_whole_documents(spark, odd_docs):
    out = mixing.mix_sources(odd_docs)
    assert out.columns == odd_docs.columns
    assert {r.text for r in out.collect()} <= {r.text for r in odd_docs.collect()}
    assert mixing.mix_sources(odd_docs.limit(0)).count() == 0
