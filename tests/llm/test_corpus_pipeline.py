"""Made-up documents followed through every stage of the corpus pipeline."""

from __future__ import annotations

import random

import corpus_pipeline
from conftest_llm import make_docs
from riskatlas.llm.common import store


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 9))) for _ in range(n)) + "."


def test_documents_through_all_stages(spark, scratch):
    """Good texts stay, bad ones, repeated passages and near copies go, and every piece finds a place."""
    rng = random.Random(11)
    passage = "\n".join(sentence(rng, 12) for _ in range(5))
    good = {i: "\n".join(sentence(rng, 30) for _ in range(12)) for i in range(60)}
    # A change in every third line, so that no three lines in a row repeat.
    good[50] = "\n".join(f"New{line}" if i % 3 == 2 else line for i, line in enumerate(good[10].split("\n")))
    good[51] = good[20]
    good[30] += "\n" + passage
    good[31] += "\n" + passage
    bad = {i: "BUY NOW!!! ### " * 2 + sentence(rng, 12).upper() + " !!! $$$" for i in range(100, 160)}
    rows = [(i, t, "ab"[i % 2]) for i, t in (good | bad).items()] + [(200, None, "a"), (201, "too short", "b"), (5, good[5], "b")]
    labels = [(i, int(i < 100), 0) for i in (good | bad) if i % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    docs, after = make_docs(spark, rows), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, scratch), "test-stage")
        after[name] = docs
        if name != "packing":
            assert docs.columns == columns
    texts = lambda name: {r.doc_id: r.text for r in after[name].collect()}
    assert texts("quality rules") == good
    cleaned = texts("line dedup")
    assert cleaned[30] == good[30] and passage not in cleaned[31] and cleaned[31].strip() == good[31][: -len(passage)].strip()
    single = texts("near copies")
    assert set(single) == set(good) - {50, 51} and after["near copies"].count() == len(single)
    assert set(texts("mixing")) <= set(single)
    pieces = after["packing"].collect()
    assert {r.doc_id for r in pieces} == set(texts("mixing"))
    places = sorted((r.sequence_id, r.offset, r.length) for r in pieces)
    for (sequence, offset, length), following in zip(places, places[1:]):
        assert following[1] == (offset + length if following[0] == sequence else 0)


def test_odd_rows_and_empty_tables(spark, odd_docs, scratch):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for docs in (odd_docs, odd_docs.limit(0)):
        left = docs.count()
        for name, stage in corpus_pipeline.STAGES[:3]:
            docs = store(stage(spark, docs, scratch), "test-stage")
            assert docs.columns == odd_docs.columns and docs.count() <= left, name
            left = docs.count()
        for _, stage in corpus_pipeline.STAGES[3:]:
            docs = store(stage(spark, docs, scratch), "test-stage")
        assert (docs.count() > 0) == (left > 0)
