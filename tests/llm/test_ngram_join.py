"""Near-copy groups against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
from conftest_llm import make_docs
from riskatlas.llm import ngram_join
from riskatlas.llm.components import components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(rows):
    """(n_shingles, component) by id, over all pairs."""
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    order = sorted(sets)
    for k, i in enumerate(order):
        for j in order[k + 1 :]:
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {i: (len(sets[i]), root(i)) for i in order}


def made_up_copies(seed, families, members, length):
    """Made-up texts in families that drift apart word by word, with a passage that many share."""
    rng = random.Random(seed)
    word = lambda: f"W{rng.randrange(400)}"
    passage = [word() for _ in range(30)]
    rows = []
    for _ in range(families):
        text = [word() for _ in range(rng.randrange(1, length))]
        for _ in range(members):
            if rng.random() < 0.6 and text:
                text = [*text]
                text[rng.randrange(len(text))] = word()
            own = text + passage if rng.random() < 0.3 else text
            rows.append((len(rows), " ".join(own)))
    return rows


def groups(spark, rows):
    got = ngram_join.near_copy_groups(make_docs(spark, [(i, t, "s") for i, t in rows]))
    return {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()}


def test_same_as_all_pairs(spark):
    rows = made_up_copies(1, 40, 9, 90) + [(1000, None), (1001, ""), (1002, "a B"), (1003, "A b\n"), (1004, "a b c d e")]
    assert groups(spark, rows) == brute_force(rows)


def test_large_regions_are_divided_exactly(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "SMALL_REGION", 2)
    rows = made_up_copies(2, 3, 60, 120)
    assert groups(spark, rows) == brute_force(rows)


def test_odd_rows(odd_docs, odd_rows):
    rows = ngram_join.near_copy_groups(odd_docs).collect()
    assert len(rows) == len(odd_rows)
    by = {r.doc_id: r.component_id for r in rows}
    assert by[4] == 3 and by[1] == 1 and by[2] == 2 and by[9] == 9
    kept = ngram_join.keep_representatives(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, _, _ in odd_rows} - {4}
    assert kept.count() == len(odd_rows) - 2
    assert ngram_join.near_copy_groups(odd_docs.limit(0)).count() == 0


def test_one_row_of_each_group_is_kept(spark):
    """Made-up texts: a row loaded twice, copies without an id, and an id that two different texts share."""
    one, two, three, four = (" ".join(f"{c}{i}" for i in range(30)) for c in "abcd")
    rows = [(None, one), (7, one), (3, one), (3, one), (3, two), (5, three), (5, three), (None, four), (None, four), (8, None)]
    docs = make_docs(spark, [(i, t, "s") for i, t in rows]).repartition(3)
    kept = [(r.doc_id, r.text) for r in ngram_join.keep_representatives(docs).collect()]
    assert sorted(kept, key=str) == sorted([(3, one), (3, two), (5, three), (None, four), (8, None)], key=str)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 90), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 90, 90: 90}


def test_near_copies_meet_in_one_region(spark):
    """Made-up texts: two copies of one text, an edited one, and one of its own."""
    text = [f"w{i}" for i in range(300)]
    rows = [(1, text), (2, text), (3, [*text[:299], "x"]), (4, [f"v{i}" for i in range(300)])]
    docs = make_docs(spark, [(i, " ".join(t), "s") for i, t in rows])
    regions = ngram_join.shared_regions(ngram_join.signed_sets(docs, ngram_join.shingle_counts(docs))).collect()
    assert len(regions) == 2 and len({r.region for r in regions}) == 1 and len({r.set_id for r in regions}) == 2


def test_sketches_tell_long_texts_apart(spark):
    """Sets of different sketch lengths: one without a few shingles may link, one that shares half may not."""
    rng = np.random.default_rng(5)
    long = np.unique(rng.integers(0, 1 << 63, 4200).astype(np.uint64))
    other = np.concatenate([long[:2000], np.unique(rng.integers(0, 1 << 63, 2000).astype(np.uint64))])
    row = lambda i, x, y: (i, len(x), len(y), ngram_join._sketch(x).tolist(), ngram_join._sketch(y).tolist())
    pairs = [row(1, long, long[300:]), row(2, long[300:], long), row(3, long, long), row(4, long, other), row(5, other, long[:4000])]
    df = spark.createDataFrame(pairs, "id int, n_x long, n_y long, sketch_x array<long>, sketch_y array<long>")
    assert {r.id for r in df.filter(ngram_join.sketches_allow_link()).collect()} == {1, 2, 3}
