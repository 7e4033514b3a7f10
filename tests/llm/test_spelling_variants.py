"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from conftest_llm import make_docs
from riskatlas.llm import spelling_variants


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_all_pairs(count):
    forms, n_near = {}, {}
    for w, n in count.items():
        around = [(-m, v) for v, m in count.items() if near(w, v)]
        n_near[w] = len(around)
        least, form = min(around, default=(0, None))
        forms[w] = (form, -least) if form and -least >= 10 * n else (None, None)

    def root(w):
        return root(forms[w][0]) if forms[w][0] else w

    return {(w, forms[w][0], root(w), n, n_near[w], forms[w][1]) for w, n in count.items()}


@pytest.mark.parametrize("limits", [{}, {"WORDS_PER_FILTER": 40, "FILTERS_AT_ONCE": 3, "PROBED_AT_ONCE": 500}])
def test_same_as_all_pairs(spark, monkeypatch, limits):
    """Words over few letters with repeated ones, so that slips abound; small limits give several filters and rounds."""
    for name, value in limits.items():
        monkeypatch.setattr(spelling_variants, name, value)
    rng = random.Random(5)
    count = {"".join(rng.choice("abéÿ") for _ in range(rng.randrange(4, 9))): 10 ** rng.randrange(5) + rng.randrange(9) for _ in range(500)}
    got = spelling_variants.group_variants(spark.createDataFrame(list(count.items()), "word string, n long")).collect()
    want = by_all_pairs(count)
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert any(form and root != form for _, form, root, *_ in want)


def test_words_of_whole_texts(spark, odd_docs, odd_rows):
    """Only A-Z is lowered; letters beyond the Latin ones end a word."""
    rows = [(1, "ÉTUDIANT Étudiant étudiant2Étudiant, STRASSENBAHN straßenbahn kindergÄrtenākindergärten", "s"), (2, None, "s"), (3, "étudiant", "s")] * 2
    got = spelling_variants.count_words(make_docs(spark, rows)).collect()
    assert {r.word: r.n for r in got} == {
        "Étudiant": 6, "étudiant": 4, "strassenbahn": 2, "straßenbahn": 2, "kindergÄrten": 2, "kindergärten": 2
    }
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for _, t, _ in odd_rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert {r.word: r.n for r in spelling_variants.count_words(odd_docs, 4, 1).collect()} == {w: n for w, n in runs.items() if len(w) > 3}


def test_empty_table(spark, odd_docs):
    assert spelling_variants.group_variants(spelling_variants.count_words(odd_docs.limit(0))).count() == 0
