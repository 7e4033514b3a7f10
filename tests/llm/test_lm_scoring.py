"""Language-model scores: word counts by hand, and sense on texts held out of training."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest_llm import make_docs
from riskatlas.llm import lm_scoring


def half():
    return F.when(F.col("doc_id") < 900, F.col("doc_id") % 2)



def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_base_score_same_as_brute_force(spark, odd_rows, monkeypatch):
    monkeypatch.setattr(lm_scoring, "COMMON_WORDS", 5)
    rows = [(i, t, s) for i, t, s in odd_rows if i is not None] + [(950, "First unseenword of\tit.", "s"), (951, None, "s")]
    count = Counter(w for i, t, _ in rows if i < 900 for w in tokens(t))
    n, v = sum(count.values()), len(count)
    want = [(i, len(tokens(t)), sum(w in count for w in tokens(t)), n) for i, t, _ in rows]
    got = lm_scoring.score_texts(make_docs(spark, rows), half()).collect()
    assert sorted(tuple(r)[:4] for r in got) == sorted(want)
    base = {i: sum(math.log10((count[w] + 1) / (n + v + 1)) for w in tokens(t)) for i, t, _ in rows}
    assert all(r.base_score == pytest.approx(base[r.doc_id]) for r in got)
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)


def test_likely_texts_score_higher(spark):
    """Made-up words of few syllables; held-out texts hold new words of the same or of other syllables."""
    rng = np.random.default_rng(4)
    word = lambda parts: "".join(rng.choice(parts, rng.integers(2, 5)))
    known, other = ["tion", "er", "an", "the"], ["xq", "zzv", "kj", "wpf"]
    rows = [(i, " ".join(word(known) for _ in range(60)), "s") for i in range(200)]
    rows += [(900 + i, " ".join(word(known if i % 2 else other) for _ in range(40)), "s") for i in range(20)]
    per_byte = {r.doc_id: r.score / len(t) for r in lm_scoring.score_texts(make_docs(spark, rows), half()).collect() for t in [dict((a, b) for a, b, _ in rows)[r.doc_id]]}
    assert min(v for i, v in per_byte.items() if i >= 900 and i % 2) > 2 * max(v for i, v in per_byte.items() if i >= 900 and i % 2 == 0)


def test_untrained_and_empty(spark, odd_docs):
    assert all(r.n_known == 0 and math.isfinite(r.score) for r in lm_scoring.score_texts(odd_docs, F.lit(None)).collect())
    assert lm_scoring.score_texts(odd_docs.limit(0), half()).count() == 0


def test_counts_of_contexts_are_exact_whatever_their_number(spark, monkeypatch):
    """Made-up random words with more contexts than any table of fixed size would keep apart."""
    monkeypatch.setattr(lm_scoring, "BLOCK_WORDS", 20_000)
    rng = np.random.default_rng(6)
    words = sorted({"".join(w) for w in rng.choice(list("abcdefghijklmnopqrstuvwxyz"), (60_000, 9))})
    vocabulary = spark.createDataFrame([(w, 1, 2) for w in words], "word string, a long, b long")
    counts = lm_scoring.context_counts(lm_scoring.word_blocks(vocabulary, len(words)))
    want = Counter((w + " ")[: i + 1] for w in words for i in range(10))
    whole = lm_scoring.spell(words)
    prefix = dict(zip(zip(whole.contexts[-1].view(np.int64).tolist(), whole.codes.tolist()), ((w + " ")[: i + 1] for w in words for i in range(10))))
    got = {prefix[r.context, r.code]: (r.a, r.b) for r in counts.collect() if (r.context, r.code) in prefix}
    assert len(prefix) == len(want) > 1 << 18
    assert got == {p: (n, 2 * n) for p, n in want.items()}


def test_word_order_counts(spark):
    """Made-up sentences in which each word calls for the next; held-out ones are scored as they are and shuffled."""
    rng = np.random.default_rng(8)
    follow = {"the": ["cat", "dog", "old"], "old": ["cat", "dog"], "cat": ["saw", "bit"], "dog": ["saw", "bit"], "saw": ["the"], "bit": ["the"]}

    def sentence():
        words = ["the"]
        while len(words) < 40:
            words.append(str(rng.choice(follow[words[-1]])))
        return words

    rows = [(i, " ".join(sentence()), "s") for i in range(200)]
    for i in range(900, 920, 2):
        words = sentence()
        rows += [(i, " ".join(words), "s"), (i + 1, " ".join(rng.permutation(words)), "s")]
    by = {r.doc_id: r for r in lm_scoring.score_texts(make_docs(spark, rows), half()).collect()}
    assert all(by[i].base_score == pytest.approx(by[i + 1].base_score) for i in range(900, 920, 2))
    assert all(by[i].score > by[i + 1].score / 2 for i in range(900, 920, 2))


def test_pieces_spell_every_byte_once():
    """Made-up texts; what is scored of their pieces, in order, is the running text."""
    texts = ["The cat a é sat", "", "x", "ééñ √ñandú\n\tover  it"]
    index, sizes, pieces = lm_scoring.pieces_of(pa.array(texts, pa.large_string()))
    spelled = lm_scoring.spell(pieces.to_pylist())
    scored = [bytes(spelled.codes[spelled.word == i]) for i in range(len(pieces))]
    ends = np.cumsum(sizes)
    got = [b"".join(scored[b] + scored[w] for w, b in index[end - size : end].reshape(-1, 2)) for size, end in zip(sizes, ends)]
    assert got == [" ".join([*re.findall(r"\S+", t.lower()), "\n", ""]).encode() for t in texts]
