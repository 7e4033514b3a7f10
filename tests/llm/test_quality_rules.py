"""Quality statistics against plain Python, and rules learned on held-out documents."""

from __future__ import annotations

import re
from collections import Counter

from conftest_llm import make_docs
from riskatlas.llm import quality_rules as q


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_statistics_same_as_brute_force(odd_docs, odd_rows):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = sorted(tuple(r) for r in q.text_statistics(odd_docs).fillna(-1).select("doc_id", *names).collect())
    assert got == sorted((-1 if i is None else i, *brute_force(t)) for i, t, _ in odd_rows)


def sample(spark, start, n):
    """Made-up documents; every fourth is junk: shouting, or strewn with symbols."""
    rows = []
    for i in range(start, start + n):
        words = [f"word{(i * 31 + k * k) % 503}" for k in range(20 + i % 60)]
        if i % 8 == 0:
            words = [w.upper() + "!!" for w in words]
        elif i % 8 == 4:
            words = [w + "***" for w in words]
        rows.append((i, " ".join(words), "s"))
    return make_docs(spark, rows)


def test_learned_rules_hold_on_new_documents(spark):
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(800)] + [(None, 0), (3, None)], "doc_id long, quality int")
    rules = q.learn_rules(q.text_statistics(sample(spark, 0, 800)), labels)
    assert 1 <= len(rules) <= 12
    fresh = q.text_statistics(sample(spark, 5000, 400)).withColumn("kept", q.keeps(rules)).collect()
    assert all(r.kept == (r.doc_id % 4 != 0) for r in fresh)


def test_without_labels_only_the_base_rule_rejects(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    kept = q.keep_good(odd_docs, none)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "4", "5", "6", "9", "9", "None"]
    assert q.judge_quality(odd_docs.limit(0), none).count() == 0
