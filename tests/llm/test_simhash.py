"""Fingerprints against their definition, groups against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from conftest_llm import make_docs
from riskatlas.llm import simhash


def by_definition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, linked):
    """The least index reachable from each, by comparing all pairs."""
    root = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if linked(a, values[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_fingerprint_by_definition(spark):
    texts = ["", " \n", "One", "one TWO", "a b c", "É é\x1cx y\x0bz  w", "x " * 500, " ".join(f"W{i % 37}" for i in range(200_000))]
    assert [simhash.fingerprint(t) for t in texts[:-1]] == [by_definition(t) for t in texts[:-1]]
    assert simhash.fingerprint(texts[-1]) == by_definition(texts[-1])
    spark_hash = spark.range(1).select(F.xxhash64(F.lit("one two"))).first()[0]
    assert simhash.fingerprint("One  two") == spark_hash % (1 << 64)


def test_same_as_all_pairs(spark, monkeypatch):
    """Fingerprints around a few centres and unrelated ones; small limits, so that trees have several levels."""
    for name, value in (("SAMPLED_PER_SHARD", 4), ("SHARD", 30), ("COMPARED_AT_ONCE", 8)):
        monkeypatch.setattr(simhash, name, value)
    rng = random.Random(7)
    values = {rng.getrandbits(64) for _ in range(500)} | {0, 1, 3 << 62}
    for center in list(values)[:12]:
        for _ in range(40):
            center ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.add(center)
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    at = {v: i for i, v in enumerate(signed)}
    assert len(links) < 20 * len(values)
    found = {frozenset((at[r.a], at[r.b])) for r in links}
    want = components(values, lambda a, b: (a ^ b).bit_count() <= 3)
    assert components(range(len(values)), lambda i, j: frozenset((i, j)) in found) == want
    assert 100 < len(set(want)) < len(values)


def test_odd_rows(spark, odd_docs, odd_rows):
    got = simhash.fingerprint_groups(odd_docs).collect()
    prints = [by_definition(t) for _, t, _ in odd_rows]
    root = components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    ids = {r: min((d for (d, _, _), o in zip(odd_rows, root) if o == r and d is not None), default=None) for r in root}
    want = [(d, p, ids[r]) for (d, _, _), p, r in zip(odd_rows, prints, root)]
    assert sorted(((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got), key=str) == sorted(want, key=str)
    assert simhash.fingerprint_groups(odd_docs.limit(0)).count() == 0
    assert simhash.fingerprint_groups(make_docs(spark, [(None, "a b", "s")])).collect()[0].component_id is None
