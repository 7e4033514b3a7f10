"""Sharding: an exact round trip of the permutation, even shards without gaps."""

from __future__ import annotations

import numpy as np
import pytest

from riskatlas.llm import sharding


@pytest.mark.parametrize("n", [1, 2, 3, 5, 64, 65, 1000, 70001])
def test_permutation_round_trip(n):
    rows = np.arange(n)
    places = sharding.position_of(rows, n, seed=3)
    assert sorted(places) == list(range(n))
    assert (sharding.row_at(places, n, seed=3) == rows).all()
    assert n < 64 or (places != sharding.position_of(rows, n, seed=4)).any()


def test_shards_are_even_and_gapless(odd_docs, odd_rows):
    digests = sharding.document_digests(odd_docs)
    rows = sharding.assign_shards(digests, ["doc_id", "text_crc32", "size"], n_shards=5).collect()
    assert len(rows) == len(odd_rows)
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert {r.size for r in rows if r.doc_id in (1, 2)} == {1}


def test_written_shards_hold_every_row(spark, odd_docs, odd_rows, scratch):
    sharding.write_shards(odd_docs, f"{scratch}/shards", n_shards=3)
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted(str(r.text) for r in back.collect()) == sorted(str(t) for _, t, _ in odd_rows)
    assert sharding.assign_shards(sharding.document_digests(odd_docs.limit(0)), ["doc_id"]).count() == 0
