"""Group texts whose 64-bit fingerprints differ in three bits or fewer, by vantage-point trees.

Each bit of a fingerprint is the majority among the hashes of a text's
three-word shingles, so texts with few differences differ in few bits.

A vantage-point tree divides fingerprints by their distance from chosen ones:
what lies within a radius goes to one side, the rest to the other. By the
triangle inequality only a fingerprint near that border can have a neighbour
across it, so only those are also sent to the other side, as visitors.
Unrelated fingerprints differ in about half their bits, which puts many near
every border. So there are two trees, one for each half of the bits: of three
differing bits at most one lies in one of the halves, and in its tree only
neighbours at distance one have to be found.

The upper part of each tree grows from a sample of bounded size and deals all
fingerprints out to shards. Each shard divides its own fingerprints further
and compares what stays together. The sample decides only how evenly the work
is spread; every pair is found whatever it holds. Copies share a fingerprint
and count once, and a shard returns at most one link for each of its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.common import store, text_of
from riskatlas.llm.components import components
from riskatlas.llm.words import text_blocks

SHINGLE = 3
SEED = 42
REACH = 3
# The two halves of the bits, and how many of the differing bits one of them can hold at most.
HALVES = (np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF << 32))
HALF_REACH = REACH // len(HALVES)
SAMPLE = 16_384
SAMPLED_PER_SHARD = 16
SHARD = 4_096
COMPARED_AT_ONCE = 512
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: str) -> int:
    """The majority of each bit over the hashes of all shingles; fewer words are one shingle, no words give 0."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(SHINGLE, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1 :].tolist())), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[i : i + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a signed number) of each whole text; NULL texts count as empty."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches):
            found = np.fromiter((fingerprint(t.as_py()) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([ids, pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(sign, "doc_id long, fingerprint long")


@dataclass(frozen=True)
class Node:
    """A vantage point; fingerprints within the radius, counted in the bits of the mask, belong to near."""

    point: np.uint64
    radius: int
    mask: np.uint64
    near: Node | int = 0
    far: Node | int = 0


Members = tuple[np.ndarray, np.ndarray]


def divide(node: Node, home: np.ndarray, visiting: np.ndarray) -> tuple[Members, Members]:
    """Members and visitors of the near and the far side.

    A pair across the border needs to meet once only, so of the members it is those inside that visit the far side.
    """
    apart, away = (np.bitwise_count((x ^ node.point) & node.mask).astype(np.int64) for x in (home, visiting))
    inside, border = apart <= node.radius, node.radius - HALF_REACH
    near = home[inside], visiting[away <= node.radius + HALF_REACH]
    far = home[~inside], np.concatenate([home[inside & (apart > border)], visiting[away > border]])
    return near, far


def vantage(points: np.ndarray, mask: np.uint64, tries: int = 4) -> Node | None:
    """The most even division that one of a few points makes; None if all points are equal in the mask."""
    best, least = None, len(points)
    for point in points[:: max(1, len(points) // tries)][:tries]:
        within = np.cumsum(np.bincount(np.bitwise_count((points ^ point) & mask), minlength=65))
        uneven = np.where(within < len(points), np.abs(2 * within - len(points)), len(points))
        if uneven.min() < least:
            least, best = uneven.min(), Node(point, int(uneven.argmin()), mask)
    return best


def grow(sample: np.ndarray, mask: np.uint64, size: int, first: int = 0) -> tuple[Node | int, int]:
    """A tree whose leaves are numbers of shards from first on, each with at most size of the sample, and the next number."""
    node = vantage(sample, mask) if len(sample) > size else None
    if node is None:
        return first, first + 1
    (near, _), (far, _) = divide(node, sample, sample[:0])
    left, first = grow(near, mask, size, first)
    right, first = grow(far, mask, size, first)
    return Node(node.point, node.radius, mask, left, right), first


def deal(tree: Node | int, home: np.ndarray, visiting: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each shard with the members and visitors that the tree sends there."""
    if not len(home) and not len(visiting):
        return
    if isinstance(tree, Node):
        near, far = divide(tree, home, visiting)
        yield from deal(tree.near, *near)
        yield from deal(tree.far, *far)
    else:
        yield tree, home, visiting


def compare(home: np.ndarray, visiting: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all members and visitors connected by pairs within reach, one at most for each."""
    everyone = np.concatenate([home, visiting])
    root = np.arange(len(everyone))
    for start in range(0, len(everyone), COMPARED_AT_ONCE):
        part = everyone[start : start + COMPARED_AT_ONCE]
        a, b = np.nonzero(np.bitwise_count(part[:, None] ^ home[None]) <= REACH)
        a += start
        while (differ := root[a] != root[b]).any():
            a, b = a[differ], b[differ]
            np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
            while (root[root] != root).any():
                root = root[root]
    linked = everyone != everyone[root]
    return everyone[linked], everyone[root[linked]]


def search(home: np.ndarray, visiting: np.ndarray, mask: np.uint64) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within one shard: divided further by vantage points until few enough are left to compare."""
    node = vantage(home, mask) if len(home) > COMPARED_AT_ONCE else None
    if node is None:
        if len(home):
            yield compare(home, visiting)
        return
    for side in divide(node, home, visiting):
        yield from search(*side, mask)


def link_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints within reach of each other; distinct: one row per fingerprint."""
    size = distinct.count()
    share = min(1 / 8, SAMPLE / max(size, 1))
    sampled = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) < int(share * (1 << 20))
    sample = np.array([r[0] for r in distinct.filter(sampled).select("fingerprint").collect()], np.int64).view(np.uint64)
    per_shard = max(SAMPLED_PER_SHARD, int(SHARD * share))
    trees, shards = [], 0
    for mask in HALVES:
        tree, shards = grow(np.sort(sample), mask, per_shard, shards)
        trees.append((tree, shards))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for tree, _ in trees:
                for shard, home, visiting in deal(tree, own, own[:0]):
                    members = np.concatenate([home, visiting]).view(np.int64)
                    columns = [np.full(len(members), shard, np.int32), members, np.arange(len(members)) < len(home)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shard", "fingerprint", "home"])

    def pairs(members: pd.DataFrame) -> pd.DataFrame:
        mask = HALVES[int(members["shard"].iloc[0] >= trees[0][1])]
        points, home = members["fingerprint"].to_numpy().view(np.uint64), members["home"].to_numpy()
        found = [(np.zeros(0, np.uint64),) * 2, *search(points[home], points[~home], mask)]
        return pd.DataFrame({c: np.concatenate([f[i] for f in found]).view(np.int64) for i, c in enumerate("ab")})

    placed = distinct.select("fingerprint").mapInArrow(place, "shard int, fingerprint long, home boolean")
    return placed.groupBy("shard").applyInPandas(pairs, "a long, b long")


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id that links of similar fingerprints reach.

    NULL, empty and wordless texts have fingerprint 0, which links like any
    other. Repeated rows share a group. Rows without a doc_id take part; a
    group of such rows only has no component_id. An empty table gives no rows.
    """
    signed = store(fingerprints(docs), "fingerprints")
    distinct = store(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = components(store(link_fingerprints(distinct), "fingerprint-links"))
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = store(named.join(least, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return signed.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")
