"""Mine hard negatives for anchor vectors: rows of other labels that score close to a positive.

For each anchor the rows of its own label with the highest inner products are
its positives. A hard negative has another label and a score in a window below
a positive's: high enough to be confused with it, and not so high that its
label is likely wrong.

Anchors are joined in a spanning tree of short edges. The score of a row with
an anchor differs from that with the anchor's parent by the inner product with
the edge between them, so by at most the edge's length times the row's norm.
Along the tree, a row is scored exactly only where these bounds still let it
enter a result: reach the anchor's best so far, or fall in one of its windows.

Anchors are taken in blocks, each of which reads all rows once. A task keeps
only the best rows of each anchor, however many equal vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.common import store
from riskatlas.llm.topk_search import first_rows

ANCHORS = 1024
ROWS = 1024
ROWS_PER_TASK = 16_384


@dataclass(frozen=True)
class AnchorTree:
    """Anchors of one dimension, each after its parent, with the length of the edge between them."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parent: np.ndarray
    edge: np.ndarray


def spanning_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> AnchorTree:
    """Join the anchor nearest to the tree, one at a time."""
    points = vectors.astype(float)
    order, parent, edge = [0], np.full(len(ids), -1), np.zeros(len(ids))
    place = np.zeros(len(ids), int)
    distance = np.linalg.norm(points - points[0], axis=1)
    nearest, open_ = np.zeros(len(ids), int), np.ones(len(ids), bool)
    open_[0] = False
    for at in range(1, len(ids)):
        new = int(np.where(open_, distance, np.inf).argmin())
        order.append(new)
        place[new], parent[at], edge[at], open_[new] = at, place[nearest[new]], distance[new], False
        apart = np.linalg.norm(points - points[new], axis=1)
        nearer = apart < distance
        nearest[nearer], distance[nearer] = new, apart[nearer]
    return AnchorTree(ids[order], labels[order], vectors[order], parent, edge)


def bounded_scores(
    tree: AnchorTree, vectors: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each anchor with the rows wanted by the bounds of their scores, and the exact scores of these rows."""
    norms = np.linalg.norm(vectors.astype(float), axis=1)
    low, high = np.empty((len(tree.ids), len(vectors))), np.empty((len(tree.ids), len(vectors)))
    for at, parent in enumerate(tree.parent):
        if parent < 0:
            low[at] = high[at] = vectors @ tree.vectors[at]
        else:
            # Rounding stays far below one part in a thousand million.
            slack = tree.edge[at] * norms * (1 + 1e-9) + 1
            low[at], high[at] = low[parent] - slack, high[parent] + slack
        rows = np.flatnonzero(wanted(at, low[at], high[at]))
        scores = vectors[rows] @ tree.vectors[at]
        low[at][rows] = high[at][rows] = scores
        yield at, rows, scores


@dataclass
class Best:
    """The n best rows met so far, by score and then the smaller id."""

    n: int
    ids: np.ndarray
    scores: np.ndarray

    @staticmethod
    def none(n: int) -> Best:
        return Best(n, np.zeros(0, np.int64), np.zeros(0, np.int64))

    def least(self) -> float:
        return self.scores[-1] if len(self.scores) == self.n else -np.inf

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if len(ids):
            ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
            first = np.lexsort((ids, -scores))[: self.n]
            self.ids, self.scores = ids[first], scores[first]


def _parts(batches: Iterator[pd.DataFrame], trees: dict[int, AnchorTree]) -> Iterator[tuple[int, AnchorTree, pd.DataFrame, np.ndarray]]:
    for batch in batches:
        for size, rows in batch.groupby(batch["vector"].str.len()):
            if size in trees:
                for start in range(0, len(rows), ROWS):
                    part = rows.iloc[start : start + ROWS]
                    yield size, trees[size], part, np.stack(part["vector"].to_numpy())


def find_positives(rows: DataFrame, trees: dict[int, AnchorTree], n: int) -> DataFrame:
    """anchor_id, rank, vec_id and score of the n best other rows of each anchor's label."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {size: [Best.none(n) for _ in tree.ids] for size, tree in trees.items()}
        for size, tree, part, vectors in _parts(batches, trees):
            ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
            own = best[size]
            wanted = lambda at, low, high: (labels == tree.labels[at]) & (ids != tree.ids[at]) & (high >= own[at].least())
            for at, found, scores in bounded_scores(tree, vectors, wanted):
                own[at].add(ids[found], scores)
        for size, tree in trees.items():
            for anchor, b in zip(tree.ids, best[size]):
                yield pd.DataFrame({"anchor_id": anchor, "vec_id": b.ids, "score": b.scores})

    found = rows.mapInPandas(scan, "anchor_id long, vec_id long, score long")
    return first_rows(found, ["anchor_id"], [F.desc("score"), F.col("vec_id")], n)


def find_negatives(
    rows: DataFrame, trees: dict[int, AnchorTree], positives: pd.DataFrame, n: int, low_percent: int, high_percent: int
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id and both scores of the n best rows in each positive's window."""
    of_anchor = {a: list(zip(g["vec_id"], g["score"])) for a, g in positives.groupby("anchor_id")}

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {a: [Best.none(n) for _ in own] for a, own in of_anchor.items()}
        for _, tree, part, vectors in _parts(batches, trees):
            ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()

            def windows(at: int) -> list[tuple[Best, float, float]]:
                anchor = tree.ids[at]
                scores = [(b, int(s)) for b, (_, s) in zip(best.get(anchor, ()), of_anchor.get(anchor, ()))]
                return [(b, max(b.least(), -(-low_percent * s // 100)), high_percent * s // 100) for b, s in scores]

            def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                met = np.zeros(len(ids), bool)
                for _, bottom, top in windows(at):
                    met |= (high >= bottom) & (low <= top)
                return met & (labels != tree.labels[at])

            for at, found, scores in bounded_scores(tree, vectors, wanted):
                for b, bottom, top in windows(at):
                    inside = (scores >= bottom) & (scores <= top)
                    b.add(ids[found[inside]], scores[inside])
        for anchor, own in best.items():
            for b, (positive, score) in zip(own, of_anchor[anchor]):
                yield pd.DataFrame(
                    {"anchor_id": anchor, "positive_id": positive, "negative_id": b.ids, "positive_score": score, "negative_score": b.scores}
                )

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    best = first_rows(rows.mapInPandas(scan, schema), ["anchor_id", "positive_id"], [F.desc("negative_score"), F.col("negative_id")], n)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mine(
    vectors: DataFrame, anchor_ids: DataFrame, positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90
) -> DataFrame:
    """The best negatives of each anchor and positive whose score is low_percent to high_percent of the positive's.

    vectors: vec_id, label and vector (whole numbers); anchor_ids: the vec_ids
    to mine for. Ties go to the smaller id. Rows without an id, label or vector take no
    part and repeated rows count once. Vectors are compared with those of
    their own length. An anchor without positives or negatives has no rows.
    """
    whole = vectors.filter("vec_id is not null and label is not null and vector is not null").select("vec_id", "label", "vector")
    # Few large tasks keep the number of leading rows that tasks hand on small.
    tasks = -(-vectors.count() // ROWS_PER_TASK)
    rows = store(whole.distinct().repartition(max(1, tasks)), "labelled-vectors")
    anchors = store(rows.join(anchor_ids.select("vec_id").distinct(), "vec_id", "left_semi"), "anchor-vectors")
    blocks = -(-anchors.count() // ANCHORS)
    found = None
    for block in range(blocks):
        own = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        trees = {
            size: spanning_tree(g["vec_id"].to_numpy(), g["label"].to_numpy(), np.stack(g["vector"].to_numpy()))
            for size, g in own.groupby(own["vector"].str.len())
        }
        best = find_positives(rows, trees, positives).toPandas()
        part = store(find_negatives(rows, trees, best, negatives, low_percent, high_percent), "hard-negatives")
        found = part if found is None else found.unionByName(part)
    return found if found is not None else find_negatives(rows, {}, pd.DataFrame({"anchor_id": [], "vec_id": [], "score": []}), 1, 0, 0)
