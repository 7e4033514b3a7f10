"""Exact search for the vectors with the highest inner products, by a file of coarse approximations.

Vectors are stored twice: exactly, and as cells of a grid, which take a few
bits a dimension. A search scans only the cells. A vector lies within half a
cell of the cell's middle in each dimension, so the middle's score is off by at
most that times the sum of the query's absolute components. That leaves a few
candidates per query, whose exact vectors are read best bound first: the
leading ones settle how high a result must score, then only those that can
still reach it. Equal vectors are searched once and keep only as many ids as a
result can hold, so thousands of copies cost no more than one vector.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from riskatlas.llm.common import store

CELL = 4
BLOCK = 4096


def integer_vectors(rows: DataFrame, scale: int = 256, keep: Sequence[Column] = ()) -> DataFrame:
    """vec_id, the columns to keep and floor(scale * x) of each component; vectors with missing or non-finite parts are left out."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = F.col("embedding").isNotNull() & ~bad
    return rows.filter(whole & F.col("vec_id").isNotNull()).select(
        "vec_id", *keep, F.transform(x, lambda v: F.floor(v * scale)).alias("vector")
    )


def first_rows(rows: DataFrame, key: list[str], order: list[Column], n: int) -> DataFrame:
    """The first n rows of each key with their rank from 1; cut down before the shuffle, so large groups stay spread."""
    return rows.withColumn("rank", F.row_number().over(W.partitionBy(*key).orderBy(*order))).filter(F.col("rank") <= n)


def dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"), lambda s, x: s + x)


def scan_cells(cells: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """Candidates of a block of queries with the lowest and highest score their cells allow.

    Each batch passes on what can be among its own k best, which loses nothing that can be among the k best of all.
    """
    by_length = {n: (g["query"].to_numpy(), np.stack(g["vector"]).astype(float)) for n, g in queries.groupby(queries["vector"].str.len())}

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["cells"].str.len()
            for n, (ids, vectors) in by_length.items():
                own = batch[lengths == n]
                if own.empty or not n:
                    continue
                middles = np.stack(own["cells"]).astype(float) * CELL + (CELL - 1) / 2
                scores = vectors @ middles.T
                slack = np.abs(vectors).sum(axis=1) * (CELL - 1) / 2
                place = max(0, len(own) - k)
                least = np.partition(scores, place, axis=1)[:, place] - 2 * slack
                q, v = np.nonzero(scores >= least[:, None])
                yield pd.DataFrame(
                    {
                        "query": ids[q],
                        "vector_id": own["vector_id"].to_numpy()[v],
                        "low": scores[q, v] - slack[q],
                        "high": scores[q, v] + slack[q],
                    }
                )

    return cells.mapInPandas(scan, "query long, vector_id long, low double, high double")


def search(vectors: DataFrame, query_ids: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k best other vectors, ties to the smaller vec_id.

    vectors: vec_id and vector; query_ids: the vec_ids to search for. Repeated
    rows count once. Vectors are compared with those of their own length, and
    a query with fewer than k others gets them all. Queries are searched in
    blocks, each scanning the approximations once.
    """
    ids = first_rows(vectors.distinct(), ["vector"], [F.col("vec_id")], k + 1)
    exact = store(
        ids.groupBy("vector").agg(F.min("vec_id").alias("vector_id"), F.collect_list("vec_id").alias("ids")), "exact-vectors"
    )
    cells = store(exact.select("vector_id", F.transform("vector", lambda v: F.floor(v / CELL).cast("int")).alias("cells")), "vector-cells")
    asked = vectors.join(query_ids.select("vec_id").distinct(), "vec_id", "left_semi").distinct()
    asked = store(asked.join(exact.select("vector", "vector_id"), "vector").select("vec_id", "vector", F.col("vector_id").alias("query")), "vector-queries")
    distinct = asked.select("query", "vector").distinct()
    blocks = -(-distinct.count() // BLOCK)
    found = None
    for block in range(blocks):
        queries = distinct.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).toPandas()
        part = _refine(store(scan_cells(cells, queries, k + 1), "vector-candidates"), exact, distinct, k + 1)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return asked.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score")).limit(0)
    rows = found.select("query", "score", F.explode("ids").alias("vec_id"))
    best = first_rows(rows, ["query"], [F.desc("score"), F.col("vec_id")], k + 1).drop("rank")
    own = asked.select(F.col("vec_id").alias("query_id"), "query")
    return first_rows(
        own.join(best, "query").filter("query_id != vec_id"), ["query_id"], [F.desc("score"), F.col("vec_id")], k
    ).select("query_id", "rank", "vec_id", "score")


def _refine(candidates: DataFrame, exact: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Exact scores, read for the best bounds first and then only where the bound reaches the kth of them."""

    def scored(pairs: DataFrame) -> DataFrame:
        wanted = queries.withColumnRenamed("vector", "query_vector")
        return pairs.join(exact, "vector_id").join(wanted, "query").withColumn("score", dot("query_vector", "vector"))

    leading = first_rows(candidates, ["query"], [F.desc("high"), F.col("vector_id")], k)
    certain = scored(leading).groupBy("query").agg(F.min("score").alias("least"), F.count("*").alias("n"))
    open_ = candidates.join(certain, "query").filter((F.col("high") >= F.col("least")) | (F.col("n") < k))
    return store(
        first_rows(scored(open_), ["query"], [F.desc("score"), F.col("vector_id")], k).select("query", "score", "ids"), "vector-scores"
    )
