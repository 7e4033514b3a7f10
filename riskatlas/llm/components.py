"""Connected components of a large graph by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.common import store


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("least")), "u")


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node with an edge in edges (a, b).

    In each round every node hands its smallest neighbour to its larger
    neighbours and then to its smaller ones, until each component is a star
    around its smallest node. The work per round follows the number of edges.
    """
    links = store(
        edges.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(links.select("v", "v").distinct())
        before = state
        both = links.union(links.select("v", "u"))
        larger = _least_neighbour(both).filter("v > u").select(F.col("v").alias("u"), F.least("least", "u").alias("v")).distinct()
        stars = _least_neighbour(larger)
        links = store(
            stars.select("u", F.col("least").alias("v")).union(stars.filter("v != least").select("v", "least")).distinct(), "links"
        )
