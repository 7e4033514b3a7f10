"""Mix sources to target weights by thresholds on a hash of the document id.

Each source gets a share of the mixture in words. A source whose target is
below its size keeps the documents whose hash lies below a threshold; one
whose target exceeds its size takes every document once and those below the
threshold twice. The threshold comes from histograms: words are summed by
source and hash bucket, the bucket in which the budget runs out is found, and
only that bucket is split further, until it holds one document. No documents
are sorted, and a larger budget always keeps what a smaller one kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from riskatlas.llm.common import count_words, number_rows, store, text_of, unwrap, wrap

HASH_BITS = 60
LEVEL_BITS = 12


def unit_hash(seed: int, doc_id: str = "doc_id") -> Column:
    """A 60-bit number from the document id; rows with equal ids stay together."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 64 - HASH_BITS)


@dataclass
class MixPlan:
    """One row per source: its size, its target, whole copies, and the hash limit for one more copy."""

    sources: DataFrame
    seed: int

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add source_size, target and copies (0, 1 or 2) to rows with doc_id and source."""
        same = F.col("row.source").eqNullSafe(F.col("source"))
        extra = (unit_hash(self.seed, "row.doc_id") < F.col("hash_limit")).cast("int")
        return unwrap(
            wrap(docs).join(self.sources, same, "left"),
            docs.columns,
            source_size=F.col("source_size"),
            target=F.col("target"),
            copies=F.coalesce(F.col("whole_copies") + extra, F.lit(0)),
        )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mixture: rows taken twice appear twice, rows not taken are absent."""
    sizes = store(document_sizes(docs), "document-sizes")
    mixed = plan_mix(sizes, **options).apply(wrap(docs).select("row", "row.doc_id", "row.source"))
    return unwrap(mixed.filter("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))), docs.columns)


def source_targets(totals: DataFrame, weights: Sequence[int], share: float, cap: float) -> DataFrame:
    """Targets by weight, none above cap times its source's size.

    totals has source and source_size. Sources take the weights in turn, in
    code point order with NULL last. What a capped source cannot take is
    dealt again by weight to the others until no target is above its cap.
    """
    named = totals.withColumn("_unnamed", F.col("source").isNull())
    ranked = number_rows(named, ["_unnamed", "source"], "_rank", "mix-sources")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    ranked = store(ranked.select("source", "source_size", weight.alias("weight")), "mix-weights")
    limit = F.col("source_size") * cap
    total, weight_sum = ranked.agg(F.sum("source_size"), F.sum("weight")).first()
    budget = share * (total or 0)
    level = budget / weight_sum if weight_sum else 0.0
    while True:
        full = limit < F.col("weight") * level
        capped, free = ranked.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (budget - (capped or 0.0)) / free if free else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return ranked.select("source", "source_size", F.least(limit, F.col("weight") * level).alias("target"))


def plan_mix(
    sizes: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    share: float = 1.5,
    cap: float = 2.0,
    seed: int = 17,
) -> MixPlan:
    """Find each source's hash limit from rows with doc_id, source and size.

    An empty table gives an empty plan; sources without words get target 0.
    Rows that share a doc_id are taken or left together. The words taken
    differ from the target by at most half of the largest group sharing one
    hash, which is one document where ids are unique.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, cap)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    open_ = store(
        targets.withColumn("whole_copies", whole)
        .withColumn("rest", F.col("target") - F.col("whole_copies") * F.col("source_size"))
        .withColumn("prefix", F.lit(0).cast("long")),
        "mix-level",
    )
    hashed = sizes.select(F.col("source").alias("_source"), "size", unit_hash(seed).alias("u")).filter("size > 0")
    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        inside = F.shiftright("u", shift + LEVEL_BITS) == F.col("prefix")
        buckets = (
            hashed.join(open_, hashed["_source"].eqNullSafe(open_["source"]) & inside)
            .groupBy("source", F.shiftright("u", shift).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.count("*").alias("n"), F.first("rest").alias("rest"))
        )
        order = W.partitionBy("source").orderBy("bucket")
        ends = buckets.withColumn("upto", F.sum("words").over(order))
        crossing = (
            ends.filter(F.col("upto") > F.col("rest"))
            .groupBy(F.col("source").alias("_source"))
            .agg(F.min_by(F.struct("bucket", "words", "n", "upto"), "bucket").alias("hit"))
        )
        left = F.col("rest") - F.col("hit.upto") + F.col("hit.words")
        last = shift == 0
        open_ = store(
            open_.join(crossing, open_["source"].eqNullSafe(crossing["_source"]), "left").select(
                "source",
                "source_size",
                "target",
                "whole_copies",
                F.coalesce(left, F.lit(0.0)).alias("rest"),
                F.coalesce("hit.bucket", F.lit(0)).alias("prefix"),
                F.coalesce("hit.words", F.lit(0)).alias("edge"),
                F.coalesce("hit.n", F.lit(0)).alias("n"),
            ),
            "mix-level",
        )
        if last or (open_.agg(F.max("n")).first()[0] or 0) <= 1:
            break
    rounded = F.col("prefix") + F.when(F.col("rest") * 2 > F.col("edge"), 1).otherwise(0)
    whole = F.col("whole_copies") * F.col("source_size") >= F.col("target")
    limit = F.when(whole, 0).otherwise(F.shiftleft(rounded, shift))
    return MixPlan(store(open_.select("source", "source_size", "target", "whole_copies", limit.alias("hash_limit")), "mix-plan"), seed)


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and the number of words of each document (0 for NULL text)."""
    return docs.select("doc_id", "source", count_words(text_of()).alias("size"))
