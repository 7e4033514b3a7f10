"""From raw documents to packed training sequences, stage by stage.

Documents that the quality rules reject go first, then lines that repeat
earlier passages, then all but one document of each group of near copies.
What is left is mixed by source and packed into sequences. Each stage is
written as a table and read again before the next, so a lost executor costs
one stage at most, and each stage can be inspected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskatlas.llm import line_dedup, mixing, ngram_join, packing, quality_rules
from riskatlas.llm.common import store
from riskatlas.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rule and the rules learned from labels."""
    return quality_rules.keep_good(docs, read_table(spark, sf_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated passages; those with hardly anything else go."""
    return line_dedup.keep_own_text(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by near copies."""
    return ngram_join.keep_representatives(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixture of sources; a document taken twice is there twice."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every token piece with its sequence and offset."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", remove_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
