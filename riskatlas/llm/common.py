"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from riskatlas.sources.tables import output_path

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"
ASCII_SPACE = " \t\n\x0b\x0c\r"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate value once per row and hand it to body, which may use it many times."""
    return F.transform(F.array(value), body).getItem(0)


def text_of(c: str = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(c), F.lit(""))


def count_words(c: Column) -> Column:
    return F.regexp_count(c, F.lit(WORD)).cast("long")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write df below the session's shared checkpoint folder and return the written table.

    The copy survives lost executors, is computed once however often it is
    read, and has a known size, by which Spark chooses between a broadcast
    and a shuffled join.
    """
    path = output_path(df.sparkSession, f"llm/{name}", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, order: list[str], into: str, name: str) -> DataFrame:
    """Number all rows from 0 in the given order, without sorting them in one task.

    Rows are range-partitioned and sorted within partitions; the position in
    its partition plus the sizes of the partitions before gives each number.
    Only one row per partition is gathered for those sizes.
    """
    placed = store(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()),
        name,
    )
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .withColumn(into, F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_part", "_start", "_at")
    )


def wrap(docs: DataFrame) -> DataFrame:
    """Put each row into one column named row, so that its column names cannot clash with others."""
    return docs.select(F.struct("*").alias("row"))


def unwrap(wrapped: DataFrame, columns: list[str], **new: Column) -> DataFrame:
    """The original columns in their order, with new ones replacing those of the same name or added behind."""
    kept = [new.pop(c).alias(c) if c in new else F.col(f"row.`{c}`") for c in columns]
    return wrapped.select(*kept, *[v.alias(c) for c, v in new.items()])
