"""Reproducible global shuffle into shards by a keyed permutation of row numbers.

Documents are numbered in id order; a Feistel network over the smallest
power-of-two domain that holds all numbers, walked until the result is a row
number again, permutes them. Position p goes to shard p mod n_shards at slot
p div n_shards, so shards differ by at most one row, slots have no gaps, and
both the place of a document and the document at a place can be computed
without reading any data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.common import number_rows, text_of, unwrap, wrap

ROUNDS = 6


def _round_value(half: np.ndarray, key: int) -> np.ndarray:
    """A well-spread 64-bit value of one half and the round's key."""
    v = (half + np.uint64(key)) * np.uint64(0xD1342543DE82EF95)
    v ^= v >> np.uint64(29)
    v *= np.uint64(0xF1357AEA2E62A9C5)
    return v ^ (v >> np.uint64(32))


def _halves(n: int) -> tuple[int, int]:
    bits = max(2, (n - 1).bit_length())
    return bits // 2, bits - bits // 2


def _keys(seed: int) -> list[int]:
    return [int(k) for k in np.random.default_rng(seed).integers(1, 1 << 62, ROUNDS)]


def _encrypt(x: np.ndarray, n: int, seed: int) -> np.ndarray:
    a, b = _halves(n)
    left, right = x >> np.uint64(b), x & np.uint64((1 << b) - 1)
    for key in _keys(seed):
        left, right = right, left ^ (_round_value(right, key) & np.uint64((1 << a) - 1))
        a, b = b, a
    return (left << np.uint64(b)) | right


def _decrypt(x: np.ndarray, n: int, seed: int) -> np.ndarray:
    a, b = _halves(n)
    left, right = x >> np.uint64(b), x & np.uint64((1 << b) - 1)
    for key in reversed(_keys(seed)):
        a, b = b, a
        left, right = right ^ (_round_value(left, key) & np.uint64((1 << a) - 1)), left
    return (left << np.uint64(b)) | right


def _walk(step, x: np.ndarray, n: int, seed: int) -> np.ndarray:
    out = step(np.asarray(x, dtype=np.uint64), n, seed)
    while (outside := out >= n).any():
        out[outside] = step(out[outside], n, seed)
    return out.astype(np.int64)


def position_of(row_number: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Shuffled positions of row numbers 0..n-1."""
    return _walk(_encrypt, row_number, n, seed)


def row_at(position: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Row numbers at shuffled positions: the inverse of position_of."""
    return _walk(_decrypt, position, n, seed)


def assign_shards(rows: DataFrame, order: list[str], n_shards: int = 8, seed: int = 17) -> DataFrame:
    """Add row_number, shard and slot to rows, numbered in the given order.

    Equal rows may swap places with each other; every other tie should be
    settled by more columns in the order. An empty table stays empty.
    """
    numbered = number_rows(rows, order, "row_number", "shard-rows")
    n = numbered.count()

    @F.pandas_udf("long")
    def shuffled(row_number: pd.Series) -> pd.Series:
        return pd.Series(position_of(row_number.to_numpy(), n, seed))

    return (
        numbered.withColumn("_position", shuffled("row_number"))
        .withColumn("shard", (F.col("_position") % n_shards).cast("int"))
        .withColumn("slot", F.expr(f"_position div {n_shards}"))
        .drop("_position")
    )


def write_shards(docs: DataFrame, path: str, n_shards: int = 8, seed: int = 17, rows_per_file: int = 1_000_000) -> None:
    """Write whole documents in shuffled order: one folder per shard, files in slot order.

    Each shard is written by as many tasks as it has ranges of rows_per_file slots.
    """
    keyed = wrap(docs).withColumns({"doc_id": F.col("row.doc_id"), "crc": F.crc32(F.coalesce("row.text", F.lit("")))})
    placed = assign_shards(keyed, ["doc_id", "crc"], n_shards, seed)
    spread = placed.repartition("shard", F.floor(F.col("slot") / rows_per_file)).sortWithinPartitions("shard", "slot")
    unwrap(spread, docs.columns, shard=F.col("shard"), slot=F.col("slot")).write.partitionBy("shard").parquet(path)


def document_digests(docs: DataFrame) -> DataFrame:
    """doc_id, size (UTF-8 bytes plus one) and CRC-32 of each text; NULL text counts as empty."""
    return docs.select(
        "doc_id",
        (F.octet_length(text_of()) + 1).cast("long").alias("size"),
        F.crc32(text_of()).alias("text_crc32"),
    )
