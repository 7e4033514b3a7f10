"""Pack tokenised documents into sequences of fixed length with little padding.

Packing is planned on the histogram of lengths, which has at most one entry
per token count, instead of on documents: lengths are placed longest first,
each into the fullest sequences that still have room. The plan says, for each
run of documents of one length, which sequences and offsets they take;
documents then look up their place by their rank within their length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from riskatlas.llm.common import store, text_of
from riskatlas.llm.words import text_blocks, words_of

CACHED_WORDS = 300_000
ENCODED_AT_ONCE = 4096
SEPARATOR = "\x1f"
RANK_GROUPS = 1024


class WordTokenizer:
    """Token ids of words, as little-endian 32-bit numbers, computed once per distinct word of a block.

    Suits tokenizers that treat white-space separated words independently.
    Words are kept for later blocks in two halves of up to CACHED_WORDS each. When the newer half is full it becomes
    the older one, and words not met since then are dropped with the half before it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.newer: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.mark = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids

    def encode(self, words: list[str]) -> list[bytes]:
        """Ids of each word, read off one text with a separator after every word, which spares a call for each.

        Words are encoded one by one if one of them holds the separator, or if that has no id of its own.
        """
        text = "".join([f"{w} {SEPARATOR} " for w in words])
        if len(self.mark) == 1 and text.count(SEPARATOR) == len(words):
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(ids == self.mark[0])
            if len(ends) == len(words):
                flat, ends = ids.tobytes(), (4 * ends).tolist()
                return [flat[start:end] for start, end in zip([0, *[e + 4 for e in ends]], ends)]
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def ids(self, words: list[str]) -> list[bytes]:
        found = list(map(self.newer.get, words))
        open_ = [i for i, ids in enumerate(found) if ids is None]
        missing = []
        for i in open_:
            found[i] = self.older.get(words[i])
            if found[i] is None:
                missing.append(i)
        for start in range(0, len(missing), ENCODED_AT_ONCE):
            part = missing[start : start + ENCODED_AT_ONCE]
            for i, ids in zip(part, self.encode([words[i] for i in part])):
                found[i] = ids
        if len(self.newer) + len(open_) > CACHED_WORDS:
            self.older, self.newer = self.newer, {}
        self.newer |= {words[i]: found[i] for i in open_[:CACHED_WORDS]}
        return found


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, which serves all its tasks."""
    return WordTokenizer(path)


def _pieces(doc_ids: pa.Array, texts: pa.Array, tokenizer: WordTokenizer, end_id: int, length: int) -> pd.DataFrame:
    word_index, word_counts, vocabulary = words_of(texts)
    ids = tokenizer.ids(vocabulary.to_pylist())
    sizes = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
    flat = np.frombuffer(b"".join(ids), dtype="<u4")
    del ids
    # The ids of all words in a row: each word's place among the distinct ids, counted on from its first id.
    n = sizes[word_index]
    ends = np.cumsum(n)
    first = (np.cumsum(sizes) - sizes)[word_index] - (ends - n)
    tokens = flat[np.repeat(first.astype(np.int32), n) + np.arange(len(first) and ends[-1], dtype=np.int32)]
    stops = np.concatenate([[0], ends])[np.cumsum(word_counts)]
    tokens = np.insert(tokens, stops, end_id).astype("<u4", copy=False)
    rows, begin = [], 0
    for doc, end in enumerate((stops + np.arange(1, len(stops) + 1)).tolist()):
        for piece, at in enumerate(range(begin, end, length)):
            part = tokens[at : min(at + length, end)]
            rows.append((doc, piece, at - begin, len(part), zlib.crc32(part)))
        begin = end
    table = pd.DataFrame(rows, columns=["doc", "piece", "start", "length", "ids_crc32"])
    table.insert(0, "doc_id", doc_ids.take(pa.array(table.pop("doc"))).to_pandas(types_mapper=pd.ArrowDtype))
    return table


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise whole texts, add the end id, and cut only documents longer than length.

    NULL and empty texts give the end id alone. Returns doc_id, piece, start,
    length and the CRC-32 of the piece's ids as little-endian 32-bit numbers.
    """

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for doc_ids, texts in text_blocks(batches):
            yield pa.RecordBatch.from_pandas(_pieces(doc_ids, texts, tokenizer, end_id, length), schema=schema, preserve_index=False)

    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    )
    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(
        tokenise, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def plan_sequences(histogram: dict[int, int], capacity: int) -> pd.DataFrame:
    """Best-fit decreasing over counts: one row per run of equal lengths placed alike.

    A run covers ranks first_rank.. of its length; per_sequence of them go one
    behind the other into each sequence from first_sequence on, at offset.
    """
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
    plan, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            room = next((r for r in range(length, capacity) if open_runs[r]), capacity)
            if room < capacity:
                first, n = open_runs[room].pop()
            else:
                first, n = sequences, -(-left // (capacity // length))
                sequences += n
            per = min(room // length, left)
            used = min(n, left // per)
            plan.append((length, rank, per, first, capacity - room))
            left, rank = left - used * per, rank + used * per
            open_runs[room - per * length].append((first, used))
            if used < n and room < capacity:
                open_runs[room].append((first + used, n - used))
            elif used < n:
                sequences = first + used
    return pd.DataFrame(plan, columns=["length", "first_rank", "per_sequence", "first_sequence", "offset"])


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to rows with a length of 1 to capacity.

    Only the counts of the lengths, at most one per token count, reach the driver.
    Rows of a common length are ranked in many groups, which are then laid end to end.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(histogram, capacity).sort_values(["length", "first_rank"])
    lengths, first_ranks = plan["length"].to_numpy(), plan["first_rank"].to_numpy()
    per, first_sequences, offsets = (plan[c].to_numpy() for c in ("per_sequence", "first_sequence", "offset"))
    begins, ends = np.searchsorted(lengths, np.arange(capacity + 2)), np.searchsorted(lengths, np.arange(capacity + 2), "right")

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        n, r = length.to_numpy(), rank.to_numpy()
        for value in np.unique(n):
            rows = np.flatnonzero(n == value)
            run = begins[value] + np.searchsorted(first_ranks[begins[value] : ends[value]], r[rows], "right") - 1
            within = r[rows] - first_ranks[run]
            sequence[rows] = first_sequences[run] + within // per[run]
            offset[rows] = offsets[run] + within % per[run] * value
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS))
    grouped = pieces.withColumn("_group", group)
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = W.partitionBy("length").orderBy("_group").rowsBetween(W.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    ranked = grouped.withColumn(
        "_rank", F.row_number().over(W.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32"))
    )
    return (
        ranked.join(starts, ["length", "_group"])
        .withColumn("_at", place("length", F.col("_start") + F.col("_rank") - 1))
        .select(*pieces.columns, "_at.sequence_id", "_at.offset")
    )


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, length: int = 2048) -> DataFrame:
    """Tokenise, cut and pack all documents; an empty table gives no pieces.

    tokenizer_path defaults to word_bpe_49k.json in the folder TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(store(token_pieces(docs, path, length), "token-pieces"), length)
