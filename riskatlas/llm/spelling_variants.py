"""Group spelling variants: words one character apart, each led to the common form it likely stands for.

The neighbours of a word are looked up instead of comparing words. All its
edits are generated and probed against Bloom filters of the vocabulary. A
filter holds words of one length and keeps each in one 64-bit block, so a
probe reads a single number. An edit that a filter cannot rule out becomes a
candidate, and an equality join with the vocabulary removes those that are no
words. Only leaving out and replacing characters is tried, as a word with one
more character finds the shorter one by leaving that out.

Filters are sent to all tasks in rounds of bounded size. The words of a length
are divided over several filters by their hash once they are many, so a
larger vocabulary takes more rounds, not more memory.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.common import store, text_of
from riskatlas.llm.words import text_blocks

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
WORDS_PER_FILTER = 1 << 18
BLOCKS_PER_WORD = 0.375
BITS_PER_WORD = 5
FILTERS_AT_ONCE = 64
PROBED_AT_ONCE = 1 << 22


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n of the runs of letters in whole texts, with A-Z in lower case; NULL texts have none."""
    word = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_blocks(batches):
            found = Counter(w for t in pc.ascii_lower(texts) for w in word.findall(t.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counted = docs.select(F.lit(0).alias("id"), text_of().alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def codes(words: list[str]) -> np.ndarray:
    """The code points of words of one length, a row each."""
    return np.array(words, dtype=f"<U{len(words[0])}").view(np.uint32).reshape(len(words), -1).astype(np.uint64)


def hashes(points: np.ndarray) -> np.ndarray:
    """A sum of code points times powers of a factor, so that an edit changes it in one step."""
    return (points * powers(points.shape[1])).sum(axis=1, dtype=np.uint64)


def powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, FACTOR))


def blocks_and_bits(keys: np.ndarray, filters: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The filter, the block in it and the bits in the block that stand for each hash."""
    mixed = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    bits = np.zeros(len(mixed), np.uint64)
    for i in range(BITS_PER_WORD):
        bits |= np.uint64(1) << ((mixed >> np.uint64(6 * i)) & np.uint64(63))
    place = (mixed * FACTOR) >> np.uint64(20)
    return (place % np.uint64(filters)).astype(np.int64), (place // np.uint64(filters) % np.uint64(size)).astype(np.int64), bits


def filter_shape(words: int) -> tuple[int, int]:
    """How many filters words of one length take, and the blocks in each."""
    filters = -(-words // WORDS_PER_FILTER)
    return filters, max(1, int(words / filters * BLOCKS_PER_WORD))


Filters = dict[tuple[int, int], np.ndarray]


def build_filters(vocabulary: DataFrame, shapes: dict[int, tuple[int, int]], wanted: list[tuple[int, int]]) -> Filters:
    """The wanted filters, named by word length and number, each built in one task."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, own in batch.groupby("length"):
                number, block, bits = blocks_and_bits(hashes(codes(own["word"].tolist())), *shapes[length])
                yield pd.DataFrame({"length": length, "number": number, "block": block, "bits": bits.view(np.int64)})

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros(shapes[rows["length"].iloc[0]][1], np.uint64)
        np.bitwise_or.at(table, rows["block"].to_numpy(), rows["bits"].to_numpy().view(np.uint64))
        return rows[["length", "number"]][:1].assign(blocks=[table.tobytes()])

    lengths = sorted({length for length, _ in wanted})
    rows = vocabulary.filter(F.col("length").isin(lengths)).select("length", "word")
    rows = rows.mapInPandas(hashed, "length int, number int, block int, bits long")
    names = F.array(*[F.struct(F.lit(length).alias("length"), F.lit(number).alias("number")) for length, number in wanted])
    rows = rows.filter(F.array_contains(names, F.struct("length", "number")))
    built = rows.groupBy("length", "number").applyInPandas(build, "length int, number int, blocks binary").collect()
    return {(r["length"], r["number"]): np.frombuffer(r["blocks"], np.uint64) for r in built}


def may_hold(filters: Filters, shape: tuple[int, int] | None, length: int, keys: np.ndarray) -> np.ndarray:
    """Which hashes of edits with this length may belong to a word in one of the filters."""
    found = np.zeros(len(keys), bool)
    if shape and len(keys):
        number, block, bits = blocks_and_bits(keys, *shape)
        for i in range(shape[0]):
            if (length, i) in filters:
                own = slice(None) if shape[0] == 1 else number == i
                found[own] = filters[length, i][block[own]] & bits[own] == bits[own]
    return found


def edits(words: list[str], letters: np.ndarray, filters: Filters, shapes: dict[int, tuple[int, int]]) -> Iterator[tuple[int, str]]:
    """Index and edit of words of one length, where a filter may hold the edit.

    Each pair of words comes up once: a replacing letter is always the greater, and of equal neighbours only the last is left out.
    """
    length = len(words[0])
    step = max(1, PROBED_AT_ONCE // (length * max(1, len(letters))))
    factor = powers(length)
    for start in range(0, len(words), step):
        points = codes(words[start : start + step])
        terms = points * factor
        whole, before = terms.sum(axis=1, dtype=np.uint64), np.cumsum(terms, axis=1, dtype=np.uint64)
        last = np.concatenate([points[:, 1:] != points[:, :-1], np.ones((len(points), 1), bool)], axis=1)
        row, at = np.nonzero(last)
        shorter = before[row, at] - terms[row, at] + (whole[row] - before[row, at]) * INVERSE
        for i in np.flatnonzero(may_hold(filters, shapes.get(length - 1), length - 1, shorter)):
            word = words[start + row[i]]
            yield start + row[i], word[: at[i]] + word[at[i] + 1 :]
        row, at, letter = np.nonzero(letters[None, None] > points[:, :, None])
        replaced = whole[row] + (letters[letter] - points[row, at]) * factor[at]
        for i in np.flatnonzero(may_hold(filters, shapes.get(length), length, replaced)):
            word = words[start + row[i]]
            yield start + row[i], word[: at[i]] + chr(letters[letter[i]]) + word[at[i] + 1 :]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """a, n_a, b and n_b of all words that differ by one added, left out or replaced character, each pair once."""
    spark = vocabulary.sparkSession
    lengths = vocabulary.groupBy("length").count().collect()
    shapes = {r["length"]: filter_shape(r["count"]) for r in lengths}
    alphabet = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).distinct().filter("c != ''")
    letters = np.array(sorted(ord(r["c"]) for r in alphabet.collect()), np.uint64)
    names = [(length, i) for length, (filters, _) in sorted(shapes.items()) for i in range(filters)]
    found = None
    for start in range(0, len(names), FILTERS_AT_ONCE):
        sent = spark.sparkContext.broadcast(build_filters(vocabulary, shapes, names[start : start + FILTERS_AT_ONCE]))

        def probe(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, own in batch.groupby("length"):
                    words = own["word"].tolist()
                    counts = own["n"].tolist()
                    positive = [(words[i], counts[i], edit) for i, edit in edits(words, letters, sent.value, shapes)]
                    if positive:
                        yield pd.DataFrame(positive, columns=["a", "n_a", "b"])

        part = store(vocabulary.mapInPandas(probe, "a string, n_a long, b string"), "edit-candidates")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return vocabulary.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.col("word").alias("b"), F.col("n").alias("n_b")).limit(0)
    return found.join(vocabulary.select(F.col("word").alias("b"), F.col("n").alias("n_b")), "b").select("a", "n_a", "b", "n_b")


def follow(forms: DataFrame) -> DataFrame:
    """word and root of words with a form: where following forms ends.

    Each form is commoner than its word by a factor, so chains are short; every round doubles the steps taken.
    """
    roots = store(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = store(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n of each word.

    words: distinct words with their count n. form is the commonest near word
    (ties: the first in code-point order) if it occurs at least times as often
    as the word, else NULL; root is where following forms ends, the word
    itself if it has none. n_near counts the near words. An empty table gives
    no rows.
    """
    vocabulary = store(words.select("word", "n", F.char_length("word").alias("length")), "letter-words")
    pairs = store(near_words(vocabulary), "near-words")
    both = pairs.union(pairs.select("b", "n_b", "a", "n_a"))
    best = both.groupBy("a").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("less"), F.col("b").alias("form"))).alias("best"))
    form_n = -F.col("best.less")
    near = vocabulary.join(best.withColumnRenamed("a", "word"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(form_n >= times * F.col("n"), c).alias(a) for c, a in ((F.col("best.form"), "form"), (form_n, "form_n"))]
    )
    near = store(near, "word-forms")
    roots = follow(near.filter("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
