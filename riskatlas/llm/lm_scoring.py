"""Score texts with a language model that mixes bit predictions of several contexts.

Texts are read as running text, byte by byte and bit by bit, with one space
between words. For each bit, counts tell how often it was 0 or 1 after the last
one to four bytes, which reach into the word before, and after all bytes of the
word so far. A logistic mixer adds up what the contexts predict with weights
chosen by a gate (the bit's place in its byte, whether the byte is near a word's
start, and how often its longest context was seen), learned online by predicting
one half of the training documents from the other half; a last table corrects
systematic errors of the mix. The sum of the logarithms is the log probability
of a text, and bits per byte follow.

The contexts of a word's first three characters depend on the end of the word
before, those of its other bytes on the word alone. A text is therefore the sum
of its borders (the end of one word and the start of the next) and of its words,
and each distinct border and word, together called pieces, is scored once.

The counts are a written table with a row for every context and the byte after
it, so the model grows with the corpus. Distinct pieces are cut into blocks in
the order of their spelling, and each block is joined with the counts of its
own contexts. Only weights, corrections and the most frequent pieces are gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.common import store, text_of
from riskatlas.llm.words import text_blocks, words_of

ORDERS = 5
REACH = 3
TRUST = 8
GATES = 2 * 8 * TRUST
STEPS = 33
RATE = 0.1
COMMON_WORDS = 250_000
BLOCK_WORDS = 100_000
LEARNED_WORDS = 2_000
SUMS = 8
END = "\n"
FACTOR = 0xD6E8FEB86659FD93


@dataclass
class Spelling:
    """The bytes to score of each piece, with a hash of every context of every byte."""

    codes: np.ndarray
    word: np.ndarray
    border: np.ndarray
    contexts: list[np.ndarray]


def pieces_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each piece as an index into the distinct pieces, the number of pieces per text, and the distinct pieces.

    Every word, and the end of the text, gives two pieces: the word between spaces, and its border. A border is the
    last REACH characters before the word's space, not beyond the word before, the space, and the first REACH
    characters of the word with its closing space. The first word of a text follows on an end.
    """
    index, sizes, words = words_of(pc.ascii_lower(texts))
    words = pa.concat_arrays([words.cast(pa.large_string()), pa.array([END], pa.large_string())])
    index = np.insert(index.astype(np.int64), np.cumsum(sizes), len(words) - 1)
    join = lambda *parts: pc.binary_join_element_wise(*[pa.scalar(p, pa.large_string()) if isinstance(p, str) else p for p in (*parts, "")])
    left = pc.utf8_slice_codeunits(join(" " * (REACH - 1), words), -REACH).dictionary_encode()
    right = pc.utf8_slice_codeunits(join(words, " "), 0, REACH).dictionary_encode()
    before = np.concatenate([[len(words) - 1], index])[:-1]
    pairs = left.indices.to_numpy()[before].astype(np.int64) * len(right.dictionary) + right.indices.to_numpy()[index]
    coded = pa.array(pairs).dictionary_encode()
    distinct = coded.dictionary.to_numpy()
    borders = join(left.dictionary.take(pa.array(distinct // len(right.dictionary))), " ", right.dictionary.take(pa.array(distinct % len(right.dictionary))))
    both = np.stack([index, len(words) + coded.indices.to_numpy()], 1).ravel()
    return both, 2 * (sizes + 1), pa.concat_arrays([join(" ", words, " "), borders])


def is_border(piece: Column) -> Column:
    """Whether a piece is a border, which has its space between characters where a word has none."""
    return (F.length(piece) > REACH + 1) & (F.substring(piece, REACH + 1, 1) == " ")


def spell(pieces: list[str]) -> Spelling:
    """The bytes of pieces behind their first REACH + 1 characters, which are only contexts of the others.

    A word without spaces has nothing before it: it is closed by a space, and all its bytes count.
    """
    alone = np.array([" " not in p for p in pieces], bool)
    parts = [(p + " " if a else p).encode() for p, a in zip(pieces, alone)]
    codes = np.frombuffer(b"".join(parts), np.uint8)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    starts = np.cumsum(lengths) - lengths
    word, first = np.repeat(np.arange(len(parts)), lengths), np.repeat(starts, lengths)
    characters = np.concatenate([[0], np.cumsum((codes & 0xC0) != 0x80)])
    scored = np.flatnonzero(characters[1:] - characters[first] > np.where(alone, 0, REACH + 1)[word])
    space = np.maximum.accumulate(np.concatenate([[0], np.where(codes == 32, np.arange(1, len(codes) + 1), 0)]))
    begin = np.maximum(first, space[:-1])[scored]
    powers, inverses = (np.cumprod(np.full(len(codes) + 1, f, np.uint64)) for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((codes + np.uint64(1)) * powers[:-1])]).astype(np.uint64)
    contexts = []
    for order in range(1, ORDERS + 1):
        start = begin if order == ORDERS else np.maximum(first[scored], scored - order)
        known = (sums[scored] - sums[start]) * inverses[start]
        contexts.append(known * np.uint64(8) + np.uint64(order))
    return Spelling(codes[scored], word[scored], begin - first[scored] > 1, contexts)


def sums_of_equal(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each place, the sum of the values at all places with the same key; keys must be sorted."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return np.repeat(np.add.reduceat(values, starts), np.diff(np.append(starts, len(keys))))


@dataclass
class Counts:
    """How often bytes followed contexts: one place for each context and byte, sorted by both."""

    contexts: np.ndarray
    codes: np.ndarray
    times: np.ndarray

    def places(self, text: Spelling) -> list[np.ndarray]:
        """Where each byte of the text stands after each of its contexts; all must be there."""
        keys = lambda contexts, codes: pa.array(contexts * np.uint64(FACTOR) + codes.astype(np.uint64))
        known = keys(self.contexts, self.codes)
        found = pc.index_in(keys(np.concatenate(text.contexts), np.tile(text.codes, ORDERS)), known)
        return np.split(found.to_numpy().astype(np.int64), ORDERS)

    def predictions(self) -> tuple[np.ndarray, np.ndarray]:
        """By bit and place: log odds of a 1, and steps of how often the bits before it occurred there."""
        group = np.cumsum(np.concatenate([[0], self.contexts[1:] != self.contexts[:-1]])) * 256 + self.codes
        odds, trust = np.zeros((8, len(group)), np.float32), np.zeros((8, len(group)), np.uint8)
        times = self.times.astype(float)
        before = sums_of_equal(group >> 8, times)
        for place in range(8):
            same = sums_of_equal(group >> (7 - place), times)
            sign = 2.0 * ((self.codes >> (7 - place)) & 1) - 1
            odds[place] = sign * np.log((same + 0.3) / (before - same + 0.3))
            trust[place] = np.minimum(np.log2(before + 1) / 1.5, TRUST - 1)
            before = same
        return odds, trust


@dataclass
class Mixer:
    """Weights by gate and context, and corrections by gate and step of the mix."""

    weights: np.ndarray
    corrections: np.ndarray

    def mix(
        self, place: int, odds: np.ndarray, trust: np.ndarray, at: list[np.ndarray], border: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = np.stack([odds[place].take(a) for a in at])
        gate = (8 * border + place) * TRUST + trust[place].take(np.where(border, at[-2], at[-1]))
        return inputs, gate, np.clip(np.einsum("ij,ji->i", self.weights.take(gate, axis=0), inputs), -12, 12)

    def log10_probability(self, words: list[str], counts: Counts) -> np.ndarray:
        """Of the bytes to score of each piece."""
        text = spell(words)
        at, (odds, trust) = counts.places(text), counts.predictions()
        cost = np.zeros(len(text.codes))
        for place in range(8):
            _, gate, mixed = self.mix(place, odds, trust, at, text.border)
            mixed += self.corrections.take(gate * STEPS + step_of(mixed))
            cost += np.log1p(np.exp(np.where((text.codes >> (7 - place)) & 1, -mixed, mixed)))
        return -np.bincount(text.word, cost, len(words)) / np.log(10)


def step_of(mixed: np.ndarray) -> np.ndarray:
    return np.rint((mixed + 12) * ((STEPS - 1) / 24)).astype(np.int64)


def word_blocks(vocabulary: DataFrame, size: int) -> DataFrame:
    """block, words, a and b: the distinct pieces in the order of their spelling, some BLOCK_WORDS to a row."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def row() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            whole = pa.array([0, len(table)], pa.int32())
            columns = [pa.ListArray.from_arrays(whole, table.column(c).chunk(0)) for c in ("word", "a", "b")]
            return pa.RecordBatch.from_arrays(columns, ["words", "a", "b"])

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK_WORDS:
                yield row()
                held = []
        if held:
            yield row()

    placed = vocabulary.select("word", "a", "b").repartitionByRange(max(1, -(-size // BLOCK_WORDS)), "word").sortWithinPartitions("word")
    rows = placed.mapInArrow(gather, "words array<string>, a array<long>, b array<long>")
    return store(rows.select(F.monotonically_increasing_id().alias("block"), "*"), "word-blocks")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[str], np.ndarray, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            words, a, b = (batch.column(c)[i].values for c in ("words", "a", "b"))
            yield batch.column("block")[i].as_py(), words.to_pylist(), a.to_numpy(), b.to_numpy()


def context_counts(blocks: DataFrame) -> DataFrame:
    """context, code, a and b: how often each byte followed each context in each half."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, a, b in _blocks(batches):
            text = spell(words)
            for context in text.contexts:
                order = np.lexsort((text.codes, context))
                sorted_context, code, word = context[order], text.codes[order], text.word[order]
                new = np.concatenate([[True], (sorted_context[1:] != sorted_context[:-1]) | (code[1:] != code[:-1])])
                starts = np.flatnonzero(new)
                times = [np.add.reduceat(half[word], starts) for half in (a, b)]
                columns = [sorted_context[starts].view(np.int64), code[starts].astype(np.int16), *times]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["context", "code", "a", "b"])

    found = blocks.mapInArrow(count, "context long, code short, a long, b long")
    return store(found.groupBy("context", "code").agg(F.sum("a").alias("a"), F.sum("b").alias("b")), "context-counts")


def first_weights() -> np.ndarray:
    """Weights to start from: the longest context where it is well known, else shorter ones.

    That is the word's bytes so far, or the last four bytes near a word's start.
    """
    known = np.minimum(np.arange(GATES // 2) % TRUST / 3, 1)[:, None]
    inside = known * [0, 0, 0, 0, 1] + (1 - known) * [0.05, 0.15, 0.4, 0.4, 0]
    border = known * [0, 0, 0, 1, 0] + (1 - known) * [0.05, 0.15, 0.4, 0, 0.4]
    return np.concatenate([inside, border]).astype(np.float32)


def learn_block(words: list[str], occurrences: np.ndarray, counts: Counts) -> np.ndarray:
    """What the pieces teach, in one row of numbers that can be added to those of other blocks.

    For each gate: the weights learned online times its uses, its uses, and ones, chances and uses by step.
    """
    mixer = Mixer(first_weights(), np.zeros((GATES, STEPS)))
    seen, hits = np.zeros(GATES), np.zeros((3, GATES * STEPS))
    odds, trust = counts.predictions()
    met = np.random.default_rng(0).permutation(np.flatnonzero(occurrences))
    text = spell([words[i] for i in met])
    places = counts.places(text)
    ends = np.searchsorted(text.word, np.arange(0, len(met) + LEARNED_WORDS, LEARNED_WORDS))
    for start, end in zip(ends[:-1], ends[1:]):
        at, codes, border = [p[start:end] for p in places], text.codes[start:end], text.border[start:end]
        times = occurrences[met[text.word[start:end]]].astype(float)
        for place in range(8):
            bit = (codes >> (7 - place)) & 1
            inputs, gate, mixed = mixer.mix(place, odds, trust, at, border)
            chance = 1 / (1 + np.exp(-mixed))
            cell = gate * STEPS + step_of(mixed)
            hits += [np.bincount(cell, v, GATES * STEPS) for v in (times * bit, times * chance, times)]
            seen += np.bincount(gate, times, GATES)
            slope = [np.bincount(gate, (bit - chance) * times * x, GATES) for x in inputs]
            # Errors bound the step where the mix is sure but wrong, which its own spread would not.
            curve = [np.bincount(gate, np.abs(bit - chance) * times * x * x, GATES) for x in inputs]
            mixer.weights += (RATE * np.stack(slope, 1) / (np.stack(curve, 1) + 50)).astype(np.float32)
    return np.concatenate([(mixer.weights * seen[:, None]).ravel(), seen, hits.ravel()])


def learn_blocks(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """The blocks with the counts of their contexts, and what the pieces of half b teach, predicted by the counts of half a."""

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, words, _, _ in _blocks(batches):
            found = np.unique(np.concatenate([np.unique(c) for c in spell(words).contexts])).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), block)), pa.array(found)], ["block", "context"])

    def learn(words: pa.Table, own: pa.Table) -> pa.Table:
        block, listed, _, b = next(_blocks(iter(words.combine_chunks().to_batches())))
        context, code, *halves = (own.column(c).to_numpy() for c in ("context", "code", "a", "b"))
        order = np.lexsort((code, context.view(np.uint64)))
        context, code, halves = context.view(np.uint64)[order], code[order].astype(np.int64), [h[order] for h in halves]
        learned = learn_block(listed, b, Counts(context, code, halves[0]))
        packed = [x.tobytes() for x in (context, code.astype(np.uint8), halves[0] + halves[1])]
        kept = words.select(["block", "words", "a", "b"])
        columns = [*kept.columns, pa.array([learned], pa.list_(pa.float64())), *[pa.array([p], pa.binary()) for p in packed]]
        return pa.table(columns, names=[*kept.column_names, "learned", "contexts", "codes", "times"])

    joined = blocks.mapInArrow(needed, "block long, context long").join(counts, "context")
    schema = "block long, words array<string>, a array<long>, b array<long>, "
    schema += "learned array<double>, contexts binary, codes binary, times binary"
    return store(blocks.groupBy("block").cogroup(joined.groupBy("block")).applyInArrow(learn, schema), "learned-blocks")


def average_mixer(learned: DataFrame) -> Mixer:
    """What the blocks learned, averaged by how often they used each gate; tasks add it up, so few rows are gathered."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(GATES * (ORDERS + 1 + 3 * STEPS))
        for batch in batches:
            total += batch.column(0).flatten().to_numpy().reshape(-1, len(total)).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["learned"])

    sums = learned.select("learned").mapInArrow(add, "learned array<double>").repartition(SUMS).mapInArrow(add, "learned array<double>")
    total = np.sum([np.zeros(GATES * (ORDERS + 1 + 3 * STEPS)), *[r["learned"] for r in sums.collect()]], axis=0)
    weights, seen, hits = np.split(total, [GATES * ORDERS, GATES * (ORDERS + 1)])
    weights, seen, hits = weights.reshape(GATES, ORDERS), seen[:, None], hits.reshape(3, GATES, STEPS)
    logit = lambda ones: np.log((ones + 1) / (hits[2] - ones + 1))
    corrections = np.where(hits[2] > 100, logit(hits[0]) - logit(hits[1]), 0)
    return Mixer(np.where(seen > 0, weights / np.maximum(seen, 1), first_weights()).astype(np.float32), corrections.astype(np.float32))


def score_words(vocabulary: DataFrame, size: int) -> DataFrame:
    """word, n (occurrences in training) and score, the log10 probability of its bytes, for all distinct pieces."""
    blocks = word_blocks(vocabulary, size)
    learned = learn_blocks(blocks, context_counts(blocks))
    mixer = average_mixer(learned)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (_, words, a, b) in enumerate(_blocks(iter([batch]))):
                packed = (np.frombuffer(batch.column(c)[i].as_buffer(), t) for c, t in (("contexts", np.uint64), ("codes", np.uint8), ("times", np.int64)))
                contexts, codes, times = packed
                scores = mixer.log10_probability(words, Counts(contexts, codes.astype(np.int64), times))
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(a + b), pa.array(scores)], ["word", "n", "score"])

    return store(learned.drop("learned").mapInArrow(score, "word string, n long, score double"), "word-scores")


def count_pieces(docs: DataFrame) -> DataFrame:
    """word, a and b: occurrences of all pieces in each half of the training documents (half 0 or 1; NULL: held out)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for halves, texts in text_blocks(batches):
            index, sizes, pieces = pieces_of(texts)
            half = np.repeat(halves.fill_null(-1).to_numpy(zero_copy_only=False), sizes)
            times = [pa.array(np.bincount(index[half == h], minlength=len(pieces)).astype(np.int64)) for h in (0, 1)]
            yield pa.RecordBatch.from_arrays([pieces.cast(pa.string()), *times], ["word", "a", "b"])

    pieces = docs.select("half", "text").mapInArrow(count, "word string, a long, b long")
    return pieces.groupBy("word").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))


def most_frequent(pieces: DataFrame, most: int) -> DataFrame:
    """The pieces with the largest n, at most so many; those of about the same n are all in or all out."""
    size = F.floor(16 * F.log2(F.col("n") + 1))
    taken, least = 0, None
    for r in sorted(pieces.groupBy(size.alias("size")).count().collect(), reverse=True):
        taken += r["count"]
        if taken > most:
            break
        least = r["size"]
    return pieces.filter(size >= F.lit(least))


def score_texts(docs: DataFrame, half: Column) -> DataFrame:
    """Scores of all texts by word counts (base_score) and by the mixing model (score), as log10 probabilities.

    half tells the half of the training set a row is in, NULL if held out.
    Every text ends with one end token, so NULL and empty texts have one
    token; repeated rows are scored alike. Without training documents both
    models know nothing and spread their probability evenly.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", half.cast("int").alias("half"), text_of().alias("text"))
    vocabulary = store(count_pieces(rows), "vocabulary")
    times = F.when(~is_border(F.col("word")), F.col("a") + F.col("b"))
    distinct, size, total = vocabulary.agg(F.count("*"), F.count_if(times > 0), F.coalesce(F.sum(times), F.lit(0))).first()
    pieces = score_words(vocabulary, distinct)
    # Borders are no tokens, so they count as unseen in what is added up for the base score.
    listed = F.when(is_border(F.col("word")), 0).otherwise(F.col("n")).alias("n")
    frequent = most_frequent(pieces, COMMON_WORDS).select("word", listed, "score").toPandas()
    sent = spark.sparkContext.broadcast(frequent)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = sent.value
        known = pa.array(common["word"], pa.large_string())
        times, scores = (np.append(common[c].to_numpy(float), 0) for c in ("n", "score"))
        for ids, texts in text_blocks(batches):
            index, sizes, pieces = pieces_of(texts)
            at = pc.index_in(pieces, known).fill_null(-1).to_numpy()
            doc = np.repeat(np.arange(len(sizes)), sizes)
            add = lambda values: np.bincount(doc, values[at][index], len(sizes)).astype(float)
            rare = (at < 0)[index]
            rare_pieces = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(np.bincount(doc[rare], minlength=len(sizes)))]).astype(np.int32)),
                pieces.take(pa.array(index[rare])).cast(pa.string()),
            )
            columns = [sizes // 2, add(times > 0).astype(np.int64), add(np.log10(times + 1)), add(scores)]
            names = ["doc_id", "n_tokens", "n_common", "common_base", "common_score", "rare"]
            yield pa.RecordBatch.from_arrays([ids, *[pa.array(c) for c in columns], rare_pieces], names)

    schema = "doc_id long, n_tokens long, n_common long, common_base double, common_score double, rare array<string>"
    scored = rows.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema)
    scored = store(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("row", F.explode("rare").alias("word")).join(pieces.select("word", listed, "score"), "word").groupBy("row")
    rare = rare.agg(F.count_if(F.col("n") > 0).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_base"), F.sum("score").alias("rare_score"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    base = F.col("common_base") + zero("rare_base") - F.col("n_tokens") * float(np.log10(total + size + 1))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + zero("n_rare")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("common_score") + zero("rare_score")).alias("score"),
    )
