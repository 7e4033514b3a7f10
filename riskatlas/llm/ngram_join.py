"""Link all documents whose sets of five-word shingles overlap by 80 % or more, exactly.

One minus the Jaccard similarity is a distance, so distances to a pivot tell
documents apart: two that link lie at most 0.2 from each other, so their
distances to any pivot differ by at most 0.2. Over a whole corpus that alone
separates nothing, as nearly all documents share no shingle and lie at
distance 1 from any pivot. The space is therefore divided first into regions
around single shingles. A set is put in the regions of its rarest shingles, as
many as it takes for two sets that link to meet in one (a fifth of the larger
set, a ninth of the smaller). Copies of a text take part once, and so do
regions with the same sets in them: near copies share most of their rare
shingles, so they would otherwise meet again and again.

Within a region the document with the fewest shingles rarer than the region's
is the pivot. Edits make rare shingles, so that is the least edited one, and
the other copies lie around it. Those close to it are linked with it at once,
which settles most regions, as only documents of different groups still need
comparing. In other regions documents are divided into rings by
distance from the pivot, those of the next ring are copied in as they may lie
just across the border, and each ring is a region of the next round. Regions
that have become small are compared pair by pair, whole sets only where short
sketches of them do not rule a link out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from riskatlas.llm.common import store, text_of, unwrap, wrap
from riskatlas.llm.components import components
from riskatlas.llm.words import text_blocks, words_of

SHINGLE = 5
COUNTERS = 1 << 21
CHUNK = 1 << 15
FILTER_BITS = 1 << 29
FILTER_CHUNK = 1 << 21
SMALL_REGION = 40
ROUNDS = 2
KEY_BITS = 40


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(28))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes; shorter texts are one shingle, empty ones none."""
    index, counts, vocabulary = words_of(pc.ascii_lower(texts))
    words = pd.util.hash_array(np.asarray(vocabulary.to_pylist(), dtype=object), categorize=False)[index] if len(index) else index
    factors = [np.uint64(2 * k * 0x632BE59BD9B4E019 + 0x2545F4914F6CDD1D & 0xFFFFFFFFFFFFFFFF) for k in range(SHINGLE)]
    end = 0
    for n in counts:
        own, end = words[end : end + n], end + n
        if not n:
            yield np.zeros(0, np.uint64)
            continue
        width = min(n, SHINGLE)
        windows = np.zeros(n - width + 1, np.uint64)
        for k in range(width):
            windows += _spread(own[k : n - width + 1 + k]) * factors[k]
        yield np.unique(_spread(windows + np.uint64(width)))


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How often shingles occur, on a scale of eighths of powers of two, in counters shared by hash.

    The table has a fixed size; it only sets the order of shingles, so shared
    counters cost time at worst, not results.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int32)
        for _, texts in text_blocks(batches):
            found = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(texts)])
            total += np.bincount((found % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS).astype(np.int32)
        parts = [pa.compress(total[i : i + CHUNK].tobytes(), "zstd", asbytes=True) for i in range(0, COUNTERS, CHUNK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["chunk", "counts"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(pa.decompress(c, 4 * CHUNK, "zstd"), np.int32).astype(np.int64) for c in parts["counts"])
        scale = (8 * np.log2(total + 1)).astype(np.uint16)
        return pd.DataFrame({"chunk": parts["chunk"][:1], "counts": [scale.tobytes()]})

    parts = docs.mapInArrow(count, "chunk int, counts binary").groupBy("chunk").applyInPandas(add, "chunk int, counts binary")
    found = {r["chunk"]: np.frombuffer(r["counts"], np.uint16) for r in parts.collect()}
    return np.concatenate([found.get(i, np.zeros(CHUNK, np.uint16)) for i in range(COUNTERS // CHUNK)])


def _signature(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingles."""
    return int(_spread(np.array([np.bitwise_xor.reduce(shingles), shingles.sum()], np.uint64)).sum().astype(np.int64))


def signed_sets(docs: DataFrame, frequency: np.ndarray) -> DataFrame:
    """doc_id, n_shingles, set_id, a sketch and the rarest shingles of each document."""

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches):
            rows = []
            for own in shingle_sets(texts):
                n = len(own)
                if not n:
                    rows.append((0, None, None, []))
                    continue
                order = np.lexsort((own, frequency[(own % np.uint64(COUNTERS)).astype(np.int64)]))
                rows.append((n, _signature(own), _sketch(own), own[order[: n - -(-4 * n // 5) + 1]].astype(np.int64)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "n_shingles", "set_id", "sketch", "rare"])

    return docs.mapInArrow(rarest, "doc_id long, n_shingles long, set_id long, sketch array<long>, rare array<long>")


def membership_filter(keys: DataFrame) -> np.ndarray:
    """Bits that tell which 64-bit keys (column key) may be present: all that are, and few others.

    There are at least 64 bits a key up to a bound, so it can be sent to every task. With still more keys it lets
    more others pass, which costs time only.
    """
    keys = store(keys.select("key"), "filter-keys")
    size = min(FILTER_BITS, 1 << max(10, (64 * keys.count()).bit_length()))
    width = min(size, FILTER_CHUNK)

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(width, np.uint8)
        bits[part["bit"].to_numpy() % width] = 1
        return pd.DataFrame({"chunk": part["bit"][:1] // width, "bits": [np.packbits(bits).tobytes()]})

    bit = F.pmod("key", F.lit(size))
    parts = keys.select(bit.alias("bit")).distinct().groupBy(F.floor(F.col("bit") / width)).applyInPandas(pack, "chunk long, bits binary")
    table = np.zeros(size // 8, np.uint8)
    for r in parts.collect():
        start = r["chunk"] * width // 8
        table[start : start + width // 8] = np.frombuffer(r["bits"], np.uint8)
    return table


def may_contain(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys % (8 * len(table))
    return (table[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1


def shared_regions(signed: DataFrame) -> DataFrame:
    """region, set_id, n, place and small of sets that meet another set in a region.

    Most shingles occur in one text only. Those that occur in two are found by
    counting part of each hash, as nothing else needs to be shuffled for that;
    a filter made of them then drops the others where they are read, before
    members are shuffled. Of documents with the same set only the first is read.
    """
    found = signed.filter("set_id is not null and doc_id is not null")
    context = found.sparkSession.sparkContext
    first = context.broadcast(membership_filter(found.groupBy("set_id").agg(F.min("doc_id").alias("key"))))
    mask = (1 << KEY_BITS) - 1

    def without_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_contain(first.value, batch.column("doc_id").to_numpy(zero_copy_only=False))))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in without_copies(batches):
            yield pa.RecordBatch.from_arrays([pa.array(batch.column("rare").flatten().to_numpy(zero_copy_only=False) & mask)], ["key"])

    twice = found.select("doc_id", "rare").mapInArrow(keys, "key long").groupBy("key").count().filter("count > 1")
    table = context.broadcast(membership_filter(twice))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in without_copies(batches):
            rare = batch.column("rare")
            size = pc.list_value_length(rare).to_numpy(zero_copy_only=False).astype(np.int64)
            region = rare.flatten().to_numpy(zero_copy_only=False)
            at = np.arange(len(region)) - np.repeat(np.cumsum(size) - size, size)
            keep = may_contain(table.value, region & mask)
            row = np.repeat(np.arange(len(size)), size)[keep]
            set_id, n = (batch.column(c).to_numpy(zero_copy_only=False)[row] for c in ("set_id", "n_shingles"))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (region[keep], set_id, n, at[keep])], ["region", "set_id", "n", "place"])

    rows = found.select("doc_id", "set_id", "n_shingles", "rare").mapInArrow(members, "region long, set_id long, n long, place long")
    # Dealt by region once, which serves all steps up to the last.
    met = _within_reach(_within_reach(rows.repartition("region").distinct()))
    return _without_equal_regions(met).withColumn("small", F.expr("place <= n - (8 * n + 8) div 9"))


def _within_reach(met: DataFrame) -> DataFrame:
    """Members that can link with another one of their region.

    What two sets share begins with the rarest shingle they share, so a set
    with that many shingles from there on can only link with sets up to a
    certain size, its reach.
    """
    region = W.partitionBy("region")
    reach = F.max(F.expr("9 * (n - place) div 4 - n")).over(region)
    others = F.min("set_id").over(region) != F.max("set_id").over(region)
    return met.select("*", reach.alias("_reach"), others.alias("_others")).filter("_others and n <= _reach").drop("_reach", "_others")


def _without_equal_regions(met: DataFrame) -> DataFrame:
    """The regions, those with the same members taken as one, around the rarest of their shingles.

    The rarest shingle that two sets share is also the rarest of all regions with the same members as its own, so
    nothing that holds for the two there is lost.
    """
    named = met.withColumn("region", F.bit_xor("set_id").over(W.partitionBy("region")))
    return named.groupBy("region", "set_id", "n").agg(F.min("place").alias("place"))


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """For each bit of a table, whether an odd number of shingles falls on it.

    The table has a bit for each shingle at least, or it would be full for long texts and tell nothing.
    """
    size = max(64, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % size, minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketches_allow_link() -> Column:
    """Whether sets x and y, of sizes that allow a link, can link by their sketches.

    Sketches differ in at most as many bits as the sets in shingles, and sets that link differ in at most a ninth of
    the sum of their sizes. Of such sets one may have a sketch twice as long, whose halves are then laid on each other.
    """
    differ = lambda a, b: a.bitwiseXOR(b)
    length = F.least(F.size("sketch_x"), F.size("sketch_y"))
    x, y = (
        F.when(F.size(c) > length, F.zip_with(F.slice(c, F.lit(1), length), F.slice(c, length + 1, length), differ)).otherwise(F.col(c))
        for c in ("sketch_x", "sketch_y")
    )
    differing = F.aggregate(F.zip_with(x, y, differ), F.lit(0), lambda total, bits: total + F.bit_count(bits))
    return 9 * differing <= F.col("n_x") + F.col("n_y")


def set_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """set_id and a text with that set of the documents whose doc_id is wanted (column key).

    Texts take a third of the room of their shingles, so they are what joins move.
    """
    table = docs.sparkSession.sparkContext.broadcast(membership_filter(wanted))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)
            for _, texts in text_blocks([batch.filter(pa.array(may_contain(table.value, ids)))]):
                names = pa.array([_signature(s) if len(s) else None for s in shingle_sets(texts)], pa.int64())
                yield pa.RecordBatch.from_arrays([names, texts.cast(pa.string())], ["set_id", "text"])

    return docs.mapInArrow(whole, "set_id long, text string").filter("set_id is not null").dropDuplicates(["set_id"])


@dataclass(frozen=True)
class Sets:
    """The documents, and for each set (table known) its size n, its sketch and the key of a document that has it."""

    docs: DataFrame
    known: DataFrame

    def possible(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that can link by their sizes and sketches."""
        x, y = (self.known.select(F.col("set_id").alias(c), *[F.col(k).alias(f"{k}_{side}") for k in ("n", "sketch")]) for c, side in ("ax", "by"))
        sizes = "100 * least(n_x, n_y) >= 80 * greatest(n_x, n_y)"
        return pairs.select("a", "b").distinct().join(x, "a").join(y, "b").filter(sizes).filter(sketches_allow_link()).select("a", "b")

    def measured(self, pairs: DataFrame) -> DataFrame:
        """Distinct pairs (a, b) with the sizes of their intersection and union; only their own texts are moved."""

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            last, own = None, None
            for batch in batches:
                both, either = [], []
                others = (s for _, texts in text_blocks([batch.select(["b", "text_b"])]) for s in shingle_sets(texts))
                for i, (a, other) in enumerate(zip(batch.column("a").to_pylist(), others)):
                    if a != last:
                        last, own = a, next(shingle_sets(batch.column("text_a").slice(i, 1)))
                    shared = len(np.intersect1d(own, other, assume_unique=True))
                    both.append(shared)
                    either.append(len(own) + len(other) - shared)
                columns = [batch.column("a"), batch.column("b"), pa.array(both, pa.int64()), pa.array(either, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "both", "either"])

        pairs = store(pairs.select("a", "b").distinct(), "set-pairs")
        ends = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
        texts = set_texts(self.docs, self.known.join(ends, "set_id").select("key"))
        a, b = (texts.select(F.col("set_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
        whole = pairs.join(b, "b").join(a, "a").select("a", "b", "text_a", "text_b")
        return whole.mapInArrow(compare, "a long, b long, both long, either long")


LINKED = "100 * both >= 80 * either"


def _with_groups(regions: DataFrame, links: DataFrame) -> DataFrame:
    """Members of the regions in which more than one group of linked documents is left."""
    groups = components(links)
    named = regions.join(groups, regions["set_id"] == groups["node"], "left").select(
        *regions.columns, F.coalesce("component", "set_id").alias("group")
    )
    open_ = named.groupBy("region").agg(F.min("group").alias("_a"), F.max("group").alias("_b"), F.count("*").alias("members"))
    return named.join(open_.filter("_a != _b").select("region", "members"), "region")


def link_sets(regions: DataFrame, sets: Sets) -> DataFrame:
    """Links (a, b) that join every group of similar sets; links within a group already joined may be left out.

    regions: region, set_id, n (set size), place (how many shingles of the set are rarer than the region's) and
    small (the region counts when the set is the smaller of two).
    """
    links = None
    for turn in range(ROUNDS):
        pivots = regions.groupBy("region").agg(F.min_by("set_id", F.struct("place", "set_id")).alias("pivot"))
        around = regions.join(pivots, "region")
        near = around.filter("set_id != pivot").select(F.col("pivot").alias("a"), F.col("set_id").alias("b"))
        known = store(sets.measured(sets.possible(near)), "pivot-distances")
        close = known.filter(LINKED).select("a", "b")
        links = store(close if links is None else links.union(close), "similar-sets")
        left = store(_with_groups(regions, links), "open-regions")
        last = turn == ROUNDS - 1
        direct = left if last else left.filter(F.col("members") <= SMALL_REGION)
        direct = direct.join(sets.known.select("set_id", "sketch"), "set_id")
        x, y = (direct.select("region", *[F.col(c).alias(f"{c}_{s}") for c in ("set_id", "n", "small", "group", "sketch")]) for s in "xy")
        pairs = x.join(y, "region").filter(
            "small_x and group_x != group_y and 100 * n_x >= 80 * n_y and (n_x < n_y or n_x = n_y and set_id_x < set_id_y)"
        ).filter(sketches_allow_link())
        found = sets.measured(pairs.select(F.col("set_id_x").alias("a"), F.col("set_id_y").alias("b"))).filter(LINKED)
        links = store(links.union(found.select("a", "b")), "similar-sets")
        large = left.filter(F.col("members") > SMALL_REGION)
        if last or large.isEmpty():
            return links
        # Two sets that link are in the same ring around the pivot or in neighbouring ones.
        ring = F.expr("int(5 * (either - both) div either)")
        placed = large.join(pivots, "region")
        others = placed.filter("set_id != pivot").select(F.col("pivot").alias("a"), F.col("set_id").alias("b")).distinct()
        distances = known.union(sets.measured(others.join(known, ["a", "b"], "left_anti")))
        ringed = placed.join(distances.select(F.col("a").alias("pivot"), F.col("b").alias("set_id"), ring.alias("ring")), ["pivot", "set_id"])
        regions = store(
            ringed.withColumn("to", F.explode(F.array("ring", F.col("ring") - 1)))
            .filter("to >= 0")
            .select(F.xxhash64("region", "to").alias("region"), "set_id", "n", "place", "small"),
            "ring-regions",
        )
    return links


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable over links.

    NULL and wordless texts have no shingles and link with nothing. Rows that
    share a doc_id are told apart by their texts; a row without doc_id takes
    part only where a document with an id has the same shingles.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_of().alias("text"))
    signed = store(signed_sets(texts, shingle_counts(texts)), "shingle-sets")
    regions = store(shared_regions(signed), "open-regions")
    first = F.min_by(F.struct(F.col("n_shingles").alias("n"), "sketch", F.col("doc_id").alias("key")), "doc_id")
    met = signed.join(regions.select("set_id").distinct(), "set_id").groupBy("set_id").agg(first.alias("first"))
    sets = Sets(texts, store(met.select("set_id", "first.*"), "known-sets"))
    groups = components(link_sets(regions, sets)).withColumnRenamed("node", "set_id")
    named = store(
        signed.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left").withColumn("_group", F.coalesce("component", "set_id")),
        "grouped-documents",
    )
    least = named.filter("_group is not null").groupBy("_group").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "_group", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_representatives(docs: DataFrame) -> DataFrame:
    """One row of each group of near copies: the one with the smallest doc_id, rows without one coming last.

    Rows are told apart by a number of their own, so repeated rows and copies
    without a doc_id go, and a text of its own stays whatever its doc_id.
    Wordless texts are no copies of each other and stay.
    """
    stored = store(wrap(docs).withColumn("at", F.monotonically_increasing_id()), "numbered-documents")
    # The upper bits of at are the partition; dense numbers keep the filter of wanted texts selective.
    parts = stored.agg(F.coalesce(F.max(F.shiftright("at", 33)), F.lit(0)) + 1).first()[0]
    number = F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) * parts + F.shiftright("at", 33)
    numbered = stored.select("row", number.alias("number"))
    groups = near_copy_groups(numbered.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text")))
    ids = numbered.select("number", F.col("row.doc_id").alias("id"))
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "number")
    kept = groups.join(ids, groups["doc_id"] == ids["number"]).groupBy("component_id").agg(F.min(order).alias("first"))
    rows = numbered.join(kept.select("first.number").hint("shuffle_hash"), "number", "left_semi")
    return unwrap(rows, docs.columns)
