"""Remove passages that repeat an earlier document, found by windows of three lines.

Texts are cut into lines: at line breaks, and before words that begin with
one of a few letters. Such cuts depend on the words alone, so a passage is cut
alike wherever it stands, also in the middle of a sentence. Every three
consecutive lines form a window, hashed into one number. A window seen before,
in a document with a smaller id or further up in the same one, is a repeat;
the lines under overlapping repeats are merged, and a run of them goes if it
is long enough to be a passage. The first place of a passage stays. Windows
are counted map-side and the repeated ones written as a table, so that Spark
can split the join where one passage fills much of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.common import ASCII_SPACE, WORD, bind, store, text_of, unwrap, wrap

# After a line break, and before words that begin with a letter which starts about one word in five in several languages.
LINE_ENDS = r"(?<=[\n\x20])(?:(?<=\n)|(?=[a-d]))"
WINDOW = 3


def split_lines(text: Column) -> Column:
    """The pieces of a text; joined together they give the text again."""
    return F.split(text, LINE_ENDS, -1)


def _filled(pieces: Column) -> Column:
    """Indexes of the pieces that hold more than white space."""
    indexes = F.sequence(F.lit(0), F.size(pieces) - 1)
    return F.filter(indexes, lambda i: F.btrim(F.get(pieces, i), F.lit(ASCII_SPACE)) != "")


def _windows(pieces: Column) -> Column:
    """The hashes of a text's windows, in the order of their first lines."""
    lines = F.filter(F.transform(pieces, lambda x: F.btrim(x, F.lit(ASCII_SPACE))), lambda x: x != "")

    def windows(h: Column) -> Column:
        each = F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)]))
        return F.slice(each, F.lit(1), F.greatest(F.size(h) - WINDOW + 1, F.lit(0)))

    return bind(F.transform(lines, lambda x: F.xxhash64(x)), windows)


def _covered(found: Column) -> Column:
    """Sorted numbers of the lines under repeats, from a document's shared windows (w, at, later); w is NULL in later ones."""
    repeats = lambda s: F.filter(s, lambda x, i: x["later"] | F.coalesce(F.get(s, i - 1)["w"] == x["w"], F.lit(False)))
    lines = lambda s: F.flatten(F.transform(repeats(s), lambda x: F.sequence(x["at"], x["at"] + WINDOW - 1)))
    return F.array_sort(F.array_distinct(bind(F.array_sort(found), lines)))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, text checksum and the sorted numbers of the lines that repeat earlier ones, per affected document."""
    windows = store(
        docs.select("doc_id", F.crc32(text_of()).alias("text_crc"), F.posexplode(_windows(split_lines(text_of()))).alias("at", "w")),
        "line-windows",
    )
    counts = windows.groupBy("w").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    repeated = store(counts.filter("n > 1").select("w", "first"), "repeated-windows")
    later = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    joined = windows.join(repeated, "w").withColumn("later", later)
    shared = joined.select("doc_id", "text_crc", F.struct(F.when(~F.col("later"), F.col("w")).alias("w"), "at", "later").alias("x"))
    covered = shared.groupBy("doc_id", "text_crc").agg(_covered(F.collect_set("x")).alias("covered"))
    return covered.filter(F.size("covered") > 0)


def _passages(pieces: Column, filled: Column, covered: Column, min_words: int) -> Column:
    """Indexes of the pieces in runs of covered lines that hold min_words words or reach over three lines of text."""
    starts = F.filter(covered, lambda x, i: (i == 0) | (F.get(covered, i - 1) != x - 1))
    ends = F.filter(covered, lambda x, i: (i == F.size(covered) - 1) | (F.get(covered, i + 1) != x + 1))
    runs = F.zip_with(starts, ends, lambda a, b: F.slice(filled, a + 1, b - a + 1))
    text = lambda run: F.array_join(F.transform(run, lambda i: F.get(pieces, i)), "")
    long = lambda t: (F.regexp_count(t, F.lit(WORD)) >= min_words) | (F.regexp_count(t, F.lit("\n")) >= WINDOW - 1)
    return F.flatten(F.filter(runs, lambda run: bind(text(run), long)))


def _cleaned(docs: DataFrame, min_words: int) -> DataFrame:
    """Each row beside its cleaned text and the number of lines taken out; NULL where nothing repeats."""
    covered = repeated_lines(docs)
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.crc32(F.coalesce("row.text", F.lit(""))) == F.col("text_crc"))

    def clean(pieces: Column) -> Column:
        gone = bind(_filled(pieces), lambda f: bind(F.col("covered"), lambda c: _passages(pieces, f, c, min_words)))
        kept = lambda g: F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), g)
        left = lambda g: F.array_join(F.transform(kept(g), lambda i: F.get(pieces, i)), "")
        return bind(gone, lambda g: F.struct(left(g).alias("text"), F.size(g).alias("n")))

    cleaned = F.when(F.col("covered").isNotNull(), bind(split_lines(F.coalesce("row.text", F.lit(""))), clean))
    return wrap(docs).join(covered.hint("shuffle_hash"), same, "left").select("row", cleaned.alias("new"))


def dedup_lines(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """The documents with repeated passages removed from text, plus n_removed, the number of lines taken out.

    Repeats of fewer than min_words words stay, unless they reach over three
    lines of text. Texts with fewer than three lines, NULL and empty texts
    stay as they are. Rows that share a doc_id do not remove each other's
    lines, and rows without a doc_id lose only what they repeat themselves.
    Text without repeats comes back unchanged, character for character; an
    empty table gives an empty one.
    """
    text = F.coalesce("new.text", "row.text")
    return unwrap(_cleaned(docs, min_words), docs.columns, text=text, n_removed=F.coalesce("new.n", F.lit(0)))


def keep_own_text(docs: DataFrame, min_words: int = 20, min_share: float = 0.2) -> DataFrame:
    """The documents as dedup_lines cleans them, in their own columns, without those that are hardly more than repeats.

    A document goes if passages were taken out of it and less than min_share
    of its characters are left: the rest of a lightly edited copy is scraps
    around the edits. Documents without repeats always stay. A column n_chars
    follows the new text.
    """
    left = F.char_length(F.btrim("new.text", F.lit(ASCII_SPACE)))
    stays = F.coalesce(F.col("new.n") == 0, F.lit(True)) | ((left > 0) & (left >= min_share * F.char_length("row.text")))
    text = F.coalesce("new.text", "row.text")
    new = {"text": text} | ({"n_chars": F.char_length(text).cast("long")} if "n_chars" in docs.columns else {})
    return unwrap(_cleaned(docs, min_words).filter(stays), docs.columns, **new)
