"""Quality rules learned as an ordered list of threshold conjunctions.

Text statistics are computed with built-in functions and compared with a
labelled set. Sequential covering learns one rule at a time: conditions are
added while they raise the share of bad documents, the last ones are dropped
again when a held-back part of the labels does not support them, and what the
rule covers is set aside before the next one. The result is a Spark CASE
expression that people can read and change.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.common import SPACE, WORD, bind, store, text_of

REPEAT_WINDOW = 5
BINS = 32
LEARNED_FROM = 30_000


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a five-word window that occurs twice or more in the text."""

    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - REPEAT_WINDOW)
        return F.array_sort(
            F.transform(
                starts, lambda i: F.struct(F.xxhash64(*[F.get(h, i + k) for k in range(REPEAT_WINDOW)]).alias("w"), i.alias("at"))
            )
        )

    def covered(s: Column) -> Column:
        twice = F.filter(s, lambda x, i: F.get(s, i - 1)["w"].eqNullSafe(x["w"]) | F.get(s, i + 1)["w"].eqNullSafe(x["w"]))
        starts = F.array_sort(F.transform(twice, lambda x: x["at"]))
        state = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            starts,
            state,
            lambda a, at: F.struct(
                (a["n"] + at + REPEAT_WINDOW - F.greatest(at, a["end"])).alias("n"), (at + REPEAT_WINDOW).alias("end")
            ),
            lambda a: a["n"],
        )

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    counted = bind(hashed, lambda h: F.when(F.size(h) > REPEAT_WINDOW, bind(windows(h), covered)))
    return F.coalesce(counted, F.lit(0).cast("long"))


def statistics_of(text: Column) -> dict[str, Column]:
    """Counts of words, characters, symbols, lines and repeats of a whole text."""
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    lines = F.filter(F.split(text, "\n", -1), lambda l: F.rlike(l, F.lit(WORD)))
    return {
        "n_words": count(WORD),
        "word_chars": F.char_length(text) - count(SPACE),
        "n_symbols": count(r"[#*$%&|<>]"),
        "n_dup_lines": bind(lines, lambda l: F.size(l) - F.size(F.array_distinct(l))).cast("long"),
        "n_repeat_words": repeated_window_words(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))),
        "n_lines": bind(lines, F.size).cast("long"),
        "n_upper": count(r"\p{Lu}"),
        "n_marks": count(r"[!?]"),
    }


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each document; NULL text has none of anything."""
    return docs.select("doc_id", *[v.alias(k) for k, v in statistics_of(text_of()).items()])


Get = Callable[[str], Column]


def _ratio(a: str, b: str) -> Callable[[Get], Column]:
    return lambda get: get(a) / F.greatest(get(b), F.lit(1))


# What the learned conditions may test, given a way to get a statistic by name.
FEATURES: dict[str, Callable[[Get], Column]] = {
    "word_length": _ratio("word_chars", "n_words"),
    "symbols_per_word": _ratio("n_symbols", "n_words"),
    "repeated_line_share": _ratio("n_dup_lines", "n_lines"),
    "repeated_word_share": _ratio("n_repeat_words", "n_words"),
    "words_per_line": _ratio("n_words", "n_lines"),
    "upper_share": _ratio("n_upper", "word_chars"),
    "marks_per_word": _ratio("n_marks", "n_words"),
    "word_count": lambda get: get("n_words").cast("double"),
}


def fails_base_rule(get: Get = F.col) -> Column:
    """Fewer than ten words, or more than a fifth of them in repeated five-word windows."""
    return (get("n_words") < 10) | (100 * get("n_repeat_words") > 20 * get("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    cut: float

    def column(self, get: Get = F.col) -> Column:
        value = FEATURES[self.feature](get)
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.cut:.6g}"


Rule = tuple[Condition, ...]


def rule_column(rule: Rule, get: Get = F.col) -> Column:
    return reduce(lambda a, b: a & b, [c.column(get) for c in rule])


def keeps(rules: list[Rule], get: Get = F.col) -> Column:
    """The ordered rules as one conditional expression: false where the first match rejects, else true."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(rule_column(rule, get), F.lit(False))
    return verdict.otherwise(F.lit(True)) if rules else F.lit(True)


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition, int] | None:
    """The single condition with the highest information gain for bad documents, and how many good ones it leaves."""
    def bin_of(feature: str) -> Column:
        value = FEATURES[feature](F.col)
        return F.size(F.filter(F.array(*map(F.lit, cuts[feature])), lambda cut: cut < value))

    bins = F.array(*[F.struct(F.lit(f).alias("f"), bin_of(f).alias("b")) for f in cuts])
    counts = (
        rows.select("bad", F.explode(bins).alias("x"))
        .groupBy("x.f", "x.b")
        .agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good"))
        .collect()
    )
    best, best_gain = None, 0.0
    for f, feature_cuts in cuts.items():
        of = {r["b"]: (r["bad"], r["good"]) for r in counts if r["f"] == f}
        bad, good = sum(v[0] for v in of.values()), sum(v[1] for v in of.values())
        if not bad or not good:
            continue
        start = math.log2(bad / (bad + good))
        low_bad = low_good = 0
        for b, cut in enumerate(feature_cuts):
            low_bad, low_good = low_bad + of.get(b, (0, 0))[0], low_good + of.get(b, (0, 0))[1]
            for above, p, n in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                if p and (gain := p * (math.log2(p / (p + n)) - start)) > best_gain:
                    best, best_gain = (Condition(f, above, cut), n), gain
    return best


def learn_rules(
    statistics: DataFrame,
    labels: DataFrame,
    min_precision: float = 0.9,
    min_covered: int = 5,
    max_rules: int = 12,
    max_conditions: int = 4,
) -> list[Rule]:
    """Learn rules that reject bad documents from labels (doc_id, quality: 1 good, 0 bad).

    A third of the labelled documents is held back for pruning; a rule enters
    the list only when at least min_precision of what it rejects there is bad.
    Rows without a label or id are not used; of several labels of a document
    the lowest counts. Without labels of both kinds there are no rules.
    """
    graded = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg((1 - F.min("quality")).alias("bad"))
    rows = store(
        statistics.join(graded, "doc_id").withColumn("held_back", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0), "labelled-statistics"
    )
    steps = [i / BINS for i in range(1, BINS)]
    quantiles = rows.agg(*[F.percentile_approx(v(F.col), steps, 1000).alias(f) for f, v in FEATURES.items()]).first()
    cuts = {f: sorted(set(quantiles[f] or [])) for f in FEATURES}
    cuts = {f: c for f, c in cuts.items() if c}
    rules: list[Rule] = []
    while cuts and len(rules) < max_rules:
        left = rows.filter(keeps(rules))
        rule: Rule = ()
        grown = left.filter(~F.col("held_back"))
        while len(rule) < max_conditions and (found := _best_condition(grown, cuts)):
            rule += (found[0],)
            grown = grown.filter(found[0].column())
            if not found[1]:
                break
        if not rule:
            break
        prefixes = [rule[: k + 1] for k in range(len(rule))]
        tests = [F.sum(F.when(rule_column(p), v)) for p in prefixes for v in (F.col("bad"), F.lit(1))]
        seen = [int(v or 0) for v in left.filter("held_back").agg(*tests).first()]
        scored = [((bad + 1) / (n + 2), bad, -k) for k, (bad, n) in enumerate(zip(seen[::2], seen[1::2]))]
        _, bad, shorter = max(scored)
        n = seen[1 - 2 * shorter]
        if n < min_covered or bad < min_precision * n:
            break
        rules.append(prefixes[-shorter])
    return rules


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics of each document with base_failed and kept.

    What passes the base rule is judged by the list learned from labels.
    """
    statistics = store(text_statistics(docs), "text-statistics")
    rules = learn_rules(statistics, labels)
    return statistics.withColumn("base_failed", fails_base_rule()).withColumn("kept", ~fails_base_rule() & keeps(rules))


def keep_good(docs: DataFrame, labels: DataFrame, learned_from: int = LEARNED_FROM) -> DataFrame:
    """The documents that both the base rule and the learned rules keep, unchanged.

    Rules are learned from learned_from labelled documents at most, picked by
    a hash of their ids, so only these need statistics beforehand and their
    ids are few enough to send to every task. The verdict is computed where
    the text is read, so texts are not shuffled. Repeated rows are judged
    alike; an empty table stays empty.
    """
    graded = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    picked = store(graded.orderBy(F.xxhash64("doc_id"), "doc_id").limit(learned_from), "learning-labels")
    learning = docs.select("doc_id", "text").join(F.broadcast(picked.select("doc_id")), "doc_id", "left_semi")
    rules = learn_rules(text_statistics(learning), picked)
    statistics = F.struct(*[v.alias(k) for k, v in statistics_of(text_of()).items()])
    return docs.filter(bind(statistics, lambda s: ~fails_base_rule(s.getField) & keeps(rules, s.getField)))
