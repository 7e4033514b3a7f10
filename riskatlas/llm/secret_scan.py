"""Find credentials in texts: by known forms, and by tests for randomness.

Known forms are assignments to names like password or api_key, access key ids
and long hexadecimal strings. Other keys are found among long unbroken
strings by a battery of tests, each for the string's own encoding: random
strings use their alphabet evenly (chi-squared), change between letters and
digits as often as chance has it (runs), and do not follow on from one
character to the next (serial correlation). Ordinary names and words rarely
change their kind of character; the chance that one changes as often as the
string does falls with length, and that chance decides, with the false
discovery rate held over all strings tested.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.common import bind, store, text_of


@dataclass(frozen=True)
class Kind:
    """A known form: what to find, and what a match must also be like to count."""

    name: str
    pattern: str
    must_match: str


NAMED_VALUE = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
KINDS = (
    Kind("assign", NAMED_VALUE + "[A-Za-z0-9+/_.=-]+", f"^{NAMED_VALUE}[A-Za-z0-9+/_.=-]{{6,}}$"),
    Kind("access", "AKIA[A-Z0-9]+", "^.{20,}$"),
    Kind("hex", "[0-9a-f]+", "^.{24,}$"),
)
# Whether a text can hold a match of each kind at all; cheaper than finding its matches.
HINTS = {"assign": NAMED_VALUE, "access": "AKIA[A-Z0-9]{16}", "hex": "[0-9a-f]{24}"}

# Unbroken strings to test: 20 characters or more with a digit and a letter among them.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}+"
)
DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = (
    ("^[0-9a-f]+$", DIGITS + LOWER[:6]),
    ("^[0-9A-F]+$", DIGITS + LOWER[:6].upper()),
    ("^[A-Z2-7]+=*$", LOWER.upper() + "234567"),
    ("^[0-9a-z]+$", DIGITS + LOWER),
    ("^[0-9A-Z]+$", DIGITS + LOWER.upper()),
    ("", DIGITS + LOWER + LOWER.upper() + "+/"),
)
RUN = "[A-Z]+|[a-z]+|[0-9]+|[^A-Za-z0-9]+"

SPAN = "array<struct<kind:string,start:int,end:int>>"


def matches(text: Column, kind: Kind) -> Column:
    """Spans of the leftmost non-overlapping matches, in characters, end exclusive.

    Splitting at the pattern gives the text between matches; lengths add up to places.
    """

    def spans(found: Column) -> Column:
        gaps = F.split(text, kind.pattern, -1)
        zipped = F.arrays_zip(F.transform(gaps, F.char_length).alias("gap"), found.alias("match"))
        state = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

        def step(a: Column, x: Column) -> Column:
            start = a["at"] + x["gap"]
            end = start + F.char_length(x["match"])
            span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"))
            counts = F.coalesce(F.rlike(x["match"], F.lit(kind.must_match)), F.lit(False))
            return F.struct(
                end.alias("at"), F.when(counts, F.array_append(a["spans"], span)).otherwise(a["spans"]).cast(SPAN).alias("spans")
            )

        return F.aggregate(zipped, state, step, lambda a: a["spans"])

    return bind(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), spans)


def known_spans(text: Column) -> Column:
    """All spans of the known forms, by start and then in the order of KINDS."""
    none = F.array().cast(SPAN)
    each = [F.when(F.rlike(text, F.lit(HINTS[k.name])), matches(text, k)).otherwise(none) for k in KINDS]
    return F.array_sort(F.concat(*each), _by_start)


def _by_start(a: Column, b: Column) -> Column:
    order = F.array(*[F.lit(k.name) for k in KINDS], F.lit("random"))
    place = lambda x: x["start"].cast("long") * 8 + F.array_position(order, x["kind"])
    return F.signum(place(a) - place(b)).cast("int")


def randomness(value: Column, alphabet: Column) -> dict[str, Column]:
    """The three test statistics: each about standard normal for a random string, but for changes, which are counted."""
    n, size = F.char_length(value), F.char_length(alphabet)
    symbols = F.filter(F.split(alphabet, ""), lambda c: c != "")
    squares = F.aggregate(
        symbols,
        F.lit(0).cast("long"),
        lambda a, c: a + F.pow(n - F.char_length(F.replace(value, c, F.lit(""))), F.lit(2)).cast("long"),
    )
    uneven = (size * squares / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
    codes = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.instr(alphabet, c).cast("double"))

    def serial(x: Column) -> Column:
        mean = F.aggregate(x, F.lit(0.0), lambda a, v: a + v) / n
        around = F.transform(x, lambda v: v - mean)

        def correlation(y: Column) -> Column:
            total = F.aggregate(y, F.lit(0.0), lambda a, v: a + v * v)
            next_to = F.aggregate(
                F.zip_with(F.slice(y, F.lit(1), n - 1), F.slice(y, F.lit(2), n - 1), lambda a, b: a * b),
                F.lit(0.0),
                lambda a, v: a + v,
            )
            return F.when(total > 0, next_to / total * F.sqrt(n)).otherwise(F.lit(math.inf))

        return bind(around, correlation)

    return {"uneven": uneven, "serial": bind(codes, serial), "changes": F.regexp_count(value, F.lit(RUN)) - 1}


def chance_if_ordinary(n: Column, changes: Column, rate: float) -> Column:
    """Log10 of a bound on the chance that an ordinary string of n characters changes kind so often."""
    share = changes / (n - 1)
    term = lambda p, q: F.when(p > 0, p * F.log(p / q)).otherwise(0.0)
    bound = -(n - 1) * (term(share, F.lit(rate)) + term(1 - share, F.lit(1 - rate))) / math.log(10)
    return F.when(share > rate, bound).otherwise(0.0)


def scan_secrets(docs: DataFrame, false_discovery: float = 0.001, ordinary_changes: float = 0.12, limit: float = 4.0) -> DataFrame:
    """doc_id, base (spans of known forms) and spans (these and the random strings outside them) of each text.

    limit is how far, in standard deviations, a string may stray from random
    in the first and third test. False discoveries are controlled by step-up
    over a histogram of all tested strings' chances, in tenths of powers of
    ten rounded up, so only the histogram is gathered. NULL and empty texts
    have no spans; repeated rows get equal results.
    """
    text = text_of()
    candidate = Kind("random", CANDIDATE, "^.")
    none = F.array().cast(SPAN)
    found = F.when(F.rlike(text, F.lit(CANDIDATE)), matches(text, candidate)).otherwise(none)

    def tested(span: Column) -> Column:
        value = F.substring(text, span["start"] + 1, span["end"] - span["start"])

        def tests(v: Column) -> Column:
            alphabet = F
            for pattern, letters in ENCODINGS[:-1]:
                alphabet = alphabet.when(F.rlike(v, F.lit(pattern)), F.lit(letters))
            return bind(alphabet.otherwise(F.lit(ENCODINGS[-1][1])), lambda a: judged(v, a))

        def judged(v: Column, alphabet: Column) -> Column:
            t = randomness(v, alphabet)
            random = (t["uneven"] < limit) & (F.abs(t["serial"]) < limit)
            return F.when(random, chance_if_ordinary(F.char_length(v), t["changes"], ordinary_changes)).otherwise(0.0)

        return F.struct(span.alias("span"), F.ceil(bind(value, tests) * 10).cast("int").alias("chance"))

    outside = lambda base: F.filter(found, lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    spans = store(
        docs.select("doc_id", bind(known_spans(text), lambda b: F.struct(b.alias("base"), F.transform(outside(b), tested).alias("tested"))).alias("x"))
        .select("doc_id", "x.*"),
        "secret-spans",
    )
    histogram = spans.select(F.explode("tested.chance").alias("chance")).groupBy("chance").count().orderBy("chance").collect()
    total, seen, cutoff = sum(r["count"] for r in histogram), 0, -math.inf
    for r in histogram:
        seen += r["count"]
        if r["chance"] / 10 <= math.log10(false_discovery * seen / total):
            cutoff = r["chance"]
    random = F.transform(F.filter("tested", lambda t: t["chance"] <= cutoff), lambda t: t["span"])
    return spans.select("doc_id", "base", F.array_sort(F.concat("base", random), _by_start).alias("spans"))


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
