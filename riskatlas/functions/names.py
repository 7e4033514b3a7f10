"""Name cleaning as native Spark column expressions.

Region, unit and category labels arrive in many spellings. These helpers turn
a raw column into its cleaned form with built-in functions only, so the work
stays inside whole-stage code generation and runs wherever the rows are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered region alias rules: the first rule with a needle contained in the
# tidied, upper-cased name wins and gives the cleaned region name.
REGION_ALIASES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("DELHI",), "Delhi"),
    (("A & N",), "A & N Islands"),
    (("D & N",), "D & N Haveli"),
    (("DAMAN",), "Daman & Diu"),
    (("JAMMU",), "Jammu and Kashmir"),
    (("ODISHA", "ORISSA"), "Orissa"),
    (("UTTARAKHAND", "UTTARANCHAL"), "Uttaranchal"),
)

# Ordered unit folding rules: railway police and the special units.
UNIT_ALIASES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("GRP", "RLY"), "G.R.P. (RAILWAY)"),
    (("CAW",), "C.A.W."),
    (("EOW",), "E.O.W."),
    (("STF",), "S.T.F."),
)

# Characters removed around names and labels: every character Python's
# str.isspace() treats as white space (Unicode White_Space plus U+001C-U+001F).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (tabs, no-break spaces, ...)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or only white space."""
    c = _col(c)
    return c.isNull() | (strip_space(c) == "")


def title_case(c: Column | str) -> Column:
    """Title case: a letter at the start or after a non-letter is upper-case, others lower.

    Spark's initcap only treats spaces as word breaks, so the text is cut into
    runs of letters and non-letters and each letter run is capitalised.
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.array_join(fixed, "")


def _bind(value: Column, body) -> Column:
    """Evaluate value once per row and pass it to body, which may use it many times."""
    return F.transform(F.array(value), body).getItem(0)


def _first_rule(tidy: Column, rules: Sequence[tuple[Sequence[str], str]], fallback) -> Column:
    """Result of the first rule with a needle contained in tidy, else fallback(tidy).

    tidy is computed once per row; the needles, in rule order, are filtered by
    containment and the first hit picks the result.
    """
    needles = [n for ns, _ in rules for n in ns]
    results = {n: r for ns, r in rules for n in ns}
    needle_array = F.array(*[F.lit(n) for n in needles])
    lookup = F.create_map(*[x for n in needles for x in (F.lit(n), F.lit(results[n]))])

    def body(t: Column) -> Column:
        first_hit = F.try_element_at(F.filter(needle_array, lambda n: F.contains(t, n)), F.lit(1))
        return F.coalesce(F.try_element_at(lookup, first_hit), fallback(t))

    return _bind(tidy, body)


def canonical_region(
    c: Column | str,
    rules: Sequence[tuple[Sequence[str], str]] = REGION_ALIASES,
) -> Column:
    """Clean a raw region name.

    Upper-case, space out every '&', replace each pair of spaces by one in a
    single left-to-right pass, strip, then apply the ordered alias rules or
    fall back to title case. NULL and empty text give ''.
    """
    raw = F.coalesce(_col(c), F.lit(""))
    tidy = strip_space(F.replace(F.replace(F.upper(raw), F.lit("&"), F.lit(" & ")), F.lit("  "), F.lit(" ")))
    return _first_rule(tidy, rules, title_case)


def canonical_unit(
    c: Column | str,
    rules: Sequence[tuple[Sequence[str], str]] = UNIT_ALIASES,
) -> Column:
    """Clean a raw unit name.

    Upper-case, delete every '.', turn every '-' into a space and strip; inner
    spaces stay. Railway and special units fold together by ordered rules.
    NULL and empty text give ''.
    """
    raw = F.coalesce(_col(c), F.lit(""))
    tidy = strip_space(F.translate(F.upper(raw), "-.", " "))
    return _first_rule(tidy, rules, lambda t: t)


def canonical_category(c: Column | str) -> Column:
    """Upper-case a category label and strip surrounding white space."""
    return strip_space(F.upper(_col(c)))
