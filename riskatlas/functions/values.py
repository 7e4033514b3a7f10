"""Typing, key and scoring expressions shared by the jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskatlas import profile
from riskatlas.functions.names import strip_space


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_int(c: Column | str, type_name: str = "bigint") -> Column:
    """Type a text cell: one or more ASCII digits after stripping is that integer, else NULL.

    Empty text, 'NA', '-', numbers with separators and values too large for the
    type all give NULL rather than an error.
    """
    s = strip_space(_col(c))
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast(type_name))


def split_key(key: Column | str, sep: str = "|") -> tuple[Column, Column]:
    """Split a composite 'Region|Unit' key at its first separator only.

    Returns (region, unit). A key without the separator gives region = key and
    unit NULL; further separators stay inside the unit.
    """
    k = _col(key)
    pos = F.instr(k, sep)
    region = F.when(pos > 0, F.substring(k, F.lit(1), pos - 1)).otherwise(k)
    unit = F.when(pos > 0, F.substring(k, pos + len(sep), F.lit(1 << 30)))
    return region, unit


def join_key(region: Column | str, unit: Column | str, sep: str = "|") -> Column:
    """Build the composite key; NULL when either part is NULL."""
    return F.concat(_col(region), F.lit(sep), _col(unit))


def tier_score(level: Column | str, scores: Mapping[str, int] = profile.TIER_SCORES) -> Column:
    """Numeric score of an exact tier label; anything else, NULL included, scores 0."""
    lv = _col(level)
    expr = None
    for label, score in scores.items():
        cond = lv == F.lit(label)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return F.coalesce(expr, F.lit(0)).cast("int")


def volume_band(
    total: Column | str,
    high: int = profile.HIGH_VOLUME,
    medium: int = profile.MEDIUM_VOLUME,
) -> Column:
    """'high' above the high bound, 'medium' above the medium bound, else 'low' (strict)."""
    t = _col(total)
    return F.when(t > high, "high").when(t > medium, "medium").otherwise("low")


def null_safe_sum(cols: Sequence[Column | str]) -> Column:
    """Row-wise sum of columns with NULL counting as 0."""
    out = None
    for c in cols:
        term = F.coalesce(_col(c), F.lit(0))
        out = term if out is None else out + term
    return out
