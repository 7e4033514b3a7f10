"""Upkeep jobs on small tables written for the test, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from riskatlas.operators import audits


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def one_slip(a, b):
    """Whether one added, left out, replaced or swapped character turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) == len(a) + 1:
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    differ = [i for i, (x, y) in enumerate(zip(a, b)) if x != y]
    swapped = len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
    return len(a) == len(b) and (len(differ) == 1 or swapped)


def test_every_pair_one_slip_apart_appears_once(spark):
    """Short names over three letters, so that slips of every kind and repeated letters abound."""
    rng = random.Random(3)
    names = {"".join(rng.choice("AB\U0001f600") for _ in range(rng.randrange(0, 6))) for _ in range(150)}
    units = [(r, n, len(n)) for r in ("Goa", "") for n in names]
    got = rows(audits.one_slip_apart(spark.createDataFrame(units, "region string, unit string, total long")))
    pairs = [(a, b) for a, b in itertools.product(names, names) if a.encode() < b.encode() and one_slip(a, b)]
    assert got == sorted((r, a, b, len(a), len(b)) for r in ("Goa", "") for a, b in pairs)


def test_other_regions_and_two_slips_do_not_pair(spark):
    units = [("Goa", "PORT", 5), ("Goa", "PROT", 1), ("Kerala", "PORTS", 2), ("Goa", "PRO T", 3), ("Goa", "PORT  A", 3)]
    got = rows(audits.one_slip_apart(spark.createDataFrame(units, "region string, unit string, total long")))
    assert got == [("Goa", "PORT", "PROT", 5, 1), ("Goa", "PRO T", "PROT", 3, 1)]


def test_missing_returns(spark):
    """Two spellings of one port fill each other's gaps; copies, subtotals and rows without a year change nothing."""
    reports = [
        ("GOA", "Port", 2001), ("GOA", "Port", 2001), ("goa", "PORT ", 2003), ("GOA", "Port", 2007), ("GOA", "Port", None),
        ("GOA", "Port TOTAL", 2005), ("GOA", None, 2005), ("GOA", "Hill", 2001), ("GOA", "Hill", 2002), ("GOA", "Lake", 2009),
    ]
    got = rows(audits.missing_returns(spark.createDataFrame(reports, "state_ut string, district string, year int")))
    assert got == [("Goa", "PORT", 2002, 2002), ("Goa", "PORT", 2004, 2006)]


def test_tier_history(spark):
    """A missing export, a NULL level, a key written twice and two keys of one unit."""
    times = [dt.datetime(2012, m, 1) for m in range(1, 6)]
    entries = [
        (1, times[0], "Goa|Port", "Low Risk"), (2, times[0], "Goa|Port", "High Risk"), (3, times[0], "no key", "Low Risk"),
        (4, times[1], "Goa|PORT", "Low Risk"), (5, times[1], "Goa|Port", "High Risk"), (6, times[1], "Goa|PORT", "Low Risk"),
        (7, times[3], "Goa|Port", None), (8, times[4], "Goa|Port", None), (9, times[2], "Goa|Hill|East", "low risk"),
    ]
    schema = "entry_id long, exported_at timestamp, profile_key string, risk_level string"
    got = {r.unit: r for r in audits.tier_history(spark.createDataFrame(entries, schema)).collect()}
    assert set(got) == {"PORT", "HILL|EAST"}
    assert got["PORT"].exports == [times[0], times[1], times[3], times[4]]
    assert got["PORT"].levels == ["High Risk", "High Risk", None, None]
    assert got["PORT"].changed_at == [times[3]]
    assert got["HILL|EAST"].levels == ["low risk"] and got["HILL|EAST"].changed_at == []


def test_reconcile_subtotals(spark):
    lines = [
        ("GOA", "Port", 2001, 5), ("GOA", "Port", 2001, 5), ("Goa ", "Hill", 2001, None), ("GOA", "TOTAL", 2001, 12),
        ("GOA", "Zz total", 2001, 10), ("goa", "TOTAL", 2001, 12), ("GOA", "TOTAL", 2002, 3), ("GOA", "Port", 2003, 9),
    ]
    typed = spark.createDataFrame(lines, "state_ut string, district string, year int, theft long")
    assert rows(audits.reconcile_subtotals(typed, ["theft"])) == [
        ("Goa", 2001, "theft", 10, 10, 1, 0), ("Goa", 2001, "theft", 12, 10, 1, 2), ("Goa", 2002, "theft", 3, 0, 0, 3),
    ]


def test_unusual_counts(spark):
    """The year typed with a digit too many stands out; a zero among small numbers does not."""
    counts = {2001: 10, 2002: 12, 2003: 110, 2004: 11, 2005: 0}
    matrix = spark.createDataFrame([("Goa", "Port", y, n) for y, n in counts.items()], "region string, unit string, year int, theft long")
    assert rows(audits.unusual_counts(matrix, categories=["THEFT"])) == [
        ("Goa", "PORT", "THEFT", 2003, 110, 11.0, 1.0), ("Goa", "PORT", "THEFT", 2005, 0, 11.0, 1.0),
    ]
