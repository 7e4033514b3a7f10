"""Ingest, quarantine, restartable batches and upkeep, against brute-force pandas versions."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from riskatlas.operators import ingest as ing
from riskatlas.operators.incremental import IncrementalIngest, MatrixUpsert
from riskatlas.operators.prepare import build_feature_matrix
from riskatlas.operators.sketches import approx_total_quantiles, approx_units_per_region, heavy_entities
from riskatlas.sources.tables import CRIME_REPORTS_SCHEMA, DISTRICT_COUNTS_SCHEMA


def made_up_reports(spark):
    """Made-up submissions over five load days with copies, blanks and bad counts."""
    rows = []
    day0 = dt.date(2010, 1, 1)
    specs = [
        ("GOA", "North", 2009, "THEFT", 5),
        ("  ", "North", 2009, "THEFT", 5),
        ("GOA", None, 2009, "THEFT", 5),
        ("GOA", "North", None, "THEFT", 5),
        ("GOA", "North", 2009, "  ", 5),
        ("GOA", "North", 2009, "THEFT", None),
        ("GOA", "North", 2009, "THEFT", -1),
        ("GOA", "ZZ TOTAL", 2009, "THEFT", 50),
        ("goa", "north", 2008, " burglary", 7),
        ("Kerala", "G.R.P. X", 2001, "AUTO THEFT", 3),
        (None, "\t", 2009, "THEFT", 1),
    ]
    rid = 100
    for k in range(5):
        for s, d, y, t, c in specs:
            rid += 1
            day = day0 + dt.timedelta(days=k)
            ts = dt.datetime.combine(day, dt.time(10, k))
            row = (rid, day, ts, s, d, y, t, c, "note" if rid % 4 == 0 else None)
            rows.append(row)
            if rid % 3 == 0:
                rows.append(row)  # resent copy
    return spark.createDataFrame(rows, CRIME_REPORTS_SCHEMA)


def brute_force(df) -> tuple[set, dict]:
    pdf = df.toPandas().drop_duplicates("report_id")

    def blank(v):
        return v is None or (isinstance(v, float) and pd.isna(v)) or str(v).strip() == ""

    clean, reasons = set(), {}
    for r in pdf.itertuples():
        if blank(r.state_ut):
            reasons[r.report_id] = "missing_state"
        elif blank(r.district):
            reasons[r.report_id] = "missing_unit"
        elif pd.isna(r.year):
            reasons[r.report_id] = "missing_year"
        elif blank(r.crime_type):
            reasons[r.report_id] = "missing_category"
        elif pd.isna(r.crime_count) or r.crime_count < 0:
            reasons[r.report_id] = "bad_count"
        else:
            clean.add(r.report_id)
    return clean, reasons


def test_ingest_matches_brute_force(spark, scratch):
    src = made_up_reports(spark)
    ing.write_outcomes(ing.classify_reports(src), f"{scratch}/out")
    clean = ing.read_outcome(spark, f"{scratch}/out", ing.CLEAN)
    quarantine = ing.read_outcome(spark, f"{scratch}/out", ing.QUARANTINE)
    want_clean, want_reasons = brute_force(src)
    assert {r["report_id"] for r in clean.collect()} == want_clean
    assert {r["report_id"]: r["reason"] for r in quarantine.collect()} == want_reasons
    assert clean.count() == len(want_clean)


def test_incremental_with_stops_and_reruns_equals_one_shot(spark, scratch):
    src = made_up_reports(spark)
    store = f"{scratch}/store"
    IncrementalIngest(spark, store).run(src, until=dt.date(2010, 1, 2))
    job = IncrementalIngest(spark, store)
    job.run(src, until=dt.date(2010, 1, 2))
    job.rerun_day(src, dt.date(2010, 1, 1))
    job.run(src, until=dt.date(2010, 1, 4))
    job.run(src)
    job.rerun_day(src, dt.date(2010, 1, 3))
    job.run(src)
    want_clean, want_reasons = brute_force(src)
    assert sorted(r["report_id"] for r in job.table("clean").collect()) == sorted(want_clean)
    assert {r["report_id"]: r["reason"] for r in job.table("quarantine").collect()} == want_reasons


def test_later_copy_adds_nothing(spark, scratch):
    src = made_up_reports(spark)
    first = src.filter("load_date = '2010-01-01'")
    late_copy = first.limit(3).withColumn("load_date", first["load_date"] + 3)
    both = first.unionByName(late_copy)
    job = IncrementalIngest(spark, f"{scratch}/store")
    job.run(both, until=dt.date(2010, 1, 1))
    job.run(both)
    n = job.table("clean").count() + job.table("quarantine").count()
    assert n == first.select("report_id").distinct().count()


def test_upsert_equals_full_build(spark, scratch):
    src = made_up_reports(spark)
    store = f"{scratch}/upsert"
    MatrixUpsert(spark, store).run(src, until=dt.date(2010, 1, 2))
    job = MatrixUpsert(spark, store)
    job.run(src, until=dt.date(2010, 1, 3))
    job.run(src)
    job.run(src)
    assert sorted(job.matrix().collect()) == sorted(build_feature_matrix(src).collect())


def test_nothing_is_lost_when_a_run_dies_before_its_commit(spark, scratch, monkeypatch):
    """The first load day has no rows for the matrix, so the resumed run writes none."""
    src = made_up_reports(spark).filter("load_date > '2010-01-01' or district like '%TOTAL'")
    upsert, ingest = MatrixUpsert(spark, f"{scratch}/m"), IncrementalIngest(spark, f"{scratch}/i", copies_share_load_day=True)

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    for job in (upsert, ingest):
        with monkeypatch.context() as died:
            died.setattr(job.store, "commit", stop)
            with pytest.raises(RuntimeError):
                job.run(src)
        job.run(src, until=dt.date(2010, 1, 1))
        job.run(src)
    assert sorted(upsert.matrix().collect()) == sorted(build_feature_matrix(src).collect())
    clean, reasons = brute_force(src)
    assert sorted(r["report_id"] for r in ingest.table("clean").collect()) == sorted(clean)
    assert sorted(r["report_id"] for r in ingest.table("quarantine").collect()) == sorted(reasons)


def test_quality_summary(spark):
    src = made_up_reports(spark)
    q = ing.quality_summary(src).first().asDict()
    pdf = src.toPandas()
    d = pdf.drop_duplicates("report_id")
    assert q["rows"] == len(pdf) and q["reports"] == len(d) and q["resent_copies"] == len(pdf) - len(d)
    assert q["null_year"] == int(d.year.isna().sum()) and q["negative_count"] == int((d.crime_count < 0).sum())
    assert q["subtotal"] == int(d.district.fillna("").str.upper().str.contains("TOTAL").sum())
    # Arrivals in January 2010 are late for 2008 and earlier: the end of 31 December 2009 has passed.
    assert q["late"] == int((d.year <= 2008).sum())


def test_wide_quarantine(spark, scratch):
    rows = [("A", "U", "2001", *["1"] * 15), ("A", None, "2001", *["1"] * 15), ("A", "U", "20l0", *["1"] * 15),
            ("A", "U", " 2002 ", *["NA"] * 15), ("A", "U", "2001", *["1"] * 15)]
    raw = spark.createDataFrame(rows, DISTRICT_COUNTS_SCHEMA)
    ing.write_wide_outcomes(ing.classify_wide_lines(raw), f"{scratch}/w")
    kept = ing.read_wide_outcome(spark, f"{scratch}/w", ing.CLEAN)
    quarantined = ing.read_wide_outcome(spark, f"{scratch}/w", ing.QUARANTINE)
    assert kept.count() == 3 and sorted(r["reason"] for r in quarantined.collect()) == ["bad_year", "missing_unit"]
    assert quarantined.filter("reason = 'bad_year'").first()["year"] == "20l0"


def test_sketch_bounds(spark):
    rows = []
    for region, n_units in [("BIHAR", 3), ("KERALA", 150)]:
        for u in range(n_units):
            rows.append((u, dt.date(2010, 1, 1), dt.datetime(2010, 1, 1), region, f"UNIT {u}", 2009, "THEFT", 1))
            rows.append((u + 10_000, dt.date(2010, 1, 1), dt.datetime(2010, 1, 1), region, f"unit-{u}", 2009, "THEFT", 1))
    src = spark.createDataFrame([(*r, None) for r in rows], CRIME_REPORTS_SCHEMA)
    got = {r["region"]: r["units_estimate"] for r in approx_units_per_region(src).collect()}
    assert got == {"Bihar": 3, "Kerala": 150}
    totals = spark.createDataFrame([("R", f"U{i}", i) for i in range(1, 1001)], "region string, unit string, total bigint")
    q = {r["p"]: r["value"] for r in approx_total_quantiles(totals).collect()}
    assert abs(q[0.5] - 500) <= 10 and abs(q[0.9] - 900) <= 10 and abs(q[0.99] - 990) <= 10
    heavy = {r["unit"] for r in heavy_entities(totals, 0.0019).collect()}
    grand = sum(range(1, 1001))
    assert heavy == {f"U{i}" for i in range(1, 1001) if i >= 0.0019 * grand}


def test_same_day_copies_option_gives_same_tables(spark, scratch):
    src = made_up_reports(spark)
    full = IncrementalIngest(spark, f"{scratch}/a")
    fast = IncrementalIngest(spark, f"{scratch}/b", copies_share_load_day=True)
    for job in (full, fast):
        job.run(src, until=dt.date(2010, 1, 2))
        job.run(src)
    assert sorted(full.table("clean").collect()) == sorted(fast.table("clean").collect())
    up = MatrixUpsert(spark, f"{scratch}/c", copies_share_load_day=True)
    up.run(src, until=dt.date(2010, 1, 3))
    up.run(src)
    assert sorted(up.matrix().collect()) == sorted(build_feature_matrix(src).collect())
