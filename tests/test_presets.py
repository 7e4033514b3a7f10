"""Preset questions and the guarded SQL runner on small wide uploads."""

from __future__ import annotations

from riskatlas.operators import presets
from riskatlas.sources.tables import DISTRICT_COUNTS_SCHEMA, type_wide_counts
from test_prepare import WIDE


def facts(spark):
    return presets.register_fact_view(type_wide_counts(spark.createDataFrame(WIDE, DISTRICT_COUNTS_SCHEMA)))


def test_view_drops_subtotals_and_missing_units(spark):
    assert facts(spark).count() == 5
    assert spark.sql("SELECT count(*) FROM crimes").first()[0] == 5


def test_yearly_average_and_total(spark):
    f = facts(spark)
    assert {r["year"]: r["avg"] for r in presets.yearly_average(f).collect()} == {2001: 12.5, 2002: 27.5, None: None}
    assert {r["year"]: r["t"] for r in presets.yearly_total(f).collect()} == {2001: 25, 2002: 55, None: None}


def test_rounding_is_half_away_from_zero(spark):
    rows = [("S", "U", "2001", *[None] * 14, v) for v in ("1", "2", "2", "2", "2", "2", "2", "2")]
    rows += [("S", "U", "2002", *[None] * 14, v) for v in ("1", "0")]
    f = type_wide_counts(spark.createDataFrame(rows, DISTRICT_COUNTS_SCHEMA))
    got = {r["year"]: r["avg"] for r in presets.yearly_average(f).collect()}
    # 15 / 8 = 1.875 rounds to 1.88; 1 / 2 = 0.5 stays 0.5.
    assert got == {2001: 1.88, 2002: 0.5}


def test_combined_measure_is_sum_of_row_sums(spark):
    got = {r["state_ut"]: r["t"] for r in presets.combined_measure(facts(spark)).collect()}
    assert got == {"ORISSA": 4, "GOA": 1, "ODISHA": 0, "Goa": None}


def test_compare_measures_order(spark):
    rows = presets.compare_measures(facts(spark)).collect()
    ms = [r["m"] for r in rows]
    assert ms == sorted([m for m in ms if m is not None], reverse=True) + [m for m in ms if m is None]


def test_top_regions_per_year_ties(spark):
    rows = [("A", "U", "2001", *[None] * 14, "5"), ("B", "U", "2001", *[None] * 14, "5"),
            ("C", "U", "2001", *[None] * 14, "4"), ("D", "U", "2001", *[None] * 14, "3"),
            ("E", "U", "2001", *[None] * 14, "1"), ("F", "U", "2002", *[None] * 14, None)]
    f = type_wide_counts(spark.createDataFrame(rows, DISTRICT_COUNTS_SCHEMA))
    got = [(r["year"], r["state_ut"]) for r in presets.top_regions_per_year(f).collect()]
    assert got[0] == (2002, "F")
    assert sorted(got[1:]) == [(2001, "A"), (2001, "B"), (2001, "C"), (2001, "D")]


def test_top_units_tie_break(spark):
    rows = [("B", "U", "2001", *[None] * 14, "5"), ("A", "V", "2001", *[None] * 14, "5"),
            ("A", "U", "2001", *[None] * 14, "5"), ("C", "U", "2001", *[None] * 14, None)]
    f = type_wide_counts(spark.createDataFrame(rows, DISTRICT_COUNTS_SCHEMA))
    got = [(r["state_ut"], r["district"]) for r in presets.top_units_by_measure(f, n=3).collect()]
    assert got == [("A", "U"), ("A", "V"), ("B", "U")]


def test_guarded_select(spark):
    facts(spark)
    # Made-up saved texts: accepted, refused and failing ones.
    saved = spark.createDataFrame(
        [
            (1, "SELECT year FROM crimes"),
            (2, "  select * from crimes"),
            (3, "WITH y AS (SELECT 1) SELECT * FROM y"),
            (4, "-- note\nSELECT 1"),
            (5, "DROP VIEW crimes"),
            (6, "SELECT no_such FROM crimes"),
            (7, "SELECTION FROM crimes"),
            (8, ""),
            (9, " SELECT 2 AS two"),
            (10, "SELECT id FROM range(100)"),
        ],
        "query_id long, query_text string",
    )
    got = {r["query_id"]: (r["status"], r["n_rows"], r["records"]) for r in presets.guarded_select(saved).collect()}
    assert got[1][0] == "ok" and got[1][1] == 5
    assert got[2][0] == "ok"
    assert [got[i][0] for i in (3, 4, 5, 8)] == ["refused"] * 4
    assert got[6][0] == "error" and got[7][0] == "error" and got[6][1] is None
    assert got[9] == ("ok", 1, ['{"two":2}'])
    assert got[10][1] == 50
    assert spark.catalog.tableExists("crimes")
