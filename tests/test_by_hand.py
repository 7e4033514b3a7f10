"""Jobs on small tables written for the test, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from riskatlas.operators import prepare as ops
from riskatlas.operators import reports as report_ops
from riskatlas.plans import prepare, tiering
from riskatlas.sources import tables

DAY, AT = dt.date(2010, 5, 4), dt.datetime(2010, 5, 4, 9, 30)
# report_id, state_ut, district, year, crime_type, crime_count
REPORTS = [
    (1, "GOA", "Port", 2001, "THEFT", 7),
    (1, "GOA", "Port", 2001, "THEFT", 7),
    (2, "GOA", "Port", 2002, " theft ", 2),
    (3, "GOA", "Port", None, "BURGLARY", 4),
    (4, "Goa", "Port", 2002, "AUTO THEFT", None),
    (5, "GOA", "Hill TOTAL", 2001, "THEFT", 11),
    (6, "ODISHA", "G.R.P.", 2001, "OTHER THEFT", 3),
    (7, "ORISSA", "EAST RLY.", 2001, "OTHER THEFT", 5),
    (8, "GOA", None, 2001, "THEFT", 1),
    (9, "GOA", "Lake", 2001, "RIOTS", 1),
]


def save_reports(spark, folder):
    rows = [(i, DAY, AT, s, d, y, t, n, None) for i, s, d, y, t, n in REPORTS]
    spark.createDataFrame(rows, tables.CRIME_REPORTS_SCHEMA).write.parquet(f"{folder}/crime_reports.parquet")


def found(df):
    return {tuple(r) for r in df.collect()}


def test_pivot_long_to_wide(spark, scratch):
    save_reports(spark, scratch)
    assert found(prepare.pivot_long_to_wide(spark, scratch)) == {
        ("GOA", "Port", 9, 0, 0, 0, 4),
        ("Goa", "Port", 0, 0, 0, 0, 0),
        ("GOA", "Hill TOTAL", 11, 0, 0, 0, 0),
        ("ODISHA", "G.R.P.", 0, 0, 3, 0, 0),
        ("ORISSA", "EAST RLY.", 0, 0, 5, 0, 0),
    }


def test_unit_year_matrix(spark, scratch):
    save_reports(spark, scratch)
    assert found(prepare.unit_year_matrix(spark, scratch)) == {
        ("Goa", "Port", 2001, 7, 0, 0, 0, 0),
        ("Goa", "Port", 2002, 2, 0, 0, 0, 0),
        ("Goa", "Port", None, 0, 0, 0, 0, 4),
        ("Orissa", "G.R.P.", 2001, 0, 0, 3, 0, 0),
        ("Orissa", "EAST RLY.", 2001, 0, 0, 5, 0, 0),
    }


def test_entity_count(spark, scratch):
    """Goa's port and Orissa's railway police under two names, which merge."""
    save_reports(spark, scratch)
    assert found(prepare.entity_count(spark, scratch)) == {(3, 2)}


def test_sum_wide_by_entity(spark):
    features = "theft bigint, hurt_grevious_hurt bigint, other_theft bigint, auto_theft bigint, burglary bigint"
    typed = spark.createDataFrame(
        [
            ("GOA", "Port", 2001, 1, None, 3, 4, 5),
            ("GOA", "Port", 2002, 10, None, None, 1, 1),
            ("GOA", "Port", 2002, 10, None, None, 1, 1),
            ("Goa", "Port", 2001, 6, 6, 6, 6, 6),
            ("GOA", None, 2001, 9, 9, 9, 9, 9),
        ],
        f"state_ut string, district string, year int, {features}",
    )
    assert found(ops.sum_wide_by_entity(typed)) == {("GOA", "Port", 21, 0, 3, 6, 7), ("Goa", "Port", 6, 6, 6, 6, 6)}


def test_region_hierarchy(spark):
    merged = spark.createDataFrame([("Goa", "b"), ("Goa", "a"), ("Goa", "B"), ("Goa", "a"), ("Kerala", "x")], "region string, unit string")
    assert {r["region"]: r["units"] for r in report_ops.region_hierarchy(merged).collect()} == {"Goa": ["B", "a", "b"], "Kerala": ["x"]}


def save_profile(spark, folder):
    entries = [("Goa|Port", "Low Risk", 2, AT), ("Goa|A|B", "High Risk", 0, AT), ("Alone", None, 7, AT), (None, "Low Risk", None, AT)]
    spark.createDataFrame(entries, tables.RISK_PROFILE_SCHEMA).write.parquet(f"{folder}/risk_profile_entries.parquet")


def test_label_clusters(spark, scratch):
    """Centres rank by the sum of their coordinates: 1, then 2, then 0."""
    save_profile(spark, scratch)
    centers = spark.createDataFrame([(0, [-3.0, 1.0]), (1, [2.0, 2.0]), (2, [5.0, -4.0])], tables.CLUSTER_CENTERS_SCHEMA)
    centers.write.parquet(f"{scratch}/cluster_centers.parquet")
    assert found(tiering.label_clusters(spark, scratch)) == {
        ("Goa|Port", 2, "Low Risk", "Medium Risk"),
        ("Goa|A|B", 0, "High Risk", "Low Risk"),
        ("Alone", 7, None, None),
        (None, None, "Low Risk", None),
    }


def test_entity_key_roundtrip(spark, scratch):
    save_profile(spark, scratch)
    assert found(tiering.entity_key_roundtrip(spark, scratch)) == {
        ("Goa|Port", "Goa", "Port", "Goa|Port"),
        ("Goa|A|B", "Goa", "A|B", "Goa|A|B"),
        ("Alone", "Alone", None, None),
        (None, None, None, None),
    }
