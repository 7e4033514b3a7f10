"""Preparation operators on small hand-built tables with NULLs, copies and subtotal rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskatlas.operators import prepare as ops
from riskatlas.sources.tables import CRIME_REPORTS_SCHEMA, DISTRICT_COUNTS_SCHEMA, type_wide_counts

FEATURES = ["theft", "hurt_grevious_hurt", "other_theft", "auto_theft", "burglary"]
TS = dt.datetime(2005, 3, 1, 12, 0, 0)
DAY = dt.date(2005, 3, 1)


def reports(spark, rows):
    """rows: (report_id, state_ut, district, year, crime_type, crime_count)."""
    full = [(rid, DAY, TS, s, d, y, t, c, None) for rid, s, d, y, t, c in rows]
    return spark.createDataFrame(full, CRIME_REPORTS_SCHEMA)


def as_dict(df, keys=("region", "unit")):
    return {tuple(r[k] for k in keys): tuple(r[f] for f in FEATURES) for r in df.collect()}


def test_long_path_matrix(spark):
    df = reports(
        spark,
        [
            (1, "Sikkim", "Upper", 2003, "BURGLARY", 8),
            (2, "Sikkim", "Upper", 2004, "BURGLARY", 5),
            (3, "Sikkim", "Lower", 2003, "HURT/GREVIOUS HURT", 21),
            (4, "Kerala", "Upper", 2003, "OTHER THEFT", 2),
        ],
    )
    assert as_dict(ops.build_feature_matrix(df)) == {
        ("Sikkim", "Upper"): (0, 0, 0, 0, 13),
        ("Sikkim", "Lower"): (0, 21, 0, 0, 0),
        ("Kerala", "Upper"): (0, 0, 2, 0, 0),
    }


def test_matrix_rules_with_odd_rows(spark):
    df = reports(
        spark,
        [
            (1, "goa", "North", 2001, " theft", 10),
            (1, "goa", "North", 2001, " theft", 10),  # a resent copy counts once
            (2, "GOA ", "North", None, "THEFT ", 5),  # NULL year still counts
            (3, "Goa", "north", 2002, "Burglary", None),  # NULL count ignored; case of unit matters
            (4, "Goa", "North", 2002, "BURGLARY", -3),  # negative count added as given
            (5, "Goa", "ZZ TOTAL", 2002, "THEFT", 99),  # subtotal dropped
            (6, "Goa", None, 2002, "THEFT", 99),  # no unit dropped
            (7, None, "Lone", 2002, "RIOTS", 4),  # only other categories: no row
            (8, None, "Lone", 2002, "AUTO  THEFT", 4),  # inner double space is another category
        ],
    )
    got = as_dict(ops.build_feature_matrix(df))
    assert got == {("Goa", "North"): (15, 0, 0, 0, -3), ("Goa", "north"): (0, 0, 0, 0, 0)}


def test_subtotal_filter_keep_null(spark):
    df = reports(
        spark,
        [(1, "X", "ZZ TOTAL", 1, "T", 1), (2, "X", "Total (District)", 1, "T", 1), (3, "X", None, 1, "T", 1),
         (4, "X", "total", 1, "T", 1), (5, "X", "Unit", 1, "T", 1)],
    )
    kept = sorted(r["report_id"] for r in ops.drop_subtotal_rows(df, keep_null=True).collect())
    strict = sorted(r["report_id"] for r in ops.drop_subtotal_rows(df, keep_null=False).collect())
    assert kept == [3, 5] and strict == [5]


def test_filter_categories_cleans_label(spark):
    df = reports(spark, [(1, "X", "U", 1, " theft ", 1), (2, "X", "U", 1, "AUTO  THEFT", 1), (3, "X", "U", 1, "riots", 1)])
    got = [(r["report_id"], r["crime_type"]) for r in ops.filter_categories(df).collect()]
    assert got == [(1, "THEFT")]


def test_conform_fills_absent_and_rejects_on_wide_path(spark):
    df = spark.createDataFrame([("R", "U", 5, 7)], "region string, unit string, theft bigint, extra bigint")
    out = ops.conform_features(df, fill_missing=True)
    assert out.columns == ["region", "unit", *FEATURES]
    assert out.collect()[0][2:] == (5, 0, 0, 0, 0)
    with pytest.raises(ValueError):
        ops.conform_features(df, fill_missing=False)


def test_select_feature_columns(spark):
    df = spark.createDataFrame([("R", "U", 1, 2)], "region string, unit string, b bigint, a bigint")
    assert ops.select_feature_columns(df, ["a", "b"]).columns == ["region", "unit", "a", "b"]
    assert ops.select_feature_columns(df, None).columns == ["region", "unit", "b", "a"]


WIDE = [
    ("GOA", "NORTH", "2001", "1", None, "1", None, None, None, "2", "10", "4", "6", None, None, "1", "0", "20"),
    ("Goa", "NORTH", "2002", "2", None, "2", None, None, None, "", "20", "8", "12", None, None, "2", None, "40"),
    ("GOA", "ZZ TOTAL", "2001", "1", None, "1", None, None, None, "2", "10", "4", "6", None, None, "1", "0", "20"),
    ("GOA", None, "2001", "5", None, "5", None, None, None, "5", "5", "5", "5", None, None, "5", "5", "50"),
    ("ODISHA", "G.R.P.", "2001", "0", None, "0", None, None, None, "0", "3", "1", "2", None, None, "0", "0", "5"),
    ("ORISSA", "EAST RLY.", " 2002 ", "1", None, "3", None, None, None, "1", "7", "3", "4", None, None, "1", "1", "15"),
    ("ORISSA", "EAST RLY.", "20l0", "NA", None, "-", None, None, None, "1,204", "x", "", " ", None, None, None, None, None),
]


def wide(spark):
    return type_wide_counts(spark.createDataFrame(WIDE, DISTRICT_COUNTS_SCHEMA))


def test_typing_rule(spark):
    rows = wide(spark).collect()
    assert rows[5]["year"] == 2002 and rows[6]["year"] is None
    assert rows[6]["murder"] is None and rows[6]["burglary"] is None and rows[6]["rape"] is None
    assert rows[1]["burglary"] is None and rows[0]["total_ipc_crimes"] == 20


def test_wide_path_matrix(spark):
    got = as_dict(ops.build_feature_matrix_wide(wide(spark)))
    assert got == {
        ("Goa", "NORTH"): (30, 3, 18, 12, 2),
        ("Orissa", "G.R.P."): (3, 0, 2, 1, 0),
        ("Orissa", "EAST RLY."): (7, 1, 4, 3, 1),
    }


def test_merge_then_total(spark):
    matrix = ops.build_feature_matrix_wide(wide(spark))
    merged = ops.merge_entity_aliases(matrix)
    totals = {(r["region"], r["unit"]): r["total"] for r in ops.row_total(merged).collect()}
    assert totals == {("Goa", "NORTH"): 65, ("Orissa", "G.R.P. (RAILWAY)"): 22}
    # Alias merging preserves per-feature sums and never adds rows.
    a = matrix.agg(*[F.sum(f) for f in FEATURES]).collect()[0]
    b = merged.agg(*[F.sum(f) for f in FEATURES]).collect()[0]
    assert tuple(a) == tuple(b) and merged.count() <= matrix.count()


def test_alias_collisions(spark):
    matrix = ops.build_feature_matrix_wide(wide(spark))
    rows = ops.alias_collisions(matrix).collect()
    assert [(r["region"], r["unit"], r["raw_count"], r["raw_keys"], r["total"]) for r in rows] == [
        ("Orissa", "G.R.P. (RAILWAY)", 2, ["Orissa|EAST RLY.", "Orissa|G.R.P."], 22)
    ]


def test_long_and_wide_paths_agree(spark):
    # The same counts, once as long submissions and once as wide lines.
    long_rows = []
    rid = 0
    for s, d, y, counts in [("GOA", "N", 2001, (1, 2, 3, 4, 5)), ("goa", "N", 2002, (1, 1, 1, 1, 1))]:
        for cat, c in zip(["THEFT", "HURT/GREVIOUS HURT", "OTHER THEFT", "AUTO THEFT", "BURGLARY"], counts):
            rid += 1
            long_rows.append((rid, s, d, y, cat, c))
    long_m = as_dict(ops.build_feature_matrix(reports(spark, long_rows)))
    wide_rows = [
        (s, d, str(y), None, None, None, None, None, None, str(c[4]), str(c[0]), str(c[3]), str(c[2]), None, None,
         str(c[1]), None, None)
        for s, d, y, c in [("GOA", "N", 2001, (1, 2, 3, 4, 5)), ("goa", "N", 2002, (1, 1, 1, 1, 1))]
    ]
    wide_m = as_dict(ops.build_feature_matrix_wide(type_wide_counts(spark.createDataFrame(wide_rows, DISTRICT_COUNTS_SCHEMA))))
    assert long_m == wide_m == {("Goa", "N"): (2, 3, 4, 5, 6)}
