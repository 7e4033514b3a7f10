"""Region report pieces on a small stored profile and registry."""

from __future__ import annotations

from riskatlas.operators import reports as rep
from riskatlas.sources.tables import REGION_REGISTRY_SCHEMA

REGISTRY = [
    ("Goa", 1.0, 1.0, False, None),
    ("Kerala", 1.0, 1.0, False, None),
    ("Assam", 1.0, 1.0, False, None),
    ("Bihar", 1.0, 1.0, True, None),
    ("Punjab", 1.0, 1.0, False, None),
    ("Andhra Pradesh", 1.0, 1.0, False, None),
    ("Telangana", 1.0, 1.0, False, "Andhra Pradesh"),
    ("Orissa", 1.0, 1.0, False, None),
]


def profile(spark):
    rows = [("Goa|NORTH", "Low Risk", 2), ("Goa|SOUTH", "Low Risk", 2)]
    rows += [(f"Kerala|U{i:02d}", "Low Risk", 2) for i in range(19)] + [("Kerala|U19", "Medium Risk", 0)]
    rows += [("Assam|A", "Low Risk", 2), ("Assam|B", "Medium Risk", 0)]
    rows += [("Bihar|X", "Low Risk", 2)]
    rows += [("Punjab|P", "Medium Risk", 0), ("Punjab|Q", "low risk", None)]
    rows += [("Puducherry|Z", "High Risk", 1)]
    rows += [("Andhra Pradesh|H", "Low Risk", 2)]
    rows += [("Orissa|EAST RLY.", "High Risk", 1), ("Orissa|G.R.P.", "Low Risk", 2)]
    rows += [("NoBarKey", "High Risk", 1)]
    return spark.createDataFrame(rows, "profile_key string, risk_level string, cluster_id int")


def registry(spark):
    return spark.createDataFrame(REGISTRY, REGION_REGISTRY_SCHEMA)


def empty_matrix(spark):
    return spark.createDataFrame(
        [], "region string, unit string, theft bigint, hurt_grevious_hurt bigint, other_theft bigint, "
        "auto_theft bigint, burglary bigint"
    )


def test_dedupe_last_entry_wins(spark):
    d = {(r["region"], r["unit"]): r for r in rep.dedupe_risk_profile(profile(spark)).collect()}
    orissa = d[("Orissa", "G.R.P. (RAILWAY)")]
    assert orissa["profile_key"] == "Orissa|G.R.P." and orissa["risk_level"] == "Low Risk"
    assert ("NoBarKey", None) not in d and len(d) == 30


def test_region_report_levels(spark):
    report = rep.region_risk_report(rep.dedupe_risk_profile(profile(spark)), empty_matrix(spark), registry(spark))
    got = {r["region"]: (r["risk_level"], r["risk_score"], r["total"], r["inherited_from"]) for r in report.collect()}
    assert got == {
        "Goa": ("Low Risk", 1, 0, None),
        "Kerala": ("Medium Risk", 2, 0, None),
        "Assam": ("High Risk", 3, 0, None),
        "Bihar": ("High Risk", 3, 0, None),
        "Punjab": ("Low Risk", 1, 0, None),
        "Andhra Pradesh": ("Low Risk", 1, 0, None),
        "Telangana": ("Low Risk", 1, 0, "Andhra Pradesh"),
        "Orissa": ("Low Risk", 1, 0, None),
    }


def test_empty_profile_gives_empty_report(spark):
    empty = spark.createDataFrame([], "profile_key string, risk_level string, cluster_id int")
    report = rep.region_risk_report(rep.dedupe_risk_profile(empty), empty_matrix(spark), registry(spark))
    assert report.count() == 0


def test_totals_attach_and_backfill_copies_totals(spark):
    matrix = spark.createDataFrame(
        [("Andhra Pradesh", "H", 1, 2, 3, 4, 5), ("Andhra Pradesh", "K", 1, 0, 0, 0, 0), ("Chandigarh", "C", 9, 9, 9, 9, 9)],
        "region string, unit string, theft bigint, hurt_grevious_hurt bigint, other_theft bigint, "
        "auto_theft bigint, burglary bigint",
    )
    report = rep.region_risk_report(rep.dedupe_risk_profile(profile(spark)), matrix, registry(spark))
    got = {r["region"]: (r["total"], r["theft"]) for r in report.collect()}
    assert got["Andhra Pradesh"] == (16, 2) and got["Telangana"] == (16, 2) and "Chandigarh" not in got
    coverage = {r["region"]: (r["risk_score"], r["total"]) for r in rep.region_coverage(registry(spark), report).collect()}
    assert coverage["Telangana"] == (1, 16) and len(coverage) == len(REGISTRY)


def test_coverage_gives_zero_without_report(spark):
    empty = spark.createDataFrame([], "region string, risk_score int, risk_level string, total bigint")
    rows = rep.region_coverage(registry(spark), empty).collect()
    assert {(r["risk_score"], r["risk_level"], r["total"]) for r in rows} == {(0, None, 0)}


def test_lookup_answers_spelling_variants_alike(spark):
    matrix = spark.createDataFrame(
        [("Maharashtra", "VEDHRAPUR URBAN", 5, 0, 0, 0, 1), ("Goa", "NORTH", 1, 1, 1, 1, 1)],
        "region string, unit string, theft bigint, hurt_grevious_hurt bigint, other_theft bigint, "
        "auto_theft bigint, burglary bigint",
    )
    prof = spark.createDataFrame(
        [("Maharashtra|Vedhrapur Urban", "Low Risk", 2)], "profile_key string, risk_level string, cluster_id int"
    )
    requests = spark.createDataFrame(
        [(1, "MAHARASHTRA", "vedhrapur urban"), (2, "Maharashtra ", "Vedhrapur-Urban"), (3, "Goa", "NORTH"), (4, None, None)],
        "request_id long, state string, district string",
    )
    got = {r["request_id"]: (r["found"], r["risk_level"], r["theft"]) for r in
           rep.lookup_unit_risk(requests, matrix, rep.dedupe_risk_profile(prof)).collect()}
    assert got[1] == got[2] == (True, "Low Risk", 5.0)
    assert got[3] == (False, None, None) and got[4] == (False, None, None)


def test_hot_spots_and_bands(spark):
    merged = spark.createDataFrame(
        [(f"R{i % 3}", f"U{i:02d}", i * 1000, 0, 0, 0, 0) for i in range(25)],
        "region string, unit string, theft bigint, hurt_grevious_hurt bigint, other_theft bigint, "
        "auto_theft bigint, burglary bigint",
    )
    top = rep.top_units_by_intensity(merged)
    assert top.columns == ["unit", "region", "total"] and top.count() == 20
    panel = rep.hotspot_panel(top).orderBy("rank").collect()
    assert panel[0]["pct_of_max"] == 100.0 and panel[0]["total"] == 24000 and panel[0]["band"] == "high"
    assert [r["rank"] for r in panel] == list(range(1, 16))
    bands = {r["total"]: r["band"] for r in rep.volume_bands(top.select("region", "unit", "total")).collect()}
    assert bands[15000] == "medium" and bands[16000] == "high" and bands[8000] == "low" and bands[9000] == "medium"


def test_relative_intensity_zero_max(spark):
    top = spark.createDataFrame([("U", "R", 0)], "unit string, region string, total bigint")
    assert rep.relative_intensity(top).first()["pct_of_max"] is None


def test_year_trend_change(spark):
    rows = spark.createDataFrame(
        [("A", 2001, 5), ("A", 2003, 9), ("A", 2003, 1), ("A", None, 4), ("B", 2002, 2), ("B", 2003, None), ("B", 2004, 3)],
        "region string, year int, crime_count bigint",
    )
    got = {(r["region"], r["year"]): (r["total"], r["change"]) for r in rep.region_year_trend(rows).collect()}
    assert got == {("A", 2001): (5, None), ("A", 2003): (10, 5), ("B", 2002): (2, None), ("B", 2003): (0, -2), ("B", 2004): (3, 3)}


MATRIX = (
    "region string, unit string, theft bigint, hurt_grevious_hurt bigint, other_theft bigint, "
    "auto_theft bigint, burglary bigint"
)


def test_source_reconciliation(spark):
    long_m = spark.createDataFrame([("Goa", "N", 1, 1, 1, 1, 1), ("Goa", "S", 2, 0, 0, 0, 0)], MATRIX)
    wide_m = spark.createDataFrame([("Goa", "N", 5, 0, 0, 0, 0), ("Goa", "E", 1, None, 0, 0, 0)], MATRIX)
    got = {(r["region"], r["unit"]): (r["long_total"], r["wide_total"], r["difference"], r["agree"])
           for r in rep.source_reconciliation(long_m, wide_m).collect()}
    assert got == {("Goa", "N"): (5, 5, 0, True), ("Goa", "S"): (2, None, 2, False), ("Goa", "E"): (None, 1, -1, False)}


def test_tier_agreement(spark):
    deduped = spark.createDataFrame(
        [("Goa", "N", "Low Risk"), ("Goa", "S", "High Risk"), ("Goa", "X", None), ("Mars", "M", "Low Risk")],
        "region string, unit string, risk_level string",
    )
    scored = spark.createDataFrame(
        [("Goa", "N", "Low Risk"), ("Goa", "S", "Medium Risk"), ("Goa", "X", "Low Risk"), ("Mars", "M", "Low Risk")],
        "region string, unit string, risk_level string",
    )
    rows = rep.tier_agreement(deduped, scored, registry(spark)).collect()
    assert [(r["region"], r["units"], r["agreeing"]) for r in rows] == [("Goa", 3, 1)]
    assert rows[0]["share"] == 1 / 3
