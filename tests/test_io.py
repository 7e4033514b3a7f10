"""Round trips of the sinks: feature matrix table, risk profile file forms, model bundle."""

from __future__ import annotations

import json
import os

import pytest

from riskatlas.operators import tiering as tier
from riskatlas.sources import bundle as bundle_io
from riskatlas.sources import tables
from riskatlas.sources.writers import read_risk_profile, write_feature_matrix, write_risk_profile

MATRIX_SCHEMA = (
    "region string, unit string, theft bigint, hurt_grevious_hurt bigint, other_theft bigint, "
    "auto_theft bigint, burglary bigint"
)


def test_matrix_overwrite_keeps_one_copy_and_odd_text(spark, scratch):
    rows = [("A & N Islands", "G.R.P. (RAILWAY)", 1, 2, 3, 4, 5), ('Jammu "and" Kashmir', "Ünit|Ä/ß", 0, 0, 0, 0, -1)]
    m = spark.createDataFrame(rows, MATRIX_SCHEMA)
    target = f"{scratch}/matrix"
    write_feature_matrix(m, target)
    back = write_feature_matrix(m, target)
    assert sorted(back.collect()) == sorted(m.collect())
    assert back.columns == m.columns


def test_profile_lines_and_single_object_read_alike(spark, scratch):
    entries = spark.createDataFrame(
        [("Goa|NORTH", "Low Risk", 2), ("Goa|NORTH|PARUMALIPA", "High Risk", 1), ("NoBar", None, None), ("Punjab|P", "", None)],
        "profile_key string, risk_level string, cluster_id int",
    )
    lines = write_risk_profile(entries, f"{scratch}/lines")
    single = f"{scratch}/single.json"
    doc = {r["profile_key"]: {"risk_level": r["risk_level"], "cluster_id": r["cluster_id"]} for r in entries.collect()}
    with open(single, "w") as fh:
        json.dump(doc, fh, indent=4)
    from_single = read_risk_profile(spark, single)
    assert sorted(lines.collect()) == sorted(from_single.collect())
    got = {r["profile_key"]: (r["region"], r["unit"]) for r in lines.collect()}
    assert got["Goa|NORTH|PARUMALIPA"] == ("Goa", "NORTH|PARUMALIPA") and got["NoBar"] == ("NoBar", None)
    # NULLs are written as JSON null, not left out.
    text = "".join(open(f"{scratch}/lines/{f}").read() for f in os.listdir(f"{scratch}/lines") if f.endswith(".json"))
    assert '"unit":null' in text and '"cluster_id":null' in text


def test_bundle_round_trip_is_exact(spark, scratch):
    stats = tier.ScalerStats(
        columns=["theft", "burglary"], labels=["THEFT", "BURGLARY"], means=[0.1 + 0.2, 1e-300], stds=[3.0, 1 / 3], n_rows=7
    )
    bundle = tier.ModelBundle(stats, {0: [0.1, -2.5], 1: [1 / 7, 9e15]}, {0: "Low Risk", 1: "High Risk"})
    bundle_io.save_bundle(spark, bundle, f"{scratch}/b")
    bundle_io.save_bundle(spark, bundle, f"{scratch}/b")
    assert bundle_io.load_bundle(spark, f"{scratch}/b") == bundle


def test_missing_table_fails_clearly(spark, scratch):
    with pytest.raises(tables.MissingInputError, match="district_counts"):
        tables.read_typed_facts(spark, scratch)
