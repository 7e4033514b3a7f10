"""Laws of the jobs that SQL cannot state, checked on the shipped tables."""

from __future__ import annotations

import os

import numpy as np
import pytest

from riskatlas.plans import reports, tiering
from riskatlas.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request):
    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


def test_kmeans_laws(spark, tables_dir):
    rows = tiering.kmeans_cluster(spark, tables_dir).collect()
    z = {(r["region"], r["unit"]): np.array(r["scaled"]) for r in tiering.standardize_features(spark, tables_dir).collect()}
    centers = {r["cluster"]: np.array(r["center"]) for r in rows}
    assert sorted(centers) == [0, 1, 2]
    ids = sorted(centers)
    c = np.array([centers[i] for i in ids])
    members = {i: [] for i in ids}
    for r in rows:
        v = z[(r["region"], r["unit"])]
        d = ((c - v) ** 2).sum(axis=1)
        assert d[ids.index(r["cluster"])] <= d.min() + 1e-9
        members[r["cluster"]].append(v)
    for i in ids:
        assert members[i], "every cluster has members"
        assert np.allclose(np.mean(members[i], axis=0), centers[i], atol=1e-3)


def test_train_reproduced_by_saved_bundle(spark, tables_dir, scratch):
    tiers = tiering.train_risk_tiers(spark, tables_dir, target=f"{scratch}/t")
    got = {(r["region"], r["unit"]): (r["cluster_id"], r["risk_level"]) for r in tiers.collect()}
    from riskatlas.operators.tiering import score_with_model
    from riskatlas.plans.prepare import feature_matrix
    from riskatlas.sources.bundle import load_bundle

    again = score_with_model(feature_matrix(spark, tables_dir), load_bundle(spark, f"{scratch}/t/bundle")).collect()
    assert {(r["region"], r["unit"]): (r["cluster_id"], r["risk_level"]) for r in again} == got
    assert {lv for _, lv in got.values()} == {"High Risk", "Medium Risk", "Low Risk"}
    profile = spark.read.json(f"{scratch}/t/profile").collect()
    assert len(profile) == len(got) and all(p["profile_key"] == f"{p['region']}|{p['unit']}" for p in profile)


def test_bundle_round_trip_equals_inputs(spark, tables_dir):
    out = {r["cluster_id"]: r for r in tiering.model_bundle_roundtrip(spark, tables_dir).collect()}
    centers = {r["cluster_id"]: list(r["center"]) for r in tables.read_table(spark, tables_dir, "cluster_centers").collect()}
    stats = tables.read_table(spark, tables_dir, "scaler_stats").orderBy("position").collect()
    assert {i: list(r["center"]) for i, r in out.items()} == centers
    for r in out.values():
        assert r["features"] == [s["feature"] for s in stats]
        assert r["means"] == [s["mean"] for s in stats] and r["stds"] == [s["std"] for s in stats]
    assert sorted(r["risk_level"] for r in out.values()) == ["High Risk", "Low Risk", "Medium Risk"]


def test_guard_on_saved_texts(spark, tables_dir):
    texts = {r["query_id"]: r["query_text"] for r in tables.read_table(spark, tables_dir, "saved_queries").collect()}
    rows = {r["query_id"]: r for r in reports.guarded_select(spark, tables_dir).collect()}
    assert set(rows) == set(texts)
    for qid, text in texts.items():
        r = rows[qid]
        accepted = text.strip().upper().startswith("SELECT")
        assert (r["status"] == "refused") == (not accepted)
        if r["status"] == "ok":
            assert r["n_rows"] == len(r["records"]) <= 50
        else:
            assert r["n_rows"] is None and r["records"] is None
    by_text = {}
    for qid, text in texts.items():
        by_text.setdefault(text, set()).add(rows[qid]["status"])
    assert all(len(s) == 1 for s in by_text.values())


def test_z_scores_have_zero_mean_and_unit_sample_std(spark, tables_dir):
    z = np.array([r["scaled"] for r in tiering.standardize_features(spark, tables_dir).collect()])
    for j in range(z.shape[1]):
        col = z[:, j]
        if np.allclose(col, 0):
            continue
        assert abs(col.mean()) < 1e-9 and abs(col.std(ddof=1) - 1) < 1e-9
