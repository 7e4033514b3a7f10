"""Tiering against brute-force NumPy computations on small matrices."""

from __future__ import annotations

import numpy as np
import pytest

from riskatlas.operators import tiering as tier
from riskatlas.sources import bundle as bundle_io

SCHEMA = (
    "region string, unit string, theft bigint, hurt_grevious_hurt bigint, other_theft bigint, "
    "auto_theft bigint, burglary bigint"
)


def three_towns(spark):
    return spark.createDataFrame(
        [("Coast", "Quay", 2, 3, 1, 0, 7), ("Plain", "Mill", 4, 9, 2, 6, 8), ("Ridge", "Fort", 12, 30, 9, 8, 20)], SCHEMA
    )


def planted(spark, n=60, seed=7):
    rng = np.random.default_rng(seed)
    rows, truth = [], {}
    for i in range(n):
        g = i % 3 + 1
        vals = [int(x) for x in rng.integers(0, 50, size=5) + (g - 1) * 10000]
        rows.append((f"R{i % 4}", f"U{i:03d}", *vals))
        truth[(f"R{i % 4}", f"U{i:03d}")] = {3: "High Risk", 2: "Medium Risk", 1: "Low Risk"}[g]
    return spark.createDataFrame(rows, SCHEMA), truth


def test_scaler_statistics_match_numpy(spark):
    stats = {r["feature"]: r for r in tier.scaler_statistics(three_towns(spark)).collect()}
    x = np.array([2, 4, 12], dtype=float)
    assert stats["THEFT"]["mean"] == pytest.approx(x.mean())
    assert stats["THEFT"]["std"] == pytest.approx(x.std(ddof=1))
    assert stats["THEFT"]["variance"] == pytest.approx(x.var(ddof=1))
    assert stats["BURGLARY"]["n"] == 3 and stats["THEFT"]["position"] == 0


def test_z_scores(spark):
    m = three_towns(spark)
    z = {r["region"]: r["scaled"] for r in tier.standardize(m, tier.fit_scaler(m)).collect()}
    assert z["Coast"][0] == pytest.approx(-4 / 28**0.5)
    assert z["Ridge"][0] == pytest.approx(6 / 28**0.5)


def test_constant_feature_scales_to_zero(spark):
    m = spark.createDataFrame([("A", "U", 1, 5, 0, 0, 0), ("B", "U", 2, 5, 0, 0, 0)], SCHEMA)
    z = [r["scaled"] for r in tier.standardize(m, tier.fit_scaler(m)).collect()]
    assert all(v[1] == 0.0 for v in z)


def test_train_three_towns(spark):
    got = {r["region"]: r["risk_level"] for r in tier.train(three_towns(spark)).tiers.collect()}
    assert got == {"Coast": "Low Risk", "Plain": "Medium Risk", "Ridge": "High Risk"}


def test_planted_tiers_recovered_and_bundle_reproduces(spark, scratch):
    m, truth = planted(spark)
    result = tier.train(m)
    tiers = {(r["region"], r["unit"]): (r["cluster_id"], r["risk_level"]) for r in result.tiers.collect()}
    assert {k: v[1] for k, v in tiers.items()} == truth
    bundle_io.save_bundle(spark, result.bundle, f"{scratch}/b")
    again = {(r["region"], r["unit"]): (r["cluster_id"], r["risk_level"]) for r in
             tier.score_with_model(m, bundle_io.load_bundle(spark, f"{scratch}/b")).collect()}
    assert again == tiers


def test_scoring_is_nearest_centre(spark):
    m, _ = planted(spark, n=30, seed=3)
    rng = np.random.default_rng(1)
    stats = tier.ScalerStats(
        columns=["theft", "hurt_grevious_hurt", "other_theft", "auto_theft", "burglary"],
        labels=["THEFT", "HURT/GREVIOUS HURT", "OTHER THEFT", "AUTO THEFT", "BURGLARY"],
        means=[5000.0, 4000.0, 3000.0, 2000.0, 1000.0], stds=[4000.0, 0.0, 3000.0, 1.0, 2.0], n_rows=30,
    )
    centers = {i: list(rng.normal(size=5)) for i in range(3)}
    bundle = tier.ModelBundle(stats, centers, {0: "a", 1: "b", 2: "c"})
    got = {(r["region"], r["unit"]): r["cluster_id"] for r in tier.score_with_model(m, bundle).collect()}
    c = np.array([centers[i] for i in range(3)])
    for r in m.collect():
        x = np.array(r[2:], dtype=float)
        z = np.where(np.array(stats.stds) == 0, 0.0, (x - stats.means) / np.where(np.array(stats.stds) == 0, 1, stats.stds))
        assert got[(r["region"], r["unit"])] == int(np.argmin(((c - z) ** 2).sum(axis=1)))


def test_rank_centroids_signed_sum_and_ties(spark):
    centers = spark.createDataFrame([(0, [1.0, -5.0]), (1, [2.0, 2.0]), (2, [3.0, 1.0])], "cluster_id int, center array<double>")
    got = {r["cluster_id"]: (r["magnitude"], r["risk_level"]) for r in tier.rank_centroids(centers).collect()}
    assert got == {1: (4.0, "High Risk"), 2: (4.0, "Medium Risk"), 0: (-4.0, "Low Risk")}
    with pytest.raises(tier.TieringError):
        tier.rank_centroids(centers.limit(2))


def test_errors_are_clear(spark):
    nulls = spark.createDataFrame([("A", "U", None, 1, 1, 1, 1), ("B", "U", 1, 1, 1, 1, 1), ("C", "U", 2, 1, 1, 1, 1)], SCHEMA)
    with pytest.raises(tier.TieringError, match="NULL"):
        tier.train(nulls)
    two = spark.createDataFrame([("A", "U", 1, 1, 1, 1, 1), ("B", "U", 1, 1, 1, 1, 1), ("C", "U", 2, 1, 1, 1, 1)], SCHEMA)
    with pytest.raises(tier.TieringError, match="distinct"):
        tier.train(two)
    with pytest.raises(Exception, match="NULL feature"):
        tier.assemble_features(nulls).collect()
