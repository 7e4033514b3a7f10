"""Comparisons of k-means fits against distances between all pairs of points."""

from __future__ import annotations

import os

import numpy as np
import pytest

from riskatlas import profile
from riskatlas.operators import model_choice
from riskatlas.operators.tiering import TieringError, assign_clusters
from riskatlas.plans import prepare, reports, tiering
from riskatlas.sources.bundle import load_bundle


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(5)
    blobs = [rng.normal(m, 0.3, (n, 2)) for m, n in ((0, 20), (4, 9), (9, 1))]
    return np.concatenate([*blobs, blobs[0][:4]])


def frame(spark, points):
    return spark.createDataFrame([("r", str(i), [float(x) for x in p]) for i, p in enumerate(points)], "region string, unit string, scaled array<double>")


def nearest(points, centers):
    return np.argmin(((points[:, None] - np.array(centers)[None]) ** 2).sum(-1), axis=1)


def silhouette(points, own):
    """By its definition, from squared distances between all pairs."""
    apart = ((points[:, None] - points[None]) ** 2).sum(-1)
    terms = []
    for i, c in enumerate(own):
        others = (own == c) & (np.arange(len(own)) != i)
        if not others.any():
            terms.append(0.0)
            continue
        a, b = apart[i][others].mean(), min(apart[i][own == o].mean() for o in set(own) - {c})
        terms.append((b - a) / max(a, b) if a != b else 0.0)
    return np.mean(terms)


def test_cost_and_silhouette_follow_from_centres(spark, points):
    got = {r.k: r for r in model_choice.compare_cluster_counts(frame(spark, points)).collect()}
    assert set(got) == set(range(2, 9))
    for k, r in got.items():
        own = nearest(points, r.centers)
        assert len(r.centers) == k == len(set(own))
        assert r.cost == pytest.approx(((points - np.array(r.centers)[own]) ** 2).sum())
        assert r.silhouette == pytest.approx(silhouette(points, own))
    assert max(got.values(), key=lambda r: r.silhouette).k in (2, 3)


def test_few_far_entities_do_not_use_up_the_first_centres(spark):
    """Every distance is nearly all due to the farthest entity, which occurs several times."""
    far = np.repeat([[0.0, 0.0], [1.0, 0.0], [1e2, 0.0], [1e4, 0.0], [1e6, 0.0], [1e8, 0.0]], [40, 40, 3, 3, 3, 3], axis=0)
    got = {r.k: r for r in model_choice.compare_cluster_counts(frame(spark, far)).collect()}
    assert set(got) == set(range(2, 7))
    for k, r in got.items():
        assert len(r.centers) == k == len(set(nearest(far, r.centers)))


def test_no_more_clusters_than_distinct_points(spark):
    few = frame(spark, np.array([[0.0, 0.0]] * 5 + [[1.0, 1.0]] * 3 + [[5.0, 0.0]]))
    got = model_choice.compare_cluster_counts(few).collect()
    assert sorted(r.k for r in got) == [2, 3]
    assert next(r for r in got if r.k == 3).cost == pytest.approx(0)
    assert model_choice.compare_cluster_counts(few.limit(0)).count() == 0
    with pytest.raises(TieringError):
        model_choice.compare_seeds(few.filter("scaled[0] < 3"))


def test_seed_comparison(spark, points):
    fits = model_choice.compare_seeds(frame(spark, points), seeds=range(3))
    rows = fits.summary.collect()
    tiers = np.array([[profile.TIER_LABELS.index(r[f"seed_{s}"]) for s in range(3)] for r in fits.tiers.orderBy(fits.tiers.unit.cast("int")).collect()])
    for r in rows:
        assert [sum(c) for c in r.centers] == sorted((sum(c) for c in r.centers), reverse=True)
        own = nearest(points, r.centers)
        assert (own == tiers[:, r.seed]).all()
        assert r.cost == pytest.approx(((points - np.array(r.centers)[own]) ** 2).sum())
        assert r.moved == (tiers[:, r.seed] != tiers[:, fits.best]).sum()
    best = min(rows, key=lambda r: (r.cost, r.seed))
    assert [r.seed for r in rows if r.best] == [best.seed] == [fits.best] and best.moved == 0


@pytest.fixture(scope="module")
def tables_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def test_tiers_by_year(spark, tables_dir, scratch):
    got = tiering.tier_unit_years(spark, tables_dir, scratch).collect()
    matrix = prepare.unit_year_matrix(spark, tables_dir).filter("year is not null")
    again = assign_clusters(matrix, load_bundle(spark, f"{scratch}/bundle"), ["region", "unit", "year"])
    assert {tuple(r)[:5] for r in got} == {tuple(r) for r in again.collect()}
    assert {r.risk_level for r in got} == set(profile.TIER_LABELS)
    level = {(r.region, r.unit, r.year): r.risk_level for r in got}
    for r in got:
        earlier = [y for region, unit, y in level if (region, unit) == (r.region, r.unit) and y < r.year]
        assert r.previous_level == (level[r.region, r.unit, max(earlier)] if earlier else None)


def test_refreshed_report(spark, tables_dir, scratch):
    """All regions with units are there with their totals, hubs are high, successors repeat their predecessor."""
    got = {r.region: r for r in tiering.refresh_risk_report(spark, tables_dir, scratch).collect()}
    totals = {r.region: r.total for r in reports.region_totals(spark, tables_dir).collect()}
    registry = spark.read.parquet(f"{tables_dir}/region_registry.parquet").collect()
    own = {r.region_name for r in registry if r.region_name in totals}
    assert {k for k, r in got.items() if r.inherited_from is None} == own
    assert all(got[region].total == totals[region] for region in own)
    for r in registry:
        if r.region_name in own and r.is_hub:
            assert got[r.region_name].risk_level == "High Risk"
        if r.successor_of in own and r.region_name not in own:
            assert got[r.region_name].inherited_from == r.successor_of and got[r.region_name].total == totals[r.successor_of]
    assert load_bundle(spark, f"{scratch}/bundle").levels.keys() == {0, 1, 2}
