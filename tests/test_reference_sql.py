"""Each job with reference SQL gives the same rows as DuckDB running that SQL on the same tables."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck, rows_of_spark, rows_of_sql
from riskatlas.plans import audits, ingest, prepare, reference_sql, reports, tiering

PLAN_MODULES = (prepare, reports, tiering, ingest, audits)
HELPERS = {"STRIP_SQL", "CATEGORY_SQL", "REGION_SQL", "UNIT_SQL", "DIGITS_SQL"}


def job(name: str):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


CASES = sorted(
    n[:-4].lower() for n in dir(reference_sql) if n.endswith("_SQL") and n not in HELPERS and job(n[:-4].lower())
)


def folders():
    root = os.environ["TEST_DATA_DIR"]
    return [d for d in (f"{root}/sf0.001", f"{root}/odd") if os.path.isdir(d)]


@pytest.fixture(scope="module", params=folders(), ids=lambda d: os.path.basename(d))
def tables_dir(request):
    return request.param


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, tables_dir, name):
    con = duck(tables_dir)
    got = rows_of_spark(job(name)(spark, tables_dir))
    want = rows_of_sql(con, getattr(reference_sql, name.upper() + "_SQL"))
    extra, missing = diff(got, want)
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])


def test_unit_estimates_within_bounds(spark, tables_dir):
    """Estimated units per region: within 5% of the exact count, exact up to 100 units."""
    exact = dict(duck(tables_dir).execute(reference_sql.EXACT_UNITS_PER_REGION_SQL).fetchall())
    got = {r["region"]: r["units_estimate"] for r in ingest.approx_units_per_region(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for region, n in exact.items():
        assert got[region] == n if n <= 100 else abs(got[region] - n) <= 0.05 * n
