"""Shape of the physical plans: what a large input would need from them."""

from __future__ import annotations

import os
import re

import pytest

from compare import physical_plan
from riskatlas.plans import ingest, prepare, reports, tiering

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [
    prepare.build_feature_matrix,
    prepare.merge_entity_aliases,
    reports.top_units_by_intensity,
    reports.relative_intensity,
    reports.region_year_trend,
    reports.lookup_unit_risk,
    reports.top_regions_per_year,
    tiering.score_with_model,
    ingest.approx_units_per_region,
    ingest.report_quality_summary,
]


@pytest.fixture(scope="module")
def tables_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, tables_dir, job):
    plan = physical_plan(job(spark, tables_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_matrix_plan_prunes_and_shuffles_once_by_id(spark, tables_dir):
    plan = physical_plan(prepare.feature_matrix(spark, tables_dir))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "remarks" not in schema and "load_date" not in schema and "submitted_at" not in schema
    assert "PushedFilters: [IsNotNull(district)]" in plan
    by_id = [line for line in plan.splitlines() if re.search(r"hashpartitioning\(report_id#\d+L?, \d+\)", line)]
    assert len(by_id) == 1


def test_top_k_is_planned_per_partition(spark, tables_dir):
    assert "TakeOrderedAndProject" in physical_plan(reports.top_units_by_intensity(spark, tables_dir))


def test_unpartitioned_window_sits_above_a_limit(spark, tables_dir):
    plan = physical_plan(reports.relative_intensity(spark, tables_dir))
    tree = plan.split("\n\n")[0]
    assert tree.index("Window") < tree.index("TakeOrderedAndProject")


def test_ranking_window_is_partitioned_by_year_and_limited_early(spark, tables_dir):
    plan = physical_plan(reports.top_regions_per_year(spark, tables_dir))
    blocks = [b for b in plan.split("\n\n") if b.lstrip().startswith("(")]
    windows = [b for b in blocks if b.splitlines()[0].endswith(" Window")]
    assert windows and all(re.search(r"windowspecdefinition\(year#\d+", b) for b in windows)
    # The rank filter is applied per partition before the shuffle, and again after it.
    limits = [b for b in blocks if "WindowGroupLimit" in b.splitlines()[0]]
    assert any("Partial" in b for b in limits) and any("Final" in b for b in limits)


def exchanges(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", physical_plan(df), re.M))


def test_filters_do_not_shuffle_and_name_lists_shuffle_once(spark, tables_dir):
    assert exchanges(prepare.drop_subtotal_rows(spark, tables_dir)) == 0
    assert exchanges(prepare.filter_categories(spark, tables_dir)) == 0
    assert exchanges(prepare.canonicalize_regions(spark, tables_dir)) == 1
