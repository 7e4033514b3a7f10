"""Upkeep jobs: alias candidates, missing returns, tier history, subtotals and odd counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskatlas.operators import audits
from riskatlas.plans.prepare import merged_totals, unit_year_matrix
from riskatlas.sources import tables


def suggest_unit_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of one region whose cleaned names are one typing slip apart, with their totals."""
    return audits.one_slip_apart(tables.materialize(merged_totals(spark, tables_dir)))


def missing_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years for which a unit sent nothing although it reported before and after."""
    return audits.missing_returns(tables.read_crime_reports(spark, tables_dir))


def tier_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unit's tiers in successive profile exports, with the time of each change."""
    return audits.tier_history(tables.read_table(spark, tables_dir, "risk_profile_exports"))


def reconcile_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded subtotals beside the sums of the units' lines."""
    return audits.reconcile_subtotals(tables.read_typed_facts(spark, tables_dir))


def flag_unusual_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly counts far out of line with the same unit's other years."""
    return audits.unusual_counts(unit_year_matrix(spark, tables_dir))
