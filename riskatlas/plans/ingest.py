"""Ingest, quality, incremental and estimate jobs over a folder of input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from riskatlas.operators import ingest as ing
from riskatlas.operators import sketches
from riskatlas.operators.incremental import IncrementalIngest, MatrixUpsert
from riskatlas.operators.prepare import build_feature_matrix, merge_entity_aliases, row_total
from riskatlas.sources import tables


def ingest_crime_reports(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Dedupe, validate and split the submissions; write clean and quarantine; return the clean table."""
    target = target or tables.output_path(spark, "ingest", fresh=True)
    ing.write_outcomes(ing.classify_reports(tables.read_crime_reports(spark, tables_dir)), target)
    return ing.read_outcome(spark, target, ing.CLEAN)


def ingest_wide_counts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Type the wide upload; write the typed table and the quarantine; return the typed table."""
    target = target or tables.output_path(spark, "wide_ingest", fresh=True)
    raw = tables.read_table(spark, tables_dir, "district_counts")
    ing.write_wide_outcomes(ing.classify_wide_lines(raw), target)
    return ing.read_wide_outcome(spark, target, ing.CLEAN)


def report_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.quality_summary(tables.read_crime_reports(spark, tables_dir))


def _load_days(reports: DataFrame) -> list[dt.date]:
    return [r["load_date"] for r in reports.select("load_date").distinct().orderBy("load_date").collect()]


def incremental_ingest_restart(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Ingest by load day with a stop half-way, a restart, and one committed day run again.

    Returns the final clean table, which equals the one-shot ingest.
    """
    store = store or tables.output_path(spark, "incremental_ingest", fresh=True)
    source = tables.read_crime_reports(spark, tables_dir)
    days = _load_days(source)
    if not days:
        return ing.split_outcomes(ing.classify_reports(source))[0]
    first_leg = IncrementalIngest(spark, store)
    stop_at = days[len(days) // 2]
    first_leg.run(source, until=stop_at)
    resumed = IncrementalIngest(spark, store)
    resumed.run(source)
    resumed.rerun_day(source, stop_at)
    resumed.run(source)
    return resumed.table(ing.CLEAN)


def upsert_feature_matrix(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge load days into a stored matrix with a stop half-way and a restart; return the matrix."""
    store = store or tables.output_path(spark, "matrix_upsert", fresh=True)
    source = tables.read_crime_reports(spark, tables_dir)
    days = _load_days(source)
    job = MatrixUpsert(spark, store)
    if days:
        job.run(source, until=days[len(days) // 3])
        job.run(source, until=days[(2 * len(days)) // 3])
    resumed = MatrixUpsert(spark, store)
    resumed.run(source)
    resumed.run(source)
    return resumed.matrix()


def _merged_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = merge_entity_aliases(build_feature_matrix(tables.read_crime_reports(spark, tables_dir)))
    return row_total(merged).select("region", "unit", "total")


def approx_units_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_units_per_region(tables.read_crime_reports(spark, tables_dir))


def approx_unit_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_total_quantiles(_merged_totals(spark, tables_dir))


def approx_top_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = tables.materialize(_merged_totals(spark, tables_dir))
    return sketches.heavy_entities(totals)


