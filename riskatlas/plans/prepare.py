"""Preparation jobs over a folder of input tables.

Each job takes the session and the folder holding the tables and returns a
DataFrame; jobs that persist a table write it under the session's shared
output folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskatlas import profile
from riskatlas.functions.names import canonical_category, canonical_region, canonical_unit
from riskatlas.operators import prepare as ops
from riskatlas.sources import tables
from riskatlas.sources.csv import read_typed_csv, write_feature_csv as write_csv
from riskatlas.sources.writers import write_feature_matrix as write_matrix

FEATURES = list(profile.FEATURES)


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long-path feature matrix over crime_reports (not persisted)."""
    return ops.build_feature_matrix(tables.read_crime_reports(spark, tables_dir))


def merged_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature matrix with both keys cleaned and aliases summed."""
    return ops.merge_entity_aliases(feature_matrix(spark, tables_dir))


def merged_matrix_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged matrix written to the checkpoint folder, for jobs that join on its keys."""
    return tables.materialize(merged_matrix(spark, tables_dir))


def merged_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged entities with their five-feature total."""
    return ops.row_total(merged_matrix(spark, tables_dir)).select("region", "unit", "total")


def canonicalize_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw region spelling with its cleaned name."""
    raw = tables.read_crime_reports(spark, tables_dir).select(F.col("state_ut").alias("raw")).distinct()
    return raw.select("raw", canonical_region("raw").alias("region"))


def canonicalize_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw unit spelling with its cleaned name."""
    raw = tables.read_crime_reports(spark, tables_dir).select(F.col("district").alias("raw")).distinct()
    return raw.select("raw", canonical_unit("raw").alias("unit"))


def canonicalize_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw category label with its cleaned form."""
    raw = tables.read_crime_reports(spark, tables_dir).select(F.col("crime_type").alias("raw")).distinct()
    return raw.select("raw", canonical_category("raw").alias("category"))


def drop_subtotal_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw submissions without subtotal rows, NULL units kept."""
    return ops.drop_subtotal_rows(tables.read_crime_reports(spark, tables_dir), "district", keep_null=True)


def filter_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw submissions in the five tiering categories, label cleaned."""
    return ops.filter_categories(tables.read_crime_reports(spark, tables_dir))


def pivot_long_to_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category sums per raw (state_ut, district)."""
    return ops.pivot_long_to_wide(tables.read_crime_reports(spark, tables_dir))


def conform_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw pivot conformed to the five features."""
    wide = ops.pivot_long_to_wide(tables.read_crime_reports(spark, tables_dir))
    wide = wide.withColumnRenamed("state_ut", "region").withColumnRenamed("district", "unit")
    return ops.conform_features(wide, fill_missing=True)


def select_feature_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature matrix with the saved model's feature columns in the model's order."""
    stats = tables.read_table(spark, tables_dir, "scaler_stats")
    order = [profile.feature_column(r["feature"]) for r in stats.orderBy("position").select("feature").collect()]
    return ops.select_feature_columns(feature_matrix(spark, tables_dir), order)


def read_typed_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide counts with declared types; fails clearly when the table is missing."""
    return tables.read_typed_facts(spark, tables_dir)


def sum_wide_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide counts collapsed over years per raw (state_ut, district)."""
    return ops.sum_wide_by_entity(tables.read_typed_facts(spark, tables_dir))


def build_feature_matrix(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Build the long-path feature matrix, write it as the feature matrix table, read it back."""
    target = target or tables.output_path(spark, "feature_matrix", fresh=True)
    return write_matrix(feature_matrix(spark, tables_dir), target)


def unit_year_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature matrix per unit and year; submissions without a year form a row of their own."""
    return ops.build_feature_matrix(tables.read_crime_reports(spark, tables_dir), by=["year"])


def build_feature_matrix_wide(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Build the wide-path feature matrix, write it, read it back."""
    target = target or tables.output_path(spark, "feature_matrix_wide", fresh=True)
    matrix = ops.build_feature_matrix_wide(tables.read_typed_facts(spark, tables_dir))
    return write_matrix(matrix, target)


def write_feature_matrix(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Overwrite a stored copy of the matrix; writing twice still leaves one copy."""
    target = target or tables.output_path(spark, "feature_matrix_copy", fresh=True)
    matrix = tables.materialize(feature_matrix(spark, tables_dir))
    write_matrix(matrix, target)
    return write_matrix(matrix, target)


def merge_entity_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged feature matrix."""
    return merged_matrix(spark, tables_dir)


def row_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-feature total per merged entity."""
    return merged_totals(spark, tables_dir)


def entity_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities before and after alias merging, in one aggregate over the matrix."""
    matrix = feature_matrix(spark, tables_dir)
    return matrix.agg(
        F.count("*").cast("bigint").alias("prepared"),
        F.count_distinct(canonical_region("region"), canonical_unit("unit")).cast("bigint").alias("merged"),
    )


def alias_collision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged entities that several raw spellings collapse into."""
    return ops.alias_collisions(feature_matrix(spark, tables_dir))


def write_feature_csv(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Overwrite a header-CSV copy of the matrix (written twice, one copy left) and read it back typed."""
    target = target or tables.output_path(spark, "feature_matrix_csv", fresh=True)
    matrix = tables.materialize(feature_matrix(spark, tables_dir))
    write_csv(matrix, target)
    return write_csv(matrix, target)


# Columns of an upload whose types are known whatever its cells look like.
UPLOAD_TYPES = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("state_ut", "district", "crime_type")]
    + [T.StructField(f, T.LongType()) for f in FEATURES]
)
UPLOAD_HEADINGS = {"region": "STATE/UT", "unit": "DISTRICT"} | {profile.feature_column(c): c for c in profile.CATEGORIES}


def csv_to_feature_matrix(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Turn an uploaded header CSV into the feature matrix, written as a header CSV to target and read back.

    An upload with crime_type and crime_count has one line per category, any other one column per category.
    Every line counts unless the upload has a report_id. Fails clearly when source is missing.
    """
    facts = read_typed_csv(spark, source, UPLOAD_TYPES, digits_only=True)
    if "crime_count" in facts.columns:
        facts = facts.withColumn("crime_count", F.col("crime_count").try_cast("bigint"))
    return write_csv(ops.prepare_features(facts), target, UPLOAD_HEADINGS)
