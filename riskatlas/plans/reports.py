"""Report, preset and lookup jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.functions.names import canonical_region
from riskatlas.operators import presets
from riskatlas.operators import prepare as prep
from riskatlas.operators import reports as rep
from riskatlas.plans.prepare import merged_matrix, merged_matrix_table, merged_totals
from riskatlas.sources import tables


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "region_registry")


def _deduped_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.dedupe_risk_profile(tables.read_table(spark, tables_dir, "risk_profile_entries"))


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presets.register_fact_view(tables.read_typed_facts(spark, tables_dir))


# Presets over the crimes view.


def register_fact_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the typed wide counts as the view 'crimes' and return its rows."""
    return _facts(spark, tables_dir)


def yearly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presets.yearly_average(_facts(spark, tables_dir))


def compare_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presets.compare_measures(_facts(spark, tables_dir))


def combined_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presets.combined_measure(_facts(spark, tables_dir))


def yearly_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presets.yearly_total(_facts(spark, tables_dir))


def top_regions_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presets.top_regions_per_year(_facts(spark, tables_dir))


def top_units_by_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presets.top_units_by_measure(_facts(spark, tables_dir))


def guarded_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the saved ad-hoc texts against the crimes view through the SELECT guard."""
    _facts(spark, tables_dir)
    return presets.guarded_select(tables.read_table(spark, tables_dir, "saved_queries"))


# Hot spots and bands over the merged matrix.


def top_units_by_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.top_units_by_intensity(merged_matrix(spark, tables_dir))


def relative_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.relative_intensity(rep.top_units_by_intensity(merged_matrix(spark, tables_dir)))


def hotspot_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.hotspot_panel(rep.top_units_by_intensity(merged_matrix(spark, tables_dir)))


def volume_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.volume_bands(merged_totals(spark, tables_dir))


def region_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.region_hierarchy(merged_matrix(spark, tables_dir))


def region_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.region_totals(merged_matrix(spark, tables_dir))


def region_year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly five-feature totals per cleaned region with the change from the previous year."""
    rows = prep.matrix_rows(tables.read_crime_reports(spark, tables_dir), extra=["year"])
    per_raw = rows.filter(F.col("year").isNotNull()).groupBy("state_ut", "year").agg(
        F.sum("crime_count").alias("crime_count")
    )
    cleaned = per_raw.select(canonical_region("state_ut").alias("region"), "year", "crime_count")
    return rep.region_year_trend(cleaned)


# Profile, registry and the region report.


def dedupe_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _deduped_profile(spark, tables_dir)


def score_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.score_tiers(tables.read_table(spark, tables_dir, "risk_profile_entries"))


def filter_known_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.filter_known_regions(merged_matrix_table(spark, tables_dir), _registry(spark, tables_dir))


def region_mean_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.region_mean_score(_deduped_profile(spark, tables_dir), _registry(spark, tables_dir))


def classify_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    registry = _registry(spark, tables_dir)
    return rep.classify_regions(rep.region_mean_score(_deduped_profile(spark, tables_dir), registry), registry)


def attach_region_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    registry = _registry(spark, tables_dir)
    rated = rep.classify_regions(rep.region_mean_score(_deduped_profile(spark, tables_dir), registry), registry)
    return rep.attach_region_totals(rated, rep.region_totals(merged_matrix_table(spark, tables_dir)), registry)


def region_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region report (not persisted)."""
    return rep.region_risk_report(
        _deduped_profile(spark, tables_dir), merged_matrix_table(spark, tables_dir), _registry(spark, tables_dir)
    )


def region_risk_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Build the region report, write it as the region report table and read it back."""
    target = target or tables.output_path(spark, "region_report", fresh=True)
    report = region_report(spark, tables_dir)
    report.write.mode("overwrite").parquet(target)
    return spark.read.schema(report.schema).parquet(target)


def backfill_successor_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report before backfill, then the successor copies added again."""
    before = region_report(spark, tables_dir).filter(F.col("inherited_from").isNull())
    return rep.backfill_successor_regions(before, _registry(spark, tables_dir))


def region_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.region_coverage(_registry(spark, tables_dir), region_report(spark, tables_dir))


def lookup_unit_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = tables.read_table(spark, tables_dir, "lookup_requests")
    return rep.lookup_unit_risk(requests, merged_matrix_table(spark, tables_dir), _deduped_profile(spark, tables_dir))


def source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-feed and wide-feed five-feature totals per merged entity, with their difference."""
    wide = prep.merge_entity_aliases(prep.build_feature_matrix_wide(tables.read_typed_facts(spark, tables_dir)))
    return rep.source_reconciliation(merged_matrix_table(spark, tables_dir), tables.materialize(wide))


def tier_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known region, the share of profiled units whose stored tier the saved model still gives."""
    from riskatlas.operators.tiering import score_with_model
    from riskatlas.plans.tiering import saved_bundle

    merged = merged_matrix_table(spark, tables_dir)
    scored = score_with_model(merged, saved_bundle(spark, tables_dir))
    return rep.tier_agreement(_deduped_profile(spark, tables_dir), scored, _registry(spark, tables_dir))
