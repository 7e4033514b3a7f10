"""Tiering jobs: fit, score, name clusters, and persist model and profile."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskatlas import profile
from riskatlas.functions.names import canonical_region, canonical_unit
from riskatlas.functions.values import join_key, split_key
from riskatlas.operators import model_choice
from riskatlas.operators import reports as rep
from riskatlas.operators import tiering as tier
from riskatlas.operators.prepare import merge_entity_aliases
from riskatlas.plans.prepare import feature_matrix, unit_year_matrix
from riskatlas.sources import bundle as bundle_io
from riskatlas.sources import tables
from riskatlas.sources.writers import write_feature_matrix
from riskatlas.sources.writers import write_risk_profile as write_profile

log = logging.getLogger(__name__)


def saved_bundle(spark: SparkSession, tables_dir: str) -> tier.ModelBundle:
    """The saved model of the tables folder: scaler_stats, cluster_centers, labels by rank."""
    stats = tables.read_table(spark, tables_dir, "scaler_stats")
    centers = tables.read_table(spark, tables_dir, "cluster_centers")
    return bundle_io.bundle_from_tables(stats, centers, tier.level_mapping(centers))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tier.assemble_features(feature_matrix(spark, tables_dir))


def scaler_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tier.scaler_statistics(feature_matrix(spark, tables_dir))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    matrix = tables.materialize(feature_matrix(spark, tables_dir))
    return tier.standardize(matrix, tier.fit_scaler(matrix))


def kmeans_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means (k=3, seed 42) on z-scores; each entity with its cluster and that cluster's centre."""
    matrix = tables.materialize(feature_matrix(spark, tables_dir))
    stats = tier.fit_scaler(matrix)
    centers, _ = tier.fit_kmeans(tier.standardize(matrix, stats), rows=stats.n_rows)
    bundle = tier.ModelBundle(scaler=stats, centers=centers)
    assigned = tier.assign_clusters(matrix, bundle)
    lookup = F.create_map(
        *[x for i, c in sorted(centers.items()) for x in (F.lit(i), F.array(*[F.lit(float(v)) for v in c]))]
    )
    return assigned.select(
        "region", "unit", F.col("cluster_id").alias("cluster"), F.element_at(lookup, F.col("cluster_id")).alias("center")
    )


def rank_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tier.rank_centroids(tables.read_table(spark, tables_dir, "cluster_centers"))


def label_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each profile entry with the saved model's label for its cluster id, beside its stored label."""
    mapping = tier.rank_centroids(tables.read_table(spark, tables_dir, "cluster_centers")).select(
        "cluster_id", F.col("risk_level").alias("model_level")
    )
    entries = tables.read_table(spark, tables_dir, "risk_profile_entries")
    # The mapping has exactly one row per tier label (checked by rank_centroids).
    joined = entries.join(F.broadcast(mapping), "cluster_id", "left")
    return joined.select("profile_key", "cluster_id", "risk_level", "model_level")


def score_with_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tier.score_with_model(feature_matrix(spark, tables_dir), saved_bundle(spark, tables_dir))


def model_bundle_roundtrip(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Save the saved model as a bundle (replacing the target), load it back, list it per cluster."""
    target = target or tables.output_path(spark, "model_bundle", fresh=True)
    bundle_io.save_bundle(spark, saved_bundle(spark, tables_dir), target)
    return bundle_io.bundle_frame(spark, bundle_io.load_bundle(spark, target))


def train_risk_tiers(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Train tiers on the feature matrix; save the bundle and the risk profile under target."""
    target = target or tables.output_path(spark, "risk_tiers", fresh=True)
    return train_and_save(feature_matrix(spark, tables_dir), target)


def train_and_save(matrix: DataFrame, target: str) -> DataFrame:
    """Fit tiers, save bundle and profile under target, and return the tiers read back."""
    spark = matrix.sparkSession
    matrix = tables.materialize(matrix)
    result = tier.train(matrix)
    bundle_io.save_bundle(spark, result.bundle, f"{target}/bundle")
    tiers = result.tiers.select("region", "unit", "cluster_id", "risk_level")
    tiers.write.mode("overwrite").parquet(f"{target}/tiers")
    tiers = spark.read.schema(tiers.schema).parquet(f"{target}/tiers")
    entries = tiers.select(join_key("region", "unit").alias("profile_key"), "risk_level", "cluster_id")
    write_profile(entries, f"{target}/profile")
    log.info("trained risk tiers on %d entities in %d iterations", result.n_entities, result.iterations)
    return tiers


def tier_unit_years(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Tier every unit in every year with one model over all years, beside its tier in the year before.

    The bundle is saved under target, so later years can be scored with it.
    """
    target = target or tables.output_path(spark, "unit_year_tiers", fresh=True)
    keys = ["region", "unit", "year"]
    matrix = tables.materialize(unit_year_matrix(spark, tables_dir).filter("year is not null"))
    result = tier.train(matrix, keys=keys)
    bundle_io.save_bundle(spark, result.bundle, f"{target}/bundle")
    before = F.lag("risk_level").over(Window.partitionBy("region", "unit").orderBy("year"))
    return result.tiers.select(*keys, "cluster_id", "risk_level", before.alias("previous_level"))


def compare_cluster_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost and separation of two to eight clusters over the standardised matrix."""
    return model_choice.compare_cluster_counts(tables.materialize(standardize_features(spark, tables_dir)))


def tier_seed_stability(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Fit the tiers from ten seeds; save the best fit and every entity's tiers under target."""
    target = target or tables.output_path(spark, "seed_fits", fresh=True)
    matrix = tables.materialize(feature_matrix(spark, tables_dir))
    stats = tier.fit_scaler(matrix)
    fits = model_choice.compare_seeds(tables.materialize(tier.standardize(matrix, stats)))
    levels = dict(enumerate(profile.TIER_LABELS))
    bundle_io.save_bundle(spark, tier.ModelBundle(stats, fits.centers[fits.best], levels), f"{target}/bundle")
    fits.tiers.write.mode("overwrite").parquet(f"{target}/tiers")
    return fits.summary


def refresh_risk_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """From raw submissions to the region report in one run, with newly trained tiers.

    Under target: matrix, the model bundle, tiers, the risk profile, and the report, which is read back.
    """
    target = target or tables.output_path(spark, "refresh", fresh=True)
    matrix = write_feature_matrix(feature_matrix(spark, tables_dir), f"{target}/matrix")
    tiers = train_and_save(matrix, target)
    # Both names stay apart here, as a region's name may hold the key's separator.
    won = tiers.groupBy(canonical_region("region").alias("r"), canonical_unit("unit").alias("u")).agg(
        F.max_by("risk_level", F.struct("region", "unit")).alias("risk_level")
    )
    profiled = tables.materialize(won.select(F.col("r").alias("region"), F.col("u").alias("unit"), "risk_level"))
    merged = tables.materialize(merge_entity_aliases(matrix))
    report = rep.region_risk_report(profiled, merged, tables.read_table(spark, tables_dir, "region_registry"))
    report.write.mode("overwrite").parquet(f"{target}/report")
    return spark.read.schema(report.schema).parquet(f"{target}/report")


def write_risk_profile(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Export the stored profile entries as JSON Lines and read the file back."""
    target = target or tables.output_path(spark, "risk_profile", fresh=True)
    return write_profile(tables.read_table(spark, tables_dir, "risk_profile_entries"), target)


def entity_key_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each profile key at its first '|' and join the parts back."""
    entries = tables.read_table(spark, tables_dir, "risk_profile_entries")
    region, unit = split_key("profile_key")
    parts = entries.select("profile_key", region.alias("region"), unit.alias("unit"))
    return parts.withColumn("rebuilt", join_key("region", "unit"))


