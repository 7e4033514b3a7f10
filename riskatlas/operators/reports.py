"""Regional reports over the merged matrix and the stored risk profile.

Inputs are small compared with the raw facts: one row per merged entity, one
per profile entry, and the fixed region registry. Joins against the registry
and other small tables are left to Spark's size-based join choice (the
broadcast threshold is checked against the table's measured size, and AQE
re-plans with the real sizes at run time), so nothing is broadcast on trust.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskatlas import profile
from riskatlas.functions.names import canonical_region, canonical_unit
from riskatlas.functions.values import null_safe_sum, split_key, tier_score, volume_band
from riskatlas.operators.prepare import row_total

FEATURES = list(profile.FEATURES)


def dedupe_risk_profile(entries: DataFrame) -> DataFrame:
    """Clean profile keys and keep one entry per cleaned entity: the greatest raw key wins.

    Keys without '|' are ignored. Entries are never combined.
    """
    keyed = entries.filter(F.col("profile_key").contains("|"))
    region, unit = split_key("profile_key")
    keyed = keyed.select(
        canonical_region(region).alias("region"),
        canonical_unit(unit).alias("unit"),
        F.struct("risk_level", F.col("cluster_id").cast("int").alias("cluster_id"), "profile_key").alias("e"),
        "profile_key",
    )
    won = keyed.groupBy("region", "unit").agg(F.max_by("e", "profile_key").alias("e"))
    return won.select("region", "unit", "e.risk_level", "e.cluster_id", "e.profile_key")


def filter_known_regions(table: DataFrame, registry: DataFrame, col: str = "region") -> DataFrame:
    """Rows whose region equals a registry name exactly."""
    names = registry.select(F.col("region_name").alias("__region"))
    return table.join(names, table[col] == names["__region"], "left_semi")


def score_tiers(entries: DataFrame) -> DataFrame:
    """Each profile entry with the numeric score of its exact tier label."""
    return entries.select("profile_key", "risk_level", tier_score("risk_level").alias("score"))


def region_mean_score(deduped: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registry region with entries: entry count and unweighted mean tier score."""
    known = filter_known_regions(deduped, registry)
    return known.groupBy("region").agg(
        F.count("*").cast("bigint").alias("units"),
        F.avg(tier_score("risk_level").cast("double")).alias("mean_score"),
    )


def rating(
    mean_score,
    is_hub,
    high: float = profile.HIGH_MEAN,
    medium: float = profile.MEDIUM_MEAN,
    labels: Sequence[str] = profile.TIER_LABELS,
):
    """High when a hub or mean >= high; else Medium when mean >= medium; else Low."""
    return (
        F.when(F.coalesce(is_hub, F.lit(False)) | (mean_score >= high), F.lit(labels[0]))
        .when(mean_score >= medium, F.lit(labels[1]))
        .otherwise(F.lit(labels[2]))
    )


def classify_regions(
    means: DataFrame,
    registry: DataFrame,
    high: float = profile.HIGH_MEAN,
    medium: float = profile.MEDIUM_MEAN,
) -> DataFrame:
    """Rate each region of the mean-score table, forcing registry hubs High."""
    hubs = registry.filter(F.col("is_hub")).select(F.col("region_name").alias("__hub"), F.lit(True).alias("__is_hub"))
    joined = means.join(hubs, means["region"] == hubs["__hub"], "left")
    return joined.select(
        "region", "mean_score", rating(F.col("mean_score"), F.col("__is_hub"), high, medium).alias("risk_level")
    )


def region_totals(merged: DataFrame, features: Sequence[str] = profile.FEATURES) -> DataFrame:
    """Grand total and per-feature totals of each region over its merged units."""
    sums = merged.groupBy("region").agg(*[F.sum(f).cast("bigint").alias(f) for f in features])
    return sums.select("region", null_safe_sum(list(features)).cast("bigint").alias("total"), *features)


def attach_region_totals(
    rated: DataFrame,
    totals: DataFrame,
    registry: DataFrame,
    features: Sequence[str] = profile.FEATURES,
) -> DataFrame:
    """Rated regions with their totals; a rated region without totals gets zeros.

    Regions with totals but no rating are omitted.
    """
    known = filter_known_regions(totals, registry)
    joined = rated.join(known, "region", "left")
    return joined.select(
        "region",
        "risk_level",
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
        *[F.coalesce(F.col(f), F.lit(0)).cast("bigint").alias(f) for f in features],
    )


REPORT_COLUMNS = ["region", "total", *FEATURES, "risk_score", "risk_level", "inherited_from"]


def backfill_successor_regions(report: DataFrame, registry: DataFrame) -> DataFrame:
    """Copy a predecessor's report row under its successor when the successor has none.

    The copy names its source in inherited_from; original rows have NULL there.
    The copy repeats the predecessor's totals, so summing totals double-counts.
    """
    pairs = registry.filter(F.col("successor_of").isNotNull()).select(
        F.col("region_name").alias("successor"), F.col("successor_of").alias("predecessor")
    )
    base = report.select(*[c for c in REPORT_COLUMNS if c != "inherited_from"])
    missing = pairs.join(base.select(F.col("region").alias("successor")), "successor", "left_anti")
    copies = missing.join(base, missing["predecessor"] == base["region"], "inner").select(
        F.col("successor").alias("region"),
        *[c for c in REPORT_COLUMNS[1:-1]],
        F.col("predecessor").alias("inherited_from"),
    )
    originals = base.withColumn("inherited_from", F.lit(None).cast("string"))
    return originals.unionByName(copies)


def region_risk_report(
    deduped: DataFrame,
    merged: DataFrame,
    registry: DataFrame,
    high: float = profile.HIGH_MEAN,
    medium: float = profile.MEDIUM_MEAN,
) -> DataFrame:
    """Rate regions from their units' stored tiers, attach totals, backfill successors."""
    rated = classify_regions(region_mean_score(deduped, registry), registry, high, medium)
    with_totals = attach_region_totals(rated, region_totals(merged), registry)
    scored = with_totals.withColumn("risk_score", tier_score("risk_level"))
    report = scored.select(*[c for c in REPORT_COLUMNS if c != "inherited_from"])
    return backfill_successor_regions(report, registry).select(*REPORT_COLUMNS)


def region_coverage(registry: DataFrame, report: DataFrame) -> DataFrame:
    """Every registry region with its report score, 0 and total 0 when it has no report row."""
    regions = registry.select(F.col("region_name").alias("region"))
    joined = regions.join(report.select("region", "risk_score", "risk_level", "total"), "region", "left")
    return joined.select(
        "region",
        F.coalesce(F.col("risk_score"), F.lit(0)).cast("int").alias("risk_score"),
        "risk_level",
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
    )


def region_hierarchy(merged: DataFrame) -> DataFrame:
    """Each region with its distinct units sorted in code point order."""
    return merged.groupBy("region").agg(F.sort_array(F.collect_set("unit")).alias("units"))


def top_units_by_intensity(merged: DataFrame, n: int = 20) -> DataFrame:
    """The n merged entities with the highest total; ties by region then unit."""
    totals = row_total(merged).select("unit", "region", "total")
    return totals.orderBy(F.col("total").desc(), F.col("region").asc(), F.col("unit").asc()).limit(n)


def relative_intensity(top: DataFrame, n: int = 15) -> DataFrame:
    """The first n hot spots with each total as a percentage of the largest among them.

    The share is computed over the n kept rows only, so the window is bounded by n.
    """
    head = top.orderBy(F.col("total").desc(), F.col("region").asc(), F.col("unit").asc()).limit(n)
    biggest = F.max("total").over(Window.partitionBy())
    pct = F.when(biggest != 0, F.col("total") * F.lit(100.0) / biggest)
    return head.select("region", "unit", "total", pct.cast("double").alias("pct_of_max"))


def hotspot_panel(
    top: DataFrame,
    n: int = 15,
    high: int = profile.HIGH_VOLUME,
    medium: int = profile.MEDIUM_VOLUME,
) -> DataFrame:
    """Top n hot spots with rank, share of the largest and volume band."""
    rel = relative_intensity(top, n)
    rank = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("region").asc(), F.col("unit").asc()))
    return rel.select(
        rank.cast("int").alias("rank"),
        "region",
        "unit",
        "total",
        "pct_of_max",
        volume_band("total", high, medium).alias("band"),
    )


def volume_bands(
    totals: DataFrame,
    high: int = profile.HIGH_VOLUME,
    medium: int = profile.MEDIUM_VOLUME,
) -> DataFrame:
    """Band every entity's total by strict bounds."""
    return totals.select("region", "unit", "total", volume_band("total", high, medium).alias("band"))


def lookup_unit_risk(
    requests: DataFrame,
    merged: DataFrame,
    deduped: DataFrame,
    features: Sequence[str] = profile.FEATURES,
) -> DataFrame:
    """Answer each lookup with the stored tier and merged features, or not found.

    A request is found only when its cleaned key is in both the merged matrix
    and the deduplicated profile. No model is evaluated. Requests for a hot
    unit all meet the same entity row; AQE splits such a skewed partition.
    """
    known = merged.join(deduped.select("region", "unit", "risk_level"), ["region", "unit"], "inner").select(
        "region", "unit", "risk_level", *[F.col(f).cast("double").alias(f) for f in features], F.lit(True).alias("found")
    )
    asked = requests.select(
        "request_id",
        canonical_region("state").alias("region"),
        canonical_unit("district").alias("unit"),
    )
    joined = asked.join(known, ["region", "unit"], "left")
    return joined.select(
        "request_id",
        "region",
        "unit",
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "risk_level",
        *features,
    )


def region_year_trend(rows: DataFrame) -> DataFrame:
    """Per (region, year): total and the change from the region's nearest earlier year present.

    rows: (region, year, crime_count) already under the matrix rules. The
    window runs over the aggregated (region, year) table, one short partition
    per region.
    """
    totals = rows.filter(F.col("year").isNotNull()).groupBy("region", "year").agg(
        F.coalesce(F.sum("crime_count"), F.lit(0)).cast("bigint").alias("total")
    )
    prev = F.lag("total").over(Window.partitionBy("region").orderBy("year"))
    return totals.select("region", "year", "total", (F.col("total") - prev).cast("bigint").alias("change"))


def source_reconciliation(
    long_merged: DataFrame,
    wide_merged: DataFrame,
    features: Sequence[str] = profile.FEATURES,
) -> DataFrame:
    """Per merged entity, the five-feature totals of the two feeds side by side.

    Both inputs are merged matrices (cleaned keys, aliases summed), one from
    the long submissions and one from the wide uploads. An entity missing
    from one feed has total NULL there; difference is long minus wide with a
    missing side counting 0, and agree says whether both feeds give the same
    total.
    """
    a = long_merged.select("region", "unit", null_safe_sum(list(features)).cast("bigint").alias("long_total"))
    b = wide_merged.select("region", "unit", null_safe_sum(list(features)).cast("bigint").alias("wide_total"))
    joined = a.join(b, ["region", "unit"], "full_outer")
    diff = F.coalesce(F.col("long_total"), F.lit(0)) - F.coalesce(F.col("wide_total"), F.lit(0))
    return joined.select(
        "region",
        "unit",
        "long_total",
        "wide_total",
        diff.cast("bigint").alias("difference"),
        (F.col("long_total").isNotNull() & F.col("wide_total").isNotNull() & (diff == 0)).alias("agree"),
    )


def tier_agreement(deduped: DataFrame, scored: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registry region, how many profiled units keep their stored tier under today's model.

    deduped: the deduplicated profile (region, unit, risk_level); scored: the
    merged matrix tiered by the saved model (region, unit, risk_level). Only
    units present in both count. share is agreeing / units.
    """
    pairs = filter_known_regions(
        deduped.select("region", "unit", F.col("risk_level").alias("stored")), registry
    ).join(scored.select("region", "unit", F.col("risk_level").alias("model")), ["region", "unit"], "inner")
    agree = F.coalesce(F.col("stored") == F.col("model"), F.lit(False))
    return pairs.groupBy("region").agg(
        F.count("*").cast("bigint").alias("units"),
        F.sum(F.when(agree, 1).otherwise(0)).cast("bigint").alias("agreeing"),
    ).withColumn("share", (F.col("agreeing") / F.col("units")).cast("double"))
