"""Preparation: raw category submissions or wide uploads into the feature matrix.

The feature matrix has one row per (region, unit) and one bigint column per
tiering category. Every step is a projection, filter or grouped sum, so Spark
plans the whole preparation as one scan, a map-side partial aggregate and a
small final aggregate over entity keys. Skewed units are harmless: partial
aggregation collapses each unit to one row per task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskatlas import profile
from riskatlas.functions.names import canonical_category, canonical_region, canonical_unit
from riskatlas.functions.values import null_safe_sum

KEYS = list(profile.KEYS)


def drop_subtotal_rows(
    df: DataFrame,
    col: str = "district",
    marker: str = profile.SUBTOTAL_MARKER,
    keep_null: bool = True,
) -> DataFrame:
    """Drop rows whose unit, upper-cased, contains the subtotal marker.

    Rows with a NULL unit are kept when keep_null is true and dropped otherwise.
    """
    c = F.col(col)
    keep = ~F.upper(c).contains(marker.upper())
    keep = (c.isNull() | keep) if keep_null else (c.isNotNull() & keep)
    return df.filter(keep)


def filter_categories(
    df: DataFrame,
    col: str = "crime_type",
    categories: Sequence[str] = profile.CATEGORIES,
) -> DataFrame:
    """Keep rows whose cleaned category is listed, replacing the label by its cleaned form."""
    cleaned = df.withColumn(col, canonical_category(col))
    return cleaned.filter(F.col(col).isin(list(categories)))


def dedupe_reports(df: DataFrame, key: str = "report_id") -> DataFrame:
    """Keep one row per submission id; resent copies repeat the whole row."""
    return df.dropDuplicates([key])


def category_sums(
    df: DataFrame,
    keys: Sequence[Column],
    category: Column,
    value: Column,
    categories: Sequence[str],
) -> DataFrame:
    """One column per category with sum(value), via conditional sums in a single aggregate.

    A pivot with explicit values plans a second shuffle; conditional sums do not.
    """
    aggs = [
        F.coalesce(F.sum(F.when(category == F.lit(cat), value)), F.lit(0)).cast("bigint").alias(
            profile.feature_column(cat)
        )
        for cat in categories
    ]
    return df.groupBy(*keys).agg(*aggs)


def pivot_long_to_wide(
    reports: DataFrame,
    categories: Sequence[str] = profile.CATEGORIES,
) -> DataFrame:
    """Sum counts per raw (state_ut, district) and category into one column per category.

    Each submission counts once; rows with a NULL key are dropped; names are
    not cleaned and no subtotal filter applies. Only entities with at least one
    row in the listed categories appear; empty cells are 0.
    """
    rows = reports.select(
        "report_id", "state_ut", "district", canonical_category("crime_type").alias("category"), "crime_count"
    )
    rows = rows.filter(
        F.col("state_ut").isNotNull() & F.col("district").isNotNull() & F.col("category").isin(list(categories))
    )
    rows = dedupe_reports(rows)
    return category_sums(rows, [F.col("state_ut"), F.col("district")], F.col("category"), F.col("crime_count"), categories)


def conform_features(
    df: DataFrame,
    keys: Sequence[str] = profile.KEYS,
    features: Sequence[str] = profile.FEATURES,
    fill_missing: bool = True,
) -> DataFrame:
    """Project exactly the keys plus the features in order.

    An absent feature becomes 0 when fill_missing is true (the long path) and
    is an error otherwise (the wide path). No other column survives.
    """
    missing = [f for f in features if f not in df.columns]
    if missing and not fill_missing:
        raise ValueError(f"matrix lacks feature columns: {', '.join(missing)}")
    absent_keys = [k for k in keys if k not in df.columns]
    if absent_keys:
        raise ValueError(f"matrix lacks key columns: {', '.join(absent_keys)}")
    cols = [F.col(k) for k in keys]
    cols += [F.col(f).cast("bigint").alias(f) if f in df.columns else F.lit(0).cast("bigint").alias(f) for f in features]
    return df.select(*cols)


def select_feature_columns(
    df: DataFrame,
    feature_order: Sequence[str] | None,
    keys: Sequence[str] = profile.KEYS,
) -> DataFrame:
    """Keys then the model's feature columns in the model's order.

    Without a model (feature_order None) every non-key column is kept in the
    matrix's own order.
    """
    if feature_order is None:
        feature_order = [c for c in df.columns if c not in keys]
    missing = [f for f in feature_order if f not in df.columns]
    if missing:
        raise ValueError(f"matrix lacks model features: {', '.join(missing)}")
    return df.select(*[F.col(k) for k in keys], *[F.col(f) for f in feature_order])


def sum_wide_by_entity(
    typed: DataFrame,
    features: Sequence[str] = profile.FEATURES,
) -> DataFrame:
    """Collapse the years of typed wide counts per raw (state_ut, district).

    Lines with a NULL district are dropped; NULL cells are ignored and an
    all-NULL feature gives 0. Repeated lines count each time.
    """
    rows = typed.filter(F.col("district").isNotNull())
    return rows.groupBy("state_ut", "district").agg(
        *[F.coalesce(F.sum(f), F.lit(0)).cast("bigint").alias(f) for f in features]
    )


def matrix_rows(
    reports: DataFrame,
    categories: Sequence[str] = profile.CATEGORIES,
    marker: str = profile.SUBTOTAL_MARKER,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Submissions under the matrix rules, one row per report_id if there is one, region still raw.

    Rows with a NULL or subtotal unit and rows outside the listed categories
    are dropped before the resend dedupe, so the one large shuffle (on
    report_id, evenly spread because ids are unique) carries only rows that
    count. Columns: report_id, state_ut, district, category, crime_count and
    any extra columns asked for.
    """
    ids = [c for c in reports.columns if c == "report_id"]
    rows = reports.select(
        *ids,
        "state_ut",
        "district",
        canonical_category("crime_type").alias("category"),
        "crime_count",
        *extra,
    )
    rows = drop_subtotal_rows(rows, "district", marker, keep_null=False)
    rows = rows.filter(F.col("category").isin(list(categories)))
    return dedupe_reports(rows) if ids else rows


def build_feature_matrix(
    reports: DataFrame,
    categories: Sequence[str] = profile.CATEGORIES,
    marker: str = profile.SUBTOTAL_MARKER,
    by: Sequence[str] = (),
) -> DataFrame:
    """Feature matrix from long category submissions, per unit and whatever columns by adds, such as year.

    Each submission counts once; rows with a NULL or subtotal unit are dropped;
    the region is cleaned and the unit kept as given; only the listed
    categories count. NULL counts are ignored, negative counts added as given,
    and a category with no rows is 0.

    The category sums are first taken per raw (state_ut, district), which
    partial aggregation collapses map-side; only that small result gets the
    region cleaning and the final regroup by cleaned region.
    """
    rows = matrix_rows(reports, categories, marker, by)
    keys = [F.col(c) for c in ("state_ut", "district", *by)]
    per_raw = category_sums(rows, keys, F.col("category"), F.col("crime_count"), categories)
    features = [profile.feature_column(c) for c in categories]
    return per_raw.groupBy(canonical_region("state_ut").alias("region"), F.col("district").alias("unit"), *by).agg(
        *[F.sum(f).cast("bigint").alias(f) for f in features]
    )


def build_feature_matrix_wide(
    typed: DataFrame,
    features: Sequence[str] = profile.FEATURES,
    marker: str = profile.SUBTOTAL_MARKER,
) -> DataFrame:
    """Feature matrix from typed wide counts, summing each entity's lines over all years."""
    missing = [f for f in features if f not in typed.columns]
    if missing:
        raise ValueError(f"wide counts lack feature columns: {', '.join(missing)}")
    rows = drop_subtotal_rows(typed, "district", marker, keep_null=False)
    rows = rows.select(canonical_region("state_ut").alias("region"), F.col("district").alias("unit"), *features)
    return rows.groupBy("region", "unit").agg(
        *[F.coalesce(F.sum(f), F.lit(0)).cast("bigint").alias(f) for f in features]
    )


def merge_entity_aliases(
    matrix: DataFrame,
    features: Sequence[str] = profile.FEATURES,
) -> DataFrame:
    """Clean both keys again and add up the rows that then share a key."""
    cleaned = matrix.select(
        canonical_region("region").alias("region"),
        canonical_unit("unit").alias("unit"),
        *features,
    )
    return cleaned.groupBy("region", "unit").agg(*[F.sum(f).cast("bigint").alias(f) for f in features])


def row_total(
    matrix: DataFrame,
    features: Sequence[str] = profile.FEATURES,
    name: str = "total",
) -> DataFrame:
    """Add the row total of the feature columns, NULL counting as 0."""
    return matrix.withColumn(name, null_safe_sum(features).cast("bigint"))


def alias_collisions(matrix: DataFrame, features: Sequence[str] = profile.FEATURES) -> DataFrame:
    """Merged entities that two or more matrix rows collapse into, with the raw keys."""
    keyed = matrix.select(
        canonical_region("region").alias("m_region"),
        canonical_unit("unit").alias("m_unit"),
        F.concat(F.col("region"), F.lit("|"), F.col("unit")).alias("raw_key"),
        null_safe_sum(features).alias("row_sum"),
    )
    grouped = keyed.groupBy("m_region", "m_unit").agg(
        F.count("*").alias("n"),
        F.sort_array(F.collect_set("raw_key")).alias("raw_keys"),
        F.sum("row_sum").cast("bigint").alias("total"),
    )
    return grouped.filter(F.col("n") >= 2).select(
        F.col("m_region").alias("region"),
        F.col("m_unit").alias("unit"),
        F.size("raw_keys").cast("int").alias("raw_count"),
        "raw_keys",
        "total",
    )


def prepare_features(
    facts: DataFrame,
    categories: Sequence[str] = profile.CATEGORIES,
    marker: str = profile.SUBTOTAL_MARKER,
) -> DataFrame:
    """Feature matrix from either layout, told apart by its columns.

    Long facts (crime_type and crime_count columns) take the long path; a
    report_id column, when present, makes each submission count once. Other
    facts take the wide path, where every feature column must exist.
    Region and unit columns are state_ut and district.
    """
    if "crime_type" in facts.columns and "crime_count" in facts.columns:
        return build_feature_matrix(facts, categories, marker)
    features = [profile.feature_column(c) for c in categories]
    return build_feature_matrix_wide(facts, features, marker)
