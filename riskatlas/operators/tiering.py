"""Risk tiering: standardise the feature matrix, cluster it with k-means, name the clusters.

The matrix holds one row per entity, so it is far smaller than the raw facts;
still, nothing here collects it. Only the model parameters reach the driver:
per-feature mean and standard deviation (one aggregate row) and the k centres
that MLlib returns. Scoring with a saved model is a projection: z-scores and
the distances to the k centres are native column expressions, so it runs in
whole-stage generated code next to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskatlas import profile


@dataclass(frozen=True)
class ScalerStats:
    """Standardisation of a model: per feature, in vector order."""

    columns: list[str]
    labels: list[str]
    means: list[float]
    stds: list[float]
    n_rows: int


@dataclass(frozen=True)
class ModelBundle:
    """A tiering model: scaler, centres in standardised space, and one label per centre."""

    scaler: ScalerStats
    centers: dict[int, list[float]]
    levels: dict[int, str] = field(default_factory=dict)


class TieringError(ValueError):
    """Raised when the matrix cannot be tiered (NULL features, too few distinct points)."""


def _features(features: Sequence[str] | None) -> list[str]:
    return list(features) if features is not None else list(profile.FEATURES)


def assemble_features(
    matrix: DataFrame,
    features: Sequence[str] | None = None,
    keys: Sequence[str] = profile.KEYS,
    name: str = "features",
) -> DataFrame:
    """Pack the feature columns into one array<double> in the given order.

    A NULL feature fails the job with a clear message instead of producing a row.
    """
    cols = _features(features)
    any_null = F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1 else F.col(cols[0]).isNull()
    packed = F.array(*[F.col(c).cast("double") for c in cols])
    checked = F.when(any_null, F.raise_error(F.lit(f"NULL feature value; cannot assemble {', '.join(cols)}"))).otherwise(
        packed
    )
    return matrix.select(*[F.col(k) for k in keys], checked.alias(name))


def scaler_statistics(
    matrix: DataFrame,
    features: Sequence[str] | None = None,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Per-feature mean, sample standard deviation, variance and row count, one row per feature.

    One aggregate pass over the matrix; the single result row is unpivoted into
    one row per feature. With one entity the standard deviation is 0.
    """
    cols = _features(features)
    names = list(labels) if labels is not None else list(profile.CATEGORIES)[: len(cols)]
    aggs = [F.count("*").alias("n")]
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.coalesce(F.stddev_samp(x), F.lit(0.0)).alias(f"s{i}")]
    one = matrix.agg(*aggs)
    entries = [
        F.struct(
            F.lit(names[i]).alias("feature"),
            F.lit(i).alias("position"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("std"),
            (F.col(f"s{i}") * F.col(f"s{i}")).alias("variance"),
            F.col("n").cast("bigint").alias("n"),
        )
        for i in range(len(cols))
    ]
    return one.select(F.inline(F.array(*entries)))


def fit_scaler(
    matrix: DataFrame,
    features: Sequence[str] | None = None,
    labels: Sequence[str] | None = None,
) -> ScalerStats:
    """Fit the standardisation; only the one-row aggregate reaches the driver."""
    cols = _features(features)
    names = list(labels) if labels is not None else list(profile.CATEGORIES)[: len(cols)]
    rows = scaler_statistics(matrix, cols, names).orderBy("position").collect()
    if not rows or rows[0]["n"] == 0:
        raise TieringError("the feature matrix is empty")
    return ScalerStats(
        columns=cols,
        labels=names,
        means=[float(r["mean"]) for r in rows],
        stds=[float(r["std"]) for r in rows],
        n_rows=int(rows[0]["n"]),
    )


def _z_scores(stats: ScalerStats) -> list[Column]:
    out = []
    for c, mean, std in zip(stats.columns, stats.means, stats.stds):
        x = F.col(c).cast("double")
        out.append(F.lit(0.0) if std == 0 else (x - F.lit(mean)) / F.lit(std))
    return out


def standardize(
    matrix: DataFrame,
    stats: ScalerStats,
    keys: Sequence[str] = profile.KEYS,
    name: str = "scaled",
) -> DataFrame:
    """z-scores in vector order; a feature with standard deviation 0 gives 0."""
    return matrix.select(*[F.col(k) for k in keys], F.array(*_z_scores(stats)).alias(name))


def nearest_center(z: Sequence[Column], centers: dict[int, list[float]]) -> Column:
    """Id of the centre nearest to z by Euclidean distance, the lower id on an exact tie."""
    candidates = []
    for cid in sorted(centers):
        center = centers[cid]
        dist = None
        for zi, ci in zip(z, center):
            term = (zi - F.lit(float(ci))) * (zi - F.lit(float(ci)))
            dist = term if dist is None else dist + term
        candidates.append(F.struct(dist.alias("d"), F.lit(int(cid)).alias("id")))
    best = candidates[0] if len(candidates) == 1 else F.least(*candidates)
    return best.getField("id")


def fit_kmeans(
    scaled: DataFrame,
    k: int = 3,
    seed: int = 42,
    max_iter: int = 20,
    tol: float = 1e-4,
    column: str = "scaled",
    keys: Sequence[str] = profile.KEYS,
    rows: int | None = None,
    rows_per_partition: int = 200_000,
) -> tuple[dict[int, list[float]], int]:
    """Fit MLlib k-means (k-means|| init, Euclidean) and return (centres, iterations run).

    The seed alone does not make k-means repeatable: initialisation samples
    per partition. The input is therefore hash-partitioned by entity key into
    a number of partitions that depends only on the row count, and sorted
    inside each, so the same matrix gives the same model on any cluster.
    Each of the up to max_iter passes is one small job, so a matrix of a few
    thousand entities stays in one partition.

    Initialisation draws first centres by their distance from those drawn
    before. Where a few far entities hold nearly all of that distance, each of its
    steps finds only the next farthest, so it is repeated with more steps
    until there are k centres.
    """
    n_rows = rows if rows is not None else scaled.count()
    n_parts = max(1, -(-int(n_rows) // rows_per_partition))
    distinct_points = scaled.select(column).distinct().limit(k).count()
    if distinct_points < k:
        raise TieringError(f"k-means needs at least {k} distinct points, found {distinct_points}")
    prepared = (
        scaled.repartition(n_parts, *[F.col(k_) for k_ in keys])
        .sortWithinPartitions(*keys)
        .select(array_to_vector(F.col(column)).alias("v"))
        .persist()
    )
    try:
        for init_steps in (2, 2 * k, 8 * k):
            model = KMeans(
                k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="v", predictionCol="cluster",
                distanceMeasure="euclidean", initSteps=init_steps,
            ).fit(prepared)
            centers = {i: [float(x) for x in c] for i, c in enumerate(model.clusterCenters())}
            iterations = int(model.summary.numIter) if model.hasSummary else max_iter
            if len(centers) == k:
                break
    finally:
        prepared.unpersist()
    if len(centers) < k:
        raise TieringError(f"k-means produced {len(centers)} centres, expected {k}")
    return centers, iterations


def centers_frame(spark, centers: dict[int, list[float]]) -> DataFrame:
    """The k centres as a DataFrame (cluster_id int, center array<double>)."""
    schema = T.StructType(
        [T.StructField("cluster_id", T.IntegerType()), T.StructField("center", T.ArrayType(T.DoubleType()))]
    )
    return spark.createDataFrame([(int(i), [float(x) for x in c]) for i, c in sorted(centers.items())], schema)


def rank_centroids(centers: DataFrame, labels: Sequence[str] = profile.TIER_LABELS) -> DataFrame:
    """Label centres by the signed sum of their coordinates, highest first, lower id on ties.

    The number of centres must equal the number of labels. The ranking window
    runs over exactly that many rows.
    """
    n = centers.count()
    if n != len(labels):
        raise TieringError(f"{n} cluster centres but {len(labels)} tier labels; they must match")
    magnitude = F.aggregate("center", F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    ranked = centers.select(F.col("cluster_id").cast("int").alias("cluster_id"), magnitude.alias("magnitude"))
    order = Window.orderBy(F.desc("magnitude"), F.asc("cluster_id"))
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), F.row_number().over(order))
    return ranked.select("cluster_id", "magnitude", label.alias("risk_level"))


def level_mapping(centers: DataFrame, labels: Sequence[str] = profile.TIER_LABELS) -> dict[int, str]:
    """rank_centroids as a small dict (k entries) for scoring expressions."""
    return {int(r["cluster_id"]): r["risk_level"] for r in rank_centroids(centers, labels).collect()}


def assign_clusters(
    matrix: DataFrame,
    bundle: ModelBundle,
    keys: Sequence[str] = profile.KEYS,
) -> DataFrame:
    """Keys, cluster_id of the nearest centre and its label, from a bundle."""
    cid = nearest_center(_z_scores(bundle.scaler), bundle.centers)
    out = matrix.select(*[F.col(k) for k in keys], cid.alias("cluster_id"))
    if bundle.levels:
        mapping = F.create_map(*[x for i, lv in sorted(bundle.levels.items()) for x in (F.lit(i), F.lit(lv))])
        out = out.withColumn("risk_level", F.element_at(mapping, F.col("cluster_id")))
    return out


def score_with_model(matrix: DataFrame, bundle: ModelBundle, keys: Sequence[str] = profile.KEYS) -> DataFrame:
    """Tier each entity with a saved model: standardise, nearest centre, that centre's label."""
    return assign_clusters(matrix, bundle, keys).select(*keys, "cluster_id", "risk_level")


def check_features(matrix: DataFrame, features: Sequence[str]) -> None:
    """Fail clearly when any feature value is NULL."""
    cond = None
    for c in features:
        cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
    if matrix.filter(cond).limit(1).count() > 0:
        raise TieringError(f"NULL feature values in {', '.join(features)}; fill or drop them before tiering")


@dataclass
class TrainResult:
    tiers: DataFrame
    bundle: ModelBundle
    n_entities: int
    iterations: int


def train(
    matrix: DataFrame,
    features: Sequence[str] | None = None,
    labels: Sequence[str] | None = None,
    tier_labels: Sequence[str] = profile.TIER_LABELS,
    k: int = 3,
    seed: int = 42,
    max_iter: int = 20,
    tol: float = 1e-4,
    keys: Sequence[str] = profile.KEYS,
) -> TrainResult:
    """Fit scaler and k-means, name the clusters, and tier every entity with the fitted bundle.

    Tiers come from the same expression that scores with a saved bundle, so
    applying the saved bundle to the same matrix reproduces every row.
    """
    cols = _features(features)
    if k != len(tier_labels):
        raise TieringError(f"k = {k} but {len(tier_labels)} tier labels; they must match")
    check_features(matrix, cols)
    stats = fit_scaler(matrix, cols, labels)
    scaled = standardize(matrix, stats, keys)
    centers, iterations = fit_kmeans(
        scaled, k=k, seed=seed, max_iter=max_iter, tol=tol, keys=keys, rows=stats.n_rows
    )
    levels = level_mapping(centers_frame(matrix.sparkSession, centers), tier_labels)
    bundle = ModelBundle(scaler=stats, centers=centers, levels=levels)
    return TrainResult(score_with_model(matrix, bundle, keys), bundle, stats.n_rows, iterations)
