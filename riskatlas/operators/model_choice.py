"""Compare k-means fits: how many clusters separate best, and how much the seed matters.

Every fit is reduced to its centres. What is then needed of the entities comes
from one pass for all fits together: the count, the sum of offsets from the
centre and the sum of their squares of each cluster tell the mean squared
distance from any point to all members of the cluster, so no pairs of entities
are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskatlas import profile
from riskatlas.operators.tiering import TieringError, centers_frame, fit_kmeans, level_mapping

Centers = dict[int, list[float]]


@dataclass(frozen=True)
class Cluster:
    """Members of a cluster: how many, their mean, and their mean squared distance from it."""

    n: int
    mean: list[float]
    variance: float
    cost: float


def _listed(fits: dict[int, Centers]) -> Column:
    """The centres of all fits as one constant."""
    return F.array(
        *[
            F.struct(
                F.lit(name).alias("fit"),
                F.array(*[F.struct(F.lit(i).alias("id"), _vector(c).alias("center")) for i, c in sorted(centers.items())]).alias("centers"),
            )
            for name, centers in fits.items()
        ]
    )


def _vector(values: Iterable[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _apart(x: Column, y: Column) -> Column:
    """Squared distance of two vectors."""
    return F.aggregate(F.zip_with(x, y, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, d: s + d)


def nearest_centers(fits: dict[int, Centers], column: str = "scaled") -> Column:
    """For each fit its name, the id and centre of the row's cluster, and the squared distance d to it."""
    x = F.col(column)
    nearest = lambda f: F.array_min(F.transform(f["centers"], lambda c: F.struct(_apart(x, c["center"]).alias("d"), c["id"].alias("id"), c["center"].alias("center"))))
    return F.transform(_listed(fits), lambda f: F.struct(f["fit"].alias("fit"), nearest(f).alias("own")))


def cluster_summaries(scaled: DataFrame, fits: dict[int, Centers], column: str = "scaled") -> dict[int, dict[int, Cluster]]:
    """Per fit and cluster with members, what the members add up to; one row per cluster reaches the driver."""
    if not fits:
        return {}
    size = len(next(iter(next(iter(fits.values())).values())))
    offset = [F.get(column, F.lit(i)) - F.get("own.center", F.lit(i)) for i in range(size)]
    rows = (
        scaled.select(column, F.inline(nearest_centers(fits, column)))
        .groupBy("fit", "own.id")
        .agg(F.count("*").alias("n"), F.array(*[F.sum(o) for o in offset]).alias("sums"), F.sum("own.d").alias("squares"))
        .collect()
    )
    found: dict[int, dict[int, Cluster]] = {name: {} for name in fits}
    for r in rows:
        shift = [s / r["n"] for s in r["sums"]]
        variance = max(0.0, r["squares"] / r["n"] - sum(s * s for s in shift))
        mean = [c + s for c, s in zip(fits[r["fit"]][r["id"]], shift)]
        found[r["fit"]][r["id"]] = Cluster(r["n"], mean, variance, r["squares"])
    return found


def silhouettes(scaled: DataFrame, fits: dict[int, Centers], clusters: dict[int, dict[int, Cluster]], column: str = "scaled") -> dict[int, float]:
    """Per fit the mean of (b - a) / max(a, b) over all rows.

    a and b are a row's mean squared distances to the others of its own cluster and to the next nearest cluster.
    """
    summaries = F.create_map(
        *[
            x
            for name, own in clusters.items()
            for x in (
                F.lit(name),
                F.array(
                    *[
                        F.struct(F.lit(i).alias("id"), F.lit(c.n).alias("n"), _vector(c.mean).alias("mean"), F.lit(c.variance).alias("variance"))
                        for i, c in own.items()
                    ]
                ),
            )
        ]
    )
    x = F.col(column)

    def least(among: Column) -> Column:
        return F.array_min(F.transform(among, lambda c: _apart(x, c["mean"]) + c["variance"]))

    placed = scaled.select(column, F.inline(nearest_centers(fits, column))).withColumn("all", F.element_at(summaries, F.col("fit")))
    own = F.filter("all", lambda c: c["id"] == F.col("own.id"))
    # The row itself lies at distance 0, so the others of its cluster share the whole sum.
    n = own[0]["n"]
    measured = placed.select(
        "fit", F.when(n > 1, least(own) * n / (n - 1)).alias("a"), least(F.filter("all", lambda c: c["id"] != F.col("own.id"))).alias("b")
    )
    term = F.when(F.col("a").isNull() | (F.col("a") == F.col("b")), 0.0).otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b"))
    return dict(measured.groupBy("fit").agg(F.avg(term)).collect())


def fit_all(fits: dict[int, Callable[[], Centers]]) -> dict[int, Centers]:
    """Run several fits side by side, as each is a chain of small Spark jobs that leave most cores idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        started = {name: pool.submit(fit) for name, fit in fits.items()}
        return {name: f.result() for name, f in started.items()}


def compare_cluster_counts(
    scaled: DataFrame, counts: Sequence[int] = range(2, 9), seed: int = 42, tries: int = 5, column: str = "scaled"
) -> DataFrame:
    """Per number of clusters the fitted centres, their cost and the mean silhouette.

    Numbers above that of the distinct vectors have no row. A fit that leaves
    a cluster without members is repeated with the next seed, up to tries times.
    """
    spark = scaled.sparkSession
    distinct = scaled.select(column).distinct().limit(max(counts)).count()
    rows = scaled.count()
    fits: dict[int, Centers] = {}
    clusters: dict[int, dict[int, Cluster]] = {}
    for attempt in range(tries):
        open_ = [k for k in counts if k <= distinct and len(clusters.get(k, ())) < k]
        again = fit_all({k: lambda k=k: fit_kmeans(scaled, k=k, seed=seed + attempt, column=column, rows=rows)[0] for k in open_})
        fits |= again
        clusters |= cluster_summaries(scaled, again, column)
    empty = [k for k in fits if len(clusters[k]) < k]
    if empty:
        raise TieringError(f"k-means left clusters without members for k in {empty}")
    means = silhouettes(scaled, fits, clusters, column) if fits else {}
    found = [(k, [fits[k][i] for i in sorted(fits[k])], float(sum(c.cost for c in clusters[k].values())), float(means[k])) for k in fits]
    return spark.createDataFrame(found, "k int, centers array<array<double>>, cost double, silhouette double")


@dataclass
class SeedFits:
    """Fits by seed with centres in tier order, the best seed, each entity's tiers, and a table about the fits."""

    centers: dict[int, Centers]
    best: int
    tiers: DataFrame
    summary: DataFrame


def compare_seeds(
    scaled: DataFrame,
    seeds: Sequence[int] = range(42, 52),
    tier_labels: Sequence[str] = profile.TIER_LABELS,
    keys: Sequence[str] = profile.KEYS,
    column: str = "scaled",
) -> SeedFits:
    """Fit once per seed and count the entities whose tier differs from the one in the cheapest fit.

    The lowest seed wins among fits of equal cost. Fewer distinct vectors than tiers are an error.
    """
    rows = scaled.count()
    k = len(tier_labels)
    fits = fit_all({s: lambda s=s: fit_kmeans(scaled, k=k, seed=s, column=column, keys=keys, rows=rows)[0] for s in seeds})
    for seed, centers in fits.items():
        levels = level_mapping(centers_frame(scaled.sparkSession, centers), tier_labels)
        fits[seed] = dict(enumerate(centers[i] for label in tier_labels for i, level in levels.items() if level == label))
    clusters = cluster_summaries(scaled, fits, column)
    cost = {seed: float(sum(c.cost for c in own.values())) for seed, own in clusters.items()}
    best = min(seeds, key=lambda seed: (cost[seed], seed))
    placed = scaled.select(*keys, F.transform(nearest_centers(fits, column), lambda f: f["own"]["id"]).alias("tier"))
    at = {seed: F.get("tier", F.lit(i)) for i, seed in enumerate(fits)}
    labels = F.array(*map(F.lit, tier_labels))
    tiers = placed.select(*keys, *[F.get(labels, t).alias(f"seed_{seed}") for seed, t in at.items()])
    moved = placed.agg(*[F.count_if(at[seed] != at[best]) for seed in seeds]).first()
    summary = scaled.sparkSession.createDataFrame(
        [(seed, list(fits[seed].values()), cost[seed], seed == best, n) for seed, n in zip(seeds, moved)],
        "seed int, centers array<array<double>>, cost double, best boolean, moved bigint",
    )
    return SeedFits(fits, best, tiers, summary)
