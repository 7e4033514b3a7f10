"""Estimates over the merged entities: distinct units, total quantiles, heavy hitters.

Distinct units per region use HyperLogLog sketches (Apache DataSketches, built
into Spark), which are mergeable: sketches per partition, per day or per
region combine without rescanning. Small sets are kept exactly by the sketch
(its list and set modes), so regions with few units get exact counts.
Quantiles use Spark's Greenwald-Khanna percentile_approx. Heavy hitters are
computed exactly: after map-side partial aggregation the merged-entity key
space is small, so exact totals cost one small shuffle, less than a sketch
would save.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.functions.names import canonical_region, canonical_unit
from riskatlas.operators.prepare import drop_subtotal_rows


def approx_units_per_region(reports: DataFrame, lg_config_k: int = 15) -> DataFrame:
    """Estimated distinct cleaned units per cleaned region (subtotal and NULL units dropped).

    Raw (state_ut, district) pairs are made distinct first, map-side, so the
    cleaning runs once per raw spelling; the sketch then counts cleaned units.
    With lg_config_k = 15 the relative standard error is about 0.6%, and sets
    of up to a few thousand units are counted all but exactly.
    """
    pairs = drop_subtotal_rows(reports.select("state_ut", "district"), "district", keep_null=False).distinct()
    cleaned = pairs.select(canonical_region("state_ut").alias("region"), canonical_unit("district").alias("unit"))
    return cleaned.groupBy("region").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("unit", lg_config_k)).cast("bigint").alias("units_estimate")
    )


def approx_total_quantiles(
    totals: DataFrame,
    probabilities: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Entity totals at the given probabilities; rank error at most 1/accuracy of the count."""
    probs = [float(p) for p in probabilities]
    one = totals.agg(F.percentile_approx("total", probs, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("value"))
    return one.select(F.inline(pairs)).select(F.col("p").cast("double"), F.col("value").cast("bigint"))


def heavy_entities(totals: DataFrame, share: float = 0.01) -> DataFrame:
    """Entities whose total is at least share of the grand total, with their totals.

    The grand total is one scalar aggregate; the filter then runs against it
    as a literal, with no window over all entities.
    """
    grand = totals.agg(F.sum("total").alias("g")).first()["g"] or 0
    return totals.filter(F.col("total") >= F.lit(share) * F.lit(grand)).select(
        "region", "unit", F.col("total").cast("bigint").alias("total_estimate")
    )
