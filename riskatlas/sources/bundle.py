"""Save and load a tiering model bundle as two small Parquet tables.

Layout under the target folder:
  scaler/   feature (category label), column, position, mean, std, n_rows
  centers/  cluster_id, center (array<double> in position order), risk_level
Saving replaces both tables. Doubles round-trip through Parquet bit for bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskatlas import profile
from riskatlas.operators.tiering import ModelBundle, ScalerStats

_SCALER_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
        T.StructField("n_rows", T.LongType()),
    ]
)

_CENTERS_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("center", T.ArrayType(T.DoubleType())),
        T.StructField("risk_level", T.StringType()),
    ]
)


def bundle_from_tables(scaler_stats: DataFrame, centers: DataFrame, levels: dict[int, str]) -> ModelBundle:
    """Build a bundle from a saved scaler table (feature, position, mean, std, n_rows) and centres."""
    rows = scaler_stats.orderBy("position").collect()
    stats = ScalerStats(
        columns=[profile.feature_column(r["feature"]) for r in rows],
        labels=[r["feature"] for r in rows],
        means=[float(r["mean"]) for r in rows],
        stds=[float(r["std"]) for r in rows],
        n_rows=int(rows[0]["n_rows"]) if rows else 0,
    )
    cents = {int(r["cluster_id"]): [float(x) for x in r["center"]] for r in centers.collect()}
    return ModelBundle(scaler=stats, centers=cents, levels=dict(levels))


def save_bundle(spark: SparkSession, bundle: ModelBundle, target: str) -> None:
    """Write the bundle under target, replacing what was there."""
    s = bundle.scaler
    scaler_rows = [
        (s.labels[i], s.columns[i], i, float(s.means[i]), float(s.stds[i]), int(s.n_rows)) for i in range(len(s.columns))
    ]
    center_rows = [(int(i), [float(x) for x in c], bundle.levels.get(int(i))) for i, c in sorted(bundle.centers.items())]
    spark.createDataFrame(scaler_rows, _SCALER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{target}/scaler")
    spark.createDataFrame(center_rows, _CENTERS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{target}/centers")


def load_bundle(spark: SparkSession, target: str) -> ModelBundle:
    """Read a bundle saved by save_bundle."""
    scaler = spark.read.schema(_SCALER_SCHEMA).parquet(f"{target}/scaler").orderBy("position").collect()
    centers = spark.read.schema(_CENTERS_SCHEMA).parquet(f"{target}/centers").collect()
    stats = ScalerStats(
        columns=[r["column"] for r in scaler],
        labels=[r["feature"] for r in scaler],
        means=[r["mean"] for r in scaler],
        stds=[r["std"] for r in scaler],
        n_rows=int(scaler[0]["n_rows"]) if scaler else 0,
    )
    return ModelBundle(
        scaler=stats,
        centers={int(r["cluster_id"]): list(r["center"]) for r in centers},
        levels={int(r["cluster_id"]): r["risk_level"] for r in centers if r["risk_level"] is not None},
    )


def bundle_frame(spark: SparkSession, bundle: ModelBundle) -> DataFrame:
    """One row per cluster: centre, label, feature names, means and stds in position order."""
    schema = T.StructType(
        [
            T.StructField("cluster_id", T.IntegerType()),
            T.StructField("center", T.ArrayType(T.DoubleType())),
            T.StructField("risk_level", T.StringType()),
            T.StructField("features", T.ArrayType(T.StringType())),
            T.StructField("means", T.ArrayType(T.DoubleType())),
            T.StructField("stds", T.ArrayType(T.DoubleType())),
        ]
    )
    s = bundle.scaler
    rows = [
        (int(i), list(c), bundle.levels.get(int(i)), list(s.labels), list(s.means), list(s.stds))
        for i, c in sorted(bundle.centers.items())
    ]
    return spark.createDataFrame(rows, schema)
