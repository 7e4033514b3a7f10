"""Sinks and their readers: the feature matrix table and the risk profile file.

Tables are Parquet written with mode overwrite, so a rerun replaces the target
instead of adding a second copy. The risk profile is JSON Lines, one object per
entity with the composite key and both key parts; a reader also accepts the
older single-object form keyed by composite key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskatlas.functions.values import split_key


def write_feature_matrix(matrix: DataFrame, target: str) -> DataFrame:
    """Overwrite the target with the matrix (no index column) and return it read back."""
    matrix.write.mode("overwrite").parquet(target)
    return matrix.sparkSession.read.schema(matrix.schema).parquet(target)


PROFILE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("profile_key", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("cluster_id", T.IntegerType()),
    ]
)

_PROFILE_VALUE = "map<string, struct<risk_level: string, cluster_id: int>>"


def profile_rows(entries: DataFrame, key: str = "profile_key") -> DataFrame:
    """Profile entries with the composite key split at its first '|'."""
    region, unit = split_key(key)
    return entries.select(
        F.col(key).alias("profile_key"),
        region.alias("region"),
        unit.alias("unit"),
        F.col("risk_level"),
        F.col("cluster_id").cast("int"),
    )


def write_risk_profile(entries: DataFrame, target: str) -> DataFrame:
    """Write one JSON object per line with composite key, key parts, level and cluster id.

    NULLs are written as JSON null; the target is replaced. Returns the file
    read back.
    """
    rows = profile_rows(entries)
    rows.write.mode("overwrite").option("ignoreNullFields", "false").json(target)
    return read_risk_profile(entries.sparkSession, target)


def read_risk_profile(spark: SparkSession, path: str) -> DataFrame:
    """Read a risk profile in either file form into (profile_key, region, unit, risk_level, cluster_id).

    The form is told from the first non-blank line: a line-delimited file has a
    profile_key field on every line. The single-object form is one JSON value
    per file, so each such file is parsed by one task; large profiles should
    use the line-delimited form.
    """
    lines = spark.read.text(path)
    first = lines.filter(F.trim("value") != "").select(
        F.get_json_object("value", "$.profile_key").isNotNull().alias("is_lines")
    ).first()
    if first is None:
        return spark.createDataFrame([], PROFILE_FILE_SCHEMA)
    if first["is_lines"]:
        rows = spark.read.schema(PROFILE_FILE_SCHEMA).json(path)
        return profile_rows(rows)
    whole = spark.read.text(path, wholetext=True)
    entries = whole.select(F.explode(F.from_json("value", _PROFILE_VALUE)).alias("profile_key", "v")).select(
        "profile_key", F.col("v.risk_level").alias("risk_level"), F.col("v.cluster_id").alias("cluster_id")
    )
    return profile_rows(entries)
