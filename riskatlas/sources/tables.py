"""Readers for the input tables and the shared output location.

Inputs are Parquet tables in one folder, one table per name. Readers declare
the schema they rely on, so a changed upstream file fails at read time rather
than deep in a job, and so Catalyst can prune columns and push filters into
the scan.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskatlas.functions.values import digits_to_int

CRIME_REPORTS_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("state_ut", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("crime_type", T.StringType()),
        T.StructField("crime_count", T.LongType()),
        T.StructField("remarks", T.StringType()),
    ]
)

# Measure columns of the wide uploads, in file order.
WIDE_MEASURES: tuple[str, ...] = (
    "murder",
    "attempt_to_murder",
    "rape",
    "kidnapping_abduction",
    "dacoity",
    "robbery",
    "burglary",
    "theft",
    "auto_theft",
    "other_theft",
    "riots",
    "cheating",
    "hurt_grevious_hurt",
    "dowry_deaths",
    "total_ipc_crimes",
)

DISTRICT_COUNTS_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("state_ut", "district", "year", *WIDE_MEASURES)]
)

RISK_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("profile_key", T.StringType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

RISK_PROFILE_EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("profile_key", T.StringType()),
        T.StructField("risk_level", T.StringType()),
    ]
)

LOOKUP_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("state", T.StringType()),
        T.StructField("district", T.StringType()),
    ]
)

REGION_REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("region_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("is_hub", T.BooleanType()),
        T.StructField("successor_of", T.StringType()),
    ]
)

SAVED_QUERIES_SCHEMA = T.StructType(
    [T.StructField("query_id", T.LongType()), T.StructField("query_text", T.StringType())]
)

SCALER_STATS_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
        T.StructField("n_rows", T.LongType()),
    ]
)

CLUSTER_CENTERS_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("center", T.ArrayType(T.DoubleType())),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "crime_reports": CRIME_REPORTS_SCHEMA,
    "district_counts": DISTRICT_COUNTS_SCHEMA,
    "risk_profile_entries": RISK_PROFILE_SCHEMA,
    "risk_profile_exports": RISK_PROFILE_EXPORTS_SCHEMA,
    "lookup_requests": LOOKUP_REQUESTS_SCHEMA,
    "region_registry": REGION_REGISTRY_SCHEMA,
    "saved_queries": SAVED_QUERIES_SCHEMA,
    "scaler_stats": SCALER_STATS_SCHEMA,
    "cluster_centers": CLUSTER_CENTERS_SCHEMA,
}


class MissingInputError(FileNotFoundError):
    """Raised when an input table does not exist."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one input table with its declared schema; fail clearly when it is missing."""
    path = table_path(tables_dir, name)
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            raise MissingInputError(f"input table '{name}' not found at {path}") from err
        raise


def read_crime_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw category submissions, with the declared schema."""
    return read_table(spark, tables_dir, "crime_reports")


def typed_wide_columns(measures: tuple[str, ...] = WIDE_MEASURES) -> list[Column]:
    """The typed projection of a wide upload: names untouched, year int, measures bigint.

    A cell counts only when, stripped, it is one or more ASCII digits; every
    other cell (NULL, empty, 'NA', '-', '1,204', '20l0') becomes NULL.
    """
    return [
        F.col("state_ut"),
        F.col("district"),
        digits_to_int("year", "int").alias("year"),
        *[digits_to_int(m, "bigint").alias(m) for m in measures],
    ]


def type_wide_counts(raw: DataFrame, measures: tuple[str, ...] = WIDE_MEASURES) -> DataFrame:
    """Type the raw wide upload; a missing measure column is an error here, not a zero."""
    missing = [m for m in ("state_ut", "district", "year", *measures) if m not in raw.columns]
    if missing:
        raise ValueError(f"wide counts lack columns: {', '.join(missing)}")
    return raw.select(*typed_wide_columns(measures))


def read_typed_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide counts with declared column types, one row per uploaded line."""
    return type_wide_counts(read_table(spark, tables_dir, "district_counts"))


def output_root(spark: SparkSession) -> str:
    """Shared folder for the tables the jobs write: the session's checkpoint folder.

    On a cluster this is the shared location named by spark.checkpoint.dir, so
    written tables survive the loss of any executor. A session without one
    uses its warehouse folder, which executors share as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def output_path(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """Location of a job's output table under the shared folder.

    With fresh=True a new unique folder is used, for jobs whose every run must
    start from an empty store.
    """
    base = f"{output_root(spark)}/riskatlas/{name}"
    return f"{base}/run-{uuid.uuid4().hex}" if fresh else base


def materialize(df: DataFrame) -> DataFrame:
    """Write df to the session's reliable checkpoint folder and continue from the written copy.

    Used on small intermediate tables (one row per entity) before joins on
    cleaned keys: the optimizer would otherwise push those joins and their
    inferred filters down through the aggregates to every raw row, where the
    name cleaning would run once per submission instead of once per entity.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(output_root(df.sparkSession))
    return df.checkpoint(eager=True)
