"""Ingest of raw category submissions and wide uploads, with quarantine.

A submission id may arrive several times (a resend repeats the whole row).
Ingest keeps one row per id, checks it, and routes it either to the clean
table or to the quarantine with the first failing check as its reason. Both
outcomes are produced by one pass and written by one job, partitioned by
outcome, so the input is read and shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskatlas import profile
from riskatlas.functions.names import canonical_category, is_blank
from riskatlas.operators.prepare import dedupe_reports
from riskatlas.sources.tables import CRIME_REPORTS_SCHEMA, DISTRICT_COUNTS_SCHEMA, WIDE_MEASURES, typed_wide_columns

REPORT_COLUMNS = [f.name for f in CRIME_REPORTS_SCHEMA.fields]
CLEAN = "clean"
QUARANTINE = "quarantine"


def report_problem() -> Column:
    """First failing check of a submission, or NULL when it is valid.

    Order: missing_state, missing_unit, missing_year, missing_category, bad_count.
    """
    return (
        F.when(is_blank("state_ut"), F.lit("missing_state"))
        .when(is_blank("district"), F.lit("missing_unit"))
        .when(F.col("year").isNull(), F.lit("missing_year"))
        .when(is_blank("crime_type"), F.lit("missing_category"))
        .when(F.col("crime_count").isNull() | (F.col("crime_count") < 0), F.lit("bad_count"))
    )


def classify_reports(reports: DataFrame) -> DataFrame:
    """One row per report_id with all its columns and a reason (NULL when valid)."""
    return dedupe_reports(reports.select(*REPORT_COLUMNS)).withColumn("reason", report_problem())


def split_outcomes(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows without reason, quarantined rows with reason)."""
    clean = classified.filter(F.col("reason").isNull()).select(*REPORT_COLUMNS)
    quarantine = classified.filter(F.col("reason").isNotNull()).select(*REPORT_COLUMNS, "reason")
    return clean, quarantine


def with_outcome(classified: DataFrame) -> DataFrame:
    """Add the outcome partition column (clean or quarantine)."""
    return classified.withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    )


def write_outcomes(classified: DataFrame, target: str) -> None:
    """Write clean and quarantined rows in one job, as target/outcome=clean and target/outcome=quarantine."""
    with_outcome(classified).write.mode("overwrite").partitionBy("outcome").parquet(target)


def read_outcome(spark, target: str, outcome: str) -> DataFrame:
    """One outcome table written by write_outcomes."""
    cols = REPORT_COLUMNS if outcome == CLEAN else [*REPORT_COLUMNS, "reason"]
    return spark.read.parquet(target).filter(F.col("outcome") == outcome).select(*cols)


def quality_summary(reports: DataFrame, categories: Sequence[str] = profile.CATEGORIES) -> DataFrame:
    """One row of data-problem counts over the raw submissions.

    Copies are whole-row repeats of one submission, so grouping by every
    column used gives one row per report_id with its copy count; partial
    aggregation does most of that map-side.
    """
    per_report = reports.groupBy(
        "report_id", "state_ut", "district", "year", "crime_type", "crime_count", "submitted_at"
    ).agg(F.count("*").alias("copies"))
    year_end = F.make_timestamp(F.col("year") + 2, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))

    def n(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")

    return per_report.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count("*").cast("bigint").alias("reports"),
        (F.coalesce(F.sum("copies"), F.lit(0)) - F.count("*")).cast("bigint").alias("resent_copies"),
        n(is_blank("state_ut")).alias("null_state"),
        n(is_blank("district")).alias("null_unit"),
        n(F.col("year").isNull()).alias("null_year"),
        n(F.col("crime_count").isNull()).alias("null_count"),
        n(F.col("crime_count") < 0).alias("negative_count"),
        n(F.upper("district").contains(profile.SUBTOTAL_MARKER)).alias("subtotal"),
        n(~canonical_category("crime_type").isin(list(categories))).alias("other_category"),
        n(F.col("year").isNotNull() & (F.col("submitted_at") > year_end)).alias("late"),
    )


WIDE_RAW_COLUMNS = [f.name for f in DISTRICT_COUNTS_SCHEMA.fields]


def classify_wide_lines(raw: DataFrame, measures: Sequence[str] = WIDE_MEASURES) -> DataFrame:
    """Typed wide lines, the raw text of every column (as raw_<name>) and a reason.

    A line is quarantined for a NULL district ('missing_unit') or else an
    untypable year ('bad_year'); the reason is NULL for kept lines. Repeated
    and subtotal lines are kept.
    """
    both = raw.select(
        *[F.col(c).alias(f"raw_{c}") for c in WIDE_RAW_COLUMNS],
        *typed_wide_columns(tuple(measures)),
    )
    reason = F.when(F.col("raw_district").isNull(), F.lit("missing_unit")).when(
        F.col("year").isNull(), F.lit("bad_year")
    )
    return both.withColumn("reason", reason)


def write_wide_outcomes(classified: DataFrame, target: str, measures: Sequence[str] = WIDE_MEASURES) -> None:
    """Write kept lines as a typed table and quarantined lines as a table of raw text with the reason."""
    kept = classified.filter(F.col("reason").isNull())
    kept.select("state_ut", "district", "year", *measures).write.mode("overwrite").parquet(f"{target}/{CLEAN}")
    raw = [F.col(f"raw_{c}").alias(c) for c in WIDE_RAW_COLUMNS]
    left = classified.filter(F.col("reason").isNotNull())
    left.select(*raw, "reason").write.mode("overwrite").parquet(f"{target}/quarantine")


def read_wide_outcome(spark, target: str, outcome: str) -> DataFrame:
    """The typed table (outcome clean) or the quarantine (raw text columns plus reason)."""
    return spark.read.parquet(f"{target}/{outcome}")
