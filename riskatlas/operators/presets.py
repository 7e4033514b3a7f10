"""Preset questions over the typed wide counts, and the guarded ad-hoc SQL runner.

The presets work on the rows of the crimes view: typed columns, subtotal lines
dropped, names raw, so 'GOA' and 'Goa' are separate groups. Each is a grouped
aggregate over raw names; the ranking and top-k presets rank the small
aggregated result, where Spark applies the limit per partition before the
final sort.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskatlas.functions.names import strip_space
from riskatlas.operators.prepare import drop_subtotal_rows

log = logging.getLogger(__name__)

VIEW_NAME = "crimes"


def fact_view_rows(typed: DataFrame, marker: str = "TOTAL") -> DataFrame:
    """Typed wide counts without subtotal lines and without lines lacking a unit."""
    return drop_subtotal_rows(typed, "district", marker, keep_null=False)


def register_fact_view(typed: DataFrame, name: str = VIEW_NAME) -> DataFrame:
    """Register the typed, subtotal-free wide counts as a session view and return its rows."""
    fact_view_rows(typed).createOrReplaceTempView(name)
    return typed.sparkSession.table(name)


def yearly_average(facts: DataFrame, measure: str = "total_ipc_crimes") -> DataFrame:
    """Mean of the measure over each year's lines, rounded half away from zero to 2 decimals.

    The rounding is done in integer arithmetic from the exact sum and count,
    so no binary floating-point midpoint can round the wrong way.
    """
    agg = facts.groupBy("year").agg(F.sum(measure).alias("s"), F.count(measure).alias("n"))
    hundredths = F.expr("(abs(s) * 200 + n) div (2 * n)")
    avg = F.when(F.col("n") > 0, F.signum("s") * hundredths / F.lit(100.0))
    return agg.select(F.col("year"), avg.cast("double").alias("avg"))


def compare_measures(facts: DataFrame, a: str = "murder", b: str = "theft") -> DataFrame:
    """Sums of two measures per raw region, ordered by the first descending (NULLs last)."""
    out = facts.groupBy("state_ut").agg(F.sum(a).cast("bigint").alias("m"), F.sum(b).cast("bigint").alias("t"))
    return out.orderBy(F.col("m").desc_nulls_last())


def combined_measure(facts: DataFrame, a: str = "rape", b: str = "dowry_deaths") -> DataFrame:
    """Sum of a + b per raw region, counting only lines where both are present.

    This is sum(a + b), not sum(a) + sum(b): a NULL cell removes its line.
    """
    out = facts.groupBy("state_ut").agg(F.sum(F.col(a) + F.col(b)).cast("bigint").alias("t"))
    return out.orderBy(F.col("t").desc_nulls_last())


def yearly_total(facts: DataFrame, measure: str = "total_ipc_crimes") -> DataFrame:
    """Summed measure per year, the NULL year as its own row."""
    return facts.groupBy("year").agg(F.sum(measure).cast("bigint").alias("t"))


def top_regions_per_year(facts: DataFrame, measure: str = "total_ipc_crimes", n: int = 3) -> DataFrame:
    """Raw regions whose yearly total has dense rank 1..n within the year, newest year first.

    Ties can give more than n rows per year. NULL totals rank after all others.
    """
    totals = facts.groupBy("year", "state_ut").agg(F.sum(measure).cast("bigint").alias("total"))
    rank = F.dense_rank().over(Window.partitionBy("year").orderBy(F.col("total").desc_nulls_last()))
    ranked = totals.withColumn("rk", rank).filter(F.col("rk") <= n)
    return ranked.select("year", "state_ut", "total").orderBy(F.col("year").desc_nulls_last())


def top_units_by_measure(facts: DataFrame, measure: str = "total_ipc_crimes", n: int = 15) -> DataFrame:
    """The n raw (region, unit) pairs with the highest summed measure; ties by region, then unit."""
    totals = facts.groupBy("state_ut", "district").agg(F.sum(measure).cast("bigint").alias("t"))
    return totals.orderBy(F.col("t").desc_nulls_last(), F.col("state_ut").asc(), F.col("district").asc()).limit(n)


GUARDED_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_rows", T.IntegerType()),
        T.StructField("records", T.ArrayType(T.StringType())),
    ]
)


def is_select(text: str | None) -> bool:
    """The guard: after stripping white space and upper-casing, the text starts with SELECT."""
    return text is not None and text.strip().upper().startswith("SELECT")


def run_guarded(spark: SparkSession, text: str, cap: int = 50) -> tuple[str, int | None, list[str] | None]:
    """Run one ad-hoc text: ('refused', None, None), ('error', None, None) or ('ok', n, records).

    Each accepted text is planned by Spark SQL and capped at `cap` rows before
    anything is collected. This is for trusted callers only; it is not a
    sandbox, since a SELECT can read files by path.
    """
    if not is_select(text):
        return "refused", None, None
    try:
        rows = spark.sql(text).limit(cap)
        records = [
            r[0] for r in rows.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).collect()
        ]
    except Exception as err:
        log.info("ad-hoc query failed: %s", str(err).splitlines()[0] if str(err) else type(err).__name__)
        return "error", None, None
    return "ok", len(records), records


def guarded_select(saved: DataFrame, cap: int = 50, concurrency: int = 8) -> DataFrame:
    """Run each saved text through the guard against the registered views.

    The guard is evaluated in Spark over the saved texts; each distinct
    accepted text then runs once, capped, and its answer is shared by every id
    that holds the same text. Accepted texts run concurrently from a few
    driver threads, so their small jobs share the cluster instead of queueing.
    """
    spark = saved.sparkSession
    accepted = F.upper(strip_space(F.col("query_text"))).startswith("SELECT")
    texts = saved.select("query_id", "query_text", F.coalesce(accepted, F.lit(False)).alias("ok")).collect()
    to_run = sorted({r["query_text"] for r in texts if r["ok"]})
    answers: dict[str, tuple[str, int | None, list[str] | None]] = {}
    if to_run:
        with ThreadPoolExecutor(max_workers=max(1, min(concurrency, len(to_run)))) as pool:
            for text, answer in zip(to_run, pool.map(lambda t: run_guarded(spark, t, cap), to_run)):
                answers[text] = answer
    out = []
    for r in texts:
        if not r["ok"]:
            out.append((r["query_id"], "refused", None, None))
        else:
            status, n, records = answers[r["query_text"]]
            out.append((r["query_id"], status, n, records))
    return spark.createDataFrame(out, GUARDED_SCHEMA)
