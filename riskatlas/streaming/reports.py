"""Structured Streaming over arriving category submissions.

Submissions land as Parquet files in a folder; each job reads that folder as
a stream, keeps its progress and state in a checkpoint folder on shared
storage, and can be stopped and started again at any point. Sinks are
foreachBatch writers that put each micro-batch into its own partition
(batch=<id>) with dynamic partition overwrite, so a micro-batch replayed
after a failure replaces its own output instead of adding to it: output is
exactly once per batch id. Running totals are kept as the last two snapshots.

Resends are removed with streaming dropDuplicates on report_id. It has no
watermark on purpose: a copy is removed however late it comes, and no row is
ever dropped for being late. Its state grows with the number of distinct
submissions, so it is kept in RocksDB on the executors' disks, not on their heaps.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from riskatlas import profile
from riskatlas.functions.names import canonical_category, canonical_region, canonical_unit
from riskatlas.operators.ingest import REPORT_COLUMNS, report_problem, with_outcome
from riskatlas.operators.prepare import drop_subtotal_rows
from riskatlas.sources import tables
from riskatlas.sources.tables import CRIME_REPORTS_SCHEMA

DAY_MICROS = 86_400_000_000

STATE_STORE = "spark.sql.streaming.stateStore"
STATE_OPTIONS = {
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def report_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """The landing folder as a stream of submissions, oldest files first."""
    reader = spark.readStream.schema(CRIME_REPORTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def _batch_writer(target: str, partitions: tuple[str, ...] = ()):
    def write(df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn("batch", F.lit(int(batch_id)).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partitions, "batch")
            .parquet(target)
        )

    return write


def _snapshot_writer(target: str):
    """Write the latest state over the one before the last, so that the last stays whole until the new one is written."""

    def write(df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn("batch", F.lit(int(batch_id)).cast("bigint"))
            .withColumn("slot", F.lit(int(batch_id) % 2))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("slot")
            .parquet(target)
        )

    return write


def _start(df: DataFrame, write, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    """Start the query with its state in RocksDB, unless the session has settings of its own for that.

    A query takes its settings when it starts, so the session gets its own back at once.
    """
    conf = df.sparkSession.conf
    unset = {k: v for k, v in STATE_OPTIONS.items() if conf.get(k, None) is None}
    writer = df.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    try:
        for option, value in unset.items():
            conf.set(option, value)
        return writer.start()
    finally:
        for option in unset:
            conf.unset(option)


def matrix_rule_rows(stream: DataFrame, categories=profile.CATEGORIES) -> DataFrame:
    """Deduplicated submissions under the feature-matrix rules, category cleaned.

    Rows that do not count go first, so the dedupe keeps only the ids of those that do.
    """
    rows = drop_subtotal_rows(stream, "district", keep_null=False)
    rows = rows.withColumn("category", canonical_category("crime_type"))
    return rows.filter(F.col("category").isin(list(categories))).drop("remarks").dropDuplicates(["report_id"])


# Ingest with quarantine.


def start_ingest(
    stream: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Dedupe, validate and route each submission to target/outcome=clean|quarantine/batch=<id>."""
    deduped = stream.select(*REPORT_COLUMNS).dropDuplicates(["report_id"])
    classified = with_outcome(deduped.withColumn("reason", report_problem()))
    return _start(classified, _batch_writer(target, ("outcome",)), checkpoint, "append", available_now)


def ingested(spark: SparkSession, target: str, outcome: str) -> DataFrame:
    cols = REPORT_COLUMNS if outcome == "clean" else [*REPORT_COLUMNS, "reason"]
    return spark.read.parquet(target).filter(F.col("outcome") == outcome).select(*cols)


# Running totals per region and year.


def start_region_year_totals(
    stream: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running five-category totals per raw region spelling and year, snapshot per micro-batch.

    The state is keyed by the raw spelling, which is cheap; cleaning and the
    regroup by cleaned region happen when the small snapshot is read.
    """
    rows = matrix_rule_rows(stream).filter(F.col("year").isNotNull())
    totals = rows.groupBy("state_ut", "year").agg(
        F.sum("crime_count").alias("total"), F.count("*").alias("reports")
    )
    return _start(totals, _snapshot_writer(target), checkpoint, "complete", available_now)


def _latest_snapshot(spark: SparkSession, target: str) -> DataFrame:
    snap = spark.read.parquet(target)
    last = snap.agg(F.max("batch").alias("b")).first()["b"]
    return snap.filter(F.col("batch") == F.lit(last))


def region_year_totals(spark: SparkSession, target: str) -> DataFrame:
    """The stored totals regrouped by cleaned region and year."""
    snap = _latest_snapshot(spark, target)
    return snap.groupBy(canonical_region("state_ut").alias("region"), "year").agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total"),
        F.sum("reports").cast("bigint").alias("reports"),
    )


# Late arrivals.


def start_late_arrivals(
    stream: DataFrame, target: str, checkpoint: str, bound_days: int = 365, available_now: bool = True
) -> StreamingQuery:
    """Per raw region spelling and year: submissions, late submissions, largest delay in microseconds.

    A submission is late when it arrives more than bound_days after its year
    ended (midnight UTC starting January 1 of year + 1).
    """
    rows = stream.dropDuplicates(["report_id"]).filter(F.col("year").isNotNull())
    year_end = F.make_timestamp(F.col("year") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    delay = F.unix_micros("submitted_at") - F.unix_micros(year_end)
    counts = rows.groupBy("state_ut", "year").agg(
        F.count("*").alias("reports"),
        F.sum(F.when(delay > F.lit(bound_days * DAY_MICROS), 1).otherwise(0)).alias("late"),
        F.max(delay).alias("max_delay_micros"),
    )
    return _start(counts, _snapshot_writer(target), checkpoint, "complete", available_now)


def late_arrivals(spark: SparkSession, target: str) -> DataFrame:
    """The stored counts regrouped by cleaned region and year, delay in whole days rounded down."""
    snap = _latest_snapshot(spark, target)
    grouped = snap.groupBy(canonical_region("state_ut").alias("region"), "year").agg(
        F.sum("reports").cast("bigint").alias("reports"),
        F.sum("late").cast("bigint").alias("late"),
        F.max("max_delay_micros").alias("d"),
    )
    return grouped.select(
        "region", "year", "reports", "late", F.floor(F.col("d") / F.lit(DAY_MICROS)).cast("int").alias("max_delay_days")
    )


# Hot-spot alerts.

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("crossed_at", T.TimestampType()),
        T.StructField("total_at_crossing", T.LongType()),
    ]
)

_ENTITY_STATE = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("alerted", T.BooleanType()),
    ]
)


def _previous_state(spark: SparkSession, state: str, batch_id: int) -> DataFrame:
    """Entity totals as of the last batch before batch_id (empty before the first)."""
    try:
        stored = spark.read.parquet(state)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], _ENTITY_STATE)
        raise
    last = stored.filter(F.col("batch") < F.lit(batch_id)).agg(F.max("batch").alias("b")).first()["b"]
    if last is None:
        return spark.createDataFrame([], _ENTITY_STATE)
    return stored.filter(F.col("batch") == F.lit(last)).select("region", "unit", "total", "alerted")


def _alert_writer(target: str, state: str, bound: int, bucket_seconds: int):
    """foreachBatch body: find first crossings in this batch and advance the entity totals.

    1. Pre-aggregate the batch per entity and time bucket (map-side combine,
       so a hot entity costs one row per bucket and task).
    2. Prefix sums over each entity's buckets, on top of its stored total,
       bound where the total can first exceed the bound: from the first
       bucket whose positive counts could lift it over, to the first bucket
       that ends over it (counts may be negative, so a total can cross and
       fall back inside one bucket).
    3. Only the rows of those buckets are ordered by (submitted_at, report_id)
       to find the crossing row.
    Outputs and the new state are written under batch=<id>, so a replayed
    batch reads the same previous state and replaces its own output.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        """Keep the batch while it is used several times, so that its state is read once."""
        batch.persist()
        try:
            alert(batch, batch_id)
        finally:
            batch.unpersist()

    def alert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("bucket", F.floor(F.unix_seconds("submitted_at") / F.lit(bucket_seconds)))
        rows = rows.withColumn("c", F.coalesce(F.col("crime_count"), F.lit(0)))
        prior = _previous_state(spark, state, batch_id)
        buckets = rows.groupBy("region", "unit", "bucket").agg(
            F.sum("c").alias("s"), F.sum(F.greatest(F.col("c"), F.lit(0))).alias("pos")
        )
        in_order = Window.partitionBy("region", "unit").orderBy("bucket")
        earlier = F.sum("s").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        base = F.coalesce(F.col("total"), F.lit(0))
        ranged = buckets.join(prior.filter(~F.col("alerted")), ["region", "unit"], "left_outer").join(
            prior.filter(F.col("alerted")).select("region", "unit"), ["region", "unit"], "left_anti"
        ).select(
            "region", "unit", "bucket", "s", "pos", (base + F.coalesce(earlier, F.lit(0))).alias("before")
        )
        # A bucket can hold the crossing only if its positive counts could lift the total over
        # the bound; the first bucket that ends over the bound surely holds one.
        candidates = ranged.filter(F.col("before") + F.col("pos") > bound)
        sure = ranged.filter(F.col("before") + F.col("s") > bound).groupBy("region", "unit").agg(
            F.min("bucket").alias("sure")
        )
        candidates = candidates.join(sure, ["region", "unit"], "left").filter(
            F.col("sure").isNull() | (F.col("bucket") <= F.col("sure"))
        ).select("region", "unit", "bucket", "before")
        hit = rows.join(candidates, ["region", "unit", "bucket"], "inner")
        in_bucket = Window.partitionBy("region", "unit", "bucket").orderBy("submitted_at", "report_id")
        hit = hit.withColumn("run", F.col("before") + F.sum("c").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
        first = hit.filter(F.col("run") > bound).groupBy("region", "unit").agg(
            F.min_by(F.struct("submitted_at", "run"), F.struct("submitted_at", "report_id")).alias("y")
        )
        found = tables.materialize(
            first.select(
                "region",
                "unit",
                F.col("y.submitted_at").alias("crossed_at"),
                F.col("y.run").cast("bigint").alias("total_at_crossing"),
            )
        )
        _batch_writer(target)(found, batch_id)
        sums = rows.groupBy("region", "unit").agg(F.sum("c").alias("s"))
        now = found.select("region", "unit", F.lit(True).alias("now_alerted"))
        new_state = prior.join(sums, ["region", "unit"], "full_outer").join(now, ["region", "unit"], "left").select(
            "region",
            "unit",
            (F.coalesce(F.col("total"), F.lit(0)) + F.coalesce(F.col("s"), F.lit(0))).cast("bigint").alias("total"),
            (F.coalesce(F.col("alerted"), F.lit(False)) | F.coalesce(F.col("now_alerted"), F.lit(False))).alias("alerted"),
        )
        _snapshot_writer(state)(new_state, batch_id)

    return write


def start_hotspot_alerts(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    bound: int = profile.HIGH_VOLUME,
    available_now: bool = True,
    bucket_seconds: int = 60,
) -> StreamingQuery:
    """Alert once per merged entity when its running total first exceeds bound.

    Files land in arrival order, so micro-batches follow submitted_at; inside a
    batch rows are ordered by (submitted_at, report_id). Per-entity totals and
    alert flags are a small table kept next to the output (one row per
    entity); no step gathers an entity's rows beyond one time bucket.
    """
    rows = matrix_rule_rows(stream).select(
        canonical_region("state_ut").alias("region"),
        canonical_unit("district").alias("unit"),
        "submitted_at",
        "report_id",
        "crime_count",
    )
    write = _alert_writer(target, f"{checkpoint}/entity_totals", bound, bucket_seconds)
    return _start(rows, write, checkpoint, "append", available_now)


def alerts(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(T.StructType([*ALERT_SCHEMA.fields, T.StructField("batch", T.LongType())])).parquet(
        target
    ).select(*[f.name for f in ALERT_SCHEMA.fields])
