"""Restartable ingest and matrix upkeep, one load day per batch.

Both jobs keep their state in a store folder on shared storage:

  commits/     one row per committed run: its number, the load days it covered and its attempt
  ...          the job's own tables, partitioned by attempt

A run takes every load day after the last committed one, up to an optional
`until` day, and processes them together in one Spark job: a scheduler calls
it once per load day, and after an outage one call catches up on every
missed day. Each attempt at a run writes to partitions of its own, and its
commit row, naming the attempt, is appended only after the data is in place.
Readers take only attempts named by a commit, so what a run that died left
behind is never read and its days are simply taken again; a committed day run
again is written as a new attempt, whose commit replaces the earlier one.
Processing pending days together gives the same tables as
processing them one at a time, because a report_id stored by one run is never
stored again by a later one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskatlas import profile
from riskatlas.functions.names import canonical_region
from riskatlas.operators.ingest import REPORT_COLUMNS, report_problem, with_outcome
from riskatlas.operators.prepare import category_sums, matrix_rows

COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("run", T.LongType()),
        T.StructField("after_load_date", T.DateType()),
        T.StructField("last_load_date", T.DateType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("attempt", T.StringType()),
    ]
)


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at path, or None when nothing was written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


class BatchStore:
    """The commit log of a store folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    def commits(self) -> list:
        commits = _read_or_none(self.spark, self.commits_path, COMMITS_SCHEMA)
        latest = {} if commits is None else {r["run"]: r for r in commits.orderBy("run", "committed_at").collect()}
        return list(latest.values())

    def committed(self, table: DataFrame, before: int | None = None) -> DataFrame:
        """The rows of a table that committed runs wrote, or those of runs before a given one."""
        attempts = [r["attempt"] for r in self.commits() if before is None or r["run"] < before]
        return table.filter(F.col("attempt").isin(attempts))

    def last_commit(self) -> tuple[dt.date | None, int]:
        """(last committed load_date, last committed run); (None, 0) for a new store."""
        rows = self.commits()
        return (rows[-1]["last_load_date"], int(rows[-1]["run"])) if rows else (None, 0)

    def run_of_day(self, day: dt.date):
        """The committed run whose day range holds day, or None."""
        for r in self.commits():
            if (r["after_load_date"] is None or day > r["after_load_date"]) and day <= r["last_load_date"]:
                return r
        return None

    def commit(self, run: int, after: dt.date | None, last_day: dt.date, attempt: str) -> None:
        row = [(int(run), after, last_day, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), attempt)]
        self.spark.createDataFrame(row, COMMITS_SCHEMA).coalesce(1).write.mode("append").parquet(self.commits_path)


def _days(source: DataFrame, after: dt.date | None, until: dt.date | None) -> DataFrame:
    rows = source
    if after is not None:
        rows = rows.filter(F.col("load_date") > F.lit(after))
    if until is not None:
        rows = rows.filter(F.col("load_date") <= F.lit(until))
    return rows


def _last_day(rows: DataFrame) -> dt.date | None:
    return rows.agg(F.max("load_date").alias("d")).first()["d"]


def _write_attempt(df: DataFrame, path: str, partitions: tuple[str, ...] = ()) -> str:
    """Add rows to a table as a new attempt and return its name."""
    attempt = uuid.uuid4().hex
    df.withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy(*partitions, "attempt").parquet(path)
    return attempt


class IncrementalIngest:
    """Day-batched ingest into clean and quarantine tables that survives stops and reruns.

    Tables: reports/outcome=clean|quarantine/attempt=<name>/ under the store.

    By default every run leaves out report_ids stored by earlier runs, which
    reads the stored id column each time. When resends are known to repeat
    the whole row, load day included, a copy can never fall into another run;
    copies_share_load_day=True then skips that read, which keeps a daily run
    proportional to the day's data instead of to the whole history.
    """

    def __init__(self, spark: SparkSession, store: str, copies_share_load_day: bool = False):
        self.store = BatchStore(spark, store)
        self.spark = spark
        self.copies_share_load_day = copies_share_load_day

    @property
    def reports_path(self) -> str:
        return f"{self.store.root}/reports"

    def stored(self) -> DataFrame | None:
        return _read_or_none(self.spark, self.reports_path)

    def _write(self, batch: DataFrame, run: int) -> str:
        """Write one run's rows, leaving out ids stored by earlier committed runs; return the attempt."""
        classified = batch.select(*REPORT_COLUMNS).dropDuplicates(["report_id"])
        stored = self.stored() if run > 1 and not self.copies_share_load_day else None
        if stored is not None:
            known = self.store.committed(stored, before=run).select("report_id")
            classified = classified.join(known, "report_id", "left_anti")
        out = with_outcome(classified.withColumn("reason", report_problem()))
        return _write_attempt(out, self.reports_path, ("outcome",))

    def run(self, source: DataFrame, until: dt.date | None = None) -> dt.date | None:
        """Ingest every load day after the last commit (up to until); return the new last day."""
        last, run = self.store.last_commit()
        batch = _days(source, last, until)
        day = _last_day(batch)
        if day is None:
            return last
        attempt = self._write(batch, run + 1)
        self.store.commit(run + 1, last, day, attempt)
        return day

    def rerun_day(self, source: DataFrame, day: dt.date) -> None:
        """Process a committed load day again: its run is recomputed and replaced with the same rows."""
        committed = self.store.run_of_day(day)
        if committed is None:
            raise ValueError(f"load day {day} is not committed yet; use run()")
        batch = _days(source, committed["after_load_date"], committed["last_load_date"])
        attempt = self._write(batch, int(committed["run"]))
        self.store.commit(committed["run"], committed["after_load_date"], committed["last_load_date"], attempt)

    def table(self, outcome: str) -> DataFrame:
        """The clean or quarantine table over all committed runs."""
        cols = REPORT_COLUMNS if outcome == "clean" else [*REPORT_COLUMNS, "reason"]
        stored = self.stored()
        _, run = self.store.last_commit()
        if stored is None or run == 0:
            raise FileNotFoundError(f"nothing ingested yet under {self.reports_path}")
        return self.store.committed(stored).filter(F.col("outcome") == outcome).select(*cols)


MATRIX_FEATURES = list(profile.FEATURES)


class MatrixUpsert:
    """Keep a stored feature matrix current by merging each load day's contributions by entity.

    Store layout: merged_ids/attempt=<name>/ holds the report_ids an attempt
    merged; matrix/version=<n>/ holds the matrix after run n. A run merges its
    contributions into the last committed version and writes the next one;
    readers always use the last committed version. copies_share_load_day has
    the same meaning as for IncrementalIngest.
    """

    def __init__(self, spark: SparkSession, store: str, copies_share_load_day: bool = False):
        self.store = BatchStore(spark, store)
        self.spark = spark
        self.copies_share_load_day = copies_share_load_day

    def _ids_path(self) -> str:
        return f"{self.store.root}/merged_ids"

    def _matrix_path(self, version: int) -> str:
        return f"{self.store.root}/matrix/version={version}"

    def _matrix_version(self, version: int) -> DataFrame:
        schema = T.StructType(
            [T.StructField("region", T.StringType()), T.StructField("unit", T.StringType())]
            + [T.StructField(f, T.LongType()) for f in MATRIX_FEATURES]
        )
        if version == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._matrix_path(version))

    def matrix(self) -> DataFrame:
        """The stored matrix of the last committed run."""
        return self._matrix_version(self.store.last_commit()[1])

    def run(self, source: DataFrame, until: dt.date | None = None) -> dt.date | None:
        """Merge every load day after the last commit (up to until); return the new last day."""
        last, run = self.store.last_commit()
        batch = _days(source, last, until)
        day = _last_day(batch)
        if day is None:
            return last
        rows = matrix_rows(batch)
        merged_ids = (
            _read_or_none(self.spark, self._ids_path()) if run > 0 and not self.copies_share_load_day else None
        )
        if merged_ids is not None:
            done = self.store.committed(merged_ids).select("report_id")
            rows = rows.join(done, "report_id", "left_anti")
        rows = rows.persist()
        try:
            per_raw = category_sums(
                rows, [F.col("state_ut"), F.col("district")], F.col("category"), F.col("crime_count"),
                profile.CATEGORIES,
            )
            contrib = per_raw.groupBy(
                canonical_region("state_ut").alias("region"), F.col("district").alias("unit")
            ).agg(*[F.sum(f).alias(f) for f in MATRIX_FEATURES])
            current = self._matrix_version(run)
            joined = current.alias("m").join(contrib.alias("c"), ["region", "unit"], "full_outer")
            updated = joined.select(
                "region",
                "unit",
                *[
                    (F.coalesce(F.col(f"m.{f}"), F.lit(0)) + F.coalesce(F.col(f"c.{f}"), F.lit(0))).cast("bigint").alias(f)
                    for f in MATRIX_FEATURES
                ],
            )
            updated.write.mode("overwrite").parquet(self._matrix_path(run + 1))
            attempt = _write_attempt(rows.select("report_id"), self._ids_path())
        finally:
            rows.unpersist()
        self.store.commit(run + 1, last, day, attempt)
        return day
