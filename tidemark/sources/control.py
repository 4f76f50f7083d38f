"""Control tables: high-water marks and run history, both append-only logs.

A mark change is one appended row; a job's mark is the greatest it ever stored. A row
may also carry the path of the output version the run published, so output and mark
become visible together with a single append.

From time to time the rows that still matter are folded into a snapshot. Reading then
opens the newest snapshot and the few files appended since, after any number of runs.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.sources.lake import empty_table, list_names, path_exists, read_or_empty

MARK_LOG = T.StructType(schemas.JOB_MARKS.fields + [
    T.StructField("published", T.StringType(), True),
    T.StructField("revision", T.LongType(), True),
    # For published versions: the largest surrogate key so far, and the revision up to
    # which this one holds all closed rows of the versions before it.
    T.StructField("highest_key", T.LongType(), True),
    T.StructField("covers", T.LongType(), True),
])
# A snapshot also names the log files it stands for.
SNAPSHOT = T.StructType([*MARK_LOG.fields, T.StructField("folded", T.StringType(), True)])
# Appended files after which a run folds the log.
FOLD_AFTER = 50


def micros(ts: datetime | None) -> int | None:
    """Microseconds since the epoch of an aware datetime (naive means UTC)."""
    if ts is None:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    delta = ts - datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def from_micros(value: int | None) -> datetime | None:
    if value is None:
        return None
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=value)


@dataclass(frozen=True)
class Version:
    """An output version: where it lies, when it was published, the largest surrogate key up to it.

    ``covers`` is set if it also holds the closed rows of all versions up to that revision.
    """

    path: str
    highest_key: int | None = None
    revision: int | None = None
    covers: int | None = None


class MarkLog:
    """Per-job high-water marks as an append-only Parquet log with snapshots.

    Rows are appended to ``after=<k>``, k being the number of the newest snapshot, which
    is complete once Spark has put its success file there. A snapshot names the files it
    stands for. So a row that a run appends while another one folds the log is still
    read: it lies in a file that no snapshot names. Files are never deleted here.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _snapshot(self) -> int:
        """Number of the newest complete snapshot, 0 if there is none."""
        numbers = [int(name.removeprefix("n=")) for name in list_names(self.spark, f"{self.path}/snapshots")]
        return next((n for n in sorted(numbers, reverse=True)
                     if path_exists(self.spark, f"{self.path}/snapshots/n={n}/_SUCCESS")), 0)

    def _recent_files(self, number: int, folded: set[str]) -> list[str]:
        """Log files that the snapshot doesn't stand for.

        A run may still append to the folder that was in use when the log was folded,
        which is the newest that the snapshot names.
        """
        folders = {number} | {max((int(name.split("/")[0].removeprefix("after=")) for name in folded), default=number)}
        names = [f"after={n}/{name}" for n in sorted(folders) for name in list_names(self.spark, f"{self.path}/after={n}")
                 if name.endswith(".parquet")]
        return [name for name in names if name not in folded]

    def _state(self) -> tuple[int, DataFrame, list[str]]:
        """The newest snapshot's number, all rows that count, and the files read besides it."""
        number, rows, folded = self._snapshot(), [], set()
        if number:
            stored = self.spark.read.schema(SNAPSHOT).parquet(f"{self.path}/snapshots/n={number}")
            folded = {r["folded"] for r in stored.where(F.col("folded").isNotNull()).select("folded").collect()}
            rows.append(stored.where(F.col("folded").isNull()).drop("folded"))
        recent = self._recent_files(number, folded)
        if recent:
            rows.append(self.spark.read.schema(MARK_LOG).parquet(*(f"{self.path}/{name}" for name in recent)))
        if not rows:
            return number, empty_table(self.spark, MARK_LOG), recent
        return number, rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1]), recent

    def log(self) -> DataFrame:
        """The rows that count: of the newest snapshot and those appended since."""
        return self._state()[1]

    def append(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(f"{self.path}/after={self._snapshot()}")

    def table(self) -> DataFrame:
        """The job_marks view: greatest mark per job, with the state of its newest row."""
        return _marks_of(self.log()).select(*schemas.names(schemas.JOB_MARKS))

    def mark_micros(self, job: str) -> int | None:
        number, rows, recent = self._state()
        if not number and not recent:  # no run has stored a mark yet
            return None
        row = (rows.where(F.col("job_name") == job)
               .agg(F.max(F.unix_micros("last_processed_timestamp")).alias("m")).first())
        return row["m"]

    def published(self, job: str) -> list[Version]:
        """The versions that make up the job's output, oldest first.

        The first may hold the closed rows of all before it; those aren't listed.
        """
        rows = self.log().where((F.col("job_name") == job) & F.col("published").isNotNull())
        versions = [Version(r["published"], r["highest_key"], r["revision"], r["covers"]) for r in _needed(rows).collect()]
        return sorted(versions, key=lambda v: v.covers if v.covers is not None else v.revision)

    def publish(self, job: str, version: Version) -> None:
        """Make an output version visible without touching the job's mark."""
        row = [(job, None, None, None, version.path, _revision(), version.highest_key, version.covers)]
        self.append(self.spark.createDataFrame(row, MARK_LOG))

    def seed(self, marks: DataFrame) -> None:
        """Start the log from an existing job_marks table."""
        extra = {f.name: F.lit(None).cast(f.dataType) for f in MARK_LOG.fields if f.name not in schemas.names(schemas.JOB_MARKS)}
        self.append(marks.select(*schemas.names(schemas.JOB_MARKS))
                    .withColumns(extra | {"revision": F.lit(_revision()).cast("long")}))

    def commit(self, job: str, mark: int | None, run_ts: datetime, *, status: str = "SUCCESS",
               published: Version | None = None) -> None:
        """Append the job's new row, and fold the log if many were appended."""
        version = published or Version(None)
        row = [(job, from_micros(mark), status, run_ts, version.path, _revision(), version.highest_key, None)]
        self.append(self.spark.createDataFrame(row, MARK_LOG).coalesce(1))
        if len(list_names(self.spark, f"{self.path}/after={self._snapshot()}")) > FOLD_AFTER:
            self.compact()

    def compact(self) -> None:
        """Fold the log into a snapshot: one row per job, and one per version still in use.

        Readers see the old state until the snapshot is complete, and the same state
        afterwards. An interrupted attempt leaves an incomplete folder that nobody reads.
        """
        number, rows, recent = self._state()
        if not recent:
            return
        kept = _marks_of(rows).unionByName(
            _needed(rows.where(F.col("published").isNotNull())).withColumns(
                {c: F.lit(None).cast(schemas.JOB_MARKS[c].dataType) for c in schemas.names(schemas.JOB_MARKS)[1:]}),
            allowMissingColumns=True)
        names = self.spark.createDataFrame([(name,) for name in [f"after={number}/", *recent]], "folded string")
        # The next free number: an incomplete snapshot keeps its own.
        taken = [int(n.removeprefix("n=")) for n in list_names(self.spark, f"{self.path}/snapshots")]
        (kept.unionByName(names, allowMissingColumns=True).select(*schemas.names(SNAPSHOT)).coalesce(1)
         .write.parquet(f"{self.path}/snapshots/n={max([number, *taken]) + 1}"))


def _marks_of(rows: DataFrame) -> DataFrame:
    """One row per job that has a mark row: its greatest mark, and status and time of the newest."""
    state = F.max_by(F.struct("last_run_status", "updated_at", "revision"), "revision").alias("newest")
    marks = rows.where(F.col("published").isNull() | F.col("updated_at").isNotNull())
    return (marks.groupBy("job_name").agg(F.max("last_processed_timestamp").alias("last_processed_timestamp"), state)
            .select("job_name", "last_processed_timestamp", "newest.*"))


def _needed(versions: DataFrame) -> DataFrame:
    """The published versions that readers still open: the widest fold of each job, and those after it."""
    per_job = Window.partitionBy("job_name")
    widest = F.max_by("revision", F.struct("covers", "revision")).over(per_job)
    return (versions.withColumns({"_base": F.when(F.max("covers").over(per_job).isNotNull(), widest),
                                  "_covered": F.max("covers").over(per_job)})
            .where(F.col("_base").isNull() | (F.col("revision") == F.col("_base"))
                   | F.col("covers").isNull() & (F.col("revision") > F.col("_covered"))).drop("_base", "_covered"))


def _revision() -> int:
    return time.time_ns()


@dataclass
class RunRecord:
    job_name: str
    start_time: datetime
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    records_read: int = 0
    records_written: int = 0
    records_rejected: int = 0
    records_duplicates: int | None = 0
    end_time: datetime | None = None
    status: str = "SUCCESS"
    error_message: str | None = None

    def as_row(self) -> tuple:
        return (self.run_id, self.job_name, self.records_read, self.records_written,
                self.records_rejected, self.records_duplicates, self.start_time,
                self.end_time or datetime.now(UTC), self.status, self.error_message)


class RunLog:
    """One row per batch run, appended at the end of the run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def append(self, record: RunRecord) -> None:
        self.spark.createDataFrame([record.as_row()], schemas.RUN_HISTORY).coalesce(1).write.mode("append").parquet(self.path)

    def table(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, schemas.RUN_HISTORY)
