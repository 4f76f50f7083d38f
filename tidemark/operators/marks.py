"""High-water marks as a table: seed, read, advance, and the backlog behind each mark."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators.quality import since

# Mark given to a job that has none yet: read everything once.
SEED_MARK = datetime(1900, 1, 1, tzinfo=UTC)
MARK_COLUMNS = schemas.names(schemas.JOB_MARKS)


def seed_marks(marks: DataFrame, jobs: Sequence[str], run_ts: Column) -> DataFrame:
    """Add a row at the seed mark for each job without one; existing rows stay as they are."""
    wanted = marks.sparkSession.createDataFrame([(j,) for j in jobs], "job_name string").distinct()
    missing = wanted.join(marks.select("job_name"), "job_name", "left_anti")
    seeded = missing.select("job_name", F.lit(SEED_MARK).cast("timestamp").alias("last_processed_timestamp"),
                            F.lit("SUCCESS").alias("last_run_status"), run_ts.alias("updated_at"))
    return marks.select(*MARK_COLUMNS).unionByName(seeded)


def read_mark(marks: DataFrame, job: str) -> DataFrame:
    """Exactly one row: the job and its mark, NULL when the job is missing or has none."""
    return (marks.where(F.col("job_name") == job)
            .agg(F.max("last_processed_timestamp").alias("last_processed_timestamp"))
            .select(F.lit(job).alias("job_name"), "last_processed_timestamp"))


def advance_mark(marks: DataFrame, job: str, candidate: DataFrame, run_ts: Column) -> DataFrame:
    """Store ``candidate`` (a one-row frame with column ``candidate``) as the job's mark.

    The new mark is the greater of old and candidate, ignoring NULLs, so it never moves
    back; a missing job gets a row. Other rows are unchanged.
    """
    old = marks.where(F.col("job_name") == job).agg(F.max("last_processed_timestamp").alias("_old"))
    updated = old.crossJoin(candidate.select(F.col("candidate").cast("timestamp").alias("_cand"))).select(
        F.lit(job).alias("job_name"),
        F.greatest("_old", "_cand").alias("last_processed_timestamp"),
        F.lit("SUCCESS").alias("last_run_status"), run_ts.alias("updated_at"))
    others = marks.where((F.col("job_name") != job) | F.col("job_name").isNull()).select(*MARK_COLUMNS)
    return others.unionByName(updated)


def backlog(source: DataFrame, ts_col: str, job: str, mark_micros: int | None) -> DataFrame:
    """One row: the job, its mark, and the count and range of source rows after it.

    The mark is a value, so the scan skips row groups that lie before it.
    """
    return since(source.select(ts_col), ts_col, mark_micros).agg(
        F.count(F.lit(1)).cast("long").alias("pending_rows"),
        F.min(ts_col).alias("oldest_pending"), F.max(ts_col).alias("newest_pending")).select(
        F.lit(job).alias("job_name"), F.timestamp_micros(F.lit(mark_micros).cast("long")).alias("mark"),
        "pending_rows", "oldest_pending", "newest_pending")
