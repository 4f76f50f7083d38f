"""The batch jobs: bronze-to-silver refine and the silver-to-dimension load.

Each job reads its mark, processes the increment in one pass, publishes its output,
advances the mark and appends one run_history row. On any error it logs FAILED with
zero counts and the error text, keeps the mark, and re-raises so the process exits
non-zero.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.feeds import CUSTOMER_KEY, DIMENSION_JOB, PROFILES, Feed
from tidemark.operators.quality import is_valid, length_violations, on_days, refine_rows, since, stage_latest
from tidemark.operators.scd2 import classify, merge_current
from tidemark.plans.store import Lake
from tidemark.session import configure, materialize
from tidemark.sources.control import RunRecord
from tidemark.sources.lake import append_layer, read_layer, read_or_empty, replace_days, replace_table


class LoadRejected(RuntimeError):
    """Staged values break the warehouse column limits; the load must not proceed."""


@dataclass
class WriteResult:
    records_read: int
    records_rejected: int
    records_written: int
    next_mark: int | None

    @property
    def records_duplicates(self) -> int:
        return self.records_read - self.records_rejected - self.records_written


def _source(lake: Lake, source: str | DataFrame, schema) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    return read_layer(lake.spark, source, schema)


def earlier_keys(bronze: DataFrame, feed: Feed, mark: int | None) -> DataFrame | None:
    """Dedup keys that runs up to ``mark`` already wrote (valid rows at or before it)."""
    if mark is None:
        return None
    up_to = bronze.where(F.col("ingestion_time") <= F.timestamp_micros(F.lit(mark)))
    return up_to.where(is_valid(feed)).select(*feed.dedupe_keys).distinct()


def drop_written(rows: DataFrame, written: DataFrame | None, feed: Feed) -> DataFrame:
    """Anti join on the dedup key, null-safe where valid rows may have nulls."""
    if written is None:
        return rows
    w = written.select(*[F.col(k).alias(f"_w_{k}") for k in feed.dedupe_keys])
    cond = None
    for k in feed.dedupe_keys:
        other = w[f"_w_{k}"]
        c = rows[k] == other if k in feed.required else rows[k].eqNullSafe(other)
        cond = c if cond is None else cond & c
    return rows.join(w, cond, "left_anti")


def write_increment(lake: Lake, feed: Feed, bronze: str | DataFrame, silver_path: str,
                    run_ts: datetime, *, exactly_once: bool = False) -> WriteResult:
    """Read after the mark, validate, dedupe, stamp and append to silver in one write.

    What was read is counted by an aggregation over the few columns that the rules
    need. Counters that ride on tasks before a shuffle would count a task twice that
    a lost executor makes Spark run again.
    """
    mark = lake.marks.mark_micros(feed.refine_job)
    src = _source(lake, bronze, feed.bronze)
    increment = since(src, "ingestion_time", mark, date_parts=True)
    read, rejected, next_mark = increment.agg(
        F.count(F.lit(1)), F.count_if(~is_valid(feed)), F.max(F.unix_micros("ingestion_time"))).first()
    if not read:
        return WriteResult(0, 0, 0, None)
    rows = refine_rows(increment, feed, F.lit(run_ts).cast("timestamp"))
    if exactly_once:
        rows = drop_written(rows, earlier_keys(src, feed, mark), feed)
    written = append_layer(rows.select(*schemas.names(feed.silver)), silver_path)
    return WriteResult(read, rejected, written, next_mark)


def rebuild_days(lake: Lake, feed: Feed, bronze: str | DataFrame, silver_path: str, first: date, last: date,
                 run_ts: datetime) -> None:
    """Rebuild the silver rows of a range of days from bronze and replace just those days.

    Rules and dedup are those of a refine run, whatever the mark, which stays. A row
    whose key silver still holds on another day isn't added again. The result
    doesn't depend on what the days held before, so a rebuild can be repeated.
    """
    configure(lake.spark)
    in_days = F.make_date("year", "month", "day").between(F.lit(first), F.lit(last))
    elsewhere = read_or_empty(lake.spark, silver_path, feed.silver).where(~in_days).select(*feed.dedupe_keys)
    rows = refine_rows(on_days(_source(lake, bronze, feed.bronze), first, last), feed, F.lit(run_ts).cast("timestamp"))
    fresh = materialize(drop_written(rows, elsewhere, feed).select(*schemas.names(feed.silver)))
    replace_days(fresh, silver_path, [first + timedelta(days=n) for n in range((last - first).days + 1)])


def refine(lake: Lake, feed: Feed, bronze: str | DataFrame, silver_path: str, run_ts: datetime,
           *, exactly_once: bool = False) -> RunRecord:
    """One bronze-to-silver run: write the increment, then advance the mark and log."""
    configure(lake.spark)
    record = RunRecord(feed.refine_job, start_time=datetime.now(UTC))
    try:
        result = write_increment(lake, feed, bronze, silver_path, run_ts, exactly_once=exactly_once)
        if result.records_read:
            lake.marks.commit(feed.refine_job, result.next_mark, run_ts)
        record.records_read = result.records_read
        record.records_rejected = result.records_rejected
        record.records_written = result.records_written
        record.records_duplicates = result.records_duplicates
    except Exception as err:
        _log_failure(lake, record, err)
        raise
    record.end_time = datetime.now(UTC)
    lake.history.append(record)
    return record


def _log_failure(lake: Lake, record: RunRecord, err: BaseException, duplicates: int | None = 0) -> None:
    record.records_read = record.records_written = record.records_rejected = 0
    record.records_duplicates = duplicates
    record.status, record.error_message = "FAILED", f"{type(err).__name__}: {err}"
    record.end_time = datetime.now(UTC)
    lake.history.append(record)


def load_dimension(lake: Lake, silver: str | DataFrame, run_ts: datetime, *,
                   enforce_limits: bool = True) -> RunRecord:
    """Stage the latest update per customer since the mark and merge it into the dimension.

    Staging and the change set are written as per-run tables (replaced each run);
    the new dimension version is published together with the mark in one append.
    """
    configure(lake.spark)
    record = RunRecord(DIMENSION_JOB, start_time=datetime.now(UTC))
    record.records_duplicates = None
    try:
        mark = lake.marks.mark_micros(DIMENSION_JOB)
        increment = since(_source(lake, silver, PROFILES.silver), "processed_timestamp", mark)
        read, next_mark = increment.agg(F.count(F.lit(1)), F.max(F.unix_micros("processed_timestamp"))).first()
        staged = replace_table(stage_latest(increment), lake.layout.staging)
        if read:
            staged_count, nameless = staged.agg(F.count(F.lit(1)), F.count_if(F.col(CUSTOMER_KEY).isNull())).first()
            if nameless:
                raise LoadRejected(f"staged rows without {CUSTOMER_KEY}")
            if enforce_limits:
                bad = length_violations(staged).limit(5).collect()
                if bad:
                    detail = ", ".join(f"{r['customer_id']}.{r['column_name']}={r['value_length']}>{r['max_length']}"
                                       for r in bad)
                    raise LoadRejected(f"staged values exceed column limits: {detail}")
            versions = lake.dimension.versions()
            current, highest = lake.dimension.current(versions), lake.dimension.highest_key(versions)
            classified = replace_table(classify(staged, current), lake.layout.changes)
            parts = merge_current(current, classified, F.lit(run_ts).cast("timestamp"), F.lit(highest).cast("long"))
            version = lake.dimension.write_version(parts, record.run_id, highest)
            lake.marks.commit(DIMENSION_JOB, next_mark, run_ts, published=version)
            record.records_read, record.records_written = read, staged_count
    except Exception as err:
        _log_failure(lake, record, err, duplicates=None)
        raise
    record.end_time = datetime.now(UTC)
    lake.history.append(record)
    return record


__all__ = ["LoadRejected", "WriteResult", "earlier_keys", "load_dimension", "rebuild_days", "refine",
           "write_increment"]
