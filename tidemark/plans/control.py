"""Named queries over the control tables (marks, run history) and the scheduled cycle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.feeds import BATCH_JOBS, PROFILES, STAGING_LIMITS, TRANSACTIONS
from tidemark.operators.audit import conservation_breaks, history_summary, latest_runs
from tidemark.operators.marks import advance_mark, backlog, read_mark, seed_marks
from tidemark.plans.common import scenario_lake, stored_mark
from tidemark.plans.jobs import LoadRejected, load_dimension, refine
from tidemark.plans.params import RUN_TIME, sql_ts
from tidemark.plans.profiles import STAGED_PROFILES_SQL, refined_profiles_sql
from tidemark.schemas import PROFILE_SILVER
from tidemark.session import configure
from tidemark.sources.lake import open_table, read_layer, read_or_empty, table_path

# Source table and clock behind each batch job's mark.
MARK_SOURCES = (
    ("txn_bronze_to_silver", "txn_bronze", "ingestion_time"),
    ("profile_bronze_to_silver", "profile_bronze", "ingestion_time"),
    ("profile_silver_to_dim", "profile_silver", "processed_timestamp"),
)


def _marks(spark, lake_dir):
    return open_table(spark, lake_dir, "job_marks")


def read_job_mark(spark: SparkSession, lake_dir: str, job: str = TRANSACTIONS.refine_job) -> DataFrame:
    """One job's stored mark; NULL (read everything) when missing or unset."""
    configure(spark)
    return read_mark(_marks(spark, lake_dir), job)


def seed_job_marks(spark: SparkSession, lake_dir: str, jobs: Sequence[str] = BATCH_JOBS,
                   run_ts: datetime = RUN_TIME) -> DataFrame:
    """job_marks with every listed job present, missing ones seeded at 1900-01-01."""
    configure(spark)
    return seed_marks(_marks(spark, lake_dir), jobs, F.lit(run_ts).cast("timestamp"))


def advance_job_mark(spark: SparkSession, lake_dir: str, job: str = TRANSACTIONS.refine_job,
                     run_ts: datetime = RUN_TIME) -> DataFrame:
    """job_marks after storing the newest bronze arrival as the job's mark (never backwards)."""
    configure(spark)
    candidate = open_table(spark, lake_dir, "txn_bronze").agg(F.max("ingestion_time").alias("candidate"))
    return advance_mark(_marks(spark, lake_dir), job, candidate, F.lit(run_ts).cast("timestamp"))


def pending_increment_size(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Backlog per batch job: source rows after its mark and their time range."""
    configure(spark)
    parts = []
    for job, table, clock in MARK_SOURCES:
        parts.append(backlog(open_table(spark, lake_dir, table), clock, job, stored_mark(spark, lake_dir, job)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_history_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Daily audit per job: runs, failures, empty runs, totals, longest run."""
    configure(spark)
    return history_summary(open_table(spark, lake_dir, "run_history"))


def latest_run_per_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Latest run per job, last successful finish and failures since the last success."""
    configure(spark)
    return latest_runs(open_table(spark, lake_dir, "run_history"))


def run_conservation_check(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Runs whose counters or status break the bookkeeping rules, one row per rule."""
    configure(spark)
    return conservation_breaks(open_table(spark, lake_dir, "run_history"))


def batch_cycle(spark: SparkSession, lake_dir: str, run_ts: datetime = RUN_TIME) -> DataFrame:
    """One scheduled cycle: refine transactions, refine profiles, load the dimension.

    Returns job_marks afterwards. New silver profile rows join the existing silver
    table for the dimension load; a load rejected by the column limits leaves the
    dimension and its mark as they were.
    """
    configure(spark)
    lake = scenario_lake(spark, lake_dir, "batch-cycle", dimension=True)
    refine(lake, TRANSACTIONS, table_path(lake_dir, "txn_bronze"), lake.layout.silver_transactions, run_ts)
    refine(lake, PROFILES, table_path(lake_dir, "profile_bronze"), lake.layout.silver_profiles, run_ts)
    silver = (read_layer(spark, table_path(lake_dir, "profile_silver"), PROFILE_SILVER)
              .unionByName(read_or_empty(spark, lake.layout.silver_profiles, PROFILE_SILVER)))
    try:
        load_dimension(lake, silver, run_ts)
    except LoadRejected:
        pass
    return lake.marks.table()


# ---- check SQL (DuckDB), used by the tests ----

def _mark(job: str) -> str:
    return f"(SELECT max(last_processed_timestamp) FROM job_marks WHERE job_name = '{job}')"


READ_MARK_SQL = f"SELECT 'txn_bronze_to_silver' AS job_name, {_mark('txn_bronze_to_silver')} AS last_processed_timestamp"


def seed_marks_sql(jobs: Sequence[str] = BATCH_JOBS, run_ts: datetime = RUN_TIME) -> str:
    values = ", ".join(f"('{j}')" for j in jobs)
    return f"""SELECT * FROM job_marks UNION ALL
SELECT j, TIMESTAMPTZ '1900-01-01 00:00:00+00', 'SUCCESS', {sql_ts(run_ts)} FROM (VALUES {values}) v(j)
WHERE j NOT IN (SELECT job_name FROM job_marks)"""


def advance_mark_sql(run_ts: datetime = RUN_TIME) -> str:
    job = "txn_bronze_to_silver"
    return f"""WITH c AS (SELECT max(ingestion_time) AS cand FROM txn_bronze), o AS (SELECT {_mark(job)} AS old)
SELECT * FROM job_marks WHERE job_name <> '{job}'
UNION ALL SELECT '{job}', CASE WHEN old IS NULL THEN cand WHEN cand IS NULL THEN old ELSE greatest(old, cand) END,
  'SUCCESS', {sql_ts(run_ts)} FROM c, o"""


PENDING_SQL = " UNION ALL ".join(
    f"""SELECT '{job}' AS job_name, {_mark(job)} AS mark, CAST(count(*) AS BIGINT) AS pending_rows,
  min({clock}) AS oldest_pending, max({clock}) AS newest_pending FROM {table}
  WHERE {_mark(job)} IS NULL OR {clock} > {_mark(job)}"""
    for job, table, clock in MARK_SOURCES)

SUMMARY_SQL = """SELECT job_name, CAST(start_time AS DATE) AS run_date, CAST(count(*) AS BIGINT) AS runs,
  CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed_runs,
  CAST(count(*) FILTER (WHERE status = 'SUCCESS' AND records_read = 0) AS BIGINT) AS empty_runs,
  CAST(sum(records_read) AS BIGINT) AS records_read, CAST(sum(records_written) AS BIGINT) AS records_written,
  CAST(sum(records_rejected) AS BIGINT) AS records_rejected,
  max((epoch_us(end_time) - epoch_us(start_time)) / 1000000.0)::DOUBLE AS max_duration_seconds
FROM run_history GROUP BY ALL"""

LATEST_RUN_SQL = """WITH ok AS (SELECT job_name, max(start_time) AS ok_start, max(end_time) AS ok_end FROM run_history
  WHERE status = 'SUCCESS' GROUP BY 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY start_time DESC, run_id DESC) AS rn
  FROM run_history) WHERE rn = 1),
f AS (SELECT h.job_name, count(*) FILTER (WHERE h.status = 'FAILED' AND (ok.ok_start IS NULL OR h.start_time > ok.ok_start)) AS n
  FROM run_history h LEFT JOIN ok USING (job_name) GROUP BY 1)
SELECT l.job_name, l.run_id, l.status, l.start_time, l.end_time, l.records_read, l.records_written, l.error_message,
  ok.ok_end AS last_success_end, CAST(f.n AS BIGINT) AS failures_since_success
FROM l LEFT JOIN ok USING (job_name) JOIN f USING (job_name)"""

CONSERVATION_SQL = """WITH r AS (SELECT * FROM run_history)
SELECT run_id, job_name, rule FROM (
  SELECT run_id, job_name, 'counts_exceed_read' AS rule FROM r WHERE coalesce(records_rejected + records_written > records_read, false)
    OR (records_duplicates IS NOT NULL AND coalesce(records_read <> records_rejected + records_duplicates + records_written, false))
  UNION ALL SELECT run_id, job_name, 'negative_count' FROM r WHERE coalesce(records_read < 0, false) OR coalesce(records_written < 0, false)
    OR coalesce(records_rejected < 0, false) OR coalesce(records_duplicates < 0, false)
  UNION ALL SELECT run_id, job_name, 'failed_with_counts' FROM r WHERE status = 'FAILED' AND (coalesce(records_read <> 0, false)
    OR coalesce(records_written <> 0, false) OR coalesce(records_rejected <> 0, false) OR coalesce(records_duplicates <> 0, false))
  UNION ALL SELECT run_id, job_name, 'failed_without_error' FROM r WHERE status = 'FAILED'
    AND (error_message IS NULL OR regexp_full_match(error_message, '\\s*'))
  UNION ALL SELECT run_id, job_name, 'success_with_error' FROM r WHERE status = 'SUCCESS' AND error_message IS NOT NULL
  UNION ALL SELECT run_id, job_name, 'dimension_rejects' FROM r WHERE job_name = 'profile_silver_to_dim' AND coalesce(records_rejected <> 0, false)
  UNION ALL SELECT run_id, job_name, 'ends_before_start' FROM r WHERE end_time < start_time
  UNION ALL SELECT run_id, job_name, 'unknown_status' FROM r WHERE status IS NULL OR status NOT IN ('SUCCESS', 'FAILED'))"""


def batch_cycle_sql(run_ts: datetime = RUN_TIME) -> str:
    r = sql_ts(run_ts)
    bad = " OR ".join(f"length({c}) > {n}" for c, n in STAGING_LIMITS.items())
    refined = refined_profiles_sql(run_ts)
    dim_mark = _mark("profile_silver_to_dim")
    staged = STAGED_PROFILES_SQL.replace(
        "FROM profile_silver)", f"FROM (SELECT * FROM allsilver WHERE {dim_mark} IS NULL OR processed_timestamp > {dim_mark}))")

    def refine_row(job, table):
        m = _mark(job)
        return f"""SELECT '{job}' AS job_name, (SELECT max(ingestion_time) FROM {table} WHERE {m} IS NULL OR ingestion_time > {m}) AS t"""

    return f"""WITH allsilver AS (SELECT * FROM profile_silver UNION ALL ({refined})),
staged AS ({staged}),
reads AS ({refine_row('txn_bronze_to_silver', 'txn_bronze')} UNION ALL {refine_row('profile_bronze_to_silver', 'profile_bronze')}
  UNION ALL SELECT 'profile_silver_to_dim', CASE WHEN (SELECT count(*) FROM staged WHERE {bad}) = 0 THEN
    (SELECT max(processed_timestamp) FROM allsilver WHERE {dim_mark} IS NULL OR processed_timestamp > {dim_mark}) END)
SELECT m.job_name,
  CASE WHEN r.t IS NULL THEN m.last_processed_timestamp WHEN m.last_processed_timestamp IS NULL THEN r.t
       ELSE greatest(m.last_processed_timestamp, r.t) END AS last_processed_timestamp,
  CASE WHEN r.t IS NULL THEN m.last_run_status ELSE 'SUCCESS' END AS last_run_status,
  CASE WHEN r.t IS NULL THEN m.updated_at ELSE {r} END AS updated_at
FROM job_marks m LEFT JOIN reads r USING (job_name)"""
