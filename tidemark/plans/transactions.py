"""Named queries over the transaction feed: rules, dedup, metrics and refine runs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.feeds import TRANSACTIONS
from tidemark.operators.audit import run_metrics
from tidemark.operators.quality import dedupe, rejected, validate
from tidemark.plans.common import default_mark, run_three, scenario_lake, silver_of
from tidemark.plans.jobs import rebuild_days, refine, write_increment
from tidemark.plans.params import CUT_TIMES, REBUILD_TIME, REBUILT_DAYS, RERUN_TIME, RUN_TIME, sql_ts
from tidemark.plans.store import Lake
from tidemark.session import configure
from tidemark.sources.control import from_micros
from tidemark.sources.lake import open_table, table_path

SCENARIO_COLUMNS = ("run_no int, records_read bigint, records_rejected bigint, records_duplicates bigint, "
                    "records_written bigint, status string, mark_after timestamp")


def validate_transactions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Transactions that pass the silver rules: ids present and a positive amount."""
    configure(spark)
    return validate(open_table(spark, lake_dir, "txn_bronze"), TRANSACTIONS)


def dedupe_transactions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One valid row per transaction id: earliest arrival, then smallest amount."""
    configure(spark)
    return dedupe(validate(open_table(spark, lake_dir, "txn_bronze"), TRANSACTIONS), TRANSACTIONS)


def transaction_run_metrics(spark: SparkSession, lake_dir: str, mark: datetime | None = None) -> DataFrame:
    """Counters of one refine run over the rows after the stored (or given) mark."""
    configure(spark)
    mark_us = default_mark(spark, lake_dir, TRANSACTIONS.refine_job, mark)
    return run_metrics(open_table(spark, lake_dir, "txn_bronze"), TRANSACTIONS, mark_us)


def _bronze(lake_dir: str) -> str:
    return table_path(lake_dir, "txn_bronze")


def refine_transactions(spark: SparkSession, lake_dir: str, run_ts: datetime = RUN_TIME) -> DataFrame:
    """Run the transaction refine job once; returns the silver rows it appended."""
    configure(spark)
    lake = scenario_lake(spark, lake_dir, "refine-transactions")
    refine(lake, TRANSACTIONS, _bronze(lake_dir), lake.layout.silver_transactions, run_ts)
    return silver_of(lake, TRANSACTIONS)


def refine_transactions_exactly_once(spark: SparkSession, lake_dir: str, run_ts: datetime = RUN_TIME) -> DataFrame:
    """Refine run that also drops ids earlier runs already wrote (null-safe anti join)."""
    configure(spark)
    lake = scenario_lake(spark, lake_dir, "refine-transactions-once")
    refine(lake, TRANSACTIONS, _bronze(lake_dir), lake.layout.silver_transactions, run_ts, exactly_once=True)
    return silver_of(lake, TRANSACTIONS)


def refine_transactions_three_runs(spark: SparkSession, lake_dir: str,
                                   cuts: tuple[datetime, ...] = CUT_TIMES) -> DataFrame:
    """Three successive refine runs at the cut times; duplicates across cuts survive."""
    configure(spark)
    return silver_of(run_three(spark, lake_dir, TRANSACTIONS, "txn_bronze", cuts), TRANSACTIONS)


def rebuild_silver_days(spark: SparkSession, lake_dir: str, days: tuple[date, date] = REBUILT_DAYS,
                        run_ts: datetime = REBUILD_TIME) -> DataFrame:
    """Three refine runs, then a range of days rebuilt from bronze; all of silver afterwards."""
    configure(spark)
    lake = run_three(spark, lake_dir, TRANSACTIONS, "txn_bronze", CUT_TIMES)
    rebuild_days(lake, TRANSACTIONS, _bronze(lake_dir), lake.layout.silver_transactions, *days, run_ts)
    return silver_of(lake, TRANSACTIONS)


def refine_transactions_rerun_after_crash(spark: SparkSession, lake_dir: str, first: datetime = RUN_TIME,
                                          second: datetime = RERUN_TIME) -> DataFrame:
    """A run that appended to silver but died before storing its mark, then its rerun.

    Silver is at least once: the rerun reads the same increment and appends it again.
    """
    configure(spark)
    lake = scenario_lake(spark, lake_dir, "refine-crash")
    write_increment(lake, TRANSACTIONS, _bronze(lake_dir), lake.layout.silver_transactions, first)
    refine(lake, TRANSACTIONS, _bronze(lake_dir), lake.layout.silver_transactions, second)
    return silver_of(lake, TRANSACTIONS)


def scenario_rows(spark: SparkSession, lake: Lake, records, marks_after) -> DataFrame:
    rows = [(i + 1, r.records_read, r.records_rejected, r.records_duplicates, r.records_written, r.status,
             from_micros(m)) for i, (r, m) in enumerate(zip(records, marks_after, strict=True))]
    return spark.createDataFrame(rows, SCENARIO_COLUMNS)


def run_twice(spark: SparkSession, lake: Lake, bronze, first: datetime, second: datetime) -> DataFrame:
    """Refine at two run times over the same bronze; one output row per logged run."""
    records, marks = [], []
    for run_ts in (first, second):
        records.append(refine(lake, TRANSACTIONS, bronze, lake.layout.silver_transactions, run_ts))
        marks.append(lake.marks.mark_micros(TRANSACTIONS.refine_job))
    return scenario_rows(spark, lake, records, marks)


def empty_increment_run(spark: SparkSession, lake_dir: str, first: datetime = RUN_TIME,
                        second: datetime = RERUN_TIME) -> DataFrame:
    """Refine twice with no new bronze between; the second run is an empty success."""
    configure(spark)
    lake = scenario_lake(spark, lake_dir, "empty-increment")
    return run_twice(spark, lake, _bronze(lake_dir), first, second)


def rejected_increment_run(spark: SparkSession, lake_dir: str, bronze: DataFrame,
                           first: datetime = RUN_TIME, second: datetime = RERUN_TIME) -> DataFrame:
    """Refine twice over a bronze table whose increment fails validation entirely."""
    configure(spark)
    lake = scenario_lake(spark, lake_dir, "all-rejected")
    return run_twice(spark, lake, bronze, first, second)


def missing_source_run(spark: SparkSession, lake_dir: str, run_ts: datetime = RUN_TIME) -> DataFrame:
    """Refine against a bronze path that does not exist: a FAILED run, mark kept."""
    configure(spark)
    lake = scenario_lake(spark, lake_dir, "missing-source")
    try:
        refine(lake, TRANSACTIONS, f"{lake.layout.root}/no-bronze-here", lake.layout.silver_transactions, run_ts)
    except Exception:
        pass
    mark = lake.marks.table().where(F.col("job_name") == TRANSACTIONS.refine_job).select(
        "job_name", F.col("last_processed_timestamp").alias("mark_after"))
    return lake.history.table().join(mark, "job_name", "left").select(
        "job_name", "records_read", "records_written", "records_rejected", "status",
        (F.coalesce(F.trim(F.col("error_message")), F.lit("")) != "").alias("error_present"), "mark_after")


def failed_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows of txn_bronze failing the silver rules (whole table)."""
    return rejected(open_table(spark, lake_dir, "txn_bronze"), TRANSACTIONS)


# ---- check SQL (DuckDB), used by the tests ----

_COLS = ("transaction_id, customer_id, account_id, transaction_type, merchant, amount, city, risk_rating, device_id, "
         "channel, event_timestamp, ingestion_time, year, month, day")
VALID_RULE = "transaction_id IS NOT NULL AND customer_id IS NOT NULL AND account_id IS NOT NULL AND amount > 0"
_SURVIVOR = ("ingestion_time, amount NULLS LAST, customer_id NULLS LAST, account_id NULLS LAST, "
             "transaction_type NULLS LAST, merchant NULLS LAST, city NULLS LAST, risk_rating NULLS LAST, "
             "device_id NULLS LAST, channel NULLS LAST, event_timestamp NULLS LAST, year, month, day")
_MARK = "(SELECT max(last_processed_timestamp) FROM job_marks WHERE job_name = 'txn_bronze_to_silver')"

VALID_TRANSACTIONS_SQL = f"SELECT * FROM txn_bronze WHERE {VALID_RULE}"
DEDUPED_TRANSACTIONS_SQL = f"""SELECT {_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_SURVIVOR}) AS rn
  FROM txn_bronze WHERE {VALID_RULE}) WHERE rn = 1"""

TRANSACTION_RUN_METRICS_SQL = f"""
WITH r AS (SELECT * FROM txn_bronze WHERE {_MARK} IS NULL OR ingestion_time > {_MARK}),
k AS (SELECT transaction_id FROM r WHERE {VALID_RULE} GROUP BY ALL)
SELECT CAST(count(*) AS BIGINT) AS records_read,
       CAST(count(*) FILTER (WHERE NOT coalesce({VALID_RULE}, false)) AS BIGINT) AS records_rejected,
       CAST(count(*) FILTER (WHERE coalesce({VALID_RULE}, false)) - (SELECT count(*) FROM k) AS BIGINT) AS records_duplicates,
       CAST((SELECT count(*) FROM k) AS BIGINT) AS records_written,
       max(ingestion_time) AS next_mark
FROM r
"""


def refined_transactions_sql(run_ts: datetime = RUN_TIME, exactly_once: bool = False) -> str:
    drop = ""
    if exactly_once:
        drop = (f"AND transaction_id NOT IN (SELECT transaction_id FROM txn_bronze WHERE {_MARK} IS NOT NULL "
                f"AND ingestion_time <= {_MARK} AND {VALID_RULE})")
    return f"""SELECT {_COLS}, {sql_ts(run_ts)} AS processed_timestamp, 'bronze' AS source_layer FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_SURVIVOR}) AS rn FROM txn_bronze
  WHERE ({_MARK} IS NULL OR ingestion_time > {_MARK}) AND {VALID_RULE}) WHERE rn = 1 {drop}"""


def three_run_transactions_sql(cuts: tuple[datetime, ...] = CUT_TIMES) -> str:
    t1, t2, t3 = (sql_ts(c) for c in cuts)
    return f"""SELECT {_COLS}, run_ts AS processed_timestamp, 'bronze' AS source_layer FROM (
  SELECT *, row_number() OVER (PARTITION BY run_ts, transaction_id ORDER BY {_SURVIVOR}) AS rn FROM (
    SELECT *, CASE WHEN ingestion_time <= {t1} THEN {t1} WHEN ingestion_time <= {t2} THEN {t2} ELSE {t3} END AS run_ts
    FROM txn_bronze WHERE ingestion_time <= {t3} AND {VALID_RULE})) WHERE rn = 1"""


def rebuilt_days_sql(days: tuple[date, date] = REBUILT_DAYS, run_ts: datetime = REBUILD_TIME) -> str:
    in_days = f"make_date(year, month, day) BETWEEN DATE '{days[0]}' AND DATE '{days[1]}'"
    return f"""WITH s AS ({three_run_transactions_sql()}), kept AS (SELECT * FROM s WHERE NOT {in_days})
SELECT * FROM kept UNION ALL
SELECT {_COLS}, {sql_ts(run_ts)} AS processed_timestamp, 'bronze' AS source_layer FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_SURVIVOR}) AS rn FROM txn_bronze
  WHERE {VALID_RULE} AND {in_days}) WHERE rn = 1 AND transaction_id NOT IN (SELECT transaction_id FROM kept)"""


def rerun_after_crash_sql(first: datetime = RUN_TIME, second: datetime = RERUN_TIME) -> str:
    return f"{refined_transactions_sql(first)} UNION ALL {refined_transactions_sql(second)}"


def _twice_sql(metrics_sql: str, mark_sql: str) -> str:
    return f"""WITH x AS ({metrics_sql}), m AS (SELECT {mark_sql} AS mark)
SELECT CAST(1 AS INTEGER) AS run_no, records_read, records_rejected, records_duplicates, records_written, 'SUCCESS' AS status,
       CASE WHEN m.mark IS NULL THEN next_mark WHEN next_mark IS NULL THEN m.mark ELSE greatest(m.mark, next_mark) END AS mark_after
FROM x, m
UNION ALL
SELECT CAST(2 AS INTEGER), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), 'SUCCESS',
       CASE WHEN m.mark IS NULL THEN next_mark WHEN next_mark IS NULL THEN m.mark ELSE greatest(m.mark, next_mark) END
FROM x, m"""


EMPTY_INCREMENT_SQL = _twice_sql(TRANSACTION_RUN_METRICS_SQL, _MARK)

MISSING_SOURCE_SQL = f"""SELECT 'txn_bronze_to_silver' AS job_name, CAST(0 AS BIGINT) AS records_read,
  CAST(0 AS BIGINT) AS records_written, CAST(0 AS BIGINT) AS records_rejected, 'FAILED' AS status,
  true AS error_present, {_MARK} AS mark_after"""


def silver_cross_run_duplicates(spark: SparkSession, lake_dir: str,
                                cuts: tuple[datetime, ...] = CUT_TIMES) -> DataFrame:
    """Transaction ids that successive refine runs wrote to silver more than once.

    Dedup sees one run at a time, so a redelivery that lands after a cut enters silver
    again. One row per such id: how many silver rows it has and its first and last
    processed_timestamp. Aggregated with map-side partial aggregation per id.
    """
    configure(spark)
    silver = refine_transactions_three_runs(spark, lake_dir, cuts)
    return (silver.groupBy("transaction_id")
            .agg(F.count(F.lit(1)).cast("long").alias("silver_rows"),
                 F.min("processed_timestamp").alias("first_processed"),
                 F.max("processed_timestamp").alias("last_processed"))
            .where(F.col("silver_rows") > 1))


def cross_run_duplicates_sql(cuts: tuple[datetime, ...] = CUT_TIMES) -> str:
    return f"""SELECT transaction_id, CAST(count(*) AS BIGINT) AS silver_rows, min(processed_timestamp) AS first_processed,
  max(processed_timestamp) AS last_processed FROM ({three_run_transactions_sql(cuts)}) GROUP BY transaction_id HAVING count(*) > 1"""
