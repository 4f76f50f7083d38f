"""Named queries over the customer-update feed: validation, dedup, staging, run metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.feeds import PROFILES, STAGING_LIMITS
from tidemark.operators.audit import run_metrics
from tidemark.operators.quality import dedupe, length_violations, stage_latest, validate
from tidemark.plans.common import default_mark, run_three, scenario_lake, silver_of
from tidemark.plans.params import CUT_TIMES, RUN_TIME, sql_ts
from tidemark.plans.jobs import refine
from tidemark.session import configure
from tidemark.sources.lake import open_table, table_path


def validate_profiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Customer updates that pass the silver rules (id, name and e-mail present)."""
    configure(spark)
    return validate(open_table(spark, lake_dir, "profile_bronze"), PROFILES)


def dedupe_profiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One valid update per (customer_id, raw update-time text), earliest arrival first."""
    configure(spark)
    return dedupe(validate(open_table(spark, lake_dir, "profile_bronze"), PROFILES), PROFILES)


def latest_profile_per_customer(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each customer's newest silver update, with the update time parsed (the staged row)."""
    configure(spark)
    return stage_latest(open_table(spark, lake_dir, "profile_silver"))


def staging_length_violations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Staged values longer than the warehouse column limits; any row fails the load."""
    configure(spark)
    return length_violations(stage_latest(open_table(spark, lake_dir, "profile_silver")))


def profile_run_metrics(spark: SparkSession, lake_dir: str, mark: datetime | None = None) -> DataFrame:
    """Counters of one refine run over the rows after the stored (or given) mark."""
    configure(spark)
    mark_us = default_mark(spark, lake_dir, PROFILES.refine_job, mark)
    return run_metrics(open_table(spark, lake_dir, "profile_bronze"), PROFILES, mark_us)


def refine_profiles(spark: SparkSession, lake_dir: str, run_ts: datetime = RUN_TIME) -> DataFrame:
    """Run the customer-update refine job once; returns the silver rows it appended."""
    configure(spark)
    lake = scenario_lake(spark, lake_dir, "refine-profiles")
    refine(lake, PROFILES, table_path(lake_dir, "profile_bronze"), lake.layout.silver_profiles, run_ts)
    return silver_of(lake, PROFILES)


def refine_profiles_exactly_once(spark: SparkSession, lake_dir: str, run_ts: datetime = RUN_TIME) -> DataFrame:
    """Refine run that also drops updates earlier runs already wrote."""
    configure(spark)
    lake = scenario_lake(spark, lake_dir, "refine-profiles-once")
    refine(lake, PROFILES, table_path(lake_dir, "profile_bronze"), lake.layout.silver_profiles, run_ts,
           exactly_once=True)
    return silver_of(lake, PROFILES)


def refine_profiles_three_runs(spark: SparkSession, lake_dir: str,
                               cuts: tuple[datetime, ...] = CUT_TIMES) -> DataFrame:
    """Three successive refine runs at the cut times; silver is their union."""
    configure(spark)
    lake = run_three(spark, lake_dir, PROFILES, "profile_bronze", cuts)
    return silver_of(lake, PROFILES)


_PROFILE_COLS = "customer_id, customer_name, email, phone, city, risk_rating, update_timestamp, ingestion_time, year, month, day"
_VALID = "customer_id IS NOT NULL AND customer_name IS NOT NULL AND email IS NOT NULL"
_SURVIVOR = ("ingestion_time, customer_name NULLS LAST, email NULLS LAST, phone NULLS LAST, city NULLS LAST, "
             "risk_rating NULLS LAST, year NULLS LAST, month NULLS LAST, day NULLS LAST")
_PARSE = (r"CASE WHEN regexp_full_match(update_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?') "
          r"THEN try_cast(regexp_replace(update_timestamp, 'Z$', '') || '+00:00' AS TIMESTAMPTZ) END")

VALID_PROFILES_SQL = f"SELECT * FROM profile_bronze WHERE {_VALID}"

DEDUPED_PROFILES_SQL = f"""
SELECT {_PROFILE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, update_timestamp ORDER BY {_SURVIVOR}) AS rn
  FROM profile_bronze WHERE {_VALID}) WHERE rn = 1
"""

STAGED_PROFILES_SQL = f"""
SELECT customer_id, customer_name, email, phone, city, risk_rating, ts AS update_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ts DESC NULLS LAST, ingestion_time DESC NULLS LAST,
         customer_name NULLS LAST, email NULLS LAST, phone NULLS LAST, city NULLS LAST, risk_rating NULLS LAST) AS rn
  FROM (SELECT *, {_PARSE} AS ts FROM profile_silver)) WHERE rn = 1
"""

LENGTH_VIOLATIONS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT customer_id, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS value_length, "
    f"CAST({n} AS INTEGER) AS max_length FROM staged WHERE length({c}) > {n}"
    for c, n in STAGING_LIMITS.items()) + ")"
LENGTH_VIOLATIONS_SQL = f"WITH staged AS ({STAGED_PROFILES_SQL}) {LENGTH_VIOLATIONS_SQL}"

PROFILE_RUN_METRICS_SQL = f"""
WITH m AS (SELECT max(last_processed_timestamp) AS mark FROM job_marks WHERE job_name = 'profile_bronze_to_silver'),
r AS (SELECT b.* FROM profile_bronze b, m WHERE m.mark IS NULL OR b.ingestion_time > m.mark),
k AS (SELECT customer_id, update_timestamp FROM r WHERE {_VALID} GROUP BY ALL)
SELECT CAST(count(*) AS BIGINT) AS records_read,
       CAST(count(*) FILTER (WHERE NOT coalesce({_VALID}, false)) AS BIGINT) AS records_rejected,
       CAST(count(*) FILTER (WHERE coalesce({_VALID}, false)) - (SELECT count(*) FROM k) AS BIGINT) AS records_duplicates,
       CAST((SELECT count(*) FROM k) AS BIGINT) AS records_written,
       max(ingestion_time) AS next_mark
FROM r
"""


def refined_profiles_sql(run_ts: datetime = RUN_TIME, exactly_once: bool = False) -> str:
    drop = ""
    if exactly_once:
        drop = f"""AND NOT EXISTS (SELECT 1 FROM profile_bronze e, m WHERE m.mark IS NOT NULL AND e.ingestion_time <= m.mark
                 AND {_VALID.replace('customer_id', 'e.customer_id').replace('customer_name', 'e.customer_name').replace('email', 'e.email')}
                 AND e.customer_id IS NOT DISTINCT FROM s.customer_id AND e.update_timestamp IS NOT DISTINCT FROM s.update_timestamp)"""
    return f"""
WITH m AS (SELECT max(last_processed_timestamp) AS mark FROM job_marks WHERE job_name = 'profile_bronze_to_silver'),
r AS (SELECT b.* FROM profile_bronze b, m WHERE (m.mark IS NULL OR b.ingestion_time > m.mark) AND {_VALID}),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, update_timestamp ORDER BY {_SURVIVOR}) AS rn FROM r) WHERE rn = 1)
SELECT {_PROFILE_COLS}, {sql_ts(run_ts)} AS processed_timestamp, 'bronze' AS source_layer FROM s
WHERE true {drop}
"""


def three_run_profiles_sql(cuts: tuple[datetime, ...] = CUT_TIMES) -> str:
    t1, t2, t3 = (sql_ts(c) for c in cuts)
    return f"""
WITH r AS (SELECT *, CASE WHEN ingestion_time <= {t1} THEN {t1} WHEN ingestion_time <= {t2} THEN {t2} ELSE {t3} END AS run_ts
           FROM profile_bronze WHERE ingestion_time <= {t3} AND {_VALID})
SELECT {_PROFILE_COLS}, run_ts AS processed_timestamp, 'bronze' AS source_layer FROM (
  SELECT *, row_number() OVER (PARTITION BY run_ts, customer_id, update_timestamp ORDER BY {_SURVIVOR}) AS rn FROM r)
WHERE rn = 1
"""

