"""Named queries over the customer dimension: views, change sets, merges and replays."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.feeds import CUSTOMER_KEY, PROFILES, STAGING_LIMITS, TRACKED
from tidemark.functions import parse_iso_utc
from tidemark.operators.dimension import as_of, change_log, integrity_violations
from tidemark.operators.history import rebuild_dimension
from tidemark.operators.quality import between_marks, dedupe, length_violations, stage_latest, validate
from tidemark.operators.ranking import ascending, first_per_key
from tidemark.operators.scd2 import (changed_rows, classify, current_rows, empty_dimension, new_rows,
                                     rows_to_expire, scd2_merge)
from tidemark.plans.common import scenario_lake
from tidemark.plans.jobs import LoadRejected, load_dimension
from tidemark.plans.params import AS_OF, CUT_TIMES, RERUN_TIME, RUN_TIME, sql_ts
from tidemark.plans.profiles import STAGED_PROFILES_SQL, _PARSE, _SURVIVOR, _VALID
from tidemark.plans.store import Lake
from tidemark.session import configure, materialize
from tidemark.sources.control import micros
from tidemark.sources.lake import open_table, table_path


def _ts(value: datetime):
    return F.lit(value).cast("timestamp")


def _dim(spark, lake_dir):
    return open_table(spark, lake_dir, "customer_dim")


def _staged(spark, lake_dir):
    return stage_latest(open_table(spark, lake_dir, "profile_silver"))


def current_dimension_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Open versions of the customer dimension: rows flagged current."""
    configure(spark)
    return current_rows(_dim(spark, lake_dir))


def dimension_as_of(spark: SparkSession, lake_dir: str, instant: datetime = AS_OF) -> DataFrame:
    """Versions valid at an instant (half-open validity intervals)."""
    configure(spark)
    return as_of(_dim(spark, lake_dir), _ts(instant))


def dimension_integrity_check(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Customers whose versions break the type-2 invariants, per invariant."""
    configure(spark)
    return integrity_violations(_dim(spark, lake_dir))


def customer_change_log(spark: SparkSession, lake_dir: str) -> DataFrame:
    """For each version after a customer's first, the tracked attributes that changed."""
    configure(spark)
    return change_log(_dim(spark, lake_dir))


def classify_staged_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each staged customer as new, changed or unchanged against the current versions."""
    configure(spark)
    return classify(_staged(spark, lake_dir), _dim(spark, lake_dir)).select(CUSTOMER_KEY, "change_class")


def staged_change_set(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Staged rows that differ from a current version of their customer."""
    configure(spark)
    return changed_rows(_staged(spark, lake_dir), _dim(spark, lake_dir))


def new_customer_rows(spark: SparkSession, lake_dir: str, run_ts: datetime = RUN_TIME) -> DataFrame:
    """First versions for staged customers without a current row."""
    configure(spark)
    return new_rows(_staged(spark, lake_dir), _dim(spark, lake_dir), _ts(run_ts))


def versions_to_expire(spark: SparkSession, lake_dir: str, run_ts: datetime = RUN_TIME) -> DataFrame:
    """Current rows a changed staged row closes, with their closing time set."""
    configure(spark)
    return rows_to_expire(_staged(spark, lake_dir), _dim(spark, lake_dir), _ts(run_ts))


def merge_staged(spark: SparkSession, lake_dir: str, run_ts: datetime = RUN_TIME) -> DataFrame:
    """The whole dimension after merging all staged rows at one run time (no length rule)."""
    configure(spark)
    return scd2_merge(_dim(spark, lake_dir), _staged(spark, lake_dir), _ts(run_ts))


def load_customer_dimension(spark: SparkSession, lake_dir: str, run_ts: datetime = RUN_TIME) -> DataFrame:
    """Run the incremental dimension load once; the published dimension afterwards."""
    return load_dimension_over(spark, lake_dir, table_path(lake_dir, "profile_silver"), run_ts)


def load_dimension_over(spark: SparkSession, lake_dir: str, silver: str | DataFrame,
                        run_ts: datetime = RUN_TIME) -> DataFrame:
    """Load the lake's dimension from the given silver rows; the dimension afterwards.

    A load rejected by the column limits is logged FAILED and leaves the dimension
    and the job's mark as they were.
    """
    configure(spark)
    lake = scenario_lake(spark, lake_dir, "dimension-load", dimension=True)
    try:
        load_dimension(lake, silver, run_ts)
    except LoadRejected:
        pass
    return lake.dimension.read()


def load_and_compact(lake: Lake, silver: str | DataFrame, run_ts: datetime) -> DataFrame:
    """Load a lake's dimension once, then fold its versions into one; the dimension as readers see it."""
    try:
        load_dimension(lake, silver, run_ts)
    except LoadRejected:
        pass
    lake.dimension.compact()
    return lake.dimension.read()


def replay_dimension_load(spark: SparkSession, lake_dir: str, first: datetime = RUN_TIME,
                          second: datetime = RERUN_TIME) -> DataFrame:
    """Merge the same staged rows twice; the second merge must change nothing."""
    configure(spark)
    dim, staged = _dim(spark, lake_dir), materialize(_staged(spark, lake_dir))
    if length_violations(staged).limit(1).count():
        return dim
    once = materialize(scd2_merge(dim, staged, _ts(first)))
    return scd2_merge(once, staged, _ts(second))


def customer_history_three_runs(spark: SparkSession, lake_dir: str,
                                cuts: tuple[datetime, ...] = CUT_TIMES) -> DataFrame:
    """Profile history after three incremental loads from bronze into an empty dimension.

    Each load validates and dedupes its slice of bronze, stages the latest update per
    customer and merges it at the cut time into the dimension left by the previous load.
    """
    configure(spark)
    bronze = open_table(spark, lake_dir, "profile_bronze")
    dim, low = empty_dimension(spark), None
    for cut in cuts:
        run = between_marks(bronze, "ingestion_time", low, micros(cut))
        staged = stage_latest(dedupe(validate(run, PROFILES), PROFILES))
        dim = materialize(scd2_merge(dim, staged, _ts(cut)))
        low = micros(cut)
    return dim


def replay_silver_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rebuild the dimension from scratch, one load per silver refine run, in one pass."""
    configure(spark)
    silver = open_table(spark, lake_dir, "profile_silver")
    runs = silver.select(F.col("processed_timestamp").alias("_run"), *[c for c in silver.columns])
    parsed = runs.withColumn("_update_ts", parse_iso_utc(F.col("update_timestamp")))
    staged = first_per_key(parsed, [CUSTOMER_KEY, "_run"],
                           [F.col("_update_ts").desc_nulls_last(), F.col("ingestion_time").desc_nulls_last(),
                            *ascending(TRACKED)])
    return rebuild_dimension(staged.select(CUSTOMER_KEY, *TRACKED, F.col("_run").alias("run_ts")))


# ---- check SQL (DuckDB), used by the tests ----

_DIFF = " OR ".join(f"coalesce(s.{c}, '') <> coalesce(c.{c}, '')" for c in TRACKED)

CURRENT_ROWS_SQL = "SELECT * FROM customer_dim WHERE is_current"


def as_of_sql(instant: datetime = AS_OF) -> str:
    t = sql_ts(instant)
    return f"SELECT * FROM customer_dim WHERE effective_from <= {t} AND (effective_to IS NULL OR {t} < effective_to)"


INTEGRITY_SQL = """
WITH o AS (SELECT *, lead(effective_from) OVER (PARTITION BY customer_id ORDER BY effective_from, customer_sk) AS nf
           FROM customer_dim),
k AS (SELECT customer_id, count(*) AS n,
        count(*) FILTER (WHERE is_current) AS cur,
        count(*) FILTER (WHERE is_current AND effective_to IS NOT NULL) AS current_closed,
        count(*) FILTER (WHERE NOT is_current AND effective_to IS NULL) AS closed_open,
        count(*) FILTER (WHERE effective_to <= effective_from) AS bad_interval,
        count(*) FILTER (WHERE nf IS NOT NULL AND (effective_to IS NULL OR effective_to <> nf)) AS gap_or_overlap
      FROM o GROUP BY customer_id)
SELECT customer_id, violation, CAST(rows_affected AS BIGINT) AS rows_affected FROM (
  SELECT customer_id, 'multiple_current' AS violation, cur AS rows_affected FROM k WHERE cur > 1
  UNION ALL SELECT customer_id, 'no_current', n FROM k WHERE cur = 0
  UNION ALL SELECT customer_id, 'current_closed', current_closed FROM k WHERE current_closed > 0
  UNION ALL SELECT customer_id, 'closed_open', closed_open FROM k WHERE closed_open > 0
  UNION ALL SELECT customer_id, 'bad_interval', bad_interval FROM k WHERE bad_interval > 0
  UNION ALL SELECT customer_id, 'gap_or_overlap', gap_or_overlap FROM k WHERE gap_or_overlap > 0)
"""

CHANGE_LOG_SQL = "WITH o AS (SELECT *, row_number() OVER w AS rn, " + ", ".join(
    f"lag({c}) OVER w AS p_{c}" for c in TRACKED) + """ FROM customer_dim
  WINDOW w AS (PARTITION BY customer_id ORDER BY effective_from, customer_sk))
SELECT customer_id, customer_sk, effective_from, list_filter([""" + ", ".join(
    f"CASE WHEN coalesce({c}, '') <> coalesce(p_{c}, '') THEN '{c}' END" for c in TRACKED) + """],
  lambda x: x IS NOT NULL) AS changed_columns FROM o WHERE rn > 1
"""


def _classified_sql(staged_sql: str) -> str:
    return f"""staged AS ({staged_sql}),
cur AS (SELECT * FROM dim WHERE is_current),
flags AS (SELECT s.customer_id, bool_or({_DIFF}) AS changed FROM staged s JOIN cur c ON s.customer_id = c.customer_id GROUP BY 1),
cls AS (SELECT s.*, CASE WHEN f.customer_id IS NULL THEN 'new' WHEN f.changed THEN 'changed' ELSE 'unchanged' END AS change_class
        FROM staged s LEFT JOIN flags f ON s.customer_id = f.customer_id)"""


CLASSIFY_SQL = f"WITH dim AS (SELECT * FROM customer_dim), {_classified_sql(STAGED_PROFILES_SQL)} SELECT customer_id, change_class FROM cls"
CHANGE_SET_SQL = (f"WITH dim AS (SELECT * FROM customer_dim), {_classified_sql(STAGED_PROFILES_SQL)} "
                  "SELECT customer_id, customer_name, email, phone, city, risk_rating, update_timestamp FROM cls WHERE change_class = 'changed'")


def _opened_sql(run_ts: datetime, classes: str) -> str:
    r = sql_ts(run_ts)
    return f"""SELECT CAST((SELECT coalesce(max(customer_sk), 0) FROM dim) + row_number() OVER (ORDER BY change_class <> 'new', customer_id) AS BIGINT) AS customer_sk,
  customer_id, customer_name, email, phone, city, risk_rating, {r} AS effective_from, CAST(NULL AS TIMESTAMPTZ) AS effective_to,
  true AS is_current, {r} AS created_at FROM cls WHERE change_class IN ({classes})"""


def _expired_sql(run_ts: datetime) -> str:
    r = sql_ts(run_ts)
    return f"""SELECT d.customer_sk, d.customer_id, d.customer_name, d.email, d.phone, d.city, d.risk_rating, d.effective_from,
  CASE WHEN x.customer_id IS NOT NULL THEN {r} ELSE d.effective_to END AS effective_to,
  CASE WHEN x.customer_id IS NOT NULL THEN false ELSE d.is_current END AS is_current, d.created_at
FROM dim d LEFT JOIN (SELECT customer_id FROM cls WHERE change_class = 'changed') x
  ON d.is_current AND d.customer_id = x.customer_id"""


def new_rows_sql(run_ts: datetime = RUN_TIME) -> str:
    return f"WITH dim AS (SELECT * FROM customer_dim), {_classified_sql(STAGED_PROFILES_SQL)} {_opened_sql(run_ts, chr(39) + 'new' + chr(39))}"


def expire_sql(run_ts: datetime = RUN_TIME) -> str:
    r = sql_ts(run_ts)
    return (f"WITH dim AS (SELECT * FROM customer_dim), {_classified_sql(STAGED_PROFILES_SQL)} "
            f"SELECT customer_sk, customer_id, customer_name, email, phone, city, risk_rating, effective_from, "
            f"{r} AS effective_to, false AS is_current, created_at FROM dim WHERE is_current AND customer_id IN "
            f"(SELECT customer_id FROM cls WHERE change_class = 'changed')")


def merge_sql(run_ts: datetime = RUN_TIME, staged_sql: str = STAGED_PROFILES_SQL, limits: bool = False) -> str:
    body = (f"WITH dim AS (SELECT * FROM customer_dim), {_classified_sql(staged_sql)} "
            f"{_expired_sql(run_ts)} UNION ALL {_opened_sql(run_ts, chr(39) + 'new' + chr(39) + ', ' + chr(39) + 'changed' + chr(39))}")
    if not limits:
        return body
    bad = " OR ".join(f"length({c}) > {n}" for c, n in STAGING_LIMITS.items())
    return (f"WITH merged AS ({body}), bad AS (SELECT count(*) AS n FROM ({staged_sql}) WHERE {bad}) "
            f"SELECT merged.* FROM merged, bad WHERE bad.n = 0 UNION ALL SELECT customer_dim.* FROM customer_dim, bad WHERE bad.n > 0")


def load_dimension_sql(run_ts: datetime = RUN_TIME) -> str:
    staged = STAGED_PROFILES_SQL.replace(
        "FROM profile_silver)",
        "FROM profile_silver WHERE processed_timestamp > coalesce((SELECT max(last_processed_timestamp) FROM job_marks "
        "WHERE job_name = 'profile_silver_to_dim'), TIMESTAMPTZ '0001-01-01 00:00:00+00'))")
    return merge_sql(run_ts, staged, limits=True)


def _rebuild_sql(staged_runs: str) -> str:
    changed = " OR ".join(f"coalesce({c}, '') <> coalesce(lag({c}) OVER w, '')" for c in TRACKED)
    return f"""
WITH s AS ({staged_runs}),
c AS (SELECT *, lag(run_ts) OVER w IS NULL AS first, ({changed}) AS changed FROM s
      WINDOW w AS (PARTITION BY customer_id ORDER BY run_ts)),
v AS (SELECT *, lead(run_ts) OVER (PARTITION BY customer_id ORDER BY run_ts) AS next_ts FROM c WHERE first OR changed)
SELECT CAST(row_number() OVER (ORDER BY run_ts, NOT first, customer_id) AS BIGINT) AS customer_sk,
       customer_id, customer_name, email, phone, city, risk_rating, run_ts AS effective_from, next_ts AS effective_to,
       next_ts IS NULL AS is_current, run_ts AS created_at FROM v
"""


_STAGE_PER_RUN = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_ts, customer_id ORDER BY ts DESC NULLS LAST,
  ingestion_time DESC NULLS LAST, customer_name NULLS LAST, email NULLS LAST, phone NULLS LAST, city NULLS LAST,
  risk_rating NULLS LAST) AS rn2 FROM (SELECT *, {parse} AS ts FROM {src})) WHERE rn2 = 1"""


def three_run_history_sql(cuts: tuple[datetime, ...] = CUT_TIMES) -> str:
    t1, t2, t3 = (sql_ts(c) for c in cuts)
    deduped = f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_ts, customer_id, update_timestamp ORDER BY {_SURVIVOR}) AS rn
      FROM (SELECT *, CASE WHEN ingestion_time <= {t1} THEN {t1} WHEN ingestion_time <= {t2} THEN {t2} ELSE {t3} END AS run_ts
            FROM profile_bronze WHERE ingestion_time <= {t3} AND {_VALID})) WHERE rn = 1)"""
    return _rebuild_sql(_STAGE_PER_RUN.format(parse=_PARSE, src=deduped))


REPLAY_SILVER_SQL = _rebuild_sql(_STAGE_PER_RUN.format(
    parse=_PARSE, src="(SELECT *, processed_timestamp AS run_ts FROM profile_silver)"))
