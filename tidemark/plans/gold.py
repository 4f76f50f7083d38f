"""Named queries over the refined layers: transaction facts, fraud screening and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.feeds import CUSTOMER_KEY
from tidemark.operators import gold
from tidemark.operators.screening import suspicious
from tidemark.operators.skew import busy_keys
from tidemark.operators.versions import with_valid_version
from tidemark.plans.profiles import _PARSE
from tidemark.plans.store import Lake
from tidemark.plans.transactions import DEDUPED_TRANSACTIONS_SQL, dedupe_transactions
from tidemark.session import configure, materialize, new_workspace
from tidemark.sources.lake import append_layer, open_table, read_layer, replace_table


def _with_versions(spark: SparkSession, lake_dir: str, carry: dict[str, str] | None = None) -> DataFrame:
    busy = busy_keys(open_table(spark, lake_dir, "txn_bronze"), CUSTOMER_KEY)
    return with_valid_version(dedupe_transactions(spark, lake_dir), open_table(spark, lake_dir, "customer_dim"), busy, carry=carry)


def load_transaction_facts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each refined transaction once, with the key of the customer version valid when it arrived.

    Written as a table partitioned by arrival date.
    """
    configure(spark)
    lake = Lake(spark, new_workspace(spark, "transaction-facts"))
    append_layer(_with_versions(spark, lake_dir), lake.layout.transaction_facts)
    return read_layer(spark, lake.layout.transaction_facts, schemas.TRANSACTION_FACTS).select(*schemas.names(schemas.TRANSACTION_FACTS))


def flag_suspicious_transactions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Transactions that are large, part of a burst, or too far from the customer's last city."""
    return suspicious(dedupe_transactions(spark, lake_dir))


def _gold(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    return replace_table(rows, Lake(spark, new_workspace(spark, table)).layout.gold(table))


def customer_kpis(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Current profile of each customer beside the figures of the customer's transactions."""
    rows = gold.customer_kpis(dedupe_transactions(spark, lake_dir), open_table(spark, lake_dir, "customer_dim"))
    return _gold(spark, "customer_kpis", rows)


def transaction_analytics(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Daily number, value and customers of transactions, in total and by type, channel, city and merchant."""
    return _gold(spark, "transaction_analytics", gold.daily_figures(dedupe_transactions(spark, lake_dir)))


def customer_risk_trend(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Customers and spending per day and risk rating."""
    rated = _with_versions(spark, lake_dir, {"risk_rating": "customer_rating"})
    facts = materialize(rated.select("ingestion_time", "amount", "customer_rating"))
    return _gold(spark, "customer_risk_trend", gold.risk_trend(facts, open_table(spark, lake_dir, "customer_dim")))


# ---- check SQL (DuckDB), used by the tests ----

_VALID_AT = "d.effective_from <= {at} AND (d.effective_to IS NULL OR {at} < d.effective_to)"
_VERSION_OF = f"""SELECT t.*, d.customer_sk, d.risk_rating AS customer_rating,
    row_number() OVER (PARTITION BY transaction_id ORDER BY d.effective_from DESC NULLS LAST, d.customer_sk DESC) AS pick
  FROM t LEFT JOIN customer_dim d ON d.customer_id = t.customer_id AND {_VALID_AT.format(at="t.ingestion_time")}"""

TRANSACTION_FACTS_SQL = f"""WITH t AS ({DEDUPED_TRANSACTIONS_SQL})
SELECT * EXCLUDE (customer_rating, pick) FROM ({_VERSION_OF}) WHERE pick = 1"""

SUSPICIOUS_SQL = f"""
WITH t AS (SELECT transaction_id, customer_id, amount, city, {_PARSE.replace("update_timestamp", "event_timestamp")} AS event_time,
    nullif(lower(trim(city, chr(32) || chr(9))), '') AS place FROM ({DEDUPED_TRANSACTIONS_SQL})),
r AS (SELECT a.transaction_id, count(*) AS n, coalesce(bool_or(b.place <> a.place), false) AS moved
  FROM t a JOIN t b ON a.customer_id = b.customer_id AND b.event_time <= a.event_time
    AND b.event_time >= a.event_time - INTERVAL 1 HOUR GROUP BY a.transaction_id)
SELECT * FROM (SELECT transaction_id, customer_id, event_time, amount, city, amount >= 100000 AND CAST(amount AS VARCHAR) <> 'nan' AS high_value,
    coalesce(n >= 5, false) AS frequent, coalesce(moved, false) AS moved FROM t LEFT JOIN r USING (transaction_id))
WHERE high_value OR frequent OR moved"""

_TOTAL = "coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0) AS total_amount"

CUSTOMER_KPIS_SQL = f"""
WITH f AS (SELECT customer_id, count(*) AS transactions, {_TOTAL}, count(DISTINCT account_id) AS accounts,
    max(ingestion_time) AS last_arrival FROM ({DEDUPED_TRANSACTIONS_SQL}) GROUP BY customer_id),
d AS (SELECT * FROM customer_dim WHERE is_current
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY effective_from DESC, customer_sk DESC) = 1)
SELECT coalesce(d.customer_id, f.customer_id) AS customer_id, customer_name, city, risk_rating,
  coalesce(transactions, 0) AS transactions, coalesce(total_amount, 0) AS total_amount, coalesce(accounts, 0) AS accounts, last_arrival
FROM d FULL JOIN f ON d.customer_id = f.customer_id"""

TRANSACTION_ANALYTICS_SQL = f"""
WITH t AS (SELECT *, CAST(ingestion_time AT TIME ZONE 'UTC' AS DATE) AS arrival_date FROM ({DEDUPED_TRANSACTIONS_SQL})),
a AS (SELECT *, 'all' AS attribute, NULL AS value FROM t """ + " ".join(
    f"UNION ALL SELECT *, '{a}', {a} FROM t" for a in gold.DAILY_ATTRIBUTES) + f""")
SELECT arrival_date, attribute, value, count(*) AS transactions, count(DISTINCT customer_id) AS customers, {_TOTAL}
FROM a GROUP BY ALL"""

RISK_TREND_SQL = f"""
WITH t AS ({DEDUPED_TRANSACTIONS_SQL}),
f AS (SELECT CAST(ingestion_time AT TIME ZONE 'UTC' AS DATE) AS date, customer_rating AS risk_rating, amount FROM ({_VERSION_OF}) WHERE pick = 1),
m AS (SELECT DISTINCT date, (CAST(date + 1 AS TIMESTAMP)) AT TIME ZONE 'UTC' AS midnight FROM f),
h AS (SELECT date, risk_rating FROM m JOIN customer_dim d ON {_VALID_AT.format(at="m.midnight")}
  QUALIFY row_number() OVER (PARTITION BY date, customer_id ORDER BY effective_from DESC, customer_sk DESC) = 1),
c AS (SELECT date, risk_rating, count(*) AS customers FROM h GROUP BY ALL),
s AS (SELECT date, risk_rating, count(*) AS transactions, {_TOTAL} FROM f GROUP BY ALL)
SELECT coalesce(c.date, s.date) AS date, coalesce(c.risk_rating, s.risk_rating) AS risk_rating, coalesce(customers, 0) AS customers,
  coalesce(transactions, 0) AS transactions, coalesce(total_amount, 0) AS total_amount
FROM c FULL JOIN s ON c.date = s.date AND c.risk_rating IS NOT DISTINCT FROM s.risk_rating"""
