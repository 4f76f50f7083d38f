"""Named queries over raw topic records: batch parse, encode, and the JSON round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.feeds import PROFILES, TRANSACTIONS, Feed
from tidemark.operators.message_schema import schema_report
from tidemark.operators.quality import failed_fields
from tidemark.plans.store import Layout
from tidemark.session import configure, new_workspace
from tidemark.sources.lake import append_layer, open_table, read_layer
from tidemark.sources.messages import encode_messages, parse_messages, write_text


def parse_transaction_messages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every transaction record decoded and parsed, malformed ones as all-NULL rows."""
    configure(spark)
    return parse_messages(open_table(spark, lake_dir, "txn_messages"), TRANSACTIONS.payload,
                          keep=("partition", "offset"))


def parse_profile_messages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every customer-update record decoded and parsed, malformed ones as all-NULL rows."""
    configure(spark)
    return parse_messages(open_table(spark, lake_dir, "profile_messages"), PROFILES.payload,
                          keep=("partition", "offset"))


def _publish(spark: SparkSession, lake_dir: str, table: str, feed: Feed) -> DataFrame:
    messages = encode_messages(open_table(spark, lake_dir, table), feed.payload)
    return write_text(messages, f"{new_workspace(spark, 'publish-' + feed.name)}/messages")


def encode_transaction_messages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bronze transactions published as JSON messages (a text folder), one per row."""
    configure(spark)
    return _publish(spark, lake_dir, "txn_bronze", TRANSACTIONS)


def encode_profile_messages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bronze customer updates published as JSON messages (a text folder), one per row."""
    configure(spark)
    return _publish(spark, lake_dir, "profile_bronze", PROFILES)


def transaction_message_roundtrip(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Encode bronze transactions and parse them back; the payload must be unchanged."""
    configure(spark)
    encoded = encode_messages(open_table(spark, lake_dir, "txn_bronze"), TRANSACTIONS.payload,
                              keep=("ingestion_time",))
    return parse_messages(encoded, TRANSACTIONS.payload, keep=("ingestion_time",)).select(
        *TRANSACTIONS.payload_columns, "ingestion_time")


def message_schema_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Fields and JSON types that the messages of both feeds have, beside those their schemas name."""
    configure(spark)
    return (schema_report(open_table(spark, lake_dir, "txn_messages"), TRANSACTIONS.payload_columns, "transactions")
            .unionByName(schema_report(open_table(spark, lake_dir, "profile_messages"), PROFILES.payload_columns, "customers")))


def rejected_messages(records: DataFrame, feed: Feed, name: str) -> DataFrame:
    """The distinct records of a topic that the silver rules reject, as delivered, with the fields at fault."""
    raw = ("topic", "partition", "offset", "timestamp", "value")
    parsed = parse_messages(records, feed.payload, keep=raw).withColumn("failed_fields", failed_fields(feed))
    # Most records pass and never reach the shuffle; records repeated whole are copies.
    return (parsed.where(F.size("failed_fields") > 0).select(F.lit(name).alias("feed"), *raw, "failed_fields")
            .dropDuplicates(["topic", "partition", "offset"]))


def quarantine_messages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Raw messages of both feeds that silver would reject, written to the quarantine table."""
    configure(spark)
    rejected = (rejected_messages(open_table(spark, lake_dir, "txn_messages"), TRANSACTIONS, "transactions")
                .unionByName(rejected_messages(open_table(spark, lake_dir, "profile_messages"), PROFILES, "customers")))
    path = Layout(new_workspace(spark, "quarantine")).quarantine
    append_layer(rejected, path, ("feed",))
    return read_layer(spark, path, schemas.QUARANTINED).select(*schemas.names(schemas.QUARANTINED))


# ---- check SQL (DuckDB), used by the tests ----
# DuckDB rejects the NaN token that Spark's JSON reader accepts, so the check SQL
# marks it before parsing.

def _parse_sql(table: str, feed: Feed) -> str:
    fields = []
    for f in feed.payload.fields:
        path = f"'$.\"{f.name}\"'"
        if f.dataType.typeName() == "double":
            fields.append(
                f"CASE WHEN json_type(obj, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
                f"THEN CAST(json_extract(obj, {path}) AS DOUBLE) "
                f"WHEN json_extract_string(obj, {path}) = '__nan_token__' AND strpos(v, '\"__nan_token__\"') = 0 "
                f"THEN CAST('NaN' AS DOUBLE) END AS {f.name}")
        else:
            fields.append(f"json_extract_string(obj, {path}) AS {f.name}")
    return f"""WITH m AS (SELECT "partition", "offset", decode(value) AS v FROM {table}),
n AS (SELECT *, regexp_replace(v, ':(\\s*)NaN(\\s*[,}}])', ':\\1"__nan_token__"\\2', 'g') AS j FROM m),
o AS (SELECT *, CASE WHEN j IS NOT NULL AND json_valid(j) AND json_type(j) = 'OBJECT' THEN j END AS obj FROM n)
SELECT "partition", "offset", {', '.join(fields)} FROM o"""


PARSED_TRANSACTIONS_SQL = _parse_sql("txn_messages", TRANSACTIONS)
PARSED_PROFILES_SQL = _parse_sql("profile_messages", PROFILES)
ROUNDTRIP_SQL = f"SELECT {', '.join(TRANSACTIONS.payload_columns)}, ingestion_time FROM txn_bronze"


def _quarantine_sql(table: str, name: str, feed: Feed, parsed: str) -> str:
    rules = [f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in feed.required]
    rules += [f"CASE WHEN NOT coalesce({c} > 0, false) THEN '{c}' END" for c in feed.positive]
    return f"""SELECT DISTINCT '{name}' AS feed, r.topic, r."partition", r."offset", r.timestamp, r.value,
  list_filter([{', '.join(rules)}], lambda x: x IS NOT NULL) AS failed_fields
FROM {table} r JOIN (SELECT DISTINCT * FROM ({parsed})) p ON r."partition" = p."partition" AND r."offset" = p."offset"
WHERE len(failed_fields) > 0"""


QUARANTINE_SQL = (_quarantine_sql("txn_messages", "transactions", TRANSACTIONS, PARSED_TRANSACTIONS_SQL) + "\nUNION ALL\n"
                  + _quarantine_sql("profile_messages", "customers", PROFILES, PARSED_PROFILES_SQL))
