"""Transaction facts, fraud screening, gold tables and the quarantine, each against SQL or plain Python."""

import json
import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, assert_same_sums
from tidemark import schemas
from tidemark.operators.gold import customer_kpis
from tidemark.operators.screening import suspicious
from tidemark.operators.skew import busy_keys
from tidemark.operators.versions import with_valid_version
from tidemark.plans import gold, messages

EXACT = {
    "transaction_facts": (gold.load_transaction_facts, gold.TRANSACTION_FACTS_SQL),
    "suspicious": (gold.flag_suspicious_transactions, gold.SUSPICIOUS_SQL),
    "quarantine": (messages.quarantine_messages, messages.QUARANTINE_SQL),
}
SUMS = {
    "customer_kpis": (gold.customer_kpis, gold.CUSTOMER_KPIS_SQL, 1),
    "transaction_analytics": (gold.transaction_analytics, gold.TRANSACTION_ANALYTICS_SQL, 3),
    "customer_risk_trend": (gold.customer_risk_trend, gold.RISK_TREND_SQL, 2),
}
START = datetime(2025, 6, 1, tzinfo=UTC)


@pytest.mark.parametrize("name", sorted(EXACT))
@pytest.mark.parametrize("table", ["sf01", "odd"])
def test_matches_sql(spark, request, name, table):
    fn, sql = EXACT[name]
    folder = request.getfixturevalue(table)
    assert_same(fn(spark, folder), folder, sql)


@pytest.mark.parametrize("name", sorted(SUMS))
@pytest.mark.parametrize("table", ["sf01", "odd"])
def test_figures_match_sql(spark, request, name, table):
    fn, sql, keys = SUMS[name]
    folder = request.getfixturevalue(table)
    assert_same_sums(fn(spark, folder), folder, sql, keys)


def made_up_transactions(spark, rows):
    """Rows of (id, customer, seconds after START or other text, amount, city)."""
    def text(at):
        return (START + timedelta(seconds=at)).strftime("%Y-%m-%dT%H:%M:%S.%f") if isinstance(at, int | float) else at
    return spark.createDataFrame([(i, c, text(at), a, city) for i, c, at, a, city in rows],
                                 "transaction_id string, customer_id string, event_timestamp string, amount double, city string")


def test_suspicious_equals_a_plain_comparison_of_all_pairs(spark):
    draw = random.Random(11)
    cities = ["Pune", " pune\t", "PUNE", "Delhi", "", " \t", None]
    # Whole quarters of an hour, so that many rows lie exactly a span apart; some an instant later.
    rows = [(f"t{i}", draw.choice("ab"), 900 * draw.randrange(60) + draw.choice([0, 0, 0, 1e-6]), draw.choice([1.0, 99_999.99, 1e5]),
             draw.choice(cities[:3] if draw.random() < 0.9 else cities)) for i in range(260)]
    rows += [("bad", "a", "2025-06-31T00:00:00", 1e6, "Pune"), ("none", "a", None, 5.0, "Delhi"), ("nan", "c", 0, float("nan"), "Pune")]

    def place(city):
        return (city or "").strip(" \t").lower() or None

    want = {}
    for i, customer, at, amount, city in rows:
        recent = [] if not isinstance(at, int | float) else [
            place(r[4]) for r in rows if r[1] == customer and isinstance(r[2], int | float) and round((at - r[2]) * 1e6) in range(3_600_000_001)]
        flags = amount >= 1e5, len(recent) >= 5, place(city) is not None and any(p not in (None, place(city)) for p in recent)
        if any(flags):
            want[i] = flags
    got = {r["transaction_id"]: (r["high_value"], r["frequent"], r["moved"]) for r in suspicious(made_up_transactions(spark, rows)).collect()}
    assert got == want and {True, False} == {f[2] for f in want.values()} == {f[1] for f in want.values()}


def test_suspicious_keeps_repeated_ids_and_rows_without_time_or_customer(spark):
    # "b" has too few readable times for a burst; rows without a customer count as one customer's.
    rows = [("same", "a", 60 * i, 5.0, "Pune") for i in range(5)] + [("late", "a", 3600 + 240, 5.0, "Delhi")]
    rows += [(f"b{i}", "b", "soon" if i else 0, 1e5 if i < 3 else 5.0, f"city {i}") for i in range(9)]
    rows += [(f"n{i}", None, 60 * i, 5.0, "Pune") for i in range(5)]
    got = [(r["transaction_id"], r["event_time"] is None, r["high_value"], r["frequent"], r["moved"])
           for r in suspicious(made_up_transactions(spark, rows)).collect()]
    assert sorted(got) == [("b0", False, True, False, False), ("b1", True, True, False, False), ("b2", True, True, False, False),
                           ("late", False, False, False, True), ("n4", False, False, True, False), ("same", False, False, True, False)]
    assert suspicious(made_up_transactions(spark, rows).limit(0)).count() == 0


def test_busy_customer_meets_overlapping_versions_in_many_tasks(spark):
    def day(n):
        return START + timedelta(days=n)

    # Versions that overlap, one gap (days 6 to 8) and a customer without any.
    spans = [(1, "hot", 0, 4), (2, "hot", 2, 6), (3, "hot", 2, 3), (4, "hot", 8, None), (5, "b", 1, None)]
    dim = spark.createDataFrame([(sk, c, None, None, None, None, "LOW", day(a), None if b is None else day(b), b is None, START)
                                 for sk, c, a, b in spans], schemas.CUSTOMER_DIMENSION)
    rows = [(i, "hot", day(i % 10)) for i in range(3000)] + [(i, c, day(i % 10)) for i, c in enumerate(["b", "none"] * 500, 3000)]
    facts = spark.createDataFrame(rows, "transaction_id int, customer_id string, ingestion_time timestamp").repartition(4)
    joined = with_valid_version(facts, dim, busy_keys(facts, "customer_id", share=20), carry={"risk_rating": "rating"})

    def winner(customer, at):
        valid = [(a, sk) for sk, c, a, b in spans if c == customer and day(a) <= at and (b is None or at < day(b))]
        return max(valid)[1] if valid else None

    assert {r["transaction_id"]: r["customer_sk"] for r in joined.collect()} == {i: winner(c, at) for i, c, at in rows}
    busy = {r["customer_id"]: r["parts"] for r in busy_keys(facts, "customer_id", share=20).collect()}
    assert busy == {"hot": 15, "b": 3, "none": 3}
    # With as many tasks as parts, no task has most of the busy customer's rows.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        most = joined.where("customer_id = 'hot'").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert most < 1500


def test_kpis_are_partly_totalled_before_the_shuffle(spark, sf01):
    transactions = spark.read.parquet(f"{sf01}/txn_bronze.parquet")
    dim = spark.read.parquet(f"{sf01}/customer_dim.parquet")
    plan = customer_kpis(transactions, dim)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("FileScan") - 3000:] if "FileScan" in plan else plan
    assert "partial_sum" in below and "partial_count" in below


def test_every_record_is_quarantined_or_valid(spark, odd):
    for table, feed, name in (("txn_messages", messages.TRANSACTIONS, "transactions"), ("profile_messages", messages.PROFILES, "customers")):
        records = spark.read.parquet(f"{odd}/{table}.parquet")
        rejected = {(r.topic, r.partition, r.offset) for r in messages.rejected_messages(records, feed, name).collect()}
        parsed = messages.parse_messages(records, feed.payload, keep=("topic", "partition", "offset"))
        valid, seen = set(), defaultdict(int)
        for r in parsed.collect():
            key = (r.topic, r.partition, r.offset)
            seen[key] += 1
            if all(r[c] is not None for c in feed.required) and all(r[c] is not None and not r[c] <= 0 for c in feed.positive):
                valid.add(key)
        assert rejected and valid and rejected | valid == set(seen) and not rejected & valid


@pytest.mark.parametrize("table", ["sf01", "odd"])
def test_schema_report_counts_what_a_json_reader_finds(spark, request, table):
    folder = request.getfixturevalue(table)
    want = defaultdict(set)
    for name, feed, label in (("txn_messages", messages.TRANSACTIONS, "transactions"), ("profile_messages", messages.PROFILES, "customers")):
        for r in spark.read.parquet(f"{folder}/{name}.parquet").collect():
            try:
                message = json.loads(r["value"].decode())
            except (AttributeError, ValueError):
                message = None
            kinds = {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}
            found = {f: kinds.get(type(v), "number") for f, v in message.items()} if isinstance(message, dict) else {None: "unreadable"}
            if isinstance(message, dict):
                found = dict.fromkeys(feed.payload_columns, "missing") | found
            for field, kind in found.items():
                want[label, field, kind, field in feed.payload_columns].add((r["topic"], r["partition"], r["offset"], r["timestamp"]))
    got = {(r.feed, r.field, r.json_type, r.known): (r.messages, r.first_seen, r.last_seen)
           for r in messages.message_schema_report(spark, folder).collect()}
    assert got == {key: (len(records), min(r[3] for r in records), max(r[3] for r in records)) for key, records in want.items()}
