"""Hand-built rows for the edge cases of parsing, rules, dedup, staging and SCD2."""

import math
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.feeds import PROFILES, TRANSACTIONS
from tidemark.functions import parse_iso_utc
from tidemark.operators.history import rebuild_dimension
from tidemark.operators.keys import number_rows
from tidemark.operators.quality import dedupe, length_violations, since, stage_latest, validate
from tidemark.operators.scd2 import classify, empty_dimension, scd2_merge
from tidemark.sources.control import micros
from tidemark.sources.jdbc import conform
from tidemark.sources.messages import encode_messages, parse_messages


def ts(day, hour=0):
    return datetime(2025, 6, day, hour, tzinfo=UTC)


def txn(spark, rows):
    """rows: (transaction_id, amount, arrival day, merchant)"""
    full = [(tid, "C1", "A1", "UPI", m, amt, "X", "LOW", "D", "WEB", "2025-06-01T00:00:00", ts(d), 2025, 6, d)
            for tid, amt, d, m in rows]
    return spark.createDataFrame(full, schemas.TRANSACTION_BRONZE)


def prof(spark, rows):
    """rows: (customer_id, name, phone, city, update text, arrival day)"""
    full = [(c, n, "e@x", p, city, "LOW", u, ts(d), 2025, 6, d) for c, n, p, city, u, d in rows]
    return spark.createDataFrame(full, schemas.PROFILE_BRONZE)


def test_json_parse_cases(spark):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.DoubleType())])
    values = ['{"k":"a","v":1.5}', '{"k":"a","z":1}', '{"k":"a","v":"1.5"}', '{"k":7,"v":2}',
              '{"k":"a","v":NaN}', '{"K":"a"}', '{"k":"a"', "nope", '[{"k":"a"}]', "{}", "", None]
    records = spark.createDataFrame([(i, v.encode() if v is not None else None) for i, v in enumerate(values)],
                                    "offset long, value binary")
    got = {r["offset"]: (r["k"], r["v"]) for r in parse_messages(records, schema, keep=("offset",)).collect()}
    assert got[0] == ("a", 1.5) and got[1] == ("a", None) and got[2] == ("a", None) and got[3] == ("7", 2.0)
    assert got[4][0] == "a" and math.isnan(got[4][1])
    assert all(got[i] == (None, None) for i in range(5, 12))
    assert len(got) == len(values)


def test_amount_rules_and_empty_ids(spark):
    rows = txn(spark, [("t1", None, 1, "m"), ("t2", 0.0, 1, "m"), ("t3", -1.0, 1, "m"), ("t4", 0.01, 1, "m"),
                       ("t5", float("nan"), 1, "m"), ("", 5.0, 1, "m"), (None, 5.0, 1, "m")])
    kept = sorted(r["transaction_id"] for r in validate(rows, TRANSACTIONS).collect())
    assert kept == ["", "t4", "t5"]


def test_dedupe_keeps_earliest_valid_copy(spark):
    rows = txn(spark, [("t1", 10.0, 2, "late"), ("t1", 20.0, 1, "early"), ("t1", -5.0, 1, "invalid-earlier"),
                       ("t2", 3.0, 1, "b"), ("t2", 2.0, 1, "a")])
    got = {r["transaction_id"]: r["merchant"] for r in dedupe(validate(rows, TRANSACTIONS), TRANSACTIONS).collect()}
    assert got == {"t1": "early", "t2": "a"}


def test_profile_null_times_collapse(spark):
    rows = prof(spark, [("C1", "n", "1", "A", None, 1), ("C1", "n", "2", "A", None, 2), ("C1", "n", "3", "A", "x", 2)])
    assert dedupe(validate(rows, PROFILES), PROFILES).count() == 2


def test_row_at_the_mark_is_not_read(spark):
    rows = txn(spark, [("t1", 1.0, 1, "m"), ("t2", 1.0, 2, "m")])
    assert [r["transaction_id"] for r in since(rows, "ingestion_time", micros(ts(1)), date_parts=True).collect()] == ["t2"]


@pytest.mark.parametrize("text,expected", [
    ("2025-06-01T10:00:00", datetime(2025, 6, 1, 10, tzinfo=UTC)),
    ("2025-06-01 10:00:00.5", datetime(2025, 6, 1, 10, 0, 0, 500000, tzinfo=UTC)),
    ("2025-06-01T10:00:00.123456Z", datetime(2025, 6, 1, 10, 0, 0, 123456, tzinfo=UTC)),
    ("2025-06-31T10:00:00", None), ("n/a", None), ("", None), ("2025-06-01T10:00", None),
    ("2025-06-01T10:00:00+02:00", None),
])
def test_iso_parse(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(F.unix_micros(parse_iso_utc(F.col("s")))).first()[0]
    assert got == micros(expected)


def test_staging_bad_time_wins_only_without_valid_time(spark):
    rows = prof(spark, [("C1", "good", "1", "A", "2025-06-01T00:00:00", 1), ("C1", "bad", "1", "A", "bad", 3),
                        ("C2", "only-bad", "1", "A", "bad", 3)])
    got = {r["customer_id"]: r["customer_name"] for r in stage_latest(rows).collect()}
    assert got == {"C1": "good", "C2": "only-bad"}


def staged(spark, rows):
    return spark.createDataFrame([(c, n, "e", p, city, "R", None) for c, n, p, city in rows], schemas.STAGED_PROFILE)


def test_worked_example_two_versions(spark):
    t1, t2 = F.lit(ts(1)).cast("timestamp"), F.lit(ts(2)).cast("timestamp")
    dim = scd2_merge(empty_dimension(spark), staged(spark, [("CUST1001", "n", "1", "Mumbai")]), t1)
    dim = scd2_merge(dim, staged(spark, [("CUST1001", "n", "1", "Pune")]), t2)
    rows = sorted(dim.collect(), key=lambda r: r["customer_sk"])
    assert [(r["customer_sk"], r["city"], r["is_current"]) for r in rows] == [(1, "Mumbai", False), (2, "Pune", True)]
    assert rows[0]["effective_to"] == rows[1]["effective_from"]


def test_null_equals_empty_but_case_counts(spark):
    t1 = F.lit(ts(1)).cast("timestamp")
    dim = scd2_merge(empty_dimension(spark), staged(spark, [("A", "n", None, "X"), ("B", "n", "1", "X"),
                                                           ("C", "n", "1", "Pune")]), t1)
    classes = {r["customer_id"]: r["change_class"] for r in classify(
        staged(spark, [("A", "n", "", "X"), ("B", "n", None, "X"), ("C", "n", "1", "pune")]), dim).collect()}
    assert classes == {"A": "unchanged", "B": "changed", "C": "changed"}


def test_new_keys_numbered_before_changed_keys_and_closed_keys_count_as_new(spark):
    t1, t2 = F.lit(ts(1)).cast("timestamp"), F.lit(ts(2)).cast("timestamp")
    dim = scd2_merge(empty_dimension(spark), staged(spark, [("Z", "n", "1", "X")]), t1)
    closed = dim.withColumn("is_current", F.lit(False)).withColumn("customer_id", F.lit("Y"))
    dim = dim.unionByName(closed.withColumn("customer_sk", F.lit(7).cast("long")))
    merged = scd2_merge(dim, staged(spark, [("Z", "n", "2", "X"), ("A", "n", "1", "X"), ("Y", "n", "1", "X")]), t2)
    new = {r["customer_id"]: r["customer_sk"] for r in merged.where(F.col("created_at") == t2).collect()}
    assert new == {"A": 8, "Y": 9, "Z": 10}


def test_replaying_a_merge_changes_nothing(spark):
    t1, t2 = F.lit(ts(1)).cast("timestamp"), F.lit(ts(2)).cast("timestamp")
    s = staged(spark, [("A", "n", "1", "X"), ("B", "n", None, "Y")])
    once = scd2_merge(empty_dimension(spark), s, t1)
    twice = scd2_merge(once, s, t2)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_one_pass_rebuild_equals_run_by_run_merges(spark, sf01):
    silver = spark.read.parquet(f"{sf01}/profile_silver.parquet")
    run_times = [r[0] for r in silver.select("processed_timestamp").distinct().orderBy("processed_timestamp")
                 .limit(8).collect()]
    dim = empty_dimension(spark)
    staged_runs = None
    for run in run_times:
        s = stage_latest(silver.where(F.col("processed_timestamp") == F.lit(run)))
        dim = scd2_merge(dim, s, F.lit(run).cast("timestamp"))
        tagged = s.withColumn("run_ts", F.lit(run).cast("timestamp"))
        staged_runs = tagged if staged_runs is None else staged_runs.unionByName(tagged)
    assert sorted(dim.collect()) == sorted(rebuild_dimension(staged_runs).collect())


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).cast("string").alias("k"))
    out = number_rows(df, ["k"], F.lit(100).cast("long"), "sk").collect()
    by_key = sorted(out, key=lambda r: r["k"])
    assert [r["sk"] for r in by_key] == list(range(101, 5101))


def test_length_rule_counts_characters_not_bytes(spark):
    s = spark.createDataFrame([("C", "n", "e", "é" * 30, "c", "r", None), ("D", "n", "e", "1" * 31, "c", "r", None)],
                              schemas.STAGED_PROFILE)
    assert [(r["customer_id"], r["column_name"], r["value_length"]) for r in length_violations(s).collect()] == [
        ("D", "phone", 31)]


def test_encode_parse_roundtrip_keeps_nan_nulls_and_unicode(spark):
    # Made-up payload values for the round trip, including quotes, unicode and NaN.
    rows = txn(spark, [("t1", float("nan"), 1, 'a "quoted", \\ back\nslash'), ("t2", None, 1, "São Tirel ø"),
                       ("", 1e-7, 1, "")])
    back = parse_messages(encode_messages(rows, TRANSACTIONS.payload), TRANSACTIONS.payload)
    cols = TRANSACTIONS.payload_columns
    assert back.exceptAll(rows.select(*cols)).count() == 0 and rows.select(*cols).exceptAll(back).count() == 0


def test_conform_fails_on_over_long_values(spark):
    ok = spark.createDataFrame([("C", "n", "e", "1" * 30, "c", "r", None)], schemas.STAGED_PROFILE)
    assert conform(ok).count() == 1
    bad = spark.createDataFrame([("C", "n", "e", "1" * 31, "c", "r", None)], schemas.STAGED_PROFILE)
    with pytest.raises(Exception, match="phone longer than 30"):
        conform(bad).collect()
