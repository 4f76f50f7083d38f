"""The batch jobs and streams on scratch lakes: marks, audit rows, failures, restarts."""

import tempfile
from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.feeds import DIMENSION_JOB, PROFILES, TRANSACTIONS
from tidemark.operators.quality import since
from tidemark.plans.ingest import ingest_from_latest, ingest_profiles_to_dimension, resume_ingest, spool_records
from tidemark.plans.jobs import LoadRejected, load_dimension, rebuild_days, refine, write_increment
from tidemark.plans.store import Lake
from tidemark.sources.control import micros
from tidemark.sources.lake import read_or_empty, table_path
from tidemark.sources.messages import parse_messages


def R(day):
    return datetime(2025, 7, day, tzinfo=UTC)


def fresh_lake(spark):
    return Lake(spark, tempfile.mkdtemp(prefix="tidemark-lake-"))


def test_read_equals_rejected_plus_duplicates_plus_written(spark, sf01):
    lake = fresh_lake(spark)
    rec = refine(lake, TRANSACTIONS, table_path(sf01, "txn_bronze"), lake.layout.silver_transactions, R(1))
    assert rec.records_read == rec.records_rejected + rec.records_duplicates + rec.records_written
    assert rec.records_written == read_or_empty(spark, lake.layout.silver_transactions, TRANSACTIONS.silver).count()
    hist = lake.history.table().collect()
    assert len(hist) == 1 and hist[0]["status"] == "SUCCESS"


def test_second_run_is_empty_and_keeps_the_mark(spark, sf01):
    lake = fresh_lake(spark)
    bronze = table_path(sf01, "profile_bronze")
    refine(lake, PROFILES, bronze, lake.layout.silver_profiles, R(1))
    mark = lake.marks.mark_micros(PROFILES.refine_job)
    rec = refine(lake, PROFILES, bronze, lake.layout.silver_profiles, R(2))
    assert (rec.records_read, rec.records_written, rec.status) == (0, 0, "SUCCESS")
    assert lake.marks.mark_micros(PROFILES.refine_job) == mark


def test_missing_source_fails_logs_and_keeps_mark(spark):
    lake = fresh_lake(spark)
    with pytest.raises(Exception):
        refine(lake, TRANSACTIONS, f"{lake.layout.root}/absent", lake.layout.silver_transactions, R(1))
    row = lake.history.table().first()
    assert row["status"] == "FAILED" and row["error_message"].strip() and row["records_read"] == 0
    assert lake.marks.mark_micros(TRANSACTIONS.refine_job) is None


def test_mark_never_moves_back(spark, sf01):
    lake = fresh_lake(spark)
    high = micros(R(1))
    lake.marks.commit(TRANSACTIONS.refine_job, high, R(1))
    lake.marks.commit(TRANSACTIONS.refine_job, high - 5_000_000, R(2))
    lake.marks.commit(TRANSACTIONS.refine_job, None, R(3))
    assert lake.marks.mark_micros(TRANSACTIONS.refine_job) == high


def test_crash_before_commit_rereads_the_increment(spark, sf01):
    lake = fresh_lake(spark)
    bronze = table_path(sf01, "txn_bronze")
    first = write_increment(lake, TRANSACTIONS, bronze, lake.layout.silver_transactions, R(1))
    assert lake.marks.mark_micros(TRANSACTIONS.refine_job) is None and lake.history.table().count() == 0
    second = refine(lake, TRANSACTIONS, bronze, lake.layout.silver_transactions, R(2))
    assert second.records_written == first.records_written
    assert lake.marks.mark_micros(TRANSACTIONS.refine_job) == first.next_mark


def test_over_long_value_fails_the_load_and_leaves_dimension(spark, sf01):
    lake = fresh_lake(spark)
    silver = spark.read.parquet(table_path(sf01, "profile_silver"))
    # Made-up update with a 31-character phone, one over the column limit.
    bad = (silver.limit(1).withColumn("phone", F.lit("1" * 31)).withColumn("customer_id", F.lit("CUSTX"))
           .withColumn("processed_timestamp", F.lit(R(1)).cast("timestamp")))
    load_dimension(lake, silver.where(F.col("processed_timestamp") < "2025-06-15"), R(1))
    before = sorted(lake.dimension.read().collect())
    mark = lake.marks.mark_micros(DIMENSION_JOB)
    with pytest.raises(LoadRejected):
        load_dimension(lake, silver.unionByName(bad), R(2))
    assert sorted(lake.dimension.read().collect()) == before
    assert lake.marks.mark_micros(DIMENSION_JOB) == mark
    assert [r["status"] for r in lake.history.table().orderBy("start_time").collect()] == ["SUCCESS", "FAILED"]


def test_dimension_load_invariants(spark, sf01):
    lake = fresh_lake(spark)
    silver = spark.read.parquet(table_path(sf01, "profile_silver"))
    for day, cut in ((1, "2025-06-15"), (2, "2025-06-22"), (3, "2025-07-01")):
        load_dimension(lake, silver.where(F.col("processed_timestamp") < cut), R(day))
    dim = lake.dimension.read()
    assert dim.groupBy("customer_id").agg(F.count_if("is_current").alias("c")).where("c <> 1").count() == 0
    assert dim.select("customer_sk").distinct().count() == dim.count()
    assert len(lake.dimension.versions()) == 3


def test_restarted_stream_writes_every_record_once(spark, sf01):
    bronze = resume_ingest(spark, sf01, "profile_messages", PROFILES, segments=6, stop_after_batches=1)
    parsed = spark.read.parquet(table_path(sf01, "profile_messages"))
    assert bronze.count() == parsed.count()
    assert set(bronze.columns) == set(schemas.names(PROFILES.bronze))


def test_surrogate_keys_are_never_reused(spark):
    lake = fresh_lake(spark)
    t = datetime(2025, 5, 1, tzinfo=UTC)
    # Made-up dimension whose largest key is on a closed row.
    rows = [(1, "A", "a", "a@x", None, "p", "LOW", t, None, True, t),
            (2, "B", "b", "b@x", None, "p", "LOW", t, t, False, t), (3, "C", "c", "c@x", None, "p", "LOW", t, t, False, t)]
    lake.dimension.import_dimension(spark.createDataFrame(rows, schemas.CUSTOMER_DIMENSION))
    assert lake.marks.table().count() == 0  # an import is no run of the job

    def silver(day, *customers):
        made_up = [(c, c.lower(), f"{c.lower()}@x", None, "p", "LOW", "2025-06-01T00:00:00", R(day), 2025, 7, day, R(day), "bronze")
                   for c in customers]
        return spark.createDataFrame(made_up, PROFILES.silver)

    load_dimension(lake, silver(1, "A"), R(1))
    load_dimension(lake, silver(2, "D", "E"), R(2))
    assert sorted(r.customer_sk for r in lake.dimension.read().collect()) == [1, 2, 3, 4, 5]


def test_session_zone_does_not_change_the_increment(spark, sf01):
    bronze, counts = spark.read.parquet(table_path(sf01, "txn_bronze")), []
    mark = micros(datetime(2025, 6, 10, 20, tzinfo=UTC))
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        counts.append(since(bronze, "ingestion_time", mark, date_parts=True).count())
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert counts[0] == counts[1] == since(bronze, "ingestion_time", mark).count()


def test_only_single_json_objects_parse(spark):
    # Made-up payloads, most of them deliberately broken.
    good = {'{"transaction_id":"a","amount":1.5}': 1.5, '{\n "transaction_id": "a", "amount": NaN}': float("nan"),
            '{"transaction_id":"a","amount":"NaN"}': None, '{"transaction_id":"a","amount":"Infinity"}': None}
    bad = ['{"transaction_id":"a"} trailing', '{"transaction_id":"a"}{"transaction_id":"b"}', "{'transaction_id':'a'}",
           '[{"transaction_id":"a"}]', "", "null", '{"transaction_id":"a"', None]
    records = spark.createDataFrame([(v,) for v in [*good, *bad]], "value string")
    got = {r.value: r for r in parse_messages(records, TRANSACTIONS.payload, keep=("value",)).collect()}
    assert all(got[v].transaction_id == "a" and str(got[v].amount) == str(amount) for v, amount in good.items())
    assert all(got[v].transaction_id is None for v in bad)


@pytest.mark.parametrize("feed", [TRANSACTIONS, PROFILES], ids=["transactions", "profiles"])
def test_streams_start_at_the_latest_offsets_and_keep_their_start(spark, feed):
    lake = fresh_lake(spark)
    topic = Path(lake.layout.root) / "topic"

    def arrive(*offsets):
        """Made-up records whose values name their offset."""
        rows = [("t", o % 2, o, R(1), 0, None, f'{{"customer_id":"{o}"}}'.encode()) for o in offsets]
        before = set(topic.glob("*.parquet"))
        spool_records(spark.createDataFrame(rows, schemas.MESSAGE_RECORD), str(topic), 1)
        return set(topic.glob("*.parquet")) - before

    def ingested():
        return sorted(int(r["customer_id"]) for r in ingest_from_latest(lake, str(topic), feed).collect())

    old = arrive(1, 2, 3, 4)
    assert ingested() == []
    arrive(5, 6)
    for file in old:  # expired from the topic
        file.unlink()
    assert ingested() == [5, 6]
    arrive(2, 7)  # an old offset delivered again
    assert ingested() == [5, 6, 7]


@pytest.mark.parametrize(("table", "feed"), [("txn_messages", TRANSACTIONS), ("profile_messages", PROFILES)])
def test_bronze_has_every_record_as_often_as_the_topic(spark, sf01, table, feed):
    def rows(df):
        return Counter(str(tuple(r)) for r in df.select(*feed.payload_columns).collect())

    messages = spark.read.parquet(table_path(sf01, table))
    assert rows(resume_ingest(spark, sf01, table, feed)) == rows(parse_messages(messages, feed.payload))


def test_numbers_in_text_fields_keep_their_text(spark):
    # Made-up payloads.
    values = {'{"transaction_id":1.50}': "1.50", '{"transaction_id" : 1e2}': "1e2", '{"transaction_id":-0}': "-0",
              '{"transaction_id":true}': "true", '{"transaction_id":"\\"city\\": 1.50"}': '"city": 1.50',
              '{"transaction_id":"a"}]': None, '{"transaction_id":"a"}] junk': None, '{"transaction_id":"a"},{"transaction_id":"b"}': None}
    records = spark.createDataFrame([(v,) for v in values], "value string")
    assert {r.value: r.transaction_id for r in parse_messages(records, TRANSACTIONS.payload, keep=("value",)).collect()} == values


def test_rebuilt_days_replace_just_those_days(spark):
    lake = fresh_lake(spark)
    path = lake.layout.silver_transactions

    def bronze(*rows):
        """Made-up transactions: id, day of arrival and amount."""
        made_up = [(i, "c", "acc", "UPI", None, amount, None, None, None, None, None, R(day), 2025, 7, day) for i, day, amount in rows]
        return spark.createDataFrame(made_up, TRANSACTIONS.bronze)

    def silver():
        return sorted((r.transaction_id, r.day, r.amount, r.processed_timestamp.day)
                      for r in read_or_empty(spark, path, TRANSACTIONS.silver).collect())

    refine(lake, TRANSACTIONS, bronze(("a", 1, 1.0), ("b", 2, 1.0), ("c", 3, 1.0), ("d", 4, 1.0)), path, R(5))
    mark = lake.marks.mark_micros(TRANSACTIONS.refine_job)
    # Day 2 has a corrected and a late row, and one that silver holds on day 1; day 3 has none any more.
    mended = bronze(("a", 1, 1.0), ("b", 2, 9.0), ("e", 2, 1.0), ("a", 2, 1.0), ("d", 4, 7.0))
    for _ in range(2):
        rebuild_days(lake, TRANSACTIONS, mended, path, date(2025, 7, 2), date(2025, 7, 3), R(6))
        assert silver() == [("a", 1, 1.0, 5), ("b", 2, 9.0, 6), ("d", 4, 1.0, 5), ("e", 2, 1.0, 6)]
    assert lake.marks.mark_micros(TRANSACTIONS.refine_job) == mark


@pytest.mark.parametrize("customers", [3, 0])
def test_topic_table_of_many_files_reaches_the_dimension(spark, tmp_path, customers):
    # Made-up customer updates, two for each customer, in a folder of several files.
    rows = [("t", 0, 2 * c + day, R(1), 0, None,
             f'{{"customer_id":"{c}","customer_name":"n","email":"e","city":"{day}","update_timestamp":"2025-06-0{day}T00:00:00"}}'.encode())
            for c in range(customers) for day in (1, 2)]
    spark.createDataFrame(rows, schemas.MESSAGE_RECORD).repartition(3).write.parquet(table_path(str(tmp_path), "profile_messages"))
    got = ingest_profiles_to_dimension(spark, str(tmp_path)).collect()
    assert sorted((r.customer_sk, r.customer_id, r.city) for r in got) == [(c + 1, str(c), "2") for c in range(customers)]
