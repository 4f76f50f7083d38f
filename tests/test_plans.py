"""Physical plan checks: pruning, no Python in the hot path, partial top-1 before shuffles."""

import tempfile
from datetime import date, timedelta

from pyspark.sql import functions as F

from tidemark.feeds import TRANSACTIONS
from tidemark.operators.quality import dedupe, on_days, since, stage_latest, validate
from tidemark.operators.screening import suspicious
from tidemark.plans.control import pending_increment_size
from tidemark.schemas import TRANSACTION_BRONZE
from tidemark.sources.lake import append_layer, read_layer, table_path


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_incremental_bronze_scan_prunes_date_partitions(spark, sf01):
    folder = tempfile.mkdtemp(prefix="tidemark-bronze-")
    append_layer(spark.read.parquet(table_path(sf01, "txn_bronze")), folder)
    bronze = read_layer(spark, folder, TRANSACTION_BRONZE)
    mark = bronze.agg(F.max(F.unix_micros("ingestion_time"))).first()[0] - 3_600_000_000
    text = since(bronze, "ingestion_time", mark, date_parts=True)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in text and "make_date" in text.split("PartitionFilters")[1][:400]


def test_dedupe_has_partial_top1_and_no_python(spark, sf01):
    df = dedupe(validate(spark.read.parquet(table_path(sf01, "txn_bronze")), TRANSACTIONS), TRANSACTIONS)
    text = plan(df)
    assert "WindowGroupLimit" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_staging_projects_only_needed_columns(spark, sf01):
    df = stage_latest(spark.read.parquet(table_path(sf01, "profile_silver")))
    text = df._jdf.queryExecution().executedPlan().toString()
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "processed_timestamp" not in read_schema and "source_layer" not in read_schema


def test_backlog_pushes_the_mark_to_the_scan(spark, sf01):
    text = plan(pending_increment_size(spark, sf01))
    assert "GreaterThan(ingestion_time," in text and "NestedLoop" not in text and "Cartesian" not in text


def test_screening_scans_shuffles_and_sorts_transactions_once(spark, sf01):
    text = plan(suspicious(spark.read.parquet(table_path(sf01, "txn_bronze"))))
    assert text.count("FileScan") == 1 and text.count("Exchange hashpartitioning") == 1 == text.count("Sort [")


def test_range_of_days_is_compared_in_the_scan(spark, tmp_path):
    days = [date(2023, 12, 1) + timedelta(days=5 * n) for n in range(90)]
    rows = [(d.year, d.month, d.day) for d in days] + [(None, 6, 12), (2024, None, 12), (2024, 6, None)]
    spark.createDataFrame(rows, "year int, month int, day int").write.parquet(f"{tmp_path}/t")
    table = spark.read.parquet(f"{tmp_path}/t")
    for first, last in ((days[3], days[3]), (days[2], days[4]), (days[5], days[8]), (days[1], days[80]), (days[4], days[3])):
        assert sorted(date(*r) for r in on_days(table, first, last).collect()) == [d for d in days if first <= d <= last]
    pushed = plan(on_days(table, days[2], days[4])).split("PushedFilters: ")[1]
    assert "GreaterThan(year," in pushed.split("ReadSchema")[0]
