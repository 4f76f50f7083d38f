"""Named queries that run the ingest streams: feed to bronze, restarts, end to end."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.feeds import PROFILES, TRANSACTIONS, Feed
from tidemark.plans.jobs import LoadRejected, load_dimension, refine
from tidemark.plans.params import RUN_TIME
from tidemark.plans.store import Lake
from tidemark.schemas import MESSAGE_RECORD
from tidemark.session import configure, new_workspace
from tidemark.sources.lake import open_table, path_exists, read_or_empty, table_path
from tidemark.streaming.ingest import after_offsets, ingest, read_topic, run_to_end, stop_after


def spool_records(records: DataFrame, folder: str, segments: int) -> str:
    """Append topic records as ``segments`` Parquet files in broker-time order (an offline topic)."""
    (records.repartitionByRange(segments, "timestamp", "partition", "offset")
     .sortWithinPartitions("timestamp", "partition", "offset").write.mode("append").parquet(folder))
    return folder


def _table_topic(spark: SparkSession, lake_dir: str, table: str):
    """Stream the lake's record table itself."""
    return read_topic(spark, spool=table_path(lake_dir, table))


def stream_feed(spark: SparkSession, lake: Lake, records: DataFrame, feed: Feed) -> DataFrame:
    """Run the ingest stream over all available records; the bronze table read back."""
    bronze = lake.layout.bronze(feed)
    run_to_end(ingest(records, feed, bronze, lake.layout.checkpoint(feed.name)))
    return read_or_empty(spark, bronze, feed.bronze)


def ingest_transaction_feed(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream raw transaction records into bronze (availableNow run over the topic)."""
    configure(spark)
    lake = Lake(spark, new_workspace(spark, "ingest-transactions"))
    return stream_feed(spark, lake, _table_topic(spark, lake_dir, "txn_messages"), TRANSACTIONS)


def ingest_profile_feed(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream raw customer-update records into bronze (availableNow run over the topic)."""
    configure(spark)
    lake = Lake(spark, new_workspace(spark, "ingest-profiles"))
    return stream_feed(spark, lake, _table_topic(spark, lake_dir, "profile_messages"), PROFILES)


def resume_ingest(spark: SparkSession, lake_dir: str, table: str, feed: Feed, *, segments: int = 8,
                  stop_after_batches: int = 2) -> DataFrame:
    """Stop the ingest stream part-way and restart it on the same checkpoint and folder.

    Every record ends in bronze exactly once: the offset log replays an unfinished
    batch and the sink's commit log skips a batch that already committed.
    """
    lake = Lake(spark, new_workspace(spark, f"resume-{feed.name}"))
    spool = spool_records(open_table(spark, lake_dir, table), f"{lake.layout.root}/topic", segments)
    bronze, ckpt = lake.layout.bronze(feed), lake.layout.checkpoint(feed.name)
    first = ingest(read_topic(spark, spool=spool, files_per_batch=1), feed, bronze, ckpt, available_now=False)
    stop_after(first, stop_after_batches)
    run_to_end(ingest(read_topic(spark, spool=spool, files_per_batch=1), feed, bronze, ckpt))
    return read_or_empty(spark, bronze, feed.bronze)


def resume_transaction_ingest(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Transaction ingest stopped after two micro-batches and restarted to the end."""
    configure(spark)
    return resume_ingest(spark, lake_dir, "txn_messages", TRANSACTIONS)


def resume_profile_ingest(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Customer-update ingest stopped after two micro-batches and restarted to the end."""
    configure(spark)
    return resume_ingest(spark, lake_dir, "profile_messages", PROFILES)


def ingest_transactions_to_silver(spark: SparkSession, lake_dir: str, run_ts: datetime = RUN_TIME) -> DataFrame:
    """Stream transaction records into bronze, then refine all of bronze in one run."""
    configure(spark)
    lake = Lake(spark, new_workspace(spark, "transactions-to-silver"))
    stream_feed(spark, lake, _table_topic(spark, lake_dir, "txn_messages"), TRANSACTIONS)
    refine(lake, TRANSACTIONS, lake.layout.bronze_transactions, lake.layout.silver_transactions, run_ts)
    return read_or_empty(spark, lake.layout.silver_transactions, TRANSACTIONS.silver)


def ingest_profiles_to_dimension(spark: SparkSession, lake_dir: str, run_ts: datetime = RUN_TIME) -> DataFrame:
    """Stream customer updates into bronze, refine to silver, load a new dimension."""
    configure(spark)
    lake = Lake(spark, new_workspace(spark, "profiles-to-dimension"))
    stream_feed(spark, lake, _table_topic(spark, lake_dir, "profile_messages"), PROFILES)
    refine(lake, PROFILES, lake.layout.bronze_profiles, lake.layout.silver_profiles, run_ts)
    try:
        # A topic without records leaves no silver.
        load_dimension(lake, read_or_empty(spark, lake.layout.silver_profiles, PROFILES.silver), run_ts)
    except LoadRejected:
        return lake.dimension.read().where(F.lit(False))
    return lake.dimension.read()


def latest_offsets(records: DataFrame) -> DataFrame:
    """``topic, partition, offset``: the newest offset of each topic partition."""
    return records.groupBy("topic", "partition").agg(F.max("offset").alias("offset"))


def start_offsets(lake: Lake, feed: Feed, topic_folder: str) -> dict[tuple[str, int], int]:
    """Offsets that were the latest when the feed's stream was first started.

    Kept beside the stream's checkpoint, so that every restart begins after the same
    ones, even if the files that held them have left the topic since. One row for each
    partition of the topic.
    """
    path = lake.layout.checkpoint(f"{feed.name}-start")
    if not path_exists(lake.spark, f"{path}/_SUCCESS"):
        records = read_or_empty(lake.spark, topic_folder, MESSAGE_RECORD)
        latest_offsets(records).coalesce(1).write.mode("append").parquet(path)
    # An interrupted first attempt may have left its rows too; the earliest start counts.
    rows = lake.spark.read.schema("topic string, partition int, offset bigint").parquet(path)
    return {(r["topic"], r["partition"]): r["first"] for r in rows.groupBy("topic", "partition").agg(F.min("offset").alias("first")).collect()}


def ingest_from_latest(lake: Lake, topic_folder: str, feed: Feed) -> DataFrame:
    """Ingest what has come to a topic folder since the feed's stream was first started.

    Files that have expired from the folder are skipped.
    """
    start = start_offsets(lake, feed, topic_folder)
    return stream_feed(lake.spark, lake, after_offsets(read_topic(lake.spark, spool=topic_folder), start), feed)
