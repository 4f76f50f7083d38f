"""Stream topic records into date-partitioned bronze Parquet.

decode -> parse against the feed schema -> stamp arrival time (one value per
micro-batch) -> year/month/day of that UTC time -> append with a checkpoint.
The file sink's commit log makes restarts exactly-once and hides partial batches.
"""

from __future__ import annotations

import os
import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.feeds import Feed
from tidemark.schemas import DATE_PARTITIONS, MESSAGE_RECORD
from tidemark.session import configure
from tidemark.sources.lake import is_file
from tidemark.sources.messages import parse_messages


def read_topic(spark: SparkSession, *, kafka: Mapping[str, str] | None = None, topic: str | None = None,
               spool: str | None = None, starting: str = "earliest", files_per_batch: int | None = None) -> DataFrame:
    """A stream of topic records with the message-source columns.

    With ``kafka`` options it subscribes to ``topic`` (``startingOffsets`` from
    ``starting``, ``failOnDataLoss`` off). Otherwise it reads a spool of Parquet record
    files, the same columns offline: a folder, or a single file. Missing (expired) files
    are skipped.
    """
    if kafka is not None:
        reader = (spark.readStream.format("kafka").options(**kafka).option("subscribe", topic)
                  .option("startingOffsets", starting).option("failOnDataLoss", "false"))
        return reader.load()
    reader = spark.readStream.schema(MESSAGE_RECORD).option("ignoreMissingFiles", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, spool):  # a stream reads folders: its own, filtered to that one file
        spool, name = os.path.split(spool)
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(spool)


def add_date_parts(df: DataFrame, ts_col: str = "ingestion_time") -> DataFrame:
    """UTC year, month and day of the arrival time (not of event time)."""
    return df.withColumns({"year": F.year(ts_col), "month": F.month(ts_col), "day": F.dayofmonth(ts_col)})


def to_bronze(records: DataFrame, feed: Feed) -> DataFrame:
    """Parsed, stamped bronze rows; ``current_timestamp()`` is fixed within a micro-batch."""
    parsed = parse_messages(records, feed.payload).withColumn("ingestion_time", F.current_timestamp())
    return add_date_parts(parsed)


def after_offsets(records: DataFrame, start: Mapping[tuple[str, int], int]) -> DataFrame:
    """Records past the given per-partition offsets (start at the latest offsets)."""
    cond = F.lit(True)
    for (topic, partition), offset in start.items():
        cond = F.when((F.col("topic") == topic) & (F.col("partition") == partition),
                      F.col("offset") > offset).otherwise(cond)
    return records.where(cond)


def ingest(records: DataFrame, feed: Feed, bronze_path: str, checkpoint: str, *,
           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest stream: append-only, partitioned by arrival date, checkpointed."""
    configure(records.sparkSession)
    writer = (to_bronze(records, feed).writeStream.format("parquet")
              .option("path", bronze_path).option("checkpointLocation", checkpoint)
              .partitionBy(*DATE_PARTITIONS).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "0 seconds")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stop_after(query: StreamingQuery, batches: int, timeout_s: float = 120.0) -> int:
    """Stop a running stream once ``batches`` micro-batches with rows have committed; raise if it takes too long."""
    deadline = time.monotonic() + timeout_s
    done = 0
    while time.monotonic() < deadline and query.isActive:
        done = sum(p["numInputRows"] > 0 for p in query.recentProgress)
        if done >= batches:
            break
        time.sleep(0.2)
    late = done < batches and query.isActive
    query.stop()
    if late:
        raise TimeoutError(f"{done} of {batches} micro-batches committed within {timeout_s:.0f} s")
    return done
