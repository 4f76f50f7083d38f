"""The jobs as programs: ``python -m tidemark JOB --lake URI``, or the same file with spark-submit.

A program ends with status 0 only if its run succeeded, so a scheduler can stop there.
"""

from __future__ import annotations

import argparse
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.feeds import PROFILES, TRANSACTIONS, Feed
from tidemark.plans.jobs import load_dimension, refine
from tidemark.plans.store import Lake
from tidemark.session import configure
from tidemark.streaming.ingest import ingest, read_topic, run_to_end


def _topic(spark: SparkSession, feed: Feed, options: argparse.Namespace) -> DataFrame:
    if options.records:
        return read_topic(spark, spool=options.records.rstrip("/"))
    return read_topic(spark, kafka={"kafka.bootstrap.servers": options.kafka}, topic=options.topic or feed.topic, starting="latest")


def run_ingest(lake: Lake, feed: Feed, options: argparse.Namespace) -> None:
    """Stream the feed's topic into bronze: all that is there, or on and on with ``--continuous``."""
    run_to_end(ingest(_topic(lake.spark, feed, options), feed, lake.layout.bronze(feed), lake.layout.checkpoint(feed.name),
                      available_now=not options.continuous))


def run_refine(lake: Lake, feed: Feed, options: argparse.Namespace) -> None:
    refine(lake, feed, lake.layout.bronze(feed), lake.layout.silver(feed), options.run_time)


JOBS = {
    "ingest-transactions": lambda lake, options: run_ingest(lake, TRANSACTIONS, options),
    "ingest-profiles": lambda lake, options: run_ingest(lake, PROFILES, options),
    "refine-transactions": lambda lake, options: run_refine(lake, TRANSACTIONS, options),
    "refine-profiles": lambda lake, options: run_refine(lake, PROFILES, options),
    "load-dimension": lambda lake, options: load_dimension(lake, lake.layout.silver(PROFILES), options.run_time),
    "compact-dimension": lambda lake, options: lake.dimension.compact(),
}


def _utc(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description="Run one job of an event lake.")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--lake", required=True, help="root folder of the lake, any Hadoop URI")
    parser.add_argument("--run-time", type=_utc, default=datetime.now(UTC), help="time that the run stamps on its rows (default: now)")
    source = parser.add_argument_group("topics, for the ingest jobs")
    source.add_argument("--kafka", default="localhost:9092", help="bootstrap servers")
    source.add_argument("--topic", help="topic to subscribe to, if not the feed's own")
    source.add_argument("--records", help="folder or table of topic records to read instead of Kafka")
    source.add_argument("--continuous", action="store_true", help="keep running as records arrive")
    options = parser.parse_args(arguments)
    spark = configure(SparkSession.builder.appName(f"tidemark {options.job}").getOrCreate())
    try:
        JOBS[options.job](Lake(spark, options.lake), options)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
