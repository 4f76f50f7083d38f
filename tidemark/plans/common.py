"""Helpers shared by the named queries: scratch lakes seeded from the given tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.feeds import Feed
from tidemark.plans.jobs import refine
from tidemark.plans.store import Lake
from tidemark.session import new_workspace
from tidemark.sources.control import micros
from tidemark.sources.lake import open_table, read_or_empty


def stored_mark(spark: SparkSession, lake_dir: str, job: str) -> int | None:
    """The job's mark in the lake's job_marks table, in epoch microseconds (None if absent)."""
    row = (open_table(spark, lake_dir, "job_marks").where(F.col("job_name") == job)
           .agg(F.max(F.unix_micros("last_processed_timestamp")).alias("m")).first())
    return row["m"]


def default_mark(spark: SparkSession, lake_dir: str, job: str, mark: datetime | None) -> int | None:
    return micros(mark) if mark is not None else stored_mark(spark, lake_dir, job)


def scenario_lake(spark: SparkSession, lake_dir: str, label: str, *, marks: bool = True,
                  dimension: bool = False) -> Lake:
    """A fresh lake in the shared scratch folder, with the given job_marks (and dimension)."""
    lake = Lake(spark, new_workspace(spark, label))
    if marks:
        lake.marks.seed(open_table(spark, lake_dir, "job_marks"))
    if dimension:
        lake.dimension.import_dimension(open_table(spark, lake_dir, "customer_dim"))
    return lake


def silver_of(lake: Lake, feed: Feed) -> DataFrame:
    path = lake.layout.silver_transactions if feed.name == "transactions" else lake.layout.silver_profiles
    return read_or_empty(lake.spark, path, feed.silver).select(*schemas.names(feed.silver))


def run_three(spark: SparkSession, lake_dir: str, feed: Feed, table: str, cuts: tuple[datetime, ...]) -> Lake:
    """Successive refine runs at the cut times, each seeing the bronze rows landed by then."""
    lake = scenario_lake(spark, lake_dir, f"{feed.name}-runs", marks=False)
    bronze = open_table(spark, lake_dir, table)
    silver = lake.layout.silver_transactions if feed.name == "transactions" else lake.layout.silver_profiles
    for cut in cuts:
        landed = bronze.where(F.col("ingestion_time") <= F.lit(cut))
        refine(lake, feed, landed, silver, cut)
    return lake
