"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_workspace


def small_batches(spark: SparkSession) -> None:
    """Let Spark hand over texts in batches of at most 8 MiB.

    An executor holds several batches at once, and words and n-grams take many
    times the memory of their text.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


@contextmanager
def interpreted(spark: SparkSession) -> Iterator[None]:
    """Run many short queries without compiling each of them.

    Every round of an iteration has new plans. The code that Spark generates for
    them piles up in the executors, which takes more memory than the rounds' rows.
    """
    name = "spark.sql.codegen.wholeStage"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows as a table in the shared scratch folder, which cuts their lineage."""
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``u, v`` for every node but the smallest of its component, which is ``v``.

    ``links`` has columns ``u`` and ``v``. Each round ties every node's larger
    neighbours, then its smaller ones, to the smallest; only minima are
    aggregated, so a node with very many links is no burden for one task. Rounds
    grow with the logarithm of the longest path.
    """
    edges = written(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
                    "links")
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionAll(least.select("u", F.col("m").alias("v"))).distinct())
        edges = written(small, "links")
    return edges


def no_links(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "u bigint, v bigint")
