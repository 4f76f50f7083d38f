"""Parquet lake layers addressed by path (any Hadoop URI)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import DATE_PARTITIONS


def table_path(folder: str, name: str) -> str:
    """Path of the table ``name`` inside ``folder``: a file, or a folder of files."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def open_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is a single file; a table may also be a folder of files."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder, without hidden ones; none if it doesn't exist."""
    if not path_exists(spark, folder):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return [name for name in (status.getPath().getName() for status in found) if name[0] not in "._"]


def read_layer(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A whole layer with a declared schema; a missing path raises (the run must fail)."""
    return spark.read.schema(schema).parquet(path)


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """No rows. The limit lets Spark see that when it plans, so no task runs for the table."""
    return spark.createDataFrame([], schema).limit(0)


def read_or_empty(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Union of the existing paths; an empty table with ``schema`` when none exists yet."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    present = [p for p in paths if path_exists(spark, p)]
    if not present:
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(*present)


def append_layer(df: DataFrame, path: str, partition_by: Sequence[str] = DATE_PARTITIONS) -> int:
    """Append, keeping the bronze date partitions; returns the number of rows written.

    Rows are rebalanced by partition first, so the number of files follows the data
    and not the number of tasks; adaptive execution splits a large partition.
    They are counted by the tasks that write them, which Spark adds up once each,
    even if lost executors make it run tasks again.
    """
    written = Observation("written")
    rows = df.hint("rebalance", *partition_by).observe(written, F.count(F.lit(1)).alias("rows"))
    rows.write.mode("append").partitionBy(*partition_by).parquet(path)
    return int(written.get["rows"] or 0)


def replace_days(df: DataFrame, path: str, days: Sequence[date]) -> None:
    """Replace the given days of a layer partitioned by date with ``df``; other days stay untouched.

    Interrupted, it may leave a day without rows; the same call then completes it.
    """
    filled = {date(*r) for r in df.select(*DATE_PARTITIONS).distinct().collect()}
    (df.hint("rebalance", *DATE_PARTITIONS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*DATE_PARTITIONS).parquet(path))
    # Spark replaces the partitions that have rows; the others are emptied one by one.
    for day in days:
        folder = f"{path}/year={day.year}/month={day.month}/day={day.day}"
        if day not in filled and path_exists(df.sparkSession, folder):
            df.drop(*DATE_PARTITIONS).limit(0).write.mode("overwrite").parquet(folder)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a per-run working table and return it read back (lineage cut)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
