"""Where a deployment keeps its tables, and the versioned customer dimension."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.feeds import DIMENSION_JOB, Feed
from tidemark.operators.scd2 import DIMENSION_COLUMNS
from tidemark.sources.control import MarkLog, RunLog, Version
from tidemark.sources.lake import read_or_empty


@dataclass(frozen=True)
class Layout:
    """Folder layout of one lake. Every path is a Hadoop URI under ``root``."""

    root: str

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze_transactions(self) -> str:
        return self._p("bronze", "transactions")

    @property
    def bronze_profiles(self) -> str:
        return self._p("bronze", "customers")

    @property
    def silver_transactions(self) -> str:
        return self._p("silver", "transactions")

    @property
    def silver_profiles(self) -> str:
        return self._p("silver", "customers")

    def bronze(self, feed: Feed) -> str:
        return self.bronze_transactions if feed.name == "transactions" else self.bronze_profiles

    def silver(self, feed: Feed) -> str:
        return self.silver_transactions if feed.name == "transactions" else self.silver_profiles

    @property
    def dimension(self) -> str:
        return self._p("warehouse", "customer_dim")

    @property
    def transaction_facts(self) -> str:
        return self._p("warehouse", "transaction_facts")

    @property
    def staging(self) -> str:
        return self._p("warehouse", "customer_silver_stg")

    @property
    def changes(self) -> str:
        return self._p("warehouse", "customer_changes")

    @property
    def marks(self) -> str:
        return self._p("control", "job_marks")

    @property
    def history(self) -> str:
        return self._p("control", "run_history")

    @property
    def quarantine(self) -> str:
        return self._p("quarantine")

    def gold(self, table: str) -> str:
        return self._p("gold", table)

    def checkpoint(self, stream: str) -> str:
        return self._p("checkpoints", stream)


class DimensionStore:
    """The type-2 dimension as published versions.

    Each load writes ``v=<run>/state=current`` (all open versions after the run) and
    ``v=<run>/state=closed`` (rows the run closed). The dimension is the newest
    version's open rows plus every published version's closed rows, so a load
    rewrites open versions only and closed history is never rewritten. A version
    becomes visible when the job's mark row naming it is appended.

    The mark row also holds the largest surrogate key given out so far, whether its
    row is open, closed or in an older version. Key allocation reads that one value.

    ``compact`` folds the closed rows of all versions into one, so that readers open a
    fixed number of folders after any number of loads.
    """

    def __init__(self, spark: SparkSession, root: str, marks: MarkLog, job: str = DIMENSION_JOB):
        self.spark, self.root, self.marks, self.job = spark, root.rstrip("/"), marks, job

    def new_version_path(self, run_id: str) -> str:
        return f"{self.root}/v={run_id}"

    def versions(self) -> list[Version]:
        """The versions that readers open, oldest first."""
        return self.marks.published(self.job)

    def _current(self, versions: list[Version]) -> DataFrame:
        paths = [f"{v.path}/state=current" for v in versions[-1:]]
        return read_or_empty(self.spark, paths, schemas.CUSTOMER_DIMENSION)

    def _all(self, versions: list[Version]) -> DataFrame:
        paths = [f"{v.path}/state=closed" for v in versions]
        closed = read_or_empty(self.spark, paths, schemas.CUSTOMER_DIMENSION)
        return closed.unionByName(self._current(versions)).select(*DIMENSION_COLUMNS)

    def current(self, versions: list[Version] | None = None) -> DataFrame:
        return self._current(self.versions() if versions is None else versions)

    def read(self) -> DataFrame:
        return self._all(self.versions())

    def highest_key(self, versions: list[Version] | None = None) -> int:
        """The largest ``customer_sk`` of all versions; read from the rows if a version came without it."""
        versions = self.versions() if versions is None else versions
        if all(v.highest_key is not None for v in versions):
            return max((v.highest_key for v in versions), default=0)
        return self._all(versions).agg(F.max("customer_sk")).first()[0] or 0

    def write_version(self, parts: DataFrame, run_id: str, before: int | None = None) -> Version:
        """Write a merge result with a ``state`` column; not visible until committed.

        ``before`` is the largest key of the versions so far.
        """
        path, keys = self.new_version_path(run_id), Observation("keys")
        rows = parts.select(*DIMENSION_COLUMNS, "state").observe(keys, F.max("customer_sk").alias("highest"))
        rows.write.mode("errorifexists").partitionBy("state").parquet(path)
        return Version(path, max(before or 0, keys.get["highest"] or 0))

    def import_dimension(self, dim: DataFrame) -> None:
        """Publish an existing dimension table as the first version; the job's mark stays as it is."""
        parts = dim.withColumn("state", F.when(F.coalesce("is_current", F.lit(False)), "current").otherwise("closed"))
        self.marks.publish(self.job, self.write_version(parts, "import-" + uuid.uuid4().hex[:8]))

    def compact(self) -> None:
        """Fold all versions into one that holds every closed row once, and the open rows.

        Readers see it from the append that publishes it, and the same rows as before.
        The row says up to which version it reaches: a load that was published in the
        meantime stays on top of it. An interrupted attempt leaves a folder that nobody
        reads. With one version there is nothing to fold.
        """
        versions = self.versions()
        if len(versions) < 2:
            return
        closed = read_or_empty(self.spark, [f"{v.path}/state=closed" for v in versions], schemas.CUSTOMER_DIMENSION)
        parts = closed.withColumn("state", F.lit("closed")).unionByName(
            self._current(versions).withColumn("state", F.lit("current")))
        folded = self.write_version(parts, "all-" + uuid.uuid4().hex[:8])
        newest = versions[-1]
        self.marks.publish(self.job, replace(folded, covers=newest.revision if newest.covers is None else newest.covers))


class Lake:
    """A layout plus its control logs and dimension store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.layout = Layout(root)
        self.marks = MarkLog(spark, self.layout.marks)
        self.history = RunLog(spark, self.layout.history)
        self.dimension = DimensionStore(spark, self.layout.dimension, self.marks)
