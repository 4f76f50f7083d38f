"""Rebuilding a type-2 dimension from a sequence of staged runs in one pass.

Replaying runs one merge at a time costs one set of jobs per run. Starting from an
empty dimension every key has at most one open version, so run n's merge compares
the staged row with the key's current version, and because equality with NULL read
as '' is an equivalence, that is the same as comparing it with the key's previous
staged row. A windowed plan over (key, run time) therefore yields the whole history:
versions open where the row differs from its predecessor and close at the next
version's run time. Surrogate keys follow (run time, new before changed, key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.feeds import CUSTOMER_KEY, TRACKED
from tidemark.functions import differs
from tidemark.operators.keys import number_rows

KEY = CUSTOMER_KEY


def rebuild_dimension(staged_runs: DataFrame, run_col: str = "run_ts") -> DataFrame:
    """``staged_runs`` holds one staged row per (customer_id, run time)."""
    by_key = Window.partitionBy(KEY).orderBy(run_col)
    first = F.lag(run_col).over(by_key).isNull()
    changed = differs([F.col(c) for c in TRACKED], [F.lag(c).over(by_key) for c in TRACKED])
    versions = (staged_runs.withColumn("_first", first).withColumn("_opens", first | changed)
                .where("_opens"))
    closes = F.lead(run_col).over(Window.partitionBy(KEY).orderBy(run_col))
    versions = versions.withColumn("_next", closes).withColumn("_class_rank", F.when(F.col("_first"), 0).otherwise(1))
    numbered = number_rows(versions, [run_col, "_class_rank", KEY], F.lit(0).cast("long"), "customer_sk")
    return numbered.select(
        "customer_sk", KEY, *TRACKED,
        F.col(run_col).alias("effective_from"), F.col("_next").alias("effective_to"),
        F.col("_next").isNull().alias("is_current"), F.col(run_col).alias("created_at"),
    )
