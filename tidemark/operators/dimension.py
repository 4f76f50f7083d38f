"""Read-side views of a type-2 dimension: point in time, invariant checks, change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.feeds import CUSTOMER_KEY, TRACKED
from tidemark.functions import tracked_equal

KEY = CUSTOMER_KEY


def as_of(dim: DataFrame, instant: Column) -> DataFrame:
    """Versions valid at ``instant``: half-open [effective_from, effective_to)."""
    return dim.where((F.col("effective_from") <= instant)
                     & (F.col("effective_to").isNull() | (instant < F.col("effective_to"))))


def _version_order() -> Window:
    return Window.partitionBy(KEY).orderBy("effective_from", "customer_sk")


def integrity_violations(dim: DataFrame) -> DataFrame:
    """One row per (customer, broken invariant) with the number of rows affected.

    The per-key window and the per-key aggregate share one hash partitioning.
    """
    current = F.coalesce(F.col("is_current"), F.lit(False))
    nxt = F.lead("effective_from").over(_version_order())
    flagged = dim.withColumn("_next_from", nxt).withColumn("_has_next", nxt.isNotNull())
    gap = F.col("_has_next") & (F.col("effective_to").isNull()
                                | (F.col("effective_to") != F.col("_next_from")))
    per_key = flagged.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(current).alias("current"),
        F.count_if(current & F.col("effective_to").isNotNull()).alias("current_closed"),
        F.count_if(~current & F.col("effective_to").isNull()).alias("closed_open"),
        F.count_if(F.col("effective_to") <= F.col("effective_from")).alias("bad_interval"),
        F.count_if(gap).alias("gap_or_overlap"),
    )
    def finding(name: str, affected: Column) -> Column:
        return F.struct(F.lit(name).alias("violation"), affected.alias("rows_affected"))

    found = F.array(
        finding("multiple_current", F.when(F.col("current") > 1, F.col("current"))),
        finding("no_current", F.when(F.col("current") == 0, F.col("rows"))),
        *[finding(name, F.when(F.col(name) > 0, F.col(name)))
          for name in ("current_closed", "closed_open", "bad_interval", "gap_or_overlap")],
    )
    return (per_key.select(KEY, F.inline(found))
            .where(F.col("rows_affected").isNotNull())
            .select(KEY, "violation", F.col("rows_affected").cast("long")))


def change_log(dim: DataFrame) -> DataFrame:
    """For each version after a key's first, the tracked columns that changed (in order)."""
    w = _version_order()
    names = F.array(*[F.when(~tracked_equal(F.col(c), F.lag(c).over(w)), F.lit(c)) for c in TRACKED])
    return (dim.withColumn("_is_first", F.row_number().over(w) == 1)
            .withColumn("changed_columns", F.filter(names, lambda x: x.isNotNull()))
            .where(~F.col("_is_first"))
            .select(KEY, "customer_sk", "effective_from", "changed_columns"))
