"""Warehouse export: conform staged rows to the table's column limits, then truncate and load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.feeds import STAGING_LIMITS


def conform(df: DataFrame, limits: Mapping[str, int] = STAGING_LIMITS) -> DataFrame:
    """Fail the job on any value longer than its column allows (characters, not bytes).

    Spark's ``CAST(... AS VARCHAR(n))`` does not enforce a length, so the rule is an
    explicit ``raise_error`` evaluated on the executors as rows stream to the sink.
    """
    checked = []
    for c in df.columns:
        if c in limits:
            n = limits[c]
            msg = F.concat(F.lit(f"value of {c} longer than {n} characters for customer "),
                           F.coalesce(F.col("customer_id"), F.lit("NULL")) if "customer_id" in df.columns else F.lit("?"))
            checked.append(F.when(F.length(c) > n, F.raise_error(msg)).otherwise(F.col(c)).alias(c))
        else:
            checked.append(F.col(c))
    return df.select(*checked)


def export_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str]) -> None:
    """Replace the table's rows and keep its definition (truncate, then batched inserts)."""
    (conform(df).write.mode("overwrite").option("truncate", "true")
     .jdbc(url, table, properties=dict(properties)))
