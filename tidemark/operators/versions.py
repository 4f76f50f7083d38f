"""Temporal join: rows with the dimension version that was valid at their time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.feeds import CUSTOMER_KEY
from tidemark.operators.skew import join_to_key_table

KEY = CUSTOMER_KEY


def version_lists(dim: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per customer with all its versions; a load adds at most one version to a list."""
    version = F.struct("effective_from", "customer_sk", "effective_to", *carry)
    return dim.groupBy(KEY).agg(F.collect_list(version).alias("versions"))


def valid_at(versions: Column, instant: Column) -> Column:
    """The version valid at an instant, of several the one that began last, then the greatest key.

    Validity is half-open. Versions may overlap or leave gaps; NULL where none is valid.
    """
    valid = F.filter(versions, lambda v: (v["effective_from"] <= instant)
                     & (v["effective_to"].isNull() | (instant < v["effective_to"])))
    return F.array_max(valid)


def with_valid_version(rows: DataFrame, dim: DataFrame, busy: DataFrame, instant: str = "ingestion_time",
                       carry: Mapping[str, str] | None = None) -> DataFrame:
    """Every row once, with the ``customer_sk`` of the version valid at its time.

    ``carry`` names further columns of the version and what they are called in the result.

    An equality join with one row per customer, so no row meets versions of other
    times, and a customer with a large share of the rows is spread over tasks.
    """
    taken = {"customer_sk": "customer_sk"} | dict(carry or {})
    joined = join_to_key_table(rows, version_lists(dim, tuple(carry or ())), KEY, busy)
    found = joined.withColumn("_version", valid_at(F.col("versions"), F.col(instant)))
    return found.select(*rows.columns, *(F.col(f"_version.{c}").alias(name) for c, name in taken.items()))
