"""Top-1 per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order``. NULL keys group together.

    Written as ``row_number() == 1`` so Catalyst inserts a partial WindowGroupLimit
    before the shuffle: a hot key sends at most one row per map task across the network.
    The order must be total (end with enough columns) for the survivor to be deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def ascending(names: Sequence[str]) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]
