"""Joins in which a few keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is busy if it holds more than one in so many rows. So there are fewer busy keys than this.
BUSY_SHARE = 1000


def busy_keys(rows: DataFrame, key: str, share: int = BUSY_SHARE) -> DataFrame:
    """``key, parts`` of every key with more than 1/``share`` of the rows: fewer than ``share`` keys.

    ``parts`` is how many pieces of that size its rows fill. Keys are counted with
    partial aggregation before the shuffle.
    """
    total = rows.count()
    return (rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") * share > total)
            .select(key, F.ceil(F.col("_n") * share / F.lit(max(total, 1))).alias("parts")))


def join_to_key_table(rows: DataFrame, table: DataFrame, key: str, busy: DataFrame) -> DataFrame:
    """Left join with a table that has at most one row per key, with busy keys spread over tasks.

    The rows of a busy key are dealt into its parts and its row in ``table`` is
    repeated for each part; all other keys have one part.
    """
    parts = F.broadcast(busy)
    dealt = (rows.join(parts, key, "left")
             .withColumn("_part", F.coalesce(F.pmod(F.xxhash64(*rows.columns), F.col("parts")), F.lit(0))).drop("parts"))
    repeated = (table.join(parts, key, "left")
                .withColumn("_part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))).drop("parts"))
    return dealt.join(repeated, [key, "_part"], "left").drop("_part")
