"""Distributed surrogate keys: dense, gap-free numbering in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize


def number_rows(df: DataFrame, order: Sequence[str], start: Column, name: str) -> DataFrame:
    """Add ``name`` = start + 1, 2, ... following ``order`` (which must be unique per row).

    A global ``row_number()`` runs in one task; instead the rows are range-partitioned
    on the order, sorted within each partition and tagged with (partition, position).
    Partition sizes (one row per partition, a bounded table) give each partition its
    offset. The tagged rows are checkpointed so recomputation cannot renumber them.
    """
    cols = [F.col(c).asc_nulls_last() for c in order]
    tagged = materialize(
        df.repartitionByRange(*cols).sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (start + F.col("_offset") + F.col("_pos") + 1).cast("long"))
            .drop("_part", "_pos", "_offset"))
