"""Incremental event-lake jobs for a retail-bank feed, written as Spark DataFrame code.

Two JSON feeds (card/UPI transactions and customer profile updates) are streamed
into date-partitioned bronze Parquet, refined into silver in mark-driven batch
runs that validate and deduplicate, and folded into a type-2 customer dimension.
Every job keeps a high-water mark per job and appends one audit row per run.
"""

__version__ = "0.1.0"
