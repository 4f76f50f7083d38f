"""Labelled rows for fitting classifiers: the training fold and a bounded sample of it."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the third of the documents whose labels no classifier sees."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, target: str, most_rows: int, most_bytes: int = 1 << 18) -> pa.Table:
    """At most ``most_rows`` labelled texts outside the held-out fold, as ``text, label``.

    Texts of more than ``most_bytes`` bytes teach nothing.

    Rows are taken in the order of a hash of ``doc_id``, so reruns see the same
    ones. Null labels and null ids are left out. The bounds keep the sample
    small enough for the driver at any size of corpus.
    """
    chosen = (labels.where(F.col(target).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .select("doc_id", F.col(target).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_rows))
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = texts.where(F.octet_length("text") <= most_bytes).join(F.broadcast(chosen), "doc_id").select("text", "label", F.xxhash64("doc_id").alias("at"))
    return rows.toArrow().sort_by([("at", "ascending"), ("text", "ascending")]).select(["text", "label"])
