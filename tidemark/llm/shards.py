"""Questions from buckets of documents to shards of a hash range, and the answers.

Documents are dealt into buckets of bounded size, hashes of their parts into
shards. A bucket sends each shard the distinct hashes it has there as one packed
row; the shard compares the rows of all buckets and sends back one bit for each
hash. So no part of a text travels by itself, a part that all documents share is
one hash per bucket, and memory follows the bucket, not the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BYTES = 2 << 20
ANSWERS = "bucket int, kind int, shard int, bits binary"


@dataclass(frozen=True)
class Layout:
    """Number of buckets, and of shards as a power of two, for an amount of text."""

    buckets: int
    shard_bits: int
    text_bytes: int

    def cut(self, hashes: np.ndarray) -> list[tuple[int, int, int]]:
        """Shard, start and end of each shard's part of sorted hashes."""
        shards = (hashes >> np.uint64(64 - self.shard_bits)).astype(np.int64) if self.shard_bits else \
            np.zeros(len(hashes), np.int64)
        at = [*np.flatnonzero(np.diff(shards, prepend=-1)).tolist(), len(hashes)]
        return [(int(shards[a]), a, b) for a, b in zip(at, at[1:])]


def bucketed(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> tuple[DataFrame, Layout]:
    """``bucket, doc_id, text`` of the documents, null texts as empty ones, and the layout."""
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // bucket_bytes + 1
    # Rows without an id are spread by their texts.
    key = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.col("text")))
    return (rows.select(F.pmod(key, F.lit(buckets)).cast("int").alias("bucket"), "doc_id", "text"),
            Layout(buckets, ((buckets - 1) // 2).bit_length(), size))


def in_order(table: pa.Table) -> pa.Table:
    """A bucket's rows by ``doc_id``, null last; equal ids by text, so that reruns agree."""
    return table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")]))


def pack(values: np.ndarray) -> bytes:
    """Numbers as bytes, the first byte of all before the second of all, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted numbers as packed differences."""
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_sorted(data: bytes, kind: type) -> np.ndarray:
    return np.cumsum(unpack(data, kind), dtype=kind)


def answer_table(rows: pa.Table, kind: int, bits: list[np.ndarray]) -> pa.Table:
    """One answer for each row of questions: a bit for each of its hashes."""
    return pa.table({"bucket": rows["bucket"].cast(pa.int32()), "kind": pa.array([kind] * len(rows), pa.int32()),
                     "shard": rows["shard"].cast(pa.int32()),
                     "bits": pa.array([np.packbits(b).tobytes() for b in bits], pa.binary())})


def read_answers(answers: pa.Table, kind: int, parts: list[tuple[int, int, int]], n: int) -> np.ndarray:
    """The bits that the shards sent back, in the order of the bucket's hashes."""
    out = np.zeros(n, dtype=bool)
    mine = answers.filter(pc.equal(answers["kind"], kind))
    bits = dict(zip(mine["shard"].to_pylist(), mine["bits"].to_pylist(), strict=True))
    for shard, a, b in parts:
        out[a:b] = np.unpackbits(np.frombuffer(bits[shard], np.uint8), count=b - a)
    return out


HELD = "shard int, bucket int, hashes binary, doc_ids binary"


def held_table(layout: Layout, bucket: int, hashes: np.ndarray, doc_ids: np.ndarray) -> pa.Table:
    """A bucket's questions: its distinct sorted hashes, each with the least ``doc_id`` that has it."""
    parts = layout.cut(hashes)
    return pa.table({
        "shard": pa.array([s for s, _, _ in parts], pa.int32()), "bucket": pa.array([bucket] * len(parts), pa.int32()),
        "hashes": pa.array([pack_sorted(hashes[a:b]) for _, a, b in parts], pa.binary()),
        "doc_ids": pa.array([pack(doc_ids[a:b]) for _, a, b in parts], pa.binary())})


def ids_in_order(table: pa.Table) -> np.ndarray:
    """The ``doc_id`` of each row as a number; null counts as the largest."""
    return pc.fill_null(table["doc_id"].cast(pa.int64()), np.iinfo(np.int64).max).to_numpy()


def first_places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the place where each comes first, and every item's number among them."""
    return np.unique(keys, return_index=True, return_inverse=True)
