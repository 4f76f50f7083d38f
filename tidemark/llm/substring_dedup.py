"""Removal of word sequences that occur earlier in the corpus, after a count-min prefilter.

Every bucket of documents makes a sketch of its windows: the cells they fall
into. Merged, the sketches overestimate how often a window occurs and never
underestimate it. A second pass groups exactly only the windows in cells that
were hit more than once, so none that repeats is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm import shards
from tidemark.llm.text_arrays import hash_spans, hash_windows, split_words, utf8

CELLS_PER_WINDOW = 8
LEAST_BYTES_PER_WORD = 5
SKETCHED, GROUPED = 0, 1


def _windows(table: pa.Table, size: int):
    """A bucket's words, and its windows: place, distinct hashes, first place of each, number of each."""
    raw, offsets = utf8(table["text"])
    starts, ends, first = split_words(raw, offsets)
    at, hashes = hash_windows(hash_spans(raw, starts, ends), first, size)
    return raw, starts, ends, first, at, *shards.first_places(hashes)


def drop_repeated_passages(docs: DataFrame, size: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` of every document without repeated passages.

    A word goes if a window of ``size`` words around it occurs earlier too: in a
    smaller ``doc_id``, or further ahead in the same text. Windows are judged on
    the input. The words that stay are joined by one space. Null texts have no
    words; null ids come last, rows of equal ids in the order of their texts.
    Other columns are left out.
    """
    rows, layout = shards.bucketed(docs)
    windows_per_shard = layout.text_bytes / LEAST_BYTES_PER_WORD / (1 << layout.shard_bits)
    cell_bits = max(10, int(windows_per_shard * CELLS_PER_WINDOW).bit_length())
    cell_shift = np.uint64(64 - layout.shard_bits - cell_bits)

    def cells(hashes: np.ndarray) -> np.ndarray:
        """The cell of each sorted hash, numbered within its shard; sorted too."""
        return (hashes >> cell_shift).astype(np.uint64) & np.uint64((1 << cell_bits) - 1)

    def sketch(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        hashes = _windows(table, size)[5]
        parts = layout.cut(hashes)
        return pa.table({
            "shard": pa.array([s for s, _, _ in parts], pa.int32()),
            "bucket": pa.array([key[0].as_py()] * len(parts), pa.int32()),
            "cells": pa.array([shards.pack_sorted(cells(hashes[a:b]).astype(np.uint32)) for _, a, b in parts],
                              pa.binary())})

    def merge(key: tuple[pa.Scalar], sketches: pa.Table) -> pa.Table:
        counts = np.zeros(1 << cell_bits, np.uint8)
        all_cells = [shards.unpack_sorted(x.as_py(), np.uint32) for x in sketches["cells"]]
        for hit in all_cells:
            own, n = np.unique(hit, return_counts=True)
            counts[own] = np.minimum(counts[own] + n, 2)
        return shards.answer_table(sketches, SKETCHED, [counts[hit] > 1 for hit in all_cells])

    def held(key: tuple[pa.Scalar], table: pa.Table, answers: pa.Table) -> pa.Table:
        table = shards.in_order(table)
        _, _, _, first, at, hashes, first_at, _ = _windows(table, size)
        repeated = shards.read_answers(answers, SKETCHED, layout.cut(hashes), len(hashes))
        row = np.searchsorted(first, at[first_at[repeated]], side="right") - 1
        return shards.held_table(layout, key[0].as_py(), hashes[repeated], shards.ids_in_order(table)[row])

    def group(key: tuple[pa.Scalar], questions: pa.Table) -> pa.Table:
        asked = [shards.unpack_sorted(x.as_py(), np.uint64) for x in questions["hashes"]]
        ids = [shards.unpack(x.as_py(), np.int64) for x in questions["doc_ids"]]
        keys, of_key = np.unique(np.concatenate(asked), return_inverse=True)
        # The earliest bucket of each window: least document, then least bucket among rows of equal ids.
        bucket = np.repeat(questions["bucket"].to_numpy(), [len(x) for x in asked])
        order = np.lexsort((bucket, np.concatenate(ids), of_key))
        earliest = np.zeros(len(order), dtype=bool)
        earliest[order[np.searchsorted(of_key[order], np.arange(len(keys)))]] = True
        return shards.answer_table(questions, GROUPED, np.split(~earliest, np.cumsum([len(x) for x in asked])[:-1]))

    def remove(key: tuple[pa.Scalar], table: pa.Table, answers: pa.Table) -> pa.Table:
        table = shards.in_order(table)
        raw, starts, ends, first, at, hashes, first_at, of_hash = _windows(table, size)
        asked = np.flatnonzero(shards.read_answers(answers, SKETCHED, layout.cut(hashes), len(hashes)))
        elsewhere = np.zeros(len(hashes), dtype=bool)
        elsewhere[asked] = shards.read_answers(answers, GROUPED, layout.cut(hashes[asked]), len(asked))
        again = elsewhere[of_hash]
        again |= first_at[of_hash] != np.arange(len(at))
        change = np.zeros(len(starts) + 1, np.int64)
        change[at[again]] += 1
        np.subtract.at(change, at[again] + size, 1)
        removed = np.cumsum(change)[:-1] > 0
        texts = []
        for i in range(len(table)):
            a, b = first[i], first[i + 1]
            words = raw[starts[a]:ends[b - 1]].tobytes().split() if b > a else []
            if removed[a:b].any():
                words = [w for w, gone in zip(words, removed[a:b].tolist(), strict=True) if not gone]
            texts.append(b" ".join(words).decode())
        total = np.concatenate([[0], np.cumsum(removed)])
        return pa.table({"doc_id": table["doc_id"], "n_words": np.diff(first), "n_removed": np.diff(total[first]),
                         "text": pa.array(texts, pa.string())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    by_bucket = rows.groupBy("bucket")
    estimated = (by_bucket.applyInArrow(sketch, "shard int, bucket int, cells binary")
                 .groupBy("shard").applyInArrow(merge, shards.ANSWERS))
    grouped = (by_bucket.cogroup(estimated.groupBy("bucket")).applyInArrow(held, shards.HELD)
               .groupBy("shard").applyInArrow(group, shards.ANSWERS))
    return (by_bucket.cogroup(estimated.unionAll(grouped).groupBy("bucket"))
            .applyInArrow(remove, f"doc_id {kind}, n_words bigint, n_removed bigint, text string"))
