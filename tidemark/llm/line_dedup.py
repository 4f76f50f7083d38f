"""Removal of lines that other documents have too, through sharded perfect-hash arrays.

Each shard of the line hashes gets a minimal perfect hash function. It maps every
distinct line to a slot in compact arrays: a fingerprint, the number of buckets
of documents that have the line, and the first document. Documents probe these
arrays, one packed row per bucket and shard, and no line is joined with another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm import shards
from tidemark.llm.text_arrays import code_points, hash_spans, lower, mix, split_lines, strip, utf8


class PerfectHash:
    """Maps each of n distinct 64-bit keys to a slot of its own below n.

    Keys that alone hit a bit of a level stay there; the others go on to the
    next, smaller level. A slot is the number of bits set before the key's.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        while len(keys):
            at = self._place(keys, len(self.levels), 2 * len(keys) + 1)
            alone = np.bincount(at, minlength=2 * len(keys) + 1) == 1
            self.levels.append(alone)
            keys = keys[~alone[at]]
        self.before = [np.cumsum(level) - level for level in self.levels]
        sizes = [int(level.sum()) for level in self.levels]
        self.starts = np.cumsum([0, *sizes])

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1, or a wrong slot, for a key it wasn't built from."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for i, level in enumerate(self.levels):
            at = self._place(keys[left], i, len(level))
            here = level[at]
            out[left[here]] = self.starts[i] + self.before[i][at[here]]
            left = left[~here]
        return out


class LineIndex:
    """For each distinct line of a shard its fingerprint, count and first document."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, first_docs: np.ndarray):
        self.hash = PerfectHash(keys)
        slots = self.hash.slots(keys)
        self.fingerprints = np.empty(len(keys), np.uint16)
        self.counts = np.empty(len(keys), np.uint8)
        self.first_docs = np.empty(len(keys), np.int64)
        self.fingerprints[slots] = self._fingerprint(keys)
        self.counts[slots] = np.minimum(counts, 255)
        self.first_docs[slots] = first_docs

    @staticmethod
    def _fingerprint(keys: np.ndarray) -> np.ndarray:
        return (keys & np.uint64(0xFFFF)).astype(np.uint16)

    def probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and first document of each key; count 0 for one whose fingerprint is another's."""
        slots = self.hash.slots(keys)
        known = (slots >= 0) & (self.fingerprints[slots] == self._fingerprint(keys))
        return np.where(known, self.counts[slots], 0), self.first_docs[slots]


def _lines(table: pa.Table, least_chars: int):
    """A bucket's lines: spans, documents, and the hashes of those that are long enough to count."""
    raw, offsets = utf8(table["text"])
    starts, ends, first = split_lines(raw, offsets)
    row = np.repeat(np.arange(len(table)), np.diff(first))
    key_starts, key_ends = strip(raw, starts, ends)
    long = np.flatnonzero(code_points(raw, key_starts, key_ends) >= least_chars)
    return raw, starts, ends, first, row, long, hash_spans(lower(raw), key_starts[long], key_ends[long])


def drop_repeated_lines(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """``doc_id, n_lines, n_dropped, text`` of every document without repeated lines.

    Lines are compared without white space at their ends and with A-Z in lower
    case. A line of at least ``least_chars`` characters that several documents
    have stays only in the one with the smallest ``doc_id``, there as often as it
    occurs. A null or empty text has one empty line. Rows of equal ids count as
    one document; a null id counts as the largest. Other columns are left out.
    """
    rows, layout = shards.bucketed(docs)

    def ask(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        table = shards.in_order(table)
        _, _, _, _, row, long, hashes = _lines(table, least_chars)
        keys, at, _ = shards.first_places(hashes)
        return shards.held_table(layout, key[0].as_py(), keys, shards.ids_in_order(table)[row[long[at]]])

    def answer(key: tuple[pa.Scalar], questions: pa.Table) -> pa.Table:
        asked = [shards.unpack_sorted(x.as_py(), np.uint64) for x in questions["hashes"]]
        docs_of = [shards.unpack(x.as_py(), np.int64) for x in questions["doc_ids"]]
        keys, of_key, counts = np.unique(np.concatenate(asked), return_inverse=True, return_counts=True)
        first_docs = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(first_docs, of_key, np.concatenate(docs_of))
        index = LineIndex(keys, counts, first_docs)
        elsewhere = []
        for own, ids in zip(asked, docs_of, strict=True):
            count, first_doc = index.probe(own)
            elsewhere.append((count > 1) & (first_doc < ids))
        return shards.answer_table(questions, 0, elsewhere)

    def drop(key: tuple[pa.Scalar], table: pa.Table, answers: pa.Table) -> pa.Table:
        table = shards.in_order(table)
        raw, starts, ends, first, row, long, hashes = _lines(table, least_chars)
        keys, at, of_key = shards.first_places(hashes)
        elsewhere = shards.read_answers(answers, 0, layout.cut(keys), len(keys))
        ids = shards.ids_in_order(table)
        dropped = np.zeros(len(starts), dtype=bool)
        dropped[long] = elsewhere[of_key] | (ids[row[long]] != ids[row[long[at]]][of_key])
        n_dropped = np.bincount(row[dropped], minlength=len(table))
        texts = table["text"].to_pylist()
        for i in np.flatnonzero(n_dropped).tolist():
            kept = [k for k in range(first[i], first[i + 1]) if not dropped[k]]
            texts[i] = b"\n".join(raw[starts[k]:ends[k]].tobytes() for k in kept).decode()
        return pa.table({"doc_id": table["doc_id"], "n_lines": np.diff(first), "n_dropped": n_dropped,
                         "text": pa.array(texts, pa.string())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    questions = rows.groupBy("bucket").applyInArrow(ask, shards.HELD)
    answers = questions.groupBy("shard").applyInArrow(answer, shards.ANSWERS)
    return (rows.groupBy("bucket").cogroup(answers.groupBy("bucket"))
            .applyInArrow(drop, f"doc_id {kind}, n_lines bigint, n_dropped bigint, text string"))
