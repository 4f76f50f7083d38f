"""Token counts by byte-pair merging, without making token ids.

A word starts as one symbol for each byte. A heap holds the adjacent pairs that
have a merge, a linked list the symbols; the lowest-ranked pair is merged again
and again. The word's count is its symbols at the start less the merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_KEPT_WORDS = 1_000_000


def count_merged(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left when no adjacent pair has a merge; equal ranks merge from the left."""
    symbols = list(symbols)
    after = [*range(1, len(symbols)), -1] if symbols else []
    before = list(range(-1, len(symbols) - 1))
    heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False))
            if (rank := ranks.get(pair)) is not None]
    heapify(heap)
    left = len(symbols)
    while heap:
        _, i, pair = heappop(heap)
        j = after[i]
        if j < 0 or (symbols[i], symbols[j]) != pair:
            continue  # one of the two was merged meanwhile
        symbols[i], symbols[j] = pair[0] + pair[1], ""
        after[i] = after[j]
        if after[j] >= 0:
            before[after[j]] = i
        after[j] = -1
        left -= 1
        for k in (before[i], i):
            if k >= 0 and after[k] >= 0:
                pair = symbols[k], symbols[after[k]]
                if (rank := ranks.get(pair)) is not None:
                    heappush(heap, (rank, k, pair))
    return left


class _PieceCounts(dict):
    """Maps a piece of a word, as the tokenizer splits words, to its number of tokens."""

    def __init__(self, merges: list, suffix: str):
        super().__init__()
        pairs = (m.split(" ") if isinstance(m, str) else m for m in merges)
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.suffix = suffix

    def __missing__(self, piece: str) -> int:
        if len(self) >= _KEPT_WORDS:
            self.clear()
        self[piece] = n = count_merged([*piece[:-1], piece[-1] + self.suffix], self.ranks)
        return n


class _Counter(dict):
    """Maps a word between white space to its number of tokens."""

    def __init__(self, specification: str):
        super().__init__()
        tokenizer = Tokenizer.from_str(specification)
        self.normalize = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        parts = json.loads(specification)
        self.pieces = _PieceCounts(parts["model"]["merges"], parts["model"]["end_of_word_suffix"] or "")
        special = "|".join(re.escape(t["content"]) for t in parts["added_tokens"])
        self.special = re.compile(f"({special})" if special else "(?!)()")

    def __missing__(self, word: str) -> int:
        total = 0
        for i, part in enumerate(self.special.split(word)):
            if i % 2:
                total += 1  # an added token is one token as it stands
            elif part:
                total += sum(self.pieces[piece] for piece, _ in self.split(self.normalize(part)))
        if len(self) >= _KEPT_WORDS:
            self.clear()
        self[word] = total
        return total

    def count(self, text: str | None) -> int:
        # The tokenizer drops white space, so words can be counted one by one.
        return sum(map(self.__getitem__, _WORD.findall(text or "")))


_WORD = re.compile(r"[^\x20\x09-\x0D]+")


@lru_cache(maxsize=2)
def counter(specification: str) -> _Counter:
    """The counter of a tokenizer, kept by each Python worker with the words it has seen."""
    return _Counter(specification)


def token_counts(docs: DataFrame, specification: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document.

    ``specification`` is the JSON text of a BPE tokenizer with word ends. A null
    or empty text has 0 tokens. Other columns are left out; repeated rows give
    repeated results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(specification).count
        for batch in batches:
            tokens = [count(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(tokens, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text"))
            .mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
            .withColumn("over_limit", F.col("n_tokens") > limit))
