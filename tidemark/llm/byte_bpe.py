"""Byte-level BPE encoding and decoding through a sentencepiece model.

The model is written straight from a rank file: every token's bytes become
printable characters, one for each byte, and its score is its negative rank, so
the highest score merges first. Normalisation is the identity. Texts are cut by
the split pattern first and each piece is encoded by itself; decoding maps the
characters back to bytes.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import pieces

# The published split pattern of the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                 r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Unicode's White_Space characters, which \s stands for in the split pattern.
_SPACE = "\t-\r \x85\xa0  -     　"
# A run of white space with what follows it: no match of the pattern crosses such a border.
_UNIT = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_KEPT_UNITS = 1_000_000

# Bytes that stand for themselves; the others get the characters from 256 on, in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
BYTE_TO_CHAR = {b: b for b in _PRINTABLE} | {b: 256 + i for i, b in enumerate(_OTHERS)}
CHAR_TO_BYTE = {c: b for b, c in BYTE_TO_CHAR.items()}


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _message(number: int, body: bytes) -> bytes:
    return _varint(number << 3 | 2) + _varint(len(body)) + body


def _integer(number: int, value: int) -> bytes:
    return _varint(number << 3) + _varint(value)


def sentencepiece_model(rank_file: bytes) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks of the file.

    One unknown piece follows the last rank, since the format needs one; byte
    pieces cover every text, so it is never used.
    """
    lines = (line.split() for line in rank_file.splitlines() if line)
    ranks = sorted((int(rank), base64.b64decode(token)) for token, rank in lines)
    if [rank for rank, _ in ranks] != list(range(len(ranks))):
        raise ValueError("the ranks must run from 0 without a gap")
    out = []
    for rank, token in ranks:
        piece = token.decode("latin-1").translate(BYTE_TO_CHAR).encode()
        out.append(_message(1, _message(1, piece) + b"\x15" + struct.pack("<f", -rank)))
    out.append(_message(1, _message(1, b"<unk>") + b"\x15" + struct.pack("<f", 0) + _integer(3, 2)))
    no_id = (1 << 64) - 1  # -1
    trainer = (_integer(3, 2) + _integer(40, len(ranks))
               + b"".join(_integer(field, no_id) for field in (41, 42, 43)))
    normalizer = (_message(1, b"identity")
                  + b"".join(_integer(field, 0) for field in (3, 4, 5)))
    return b"".join(out) + _message(2, trainer) + _message(3, normalizer)


class _Encoder:
    """Encodes texts and keeps the ids of the units it has seen, as little-endian 32-bit integers."""

    def __init__(self, model: bytes, pattern: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def _learn(self, units: list[str]) -> None:
        parts = [self.split(unit) for unit in units]
        mapped = [piece.encode().decode("latin-1").translate(BYTE_TO_CHAR) for unit in parts for piece in unit]
        ids = iter(self.processor.encode(mapped, num_threads=1))
        for unit, pieces_of_unit in zip(units, parts, strict=True):
            found = [i for _ in pieces_of_unit for i in next(ids)]
            self.known[unit] = struct.pack(f"<{len(found)}I", *found)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if len(self.known) > _KEPT_UNITS:
            self.known.clear()
        units = [_UNIT.findall(text or "") for text in texts]
        self._learn(list(set().union(*units) - self.known.keys()))
        return [b"".join(map(self.known.__getitem__, text)) for text in units]


@lru_cache(maxsize=2)
def encoder(model: bytes, pattern: str = SPLIT_PATTERN) -> _Encoder:
    """The encoder of a model, kept by each Python worker with the units it has seen."""
    return _Encoder(model, pattern)


@lru_cache(maxsize=2)
def token_bytes(model: bytes) -> list[bytes]:
    """The bytes of each token id."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [processor.id_to_piece(i).translate(CHAR_TO_BYTE).encode("latin-1")
            for i in range(processor.get_piece_size() - 1)]


def encode(docs: DataFrame, model: bytes, carried: tuple[str, ...] = ()) -> DataFrame:
    """Token ids of every document, as ``doc_id, n_tokens, ids`` and the ``carried`` columns.

    ``ids`` is binary: little-endian unsigned 32-bit integers. A null or empty
    text has no tokens. Other columns are not carried along, so their names
    can't clash. Rows are independent and keep their order: repeated ones give
    repeated results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in pieces(batch, most_bytes=1 << 20)):
            ids = encoder(model).encode(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                 *(batch[c] for c in carried)],
                ["doc_id", "n_tokens", "ids", *carried])

    kinds = {c: docs.schema[c].dataType.simpleString() for c in ("doc_id", *carried)}
    return docs.select("doc_id", F.col("text").cast("string").alias("text"), *carried).mapInArrow(
        run, ", ".join([f"doc_id {kinds['doc_id']}, n_tokens bigint, ids binary", *(f"`{c}` {kinds[c]}" for c in carried)]))


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """The result of ``encode`` with the bytes that the ids stand for, as ``decoded``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = token_bytes(model).__getitem__
        for batch in batches:
            decoded = [b"".join(map(piece, memoryview(ids.as_py() or b"").cast("I"))) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    columns = [c for c in encoded.columns if c != "decoded"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.select(columns).schema)
    return encoded.select(columns).mapInArrow(run, f"{schema}, decoded binary")
