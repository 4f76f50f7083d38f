"""Words, lines and their 64-bit hashes as numpy arrays over a batch of texts.

Texts stay in Arrow's layout, one run of UTF-8 bytes with offsets, so a batch
is split and hashed without a Python object for every word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_BLOCK_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so it adds no collisions)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def are_in(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each value is among the keys, both sorted."""
    if not len(keys):
        return np.zeros(len(values), dtype=bool)
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values


def give_back_memory() -> None:
    """Return freed memory to the system.

    Python workers wait for their next task between stages. What they keep for it
    isn't there for the joins and sorts that run meanwhile.
    """
    pa.default_memory_pool().release_unused()
    try:
        ctypes.CDLL("libc.so.6").malloc_trim(0)
    except (OSError, AttributeError):  # another C library, which needs no such call
        pass


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def lower(raw: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[raw]


def split_words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the first word of each text.

    The last array has one more entry than there are texts.
    """
    inside = ~WHITE_SPACE[raw]
    border = np.zeros(len(raw) + 1, dtype=bool)
    border[offsets] = True
    before = np.empty(len(raw), dtype=bool)
    before[:1] = True
    before[1:] = ~inside[:-1]
    starts = np.flatnonzero(inside & (before | border[:-1]))
    after = np.empty(len(raw), dtype=bool)
    after[-1:] = True
    after[:-1] = ~inside[1:]
    ends = np.flatnonzero(inside & (after | border[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def split_lines(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``split_words``, for the lines between line feeds; an empty text has one empty line."""
    feeds = np.flatnonzero(raw == 0x0A)
    n_feeds = np.searchsorted(feeds, offsets)
    first = n_feeds + np.arange(len(offsets))
    starts = np.empty(len(feeds) + len(offsets) - 1, np.int64)
    ends = np.empty_like(starts)
    is_first = np.zeros(len(starts) + 1, dtype=bool)
    is_first[first] = True
    starts[is_first[:-1]] = offsets[:-1]
    starts[~is_first[:-1]] = feeds + 1
    ends[is_first[1:]] = offsets[1:]
    ends[~is_first[1:]] = feeds
    return starts, ends, first


def strip(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans without white space at either end."""
    solid = np.flatnonzero(~WHITE_SPACE[raw])
    left = np.searchsorted(solid, starts)
    right = np.searchsorted(solid, ends)
    some = left < right
    starts, ends = starts.copy(), np.where(some, ends, starts)
    starts[some] = solid[left[some]]
    ends[some] = solid[right[some] - 1] + 1
    return starts, ends


def count_in_spans(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of flags set in each span."""
    total = np.zeros(len(flags) + 1, np.int32 if len(flags) < 1 << 31 else np.int64)
    np.cumsum(flags, out=total[1:])
    return (total[ends] - total[starts]).astype(np.int64)


def code_points(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of code points in each span."""
    return count_in_spans((raw & 0xC0) != 0x80, starts, ends)


def gather(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the spans one after the other, and where each starts."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    return raw[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)], offsets


def strings(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans as Arrow strings."""
    data, offsets = gather(raw, starts, ends)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap.

    Each byte is mixed with its place in the span, and a span's hash comes from the
    sum. Prefix sums give all spans of a block of bytes at once; a span may reach
    over many blocks, so memory follows neither the batch nor the longest span.
    """
    total = np.zeros(len(starts), np.uint64)
    for low in range(0, len(raw), _BLOCK_BYTES):
        high = min(low + _BLOCK_BYTES, len(raw))
        i, j = int(np.searchsorted(ends, low, side="right")), int(np.searchsorted(starts, high))
        if i >= j:
            continue
        inside = np.maximum(starts[i:j], low)
        start_of_byte = np.repeat(np.append(low, starts[i:j]), np.diff(np.concatenate([[low], inside, [high]])))
        values = (np.arange(low, high) - start_of_byte).astype(np.uint64) << np.uint64(8)
        values |= raw[low:high]
        values += np.uint64(1)
        values *= _BASE
        values ^= values >> np.uint64(32)
        values *= _FACTOR
        values ^= values >> np.uint64(29)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values, out=sums[1:])
        total[i:j] += sums[np.minimum(ends[i:j], high) - low] - sums[inside - low]
    return mix(total + (ends - starts).astype(np.uint64))


def hash_windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of every run of ``size`` items that stays in one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total *= _BASE
        total += hashes[k:k + n]
    end_of_text = np.repeat(first[1:], np.diff(first))[:n]
    at = np.flatnonzero(np.arange(size, size + n) <= end_of_text)
    return at, mix(total[at])


def pieces(batch: pa.RecordBatch | pa.Table, column: str = "text",
           most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch | pa.Table]:
    """Slices of a batch whose texts have about ``most_bytes`` together, or a single text."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False) \
        if isinstance(batch, pa.RecordBatch) else pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()
    total, start = np.cumsum(sizes.astype(np.int64)), 0
    while start < len(total):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + most_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
