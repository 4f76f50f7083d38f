"""Hashed word and character n-grams of texts, for linear classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tidemark.llm.text_arrays import WHITE_SPACE, count_in_spans, hash_spans, hash_windows, mix, split_words, utf8

_UPPER = np.zeros(256, dtype=bool)
_UPPER[ord("A"):ord("Z") + 1] = True
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True


def ngrams(raw: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids below ``2 ** bits`` of each text's n-grams, with repeats, and where each text's ids start.

    Per word: the word, the trigram of word shapes that starts with it (capitals,
    symbols, equal to the word before) and its first and last characters; per
    byte: the character trigram that starts there.
    """
    n_texts = len(offsets) - 1
    starts, ends, first = split_words(raw, offsets)
    words = hash_spans(raw, starts, ends)
    text_of_word = np.repeat(np.arange(n_texts), np.diff(first))
    shape = np.minimum(count_in_spans(_UPPER[raw], starts, ends), 2) + 3 * np.minimum(count_in_spans(_SYMBOL[raw], starts, ends), 3)
    repeat = np.zeros(len(words), np.int64)
    repeat[1:] = words[1:] == words[:-1]
    at, shapes = hash_windows((shape + 12 * repeat).astype(np.uint64) + np.uint64(7), first, 3)
    edge = np.uint64(1 << 20) + raw[starts].astype(np.uint64) * np.uint64(1 << 10) + raw[ends - 1] \
        + np.minimum(ends - starts, 2).astype(np.uint64) * np.uint64(1 << 30) if len(starts) else words
    ids, texts = [words, shapes, mix(edge)], [text_of_word, text_of_word[at], text_of_word]
    if len(raw) > 2:
        low = np.where(WHITE_SPACE[raw], np.uint8(0x20), raw).astype(np.uint64)
        trigrams = low[:-2] | low[1:-1] << np.uint64(8) | low[2:] << np.uint64(16) | np.uint64(1 << 40)
        text_of_byte = np.repeat(np.arange(n_texts), np.diff(offsets))
        inside = np.flatnonzero(text_of_byte[:-2] == text_of_byte[2:])
        ids.append(mix(trigrams[inside]))
        texts.append(text_of_byte[inside])
    text = np.concatenate(texts)
    order = np.argsort(text.astype(np.int32), kind="stable")
    found = (np.concatenate(ids) >> np.uint64(64 - bits)).astype(np.int64)[order]
    return found, np.searchsorted(text[order], np.arange(n_texts + 1))


def blocks(raw: np.ndarray, offsets: np.ndarray, most_bytes: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The texts in blocks of about ``most_bytes``: bytes, offsets, and which text each part belongs to.

    N-grams take about a hundred times the memory of their text, so a longer text is
    cut too, at white space if any is near. N-grams across a cut don't count.
    """
    cuts, texts = [], []
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        while True:
            cuts.append(a)
            texts.append(i)
            if b - a <= most_bytes:
                break
            a += most_bytes
            a += int(WHITE_SPACE[raw[a:min(a + 256, b)]].argmax())
    cuts.append(int(offsets[-1]))
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(cuts, cuts[start] + most_bytes, side="right")) - 1)
        yield raw[cuts[start]:cuts[stop]], np.array(cuts[start:stop + 1]) - cuts[start], np.array(texts[start:stop])
        start = stop


def counted(texts: pa.Array | pa.ChunkedArray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-gram ids of each text, how often each occurs, and where each text's start."""
    ids, counts = [], []
    for raw, offsets, text in blocks(*utf8(texts)):
        found, first = ngrams(raw, offsets, bits)
        for i, a, b in zip(text.tolist(), first[:-1], first[1:], strict=True):
            own, n = np.unique(found[a:b].astype(np.int32), return_counts=True)
            if i < len(ids):  # one more part of a long text
                own, at = np.unique(np.concatenate([ids.pop(), own]), return_inverse=True)
                n = np.bincount(at, np.concatenate([counts.pop(), n]))
            ids.append(own)
            counts.append(n.astype(np.float32))
    sizes = np.cumsum([0, *map(len, ids)])
    return np.concatenate([np.empty(0, np.int32), *ids]), np.concatenate([np.empty(0, np.float32), *counts]), sizes


def distinct(raw: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each text's n-grams without repeats, and where each text's start."""
    seen, ids = np.empty(1 << bits, np.int64), []
    for part, borders, text in blocks(raw, offsets):
        found, first = ngrams(part, borders, bits)
        for i, a, b in zip(text.tolist(), first[:-1], first[1:], strict=True):
            own, at = found[a:b], np.arange(a, b)
            seen[own] = at  # the last place of an id stays
            own = own[seen[own] == at].astype(np.int32)
            if i < len(ids):  # one more part of a long text
                own = np.union1d(ids.pop(), own)
            ids.append(own)
    return np.concatenate([np.empty(0, np.int32), *ids]), np.cumsum([0, *map(len, ids)])


def mean_weights(weights: np.ndarray, raw: np.ndarray, offsets: np.ndarray, bits: int) -> np.ndarray:
    """Mean weight of each text's n-grams, repeats included; 0 without any."""
    total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
    for part, borders, text in blocks(raw, offsets):
        ids, first = ngrams(part, borders, bits)
        np.add.at(total, text, sums(weights[ids], first))
        np.add.at(count, text, np.diff(first))
    return total / np.maximum(count, 1)


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each text's values; 0 where it has none."""
    total = np.zeros(len(values) + 1)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def calibrate(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept that turn margins into probabilities of label 1, by Newton's method.

    Targets are drawn in a little from 0 and 1, so that separable rows give a finite slope.
    """
    ones = float(labels.sum())
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    fit = np.array([0.0, np.log((ones + 1) / (len(labels) - ones + 1))])
    for _ in range(steps):
        p = sigmoid(x @ fit)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (target - p) - 1e-3 * fit)
        fit += step * min(1, 4 / max(np.abs(step).max(), 1e-9))
    return float(fit[0]), float(fit[1])
