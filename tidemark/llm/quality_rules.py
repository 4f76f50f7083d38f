"""Quality rules: counts of every text, two fixed limits and a trained verdict.

The verdict is a logistic regression over hashed word and character n-grams,
trained on labelled rows, calibrated to probabilities and held against a fixed
threshold while Arrow batches stream through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.features import calibrate, counted, mean_weights, sigmoid, sums
from tidemark.llm.labelled import training_sample
from tidemark.llm.text_arrays import code_points, count_in_spans, hash_spans, hash_windows, pieces, split_lines, split_words, utf8

BITS = 18
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True


@dataclass
class Model:
    """Weights of the n-grams and the line from margins to probabilities."""

    weights: np.ndarray
    slope: float
    intercept: float

    def score(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability that a text is of good quality."""
        return sigmoid(self.slope * mean_weights(self.weights, raw, offsets, BITS) + self.intercept)


def fit(texts: pa.ChunkedArray, labels: np.ndarray, rounds: int = 15, rate: float = 0.5, seed: int = 3) -> Model:
    """A model of texts labelled 0 or 1; a quarter of the rows is kept for the calibration.

    Gradient steps have a size of their own for each weight. With one class or
    hardly any rows the model gives the share of ones.
    """
    fitted = np.arange(len(labels)) % 4 != 0
    weights, square = np.zeros(1 << BITS), np.full(1 << BITS, 1e-8)
    if len(set(labels[fitted].tolist())) < 2 or len(set(labels[~fitted].tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return Model(weights, 0.0, float(np.log(share / (1 - share))))
    ids, counts, first = counted(texts, BITS)
    shares = counts / np.repeat(np.maximum(sums(counts, first), 1), np.diff(first))
    order, rare = np.random.default_rng(seed), len(labels) / 2 / np.maximum(np.bincount(labels, minlength=2), 1)
    for _ in range(rounds):
        for i in order.permutation(np.flatnonzero(fitted)):
            own, x = ids[first[i]:first[i + 1]], shares[first[i]:first[i + 1]]
            step = rare[labels[i]] * (sigmoid(weights[own] @ x) - labels[i]) * x
            square[own] += step ** 2
            weights[own] -= rate * step / np.sqrt(square[own])
    margins = sums(weights[ids] * shares, first)
    return Model(weights, *calibrate(margins[~fitted], labels[~fitted]))


def _earlier(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """True for each item whose key occurs before it in the same text."""
    order = np.lexsort((keys, text))  # stable, so equal keys stay in their order
    k, t = keys[order], text[order]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:]] = (k[1:] == k[:-1]) & (t[1:] == t[:-1])
    return again


def measure(raw: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of each text, exact up to collisions of 64-bit hashes.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in three-word windows that the text has twice or more.
    """
    n_texts = len(offsets) - 1
    starts, ends, first = split_words(raw, offsets)
    text = np.repeat(np.arange(n_texts), np.diff(first))
    at, windows = hash_windows(hash_spans(raw, starts, ends), first, 3)
    order = np.lexsort((windows, text[at]))
    w, t = windows[order], text[at][order]
    same = (w[1:] == w[:-1]) & (t[1:] == t[:-1])
    twice = np.zeros(len(at), dtype=bool)
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    covered = np.zeros(len(starts), dtype=bool)
    for k in range(3):
        covered[at[twice] + k] = True
    line_starts, line_ends, first_line = split_lines(raw, offsets)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_text = np.repeat(np.arange(n_texts), np.diff(first_line))
    again = _earlier(hash_spans(raw, line_starts, line_ends), line_text) & has_word
    return {
        "n_words": np.diff(first),
        "word_chars": sums(code_points(raw, starts, ends), first).astype(np.int64),
        "n_symbols": count_in_spans(SYMBOLS[raw], offsets[:-1], offsets[1:]),
        "n_dup_lines": np.bincount(line_text[again], minlength=n_texts),
        "n_repeat_words": np.bincount(text[covered], minlength=n_texts),
    }


def quality_rules(docs: DataFrame, labels: DataFrame, most_rows: int = 3000, least_words: int = 50,
                  most_repeated: int = 50, least: float = 0.5, carried: tuple[str, ...] = ()) -> DataFrame:
    """Counts and verdict of every document, with its ``carried`` columns.

    ``base_failed``: under ``least_words`` words, or over ``most_repeated``
    percent of them in repeated windows; so a null or empty text fails.
    ``kept``: not ``base_failed``, and the trained probability of good quality
    is ``least`` or more. The model sees at most ``most_rows`` labelled texts.
    No other columns of ``docs`` are read; repeated rows give repeated results.
    """
    sample = training_sample(docs, labels, "quality", most_rows)
    carried = tuple(c for c in carried if c != "doc_id")
    model = fit(sample["text"], sample["label"].to_numpy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in pieces(whole, most_bytes=1 << 19)):
            raw, offsets = utf8(batch["text"])
            counts = measure(raw, offsets)
            words = counts["n_words"]
            failed = (words < least_words) | (100 * counts["n_repeat_words"] > most_repeated * words)
            score = model.score(raw, offsets)
            columns = {"doc_id": batch["doc_id"]} | counts | {
                "base_failed": failed, "kept": ~failed & (score >= least), "score": score}
            yield pa.RecordBatch.from_arrays([*(pa.array(x) for x in columns.values()), *(batch[c] for c in carried)],
                                             [*columns, *carried])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), *(c for c in carried if c != "text"))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(
        run, f"doc_id {kinds['doc_id']}, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
             "n_repeat_words bigint, base_failed boolean, kept boolean, score double"
             + "".join(f", `{c}` {kinds[c]}" for c in carried))
