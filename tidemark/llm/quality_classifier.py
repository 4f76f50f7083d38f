"""Quality scores from a naive Bayes support vector machine over n-gram indicators.

Each n-gram's indicator is scaled by its log-count ratio between the classes; a
linear model with hinge loss is then fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.features import calibrate, counted, distinct, sigmoid, sums
from tidemark.llm.labelled import held_out, training_sample
from tidemark.llm.text_arrays import pieces, utf8

BITS = 18


@dataclass
class Model:
    """Weights of the n-grams and the line from margins to probabilities."""

    weights: np.ndarray
    slope: float
    intercept: float

    def score(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Probability of label 1 for each text."""
        ids, first = distinct(*utf8(texts), BITS)
        size = np.sqrt(np.maximum(np.diff(first), 1))
        return sigmoid(self.slope * sums(self.weights[ids], first) / size + self.intercept)


def descend(ids: np.ndarray, first: np.ndarray, values: np.ndarray, signs: np.ndarray,
            cost: float = 1.0, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Weights of least squared length with hinge loss, by coordinate descent on the dual.

    Row i has ``values[a:b]`` at ``ids[a:b]`` with a, b = first[i:i + 2].
    """
    weights, alpha = np.zeros(1 << BITS), np.zeros(len(signs))
    diagonal = np.maximum(sums(values ** 2, first), 1e-12)
    order = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in order.permutation(len(signs)):
            own, x = ids[first[i]:first[i + 1]], values[first[i]:first[i + 1]]
            gradient = signs[i] * (weights[own] @ x) - 1
            new = min(max(alpha[i] - gradient / diagonal[i], 0.0), cost)
            if new != alpha[i]:
                weights[own] += (new - alpha[i]) * signs[i] * x
                alpha[i] = new
    return weights


def fit(texts: pa.ChunkedArray, labels: np.ndarray) -> Model:
    """A model of texts labelled 0 or 1; with one class or no rows it gives the share of ones."""
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return Model(np.zeros(1 << BITS), 0.0, float(np.log(share / (1 - share))))
    ids, _, first = counted(texts, BITS)
    row = np.repeat(labels, np.diff(first))
    size = 1 << BITS
    ones, zeros = (np.bincount(ids[row == k], minlength=size) + 1.0 for k in (1, 0))
    ratio = np.log(ones / (labels == 1).sum()) - np.log(zeros / (labels == 0).sum())
    # Rows of unit-like length, whatever the text's.
    values = ratio.astype(np.float32)[ids] / np.repeat(np.sqrt(np.maximum(np.diff(first), 1)), np.diff(first))
    signs = np.where(labels == 1, 1.0, -1.0)
    margins, fold = np.empty(len(labels)), np.arange(len(labels)) % 3 == 0
    for part in (fold, ~fold):  # margins of rows that the weights haven't seen, for calibration
        keep = np.flatnonzero(~part)
        counts = np.diff(first)[keep]
        some = np.repeat(~part, np.diff(first))
        weights = descend(ids[some], np.concatenate([[0], np.cumsum(counts)]), values[some], signs[keep])
        margins[part] = sums(weights[ids] * values, first)[part]
    slope, intercept = calibrate(margins, labels)
    return Model(descend(ids, first, values, signs) * ratio, slope, intercept)


def quality_scores(docs: DataFrame, labels: DataFrame, most_rows: int = 3000, least: float = 0.5) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document.

    The model sees at most ``most_rows`` labelled texts, none of the held-out
    fold. ``score`` is the probability of label 1, also for null and empty
    texts; ``predicted`` is 1 from ``least`` on. Very long texts are scored in parts. Only ``doc_id`` and ``text`` of
    ``docs`` are read; repeated rows give repeated results.
    """
    sample = training_sample(docs, labels, "quality", most_rows)
    model = fit(sample["text"], sample["label"].to_numpy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in pieces(whole, most_bytes=1 << 19)):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(batch["text"]))],
                                             ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(run, f"doc_id {kind}, score double")
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= least).cast("int").alias("predicted")))
