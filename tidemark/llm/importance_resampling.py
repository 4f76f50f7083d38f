"""Draws the documents that look most like a target corpus, by hashed n-gram importance.

Every text's words and word pairs fall into a fixed number of buckets. A bucket
gains what it is commoner in the target than in the corpus; a document weighs
the mean gain of its features, and Gumbel noise on top turns taking the highest
scores into drawing without replacement in proportion to importance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import written
from tidemark.llm.text_arrays import pieces
from tidemark.operators.keys import number_rows

# Bytes of words as they are, A-Z in lower case, all other ASCII as a space.
_WORD_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 0x20 for b in range(128)) + bytes(range(128, 256))
# A word, and the word with the next one if there is any. Overlapping matches start at every word.
_RUNS = regex.compile(rb" (([^ ]+)(?: [^ ]+)?)(?= )")


def feature_buckets(text: bytes, buckets: int) -> np.ndarray:
    """Bucket of every word and word pair of a text, repeats included.

    The scan hands out one match at a time, so a long text needs no list of its n-grams.
    """
    spaced = b" %b " % b" ".join(text.translate(_WORD_BYTES).split())
    found = np.fromiter((crc32(run) for m in _RUNS.finditer(spaced, overlapped=True) for run in m.groups()), np.uint32)
    # The last word has no pair: it matched as both.
    return (found[:-1] % buckets).astype(np.min_scalar_type(buckets - 1))


def hashed_features(docs: DataFrame, buckets: int) -> DataFrame:
    """``doc_id, n_features, features`` of every document, the buckets as packed numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in pieces(whole)):
            found = [feature_buckets(x.as_py() or b"", buckets) for x in batch["text"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(x) for x in found], pa.int64()),
                 pa.array([x.tobytes() for x in found], pa.binary())], ["doc_id", "n_features", "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_features bigint, features binary")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features all texts have in each bucket; one number per bucket reaches the driver."""
    kind = np.min_scalar_type(buckets - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for x in batch["features"]:
                counts += np.bincount(np.frombuffer(x.as_py(), kind), minlength=buckets)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    sums = features.select("features").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in sums.collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log-ratio of each bucket's smoothed shares in target and corpus, floored."""
    buckets, s_all, t_all = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + buckets) / ((s + 1.0) * (t_all + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000,
             seed: int = 7) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document.

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    those of the highest score, equal ones by ``doc_id``; ``rank`` counts them
    from 1 and is null for the others. Null and empty texts have no features and
    weight 0. Without any target text all buckets are judged against an even
    share. Rows of equal ids are drawn each by its own text; null ids share one
    draw of noise and come last among equals. Other columns are left out.
    """
    rows = written(hashed_features(docs, buckets), "features")
    goal = hashed_features(target.select(F.lit(0).alias("doc_id"), "text"), buckets)
    gains = bucket_gains(bucket_counts(rows, buckets), bucket_counts(goal, buckets))
    kind = np.min_scalar_type(buckets - 1)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (np.frombuffer(x.as_py(), kind) for x in batch["features"])
            weights = [int(gains[x].sum()) // max(len(x), 1) for x in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_features"], pa.array(weights, pa.int64())],
                                             ["doc_id", "n_features", "weight"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(draw, 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296
    scored = (rows.mapInArrow(weigh, f"doc_id {doc_id}, n_features bigint, weight bigint")
              .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
              # w words have 2 w - 1 features.
              .withColumns({"short": F.col("n_features") < 2 * least_words - 1, "falling": -F.col("score")}))
    drawn = rows.where(F.col("n_features") >= 2 * least_words - 1).count() * percent // 100
    ranked = number_rows(scored, ["short", "falling", "doc_id"], F.lit(0), "rank")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
