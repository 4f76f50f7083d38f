"""Exact search for the vectors of highest inner product, by an index of rings around pivots.

Every vector is keyed by its nearest pivot and its distance from it. In that
order the table is cut into rings, blocks of vectors about equally far from one
pivot. A search goes from the nearest ring outwards. By the triangle inequality
a ring's distances bound the score of all it holds, so the search stops where no
further ring can improve its answer.

Distances are those between vectors of one common length: each gets a further
component that makes up for what it lacks, and a query gets 0 there. The nearest
vector is then the one of highest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import written

RING_ROWS, QUERY_ROWS = 2048, 256
# Rings that one task searches for the same queries, on average.
TILE_RINGS = 64
# Pivots are fitted on at most so many vectors.
PIVOTS, SAMPLE_ROWS = 16, 4096
RESULT = "query bigint, query_id bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class Space:
    """What all vectors have in common: number of components, largest squared length, stored type, pivots."""

    size: int
    longest: float
    kind: np.dtype
    pivots: np.ndarray = None

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """The vectors as rows; short ones end in zeros."""
        if isinstance(vectors, pa.ChunkedArray):
            vectors = vectors.combine_chunks()
        counts = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        out = np.zeros((len(vectors), self.size), np.int64)
        out[np.arange(self.size) < counts[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
        return out

    def unpack(self, data: bytes) -> np.ndarray:
        """Stored vectors in the type that multiplies them exactly: doubles while scores stay below 2 ** 53."""
        rows = np.frombuffer(data, self.kind).reshape(-1, self.size)
        return rows.astype(np.float64 if self.longest < 2 ** 53 else np.int64)

    def lifted(self, rows: np.ndarray, query: bool = False) -> np.ndarray:
        """The rows with the component that gives them all one length; 0 for queries."""
        rows = rows.astype(np.float64)
        rest = np.zeros(len(rows)) if query else np.sqrt(np.maximum(self.longest - (rows ** 2).sum(axis=1), 0))
        return np.column_stack([rows, rest])

    def distances(self, lifted: np.ndarray) -> np.ndarray:
        """Of each row from each pivot."""
        square = (lifted ** 2).sum(axis=1)[:, None] + (self.pivots ** 2).sum(axis=1) - 2 * lifted @ self.pivots.T
        return np.sqrt(np.maximum(square, 0))


def whole_numbers(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id, vector``: every component times ``scale``, rounded down. Unusable vectors are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
            .select(F.col("vec_id").cast("bigint").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def fit_pivots(space: Space, vectors: DataFrame, rounds: int = 8) -> np.ndarray:
    """Centres of a sample of the vectors; any points would do, these make rings narrow."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    points = space.lifted(space.matrix(sample["vector"]))
    pivots = points[:PIVOTS]
    for _ in range(rounds if len(points) else 0):
        nearest = Space(space.size, space.longest, space.kind, pivots).distances(points).argmin(axis=1)
        pivots = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else p for i, p in enumerate(pivots)])
    return pivots


def blocks(space: Space, vectors: DataFrame, most_rows: int, query: bool = False) -> DataFrame:
    """The vectors in blocks by pivot and distance: ``block, ids, vectors, low, high``.

    ``low`` and ``high`` are the least and greatest distance from each pivot. A
    block of the index lies around one pivot; equal distances go by id, so copies
    of one vector are spread over as many blocks as they fill.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = space.matrix(batch["vector"])
            away = space.distances(space.lifted(rows, query))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array([x.astype(space.kind).tobytes() for x in rows], pa.binary()),
                 pa.array(away.argmin(axis=1), pa.int32()), pa.array(away.min(axis=1))],
                ["vec_id", "vector", "pivot", "distance"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for x in batches if x.num_rows):
            pivot = batch["pivot"].to_numpy()
            new = np.flatnonzero(np.diff(pivot, prepend=-1)) if not query else np.zeros(1, np.int64)
            at = [a for start, stop in zip(new, [*new[1:], len(pivot)], strict=True) for a in range(start, stop, most_rows)]
            parts = [batch.slice(a, b - a) for a, b in zip(at, [*at[1:], len(pivot)], strict=True)]
            data = [b"".join(x["vector"].to_pylist()) for x in parts]
            away = [space.distances(space.lifted(np.frombuffer(x, space.kind).reshape(-1, space.size), query)) for x in data]
            yield pa.RecordBatch.from_arrays([
                pa.array([x["vec_id"].to_numpy().tobytes() for x in parts], pa.binary()), pa.array(data, pa.binary()),
                pa.array([x.min(axis=0).tolist() for x in away], pa.list_(pa.float64())),
                pa.array([x.max(axis=0).tolist() for x in away], pa.list_(pa.float64())),
                pa.array([int(x["pivot"][0].as_py()) for x in parts], pa.int32())], ["ids", "vectors", "low", "high", "pivot"])

    order = ["pivot", "distance", "vec_id"]
    placed = vectors.mapInArrow(place, "vec_id bigint, vector binary, pivot int, distance double")
    packed = placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        cut, "ids binary, vectors binary, low array<double>, high array<double>, pivot int")
    # Written, because the numbers would differ if they were given again.
    return written(packed.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")


def search(space: Space, pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query among the rings that one task has for it.

    Rows come sorted by queries and then by ``gap``, the least distance that any
    of these queries can have from the ring.
    """
    # Distances are rounded; a margin keeps every vector that may count.
    slack = 1e-6 * max(space.longest, 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))
        for (block, _), rings in groupby(rows, lambda row: (row["block"], row["tile"])):
            best = None
            for ring in rings:
                if best is None:
                    ids, queries = np.frombuffer(ring["query_ids"], np.int64), space.unpack(ring["queries"])
                    lifted = space.lifted(queries, query=True)
                    away, reach = space.distances(lifted), (lifted ** 2).sum(axis=1) + space.longest
                    none = queries.dtype.type(-2 ** 63)  # less than any score
                    least, best = np.full(len(ids), none), [np.empty(0, np.int64)] * 3
                from_pivot = away[:, ring["pivot"]]
                gap = np.maximum(np.maximum(from_pivot - ring["far"], ring["near"] - from_pivot), 0)
                open_ = np.flatnonzero((reach - gap ** 2) / 2 + slack >= least)
                if not len(open_):
                    continue
                found = np.frombuffer(ring["ids"], np.int64)
                scores = queries[open_] @ space.unpack(ring["vectors"]).T
                counts = found != ids[open_][:, None]
                if len(found) > k:
                    rated = np.where(counts, scores, none)
                    least_here = np.partition(rated, len(found) - k, axis=1)[:, len(found) - k]
                    counts &= rated >= np.maximum(least_here, least[open_])[:, None]
                row, at = np.nonzero(counts)
                best = [np.concatenate(x) for x in zip(best, (open_[row], found[at], scores[row, at].astype(np.int64)), strict=True)]
                order = np.lexsort((best[1], -best[2], best[0]))
                first = np.searchsorted(best[0][order], np.arange(len(ids)))
                kept = order[np.arange(len(order)) - first[best[0][order]] < k]
                best = [x[kept] for x in best]
                count = np.bincount(best[0], minlength=len(ids))
                full = np.flatnonzero(count == k)
                least[full] = best[2][np.cumsum(count)[full] - 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(block * QUERY_ROWS + best[0]), pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2])],
                ["query", "query_id", "vec_id", "score"])

    return pairs.mapInArrow(run, RESULT)


def most_similar(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors of highest inner product with each query.

    Both tables have ``vec_id`` and ``embedding``; components count as whole
    numbers after multiplying by ``scale`` and rounding down. ``rank`` starts at 1,
    equal scores go by ``vec_id``, and a query's own id is never among its
    results. There are fewer than ``k`` only where there are no more vectors.
    Rows without an id, null vectors and those with a null or non-finite
    component take no part; a shorter vector counts as if it ended in zeros.
    Scores are exact as long as they fit 64 bits. A repeated vector is a result
    of its own; a repeated query has its results repeated. Other columns are left out.
    """
    vectors, queries = written(whole_numbers(vectors, scale), "vectors"), written(whole_numbers(queries, scale), "queries")
    lengths = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    size, longest, largest = vectors.unionAll(queries).agg(
        F.max(F.size("vector")), F.max(lengths), F.max(F.array_max(F.transform("vector", lambda x: F.abs(x + F.lit(0.5)))))).first()
    kind = next(t for t in (np.int8, np.int16, np.int32, np.int64) if t is np.int64 or (largest or 0) <= np.iinfo(t).max + 0.5)
    space = Space(max(size or 0, 1), longest or 0.0, np.dtype(kind))
    pivots = fit_pivots(space, vectors)
    spark = vectors.sparkSession
    if not len(pivots):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    space = Space(space.size, space.longest, space.kind, pivots)
    rings, asked = blocks(space, vectors, RING_ROWS), blocks(space, queries, QUERY_ROWS, query=True)
    tiles = rings.count() // TILE_RINGS + 1
    # Only the distances meet at first: every block of queries and every ring of a pivot.
    around = rings.select(F.col("block").alias("ring"), "pivot", F.get("low", F.col("pivot")).alias("near"),
                          F.get("high", F.col("pivot")).alias("far"))
    reached = asked.select("block", F.posexplode(F.arrays_zip("low", "high")).alias("pivot", "from_pivot"))
    pairs = reached.join(around, "pivot").select(
        "block", "ring", "pivot", "near", "far", F.pmod(F.xxhash64("ring"), F.lit(tiles)).alias("tile"),
        F.greatest(F.col("from_pivot.low") - F.col("far"), F.col("near") - F.col("from_pivot.high"), F.lit(0.0)).alias("gap"))
    loaded = (pairs.join(asked.select("block", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")), "block")
              .join(rings.select(F.col("block").alias("ring"), "ids", "vectors"), "ring"))
    sorted_ = loaded.repartition("block", "tile").sortWithinPartitions("block", "tile", "gap", "ring")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (search(space, sorted_, k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
