"""Vector search against the scores of all pairs."""

import math
import random

from tidemark.llm import vector_search
from tidemark.llm.vector_search import most_similar

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def brute_force(rows, k):
    usable = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in usable:
        if q % 20 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def vectors(n, scale=1.0):
    draw = random.Random(n)
    centres = [[draw.gauss(0, scale) for _ in range(6)] for _ in range(5)]
    # Eighths, so that many scores are equal and all are exact.
    rows = [(i, [round(8 * (x + draw.gauss(0, 0.2))) / 8 for x in draw.choice(centres)]) for i in range(n)]
    rows += [(n + i, rows[0][1]) for i in range(n // 3)]  # copies of one vector
    return [*rows, (5000, None), (5001, [1.0, None]), (5020, [math.nan] * 6), (5040, [math.inf] * 6), (None, [1.0] * 6),
            (5060, []), (5080, [2.0, 1.0]), (5100, [0.0] * 6)]


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(5)


def test_equals_all_pairs(spark, monkeypatch):
    # Small blocks, so that there are rings and tiles to pass over.
    for name, value in (("RING_ROWS", 16), ("QUERY_ROWS", 4), ("TILE_RINGS", 8)):
        monkeypatch.setattr(vector_search, name, value)
    for scale in (1.0, 500.0):
        rows = vectors(700, scale)
        docs = table(spark, rows)
        got = most_similar(docs, docs.where("vec_id % 20 = 0"))
        assert got.columns == ["query_id", "rank", "vec_id", "score"]
        assert sorted(map(tuple, got.collect())) == brute_force(rows, 20)


def test_fewer_vectors_than_asked_for(spark):
    rows = [(0, [1.0, 2.0]), (1, [0.5, 0.0]), (2, [0.5, 0.0])]
    docs = table(spark, rows)
    assert sorted(map(tuple, most_similar(docs, docs.where("vec_id = 0")).collect())) == [(0, 1, 1, 2048), (0, 2, 2, 2048)]
    assert most_similar(docs, docs.where("vec_id = 9")).count() == 0
    assert most_similar(table(spark, []), table(spark, [])).count() == 0
    # A repeated query has its results repeated.
    assert most_similar(docs, table(spark, rows[:1] * 2)).count() == 4
