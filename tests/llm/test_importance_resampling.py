"""Importance resampling against the same sums in plain Python."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from tidemark.llm.importance_resampling import resample


def buckets_of(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", low)
    return words, [crc32(x.encode()) % 10000 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def brute_force(docs, target):
    corpus = Counter(b for _, text in docs for b in buckets_of(text)[1])
    goal = Counter(b for text in target for b in buckets_of(text)[1])
    s_all, t_all = corpus.total(), goal.total()
    gain = [math.floor(1000 * math.log((goal[b] + 1) * (s_all + 10000) / ((corpus[b] + 1) * (t_all + 10000)))) for b in range(10000)]
    rows, eligible = {}, []
    for doc_id, text in docs:
        words, found = buckets_of(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [doc_id, len(found), weight, score, None]
        if len(words) >= 20:
            eligible.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(eligible)[:25 * len(eligible) // 100], 1):
        rows[doc_id][4] = rank
    return sorted(map(tuple, rows.values()))


def test_equals_brute_force(spark):
    draw = random.Random(3)
    words = ["Alpha", "beta-gamma", "12", "ünï", "_x_", "the", " ", "o'clock"]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([0, 5, 19, 20, 21, 60])))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, "--- ?"), (903, "long " * 50_000), (904, "\x00a\x00b")]
    target = ["the o'clock 12 12", None, "", "Beta gamma"]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id bigint, text string, score string, rank int")
    got = resample(table, spark.createDataFrame([(t,) for t in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    want = brute_force(docs, target)
    assert sum(r[4] is not None for r in want) > 20
    assert sorted(map(tuple, got.collect())) == want


def test_odd_tables(spark):
    schema, target = "doc_id bigint, text string", spark.createDataFrame([], "text string")
    assert resample(spark.createDataFrame([], schema), target).count() == 0
    # Rows without an id and repeated rows are each a document.
    rows = [(None, "a b " * 10)] * 2 + [(1, "c " * 20)] * 2
    got = resample(spark.createDataFrame(rows, schema), target).collect()
    assert len(got) == 4 and [r["rank"] for r in got if r["rank"]] == [1]
