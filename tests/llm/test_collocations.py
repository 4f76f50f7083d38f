"""Phrase mining against a count of every word sequence in plain Python."""

import random
import re
from collections import Counter, defaultdict

from tidemark.llm.collocations import collocations


def brute_force(rows, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in phrases.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in phrases.items()):
                continue
            score, _, left, rest = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, rest))
        out += [(lang, i, p.decode(), -a, left, rest, totals[lang], -score)
                for i, (score, a, p, left, rest) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


def made_up_texts():
    draw = random.Random(5)
    words = ["New", "york", "city", "hall", "é", "the", "of", "a", "b", "\U0001f600"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ". ", "\n", "\x1c"]) for _ in range(60)) for _ in range(80)]
    texts += ["new York City hall"] * 15 + ["of of of of of", "", None, ".,;", "x" * 300_000 + " the of"]
    return [(i, draw.choice(["en", "fr", None, ""]), t) for i, t in enumerate(texts)]


def test_equals_brute_force(spark):
    rows = made_up_texts()
    rows += rows[:5]  # repeated rows count each time
    docs = spark.createDataFrame([(i, lang, t, 1, "x") for i, lang, t in rows],
                                 "doc_id bigint, lang string, text string, n int, phrase string")
    for least, most in ((5, 2000), (12, 7)):
        got = [tuple(r) for r in collocations(docs, least=least, most=most).collect()]
        want = brute_force([r[1:] for r in rows], least, most)
        assert len(want) > 10 and sorted(got) == want


def test_buckets_count_together(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.shards.BUCKET_BYTES", 2000)
    rows = made_up_texts()[:95]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    assert sorted(map(tuple, collocations(docs, least=8).collect())) == brute_force([r[1:] for r in rows], 8, 2000)


def test_tables_without_phrases(spark):
    for rows in ([], [(1, None, None)], [(None, "en", "just once")]):
        assert collocations(spark.createDataFrame(rows, "doc_id bigint, lang string, text string")).count() == 0
