"""Near-duplicate classes against all pairs, over small made-up texts."""

import random
import re

import pytest

from tidemark.llm.components import components
from tidemark.llm.jaccard_join import near_duplicate_classes


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, percent):
    sets = {i: shingles(text, size) for i, text in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def made_up_texts():
    """Made-up texts: copies, chains of edits, one large group of near copies, a line many share, odd ones."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    edit = lambda words, n: [word() if i in chosen else w for chosen in [set(rng.sample(range(len(words)), n))]
                             for i, w in enumerate(words)]
    common = " ".join(word() for _ in range(12))
    texts = [None, "", " \n", "one", "one", "ONE two", "one two", "one two three", common, common + " end"]
    for _ in range(8):
        words = [word() for _ in range(rng.randint(40, 150))]
        for _ in range(6):
            texts.append(" ".join(words))
            words = edit(words, 1)
    centre = [word() for _ in range(120)]
    texts += [" ".join(edit(centre, rng.randint(1, 3))) for _ in range(90)]
    texts += [common + "\n" + " ".join(word() for _ in range(rng.randint(3, 30))) for _ in range(60)]
    texts += texts[20:40]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("size", "percent", "bucket_bytes"), [(3, 90, 8 << 20), (5, 80, 8000)])
def test_classes_match_all_pairs(spark, monkeypatch, size, percent, bucket_bytes):
    monkeypatch.setattr("tidemark.llm.shards.bucketed.__defaults__", (bucket_bytes,))
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_classes(docs, size, percent).collect()}
    assert got == expected(rows, size, percent)


def test_no_documents(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.u: r.v for r in components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)} | {201: 200}


def test_sets_at_the_limit_of_sizes_link(spark):
    """The beginning of a made-up text links with all of it from exactly 90 % of the shingles on."""
    rows = []
    for total in (10, 50, 100, 1000):
        words = [f"w{total}x{i}" for i in range(total + 2)]
        for part in (total, total * 9 // 10, total * 9 // 10 - 1):
            rows.append((len(rows), " ".join(words[:part + 2])))
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()}
    assert got == expected(rows, 3, 90)
