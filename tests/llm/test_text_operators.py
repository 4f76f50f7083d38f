"""Operators on whole texts, held against plain Python over small made-up rows."""

import base64
import hashlib
import math
import os
import random
import re
import struct
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import byte_bpe, fingerprints, mixing, queries, token_counts
from tidemark.llm.line_dedup import PerfectHash, drop_repeated_lines
from tidemark.llm.quality_rules import measure
from tidemark.llm.queries import tokenizer_file
from tidemark.llm.substring_dedup import drop_repeated_passages
from tidemark.llm.text_arrays import are_in, hash_spans, split_lines, split_words, strip, utf8

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def made_up_docs() -> list[tuple]:
    """Made-up rows: shared passages and lines, repeats, nulls, odd characters, one long text."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé日") for _ in range(rng.randint(1, 5)))
    passages = [[word() for _ in range(rng.randint(15, 45))] for _ in range(6)]
    lines = [" ".join(word() for _ in range(6)) for _ in range(6)]
    texts = [None, "", " \n\t ", "one", "\n\n", "A Repeated Line Here\na repeated line here ", "\x00\x1f x y"]
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(1, 8)):
            parts.append(rng.choice([
                lambda: " ".join(rng.choice(passages)), lambda: rng.choice(lines), lambda: rng.choice(lines).upper() + "  ",
                lambda: "  ".join(word() for _ in range(rng.randint(1, 30)))])())
        texts.append(rng.choice(["\n", " ", "\r\n"]).join(parts))
    texts += [texts[20], texts[20], " ".join(word() for _ in range(30_000))]
    return [(i, text, rng.choice(["a", "b", None, "é"]), "extra") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_docs()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string").repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_spans_and_hashes(rows):
    texts = [text for _, text, _, _ in rows]
    raw, offsets = utf8(pa.chunked_array([pa.array(texts[:50]), pa.array(texts[50:])]))
    starts, ends, first = split_words(raw, offsets)
    found = [raw[a:b].tobytes().decode() for a, b in zip(starts, ends, strict=True)]
    assert found == [w for text in texts for w in words_of(text)]
    assert np.diff(first).tolist() == [len(words_of(text)) for text in texts]
    hashes = hash_spans(raw, starts, ends).tolist()
    assert len(set(zip(found, hashes, strict=True))) == len(set(found)) == len(set(hashes))
    starts, ends, first = split_lines(raw, offsets)
    lines = [line for text in texts for line in (text or "").split("\n")]
    assert [raw[a:b].tobytes().decode() for a, b in zip(starts, ends, strict=True)] == lines
    starts, ends = strip(raw, starts, ends)
    assert [raw[a:b].tobytes().decode() for a, b in zip(starts, ends, strict=True)] == [x.strip(SPACE) for x in lines]


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    keys = np.unique(keys)
    assert sorted(PerfectHash(keys).slots(keys).tolist()) == list(range(len(keys)))
    assert PerfectHash(keys[:0]).slots(keys[:2]).tolist() == [-1, -1]


def expected_passages(rows, size=20):
    seen, out = set(), {}
    for doc_id, text, *_ in rows:
        words = words_of(text)
        gone = [False] * len(words)
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            if window in seen:
                gone[i:i + size] = [True] * size
            seen.add(window)
        out[doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    return out


def test_repeated_passages(docs, rows, empty):
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in drop_repeated_passages(docs).collect()}
    assert got == expected_passages(rows)
    assert drop_repeated_passages(empty).count() == 0


def test_repeated_passages_across_buckets(docs, rows, monkeypatch):
    monkeypatch.setattr("tidemark.llm.shards.bucketed.__defaults__", (20_000,))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in drop_repeated_passages(docs).collect()}
    assert got == expected_passages(rows)


def expected_lines(rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize("bucket_bytes", [20_000, 8 << 20])
def test_repeated_lines(docs, rows, empty, monkeypatch, bucket_bytes):
    monkeypatch.setattr("tidemark.llm.shards.bucketed.__defaults__", (bucket_bytes,))
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in drop_repeated_lines(docs).collect()}
    assert got == expected_lines(rows)
    assert drop_repeated_lines(empty).count() == 0


def test_quality_counts(rows):
    texts = [text for _, text, _, _ in rows] + ["x y z x y z", "a\na\n\n\n a", "#1 *$%&|<>\n"]
    got = measure(*utf8(pa.array(texts)))
    for i, text in enumerate(texts):
        words, lines = words_of(text), (text or "").split("\n")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 999 else None
        seen, again = set(), 0
        for line in lines:
            again += bool(words_of(line)) and line in seen
            seen.add(line)
        assert got["n_words"][i] == len(words)
        assert got["word_chars"][i] == sum(map(len, words))
        assert got["n_symbols"][i] == sum(c in "#*$%&|<>" for c in text or "")
        assert got["n_dup_lines"][i] == again
        assert covered is None or got["n_repeat_words"][i] == len(covered)


def test_mix(docs, rows, empty):
    got = [r.asDict() for r in mixing.mix(docs).collect()]
    sizes, targets, taken = defaultdict(int), {}, defaultdict(int)
    for r in got:
        sizes[r["source"]] += r["size"]
        targets[r["source"]] = r["target"]
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"]
        assert (r["position"] is None) == (r["taken"] == 0)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, left, open_names = dict(zip(names, [3, 1, 2, 3], strict=True)), 1.5 * sum(sizes.values()), set(names)
    want = {}
    while True:  # give out by weight, stop at the caps, share the excess again
        level = left / sum(weights[s] for s in open_names)
        full = {s for s in open_names if level * weights[s] > 2 * sizes[s]}
        if not full:
            break
        want |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_names -= full
    want |= {s: level * weights[s] for s in open_names}
    for s in names:
        assert math.isclose(targets[s], want[s], rel_tol=1e-9)
        assert math.floor(targets[s] + 1e-6) - taken[s] in (0, 1)
    assert {r["doc_id"]: r["size"] for r in got} == {i: len(words_of(t)) for i, t, *_ in rows}
    assert mixing.mix(empty).count() == 0
    order = mixing.training_order(docs, mixing.mix(docs))
    assert order.columns == docs.columns
    assert order.count() == sum((r["position"] is not None) + (r["second_position"] is not None) for r in got)


def test_mixed_rows_are_in_order(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = [(r.position is None, r.position or 0, r.doc_id) for r in queries.mix_sources(spark, str(tmp_path)).collect()]
    assert len(got) == docs.count() and got == sorted(got)


def odd_texts(rows):
    rng = random.Random(1)
    letters = [" ", " ", "\n", "\t", "a", "'", "s", "1", "é", " ", "\x1f", "!", "\r", "ß", "😀", "́", "Σ", "İ", " "]
    return [text or "" for _, text, _, _ in rows] + [
        "".join(rng.choice(letters) for _ in range(rng.randint(1, 30))) for _ in range(3000)] + [
        "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>", " " * 50 + "x\n\n", "日本語 текст"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_byte_bpe_round_trip(spark, rows, empty):
    texts = odd_texts(rows)
    ranks_file = tokenizer_file("byte_bpe_50k.tiktoken").read_bytes()
    model = byte_bpe.sentencepiece_model(ranks_file)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_file.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in byte_bpe.decode(byte_bpe.encode(frame, model), model).collect():
        assert list(struct.unpack(f"<{r.n_tokens}I", r.ids)) == library.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded).decode() == texts[r.doc_id]
    assert byte_bpe.encode(empty, model).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_counts(spark, rows):
    texts = odd_texts(rows)
    specification = tokenizer_file("word_bpe_49k.json").read_text()
    library = Tokenizer.from_str(specification)
    want = [len(x.ids) for x in library.encode_batch(texts, add_special_tokens=False)]
    frame = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in token_counts.token_counts(frame, specification).collect()}
    assert [got[i].n_tokens for i in range(len(texts))] == want
    assert [got[i].n_bytes for i in range(len(texts))] == [len(t.encode()) for t in texts]
    assert (got[-1].n_tokens, got[-1].over_limit) == (0, False)


def test_next_document_and_fingerprints(docs, rows, empty, monkeypatch):
    monkeypatch.setattr(fingerprints, "CHARS_PER_RANGE", 5000)
    got = {r.doc_id: r for r in fingerprints.with_next(docs).collect()}
    texts = [text or "" for _, text, _, _ in rows]
    assert [got[i].text for i in range(len(texts))] == texts
    assert [got[i].next_text for i in range(len(texts))] == [*texts[1:], texts[0]]
    assert all(got[i].next_hashes == got[(i + 1) % len(texts)].hashes for i in range(len(texts)))
    assert fingerprints.with_next(empty).count() == 0


def test_sketches_estimate_similarity(spark):
    rng = random.Random(2)
    words = [f"w{rng.randrange(10 ** 6)}" for _ in range(4000)]
    a, b = " ".join(words), " ".join(words[:2000])
    row = spark.createDataFrame([(a, b)], "a string, b string").select(
        *(fingerprints.sketch(F.col(c), fraction=1 / 8).alias(c) for c in "ab")).select(
        fingerprints.containment(F.col("b"), F.col("a")).alias("inside"), fingerprints.likeness(F.col("a"), F.col("b")).alias("like"),
        (F.size(fingerprints.merge(F.col("a"), F.col("b"))) == F.size("a")).alias("merged"), F.size("a").alias("n")).first()
    assert (row.inside, row.merged) == (1.0, True)
    assert abs(row.like - 0.5) < 0.1 and abs(row.n - 500) < 100


def test_short_texts_are_like_their_edited_copies(spark):
    """Made-up texts of 10 to 50 words against copies whose last quarter is another text's."""
    rng = random.Random(7)
    texts = [" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(rng.randint(10, 50))) for _ in range(300)]
    edited = [a[:len(a) - len(a) // 4] + b[:len(a) // 4] for a, b in zip(texts, texts[1:] + texts[:1], strict=True)]

    def shingles(text):
        words = text.split()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    def likeness(words, fraction):
        return fingerprints.likeness(*(fingerprints.sketch(F.col(c), words, fraction) for c in "ab"))

    rows = spark.createDataFrame(list(zip(range(300), texts, edited, strict=True)), "i int, a string, b string").select(
        "i", likeness(5, 1.0).alias("like"), likeness(3, 1.0).alias("whole"),
        likeness(fingerprints.SHINGLE_WORDS, fingerprints.FRACTION).alias("usual")).collect()
    for r in rows:
        a, b = shingles(texts[r.i]), shingles(edited[r.i])
        assert r.like > 0 and math.isclose(r.like, len(a & b) / len(a | b))
    # With half of the hashes hardly any copy looks unlike, and likeness is nearly that of all.
    assert sum(r.usual == 0 for r in rows) <= 6
    assert sum(abs(r.usual - r.whole) for r in rows) / len(rows) < 0.1


def test_crafted_spans_have_different_hashes():
    """Sequences of period doubling, on which sums of powers agree whatever their base."""
    one = b"a"
    for _ in range(12):
        one += one.translate(bytes.maketrans(b"ab", b"ba"))
    other = one.translate(bytes.maketrans(b"ab", b"ba"))
    raw, ends = np.frombuffer(one + other + one, np.uint8), np.array([4096, 8192, 12288])
    a, b, again = hash_spans(raw, ends - 4096, ends)
    assert a == again != b


def test_long_spans_hash_alike_wherever_they_lie():
    rng = np.random.default_rng(3)
    span = rng.integers(0, 256, 2_500_000).astype(np.uint8)
    raw = np.concatenate([span, span[:700], span])
    starts, ends = np.array([0, 2_500_000, 2_500_000, 2_500_700]), np.array([2_500_000, 2_500_000, 2_500_700, 5_000_700])
    whole, empty, short, again = hash_spans(raw, starts, ends)
    assert whole == again and len({whole, empty, short}) == 3


def test_digests_are_of_the_whole_text(spark):
    text = "é" * 10
    row = spark.createDataFrame([(text,)], "t string").select(F.sha2("t", 256).alias("h")).first()
    assert row.h == hashlib.sha256(text.encode()).hexdigest()


def test_sorted_values_among_sorted_keys():
    values = np.array([0, 3, 3, 7, 2**64 - 1], np.uint64)
    for keys in ([], [3], [0, 7], [2**64 - 1], [1, 2, 8]):
        assert are_in(values, np.array(keys, np.uint64)).tolist() == [int(v) in keys for v in values]
