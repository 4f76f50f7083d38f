"""Classifiers on small made-up texts: accuracy on the fold whose labels they don't see."""

import random
import zlib

import pytest

from tidemark.llm.quality_classifier import quality_scores
from tidemark.llm.quality_rules import quality_rules
from tidemark.llm.toxicity import EXACT, MISSPELLED, Matcher, hits, toxicity_scores


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up words; bad texts have symbols after each word, toxic ones have plain insults."""
    rng = random.Random(4)
    docs, labels = [(-1, None), (-2, "")], [(-1, None, None)]
    for i in range(400):
        good, toxic = rng.random() < 0.7, rng.random() < 0.3
        words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(80)]
        if not good:
            words = [w + "***" for w in words]
        if toxic:
            for insult in rng.sample(["idiot", "moron", "stupid", "scum"], 3):
                words.insert(rng.randrange(80), insult)
        docs.append((i, " ".join(words)))
        labels.append((i, int(good), int(toxic)))
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), {i: (q, t) for i, q, t in labels})


@pytest.mark.parametrize(("scores", "label"), [(quality_scores, 0), (toxicity_scores, 1)])
def test_held_out_accuracy(tables, scores, label):
    docs, labels, truth = tables
    rows = scores(docs, labels).collect()
    assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    unseen = [r for r in rows if r.held_out and r.doc_id >= 0]
    assert sum(r.predicted == truth[r.doc_id][label] for r in unseen) >= 0.95 * len(unseen)
    assert scores(docs.limit(0), labels.limit(0)).count() == 0


def test_rules_keep_good_texts(tables):
    docs, labels, truth = tables
    rows = {r.doc_id: r for r in quality_rules(docs, labels).collect()}
    assert rows[-1].base_failed and rows[-2].base_failed and not rows[-1].kept
    assert sum(rows[i].kept == bool(truth[i][0]) for i in range(400)) >= 380


def test_misspelled_and_quoted_terms():
    matcher = Matcher(["stupid", "lowei*", "scum"])
    assert [matcher[w] for w in ("stupid", "stupld", "stuupid", "stupd", "stupi", "loweixyz", "scam", "student")] == [
        EXACT, MISSPELLED, MISSPELLED, MISSPELLED, MISSPELLED, EXACT, 0, 0]
    short = Matcher(["idiot*", "moron*", "scum", "loser*", "stupid"])
    assert {short[w] for w in ("idiiot", "morron", "scumm", "looser", "loosers", "atupid", "tupid", "sstupid")} == {MISSPELLED}
    assert {short[w] for w in ("scrum", "scam", "closer", "close", "patriot", "more")} == {0}
    assert hits("you are scum", matcher) == (1, 0, 0)
    assert hits('they wrote "scum" there', matcher) == (0, 0, 1)


def test_matcher_agrees_with_edit_distances():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    def expected(word, terms):
        best = 0
        for term in terms:
            letters = term.rstrip("*")
            starts = [word[:n] for n in range(len(word) + 1)] if term.endswith("*") else [word]
            doubled = {letters[:i] + letters[i - 1:] for i in range(1, len(letters) + 1)} if len(letters) >= 4 else set()
            if letters in starts:
                return EXACT
            if doubled & set(starts) or len(letters) >= 6 and any(distance(letters, s) <= 1 for s in starts):
                best = MISSPELLED
        return best

    rng = random.Random(12)
    found = set()
    for _ in range(60):
        terms = ["".join(rng.choice("abc") for _ in range(rng.randint(2, 8))) + rng.choice(["", "*"]) for _ in range(4)]
        matcher = Matcher(terms)
        for _ in range(150):
            word = list(rng.choice(terms).rstrip("*"))
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(word) + 1)
                word[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "c"])
            word = "".join(word) or "a"
            assert matcher[word] == expected(word, terms), (word, terms)
            found.add(matcher[word])
    assert found == {0, EXACT, MISSPELLED}
