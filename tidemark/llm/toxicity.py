"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon is learned from labelled texts: terms, and stems that abusive words
share. A trie holds it; the Levenshtein automaton of a word runs along the trie,
so one pass over the word's letters finds every term within one edit. Each hit is
weighed by the words around it: in quotation or report it counts little. A
logistic regression turns the hits into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.features import sigmoid
from tidemark.llm.labelled import held_out, training_sample
from tidemark.llm.text_arrays import pieces

# Plain insults that the lexicon has from the start.
SEED_TERMS = ("idiot*", "moron*", "stupid", "scum", "loser*", "worthless", "disgusting", "pathetic")
# Words and marks near a term that show that it is quoted or reported.
REPORTING = frozenset("said says wrote writes quote quoted called word term".split())
QUOTES = frozenset("\"“”„«»")
WINDOW = 6

_WORD = re.compile(r"[^\W\d_]+")
_TOKEN = re.compile(r"[^\W\d_]+|[\"“”„«»]")
EXACT, MISSPELLED = 2, 1
# What has happened to a word so far: nothing, one letter doubled, or another single edit.
SAME, DOUBLED, EDITED = 0, 1, 2
ANY_ENDING = -1


class Matcher(dict):
    """Maps a word in lower case to EXACT, MISSPELLED or 0.

    Terms that end in ``*`` are stems: any ending may follow. Terms of at least
    ``fuzzy_from`` letters also match with one letter changed, left out or
    added. Shorter ones, which many ordinary words are that close to, match with
    one letter doubled, from ``doubled_from`` letters on. States of the automaton
    are sets of (trie node, edit, letters) and are made as words need them.
    """

    def __init__(self, terms: Iterable[str], fuzzy_from: int = 6, doubled_from: int = 4, most_kept: int = 1_000_000):
        super().__init__()
        self.most_kept = most_kept
        self.children: list[dict[str, int]] = [{}]
        self.letters: list[str] = [""]  # the letter that leads to each node
        self.ends: list[str] = [""]  # "" none, "." a term, "*" a stem
        self.reach: list[int] = [0]  # letters of the longest term through this node
        for term in sorted(set(terms)):
            node, letters = 0, term.rstrip("*")
            for letter in letters:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.letters.append(letter)
                    self.ends.append("")
                    self.reach.append(0)
                node = self.children[node][letter]
                self.reach[node] = max(self.reach[node], len(letters))
            self.ends[node] = "*" if term.endswith("*") else self.ends[node] or "."
            self.reach[node] = max(self.reach[node], len(letters))
        self.least = {SAME: 0, DOUBLED: doubled_from, EDITED: fuzzy_from}
        self.start = self._state({(0, 0, 0)})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}

    def _state(self, found: set[tuple[int, int, int]]) -> frozenset:
        return frozenset(found)

    def _step(self, state: frozenset, letter: str) -> frozenset:
        """(node, edit, depth) after one more letter; beyond a stem, the node is ANY_ENDING."""
        found = set()
        for node, edit, depth in state:
            if node == ANY_ENDING or self.ends[node] == "*" and depth >= self.least[edit]:
                found.add((ANY_ENDING, edit, depth))
            if node == ANY_ENDING:
                continue
            if (child := self.children[node].get(letter)) is not None:
                found.add((child, edit, depth + 1))
            if edit == SAME:
                if letter == self.letters[node]:
                    found.add((node, DOUBLED, depth))
                if not node or self.reach[node] >= self.least[EDITED]:
                    found.add((node, EDITED, depth))  # added
                for child in self.children[node].values():
                    if self.reach[child] >= self.least[EDITED]:
                        found.add((child, EDITED, depth + 1))  # changed
                        if (next_child := self.children[child].get(letter)) is not None:
                            found.add((next_child, EDITED, depth + 2))  # left out
        return frozenset(found)

    def __missing__(self, word: str) -> int:
        state = self.start
        for letter in word:
            if (after := self.steps.get((state, letter))) is None:
                after = self.steps[state, letter] = self._step(state, letter)
            state = after
            if not state:
                break
        best = 0
        for node, edit, depth in state:
            if node == ANY_ENDING or self.ends[node] and depth >= self.least[edit]:
                best = max(best, EXACT if edit == SAME else MISSPELLED)
            elif edit == SAME and depth + 1 >= self.least[EDITED] and any(
                    self.ends[child] for child in self.children[node].values()):
                best = max(best, MISSPELLED)  # the last letter left out
        if len(self) >= self.most_kept:
            self.clear()
        self[word] = best
        return best


def learn_terms(texts: list[str], labels: np.ndarray, least_texts: int = 4, least_odds: float = 30.0) -> list[str]:
    """Words and stems that toxic texts have and others hardly ever do.

    A stem is as long as it can be without losing texts; copies of a text count once.
    """
    texts_of = {0: Counter(), 1: Counter()}
    whole: Counter = Counter()
    sizes, seen = [1, 1], set()
    for text, label in zip(texts, labels.tolist(), strict=True):
        if text in seen:
            continue
        seen.add(text)
        sizes[label] += 1
        words = set(_WORD.findall(text.lower()))
        texts_of[label].update({word[:k] for word in words for k in range(4, min(len(word), 12) + 1)})
        if label:
            whole.update(words)
    least = max(least_texts, sizes[1] // 40)
    good = {stem: n for stem, n in texts_of[1].items()
            if n >= least and n / sizes[1] >= least_odds * (texts_of[0][stem] + 0.2) / sizes[0]}
    terms = []
    for stem in sorted(good):
        if stem[:-1] in good:
            continue  # a shorter one covers it
        longer = stem
        while True:
            more = [s for s in good if len(s) == len(longer) + 1 and s.startswith(longer)]
            best = max(more, key=good.get, default=None)
            if best is None or good[best] < 0.97 * good[longer]:
                break
            longer = best
        terms.append(longer if whole[longer] >= 0.9 * good[longer] else f"{longer}*")
    return terms


def hits(text: str, matcher: Matcher) -> tuple[float, float, float]:
    """Weight of plain, misspelled and quoted hits in a text."""
    text = text.lower()
    if not any(map(matcher.__getitem__, set(_WORD.findall(text)))):
        return 0.0, 0.0, 0.0
    tokens, total = _TOKEN.findall(text), [0.0, 0.0, 0.0]
    quotes = np.concatenate([[0], np.cumsum([t in QUOTES for t in tokens])])
    for i, token in enumerate(tokens):
        if token not in QUOTES and (kind := matcher[token]):
            low, high = max(0, i - WINDOW), min(len(tokens), i + WINDOW + 1)
            quoted = quotes[i] > quotes[low] and quotes[high] > quotes[i]
            reported = not REPORTING.isdisjoint(tokens[low:i])
            total[2 if quoted or reported else EXACT - kind] += 1
    return total[0], total[1], total[2]


def _inputs(found: Iterable[tuple[float, float, float]]) -> np.ndarray:
    x = np.log1p(np.array(list(found), dtype=float).reshape(-1, 3))
    return np.column_stack([x, np.ones(len(x))])


def fit(texts: list[str], labels: np.ndarray, rounds: int = 200) -> tuple[tuple[str, ...], np.ndarray]:
    """The lexicon, and the weights of plain, misspelled and quoted hits with the intercept.

    The weights start from, and are drawn towards, a plain rule: two plain hits
    make a text toxic, one doesn't, misspelled ones count half and quoted ones a
    tenth. Without labels the rule stands as it is.
    """
    terms = tuple(sorted({*SEED_TERMS, *learn_terms(texts, labels)}))
    matcher, prior = Matcher(terms), np.array([8.0, 4.0, 0.8, -7.0])
    weights = prior.copy()
    x = _inputs(hits(text, matcher) for text in texts)
    for _ in range(rounds if len(texts) else 0):
        p = sigmoid(x @ weights)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.eye(4)
        step = np.linalg.solve(curve, x.T @ (labels - p) - (weights - prior))
        weights += step * min(1, 1 / max(np.abs(step).max(), 1e-9))
    return terms, weights


@lru_cache(maxsize=2)
def _matcher(terms: tuple[str, ...]) -> Matcher:
    return Matcher(terms)


def toxicity_scores(docs: DataFrame, labels: DataFrame, most_rows: int = 4000, least: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document.

    Lexicon and weights come from at most ``most_rows`` labelled texts, none of
    the held-out fold. ``score`` is the probability of toxicity, also for null
    and empty texts; ``predicted`` is 1 from ``least`` on. Only ``doc_id`` and
    ``text`` of ``docs`` are read; repeated rows give repeated results.
    """
    sample = training_sample(docs, labels, "toxic", most_rows)
    terms, weights = fit(sample["text"].to_pylist(), sample["label"].to_numpy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher(terms)
        for batch in (part for whole in batches for part in pieces(whole, most_bytes=1 << 20)):
            x = _inputs(hits(text or "", matcher) for text in batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sigmoid(x @ weights))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(run, f"doc_id {kind}, score double")
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= least).cast("int").alias("predicted")))
