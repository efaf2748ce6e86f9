"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds whole words and word beginnings that mark toxic documents in
labelled rows.  It forms a trie; a Levenshtein automaton walks it along with each
word, so one pass finds every term within the allowed number of edits.  The
states of that walk are kept, and after a while a word costs one table look-up a
letter.

A hit counts by the words around it: further hits nearby strengthen it, quotation
marks and reporting verbs weaken it.  A logistic model turns a document's context
windows into one score.
"""

from __future__ import annotations

import math
import pickle
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firescope.llm.common import crc_bucket, table

#: The model is fitted on so many labelled rows at most, those with the smallest hashes of their key.
FIT_ROWS = 5_000
LEAST_DOCS = 3
LEAST_SHARE = 0.75
PREFIX = range(3, 13)
#: Copies of a text have so many smallest word hashes in common.
ALIKE = 4
MAX_TERMS = 20_000
THRESHOLD = 0.7
#: Words on each side of a hit that make up its context.
WINDOW = 12
REMEMBERED = 1_000_000

#: Verbs and nouns that report another's words.
REPORTING = frozenset("said says called calls quote quoted quotes wrote writes word words term insult slur".split())
QUOTES = "\"'“”„«»‘’"
STRIP = re.compile(r"^[\W_]+|[\W_]+$")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


class Term(NamedTuple):
    text: str
    prefix: bool
    weight: float


def allowed_edits(term: str, prefix: bool) -> int:
    """Short terms match exactly: one edit makes other words of them.  A beginning
    stands for many words, so it has to be longer for an edit.  Two neighbouring
    letters that changed places are one edit."""
    return int(len(term) > 7) if prefix else 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class Lexicon:
    """Finds the best term for a word: ``weight * PER_EDIT ** edits``."""

    PER_EDIT = 0.8

    def __init__(self, terms: Iterable[Term]):
        self.next: list[dict[str, int]] = [{}]
        self.terms: list[list[tuple[Term, int]]] = [[]]
        self.most = [0]  # edits that any term below a node allows
        for term in terms:
            node, edits = 0, allowed_edits(term.text, term.prefix)
            self.most[0] = max(self.most[0], edits)
            for letter in term.text:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.terms.append([])
                    self.most.append(0)
                node = self.next[node][letter]
                self.most[node] = max(self.most[node], edits)
            self.terms[node].append((term, edits))
        start = self._closed({(0, ""): 0})
        self.states = {start: 0}
        self.sets = [start]
        self.moves: list[dict[str, int]] = [{}]
        self.found = [self._value(start, False)]
        self.begun = [self._value(start, True)]

    def _closed(self, reached: dict[tuple[int, str], int]) -> tuple[tuple[int, str, int], ...]:
        """Add the nodes behind skipped letters; drop those past their edits."""
        todo = [x for x in reached if not x[1]]
        while todo:
            place = todo.pop()
            edits = reached[place] + 1
            if edits <= self.most[place[0]]:
                for child in self.next[place[0]].values():
                    if edits <= self.most[child] and edits < reached.get((child, ""), 99):
                        reached[child, ""] = edits
                        todo.append((child, ""))
        return tuple(sorted((n, wanted, e) for (n, wanted), e in reached.items() if e <= self.most[n]))

    def _value(self, state: tuple[tuple[int, str, int], ...], prefix: bool) -> float:
        return max((t.weight * self.PER_EDIT**e for n, wanted, e in state if not wanted for t, most in self.terms[n]
                    if t.prefix == prefix and e <= most), default=0.0)

    def _step(self, state: int, letter: str) -> int:
        reached: dict[tuple[int, str], int] = {}

        def reach(node: int, wanted: str, edits: int) -> None:
            if edits <= self.most[node] and edits < reached.get((node, wanted), 99):
                reached[node, wanted] = edits

        for node, wanted, edits in self.sets[state]:
            if wanted:  # the other letter of a swapped pair
                if wanted == letter:
                    reach(node, "", edits)
                continue
            exact = self.next[node].get(letter)
            if exact is not None:
                reach(exact, "", edits)
            if edits < self.most[node]:
                reach(node, "", edits + 1)  # letter added
                for other, child in self.next[node].items():
                    reach(child, "", edits + 1)  # letter replaced
                    if letter in self.next[child] and letter != other:
                        reach(self.next[child][letter], other, edits + 1)
        after = self._closed(reached)
        if after not in self.states:
            self.states[after] = len(self.sets)
            self.sets.append(after)
            self.moves.append({})
            self.found.append(self._value(after, False))
            self.begun.append(self._value(after, True))
        self.moves[state][letter] = self.states[after]
        return self.states[after]

    def weight(self, word: str) -> float:
        state, best = 0, 0.0
        for letter in word:
            state = self.moves[state].get(letter, -1) if letter in self.moves[state] else self._step(state, letter)
            best = max(best, self.begun[state])
            if not self.sets[state]:
                return best
        return max(best, self.found[state])


class Scorer:
    """Context windows of a text and their score."""

    def __init__(self, terms: Iterable[Term], harmless: frozenset[str] = frozenset(), model: Iterable[float] = ()):
        self.terms, self.harmless = list(terms), harmless
        self.lexicon = Lexicon(self.terms)
        self.model = np.array(list(model))
        self.known: dict[str, float] = {}

    def _weight(self, word: str) -> float:
        bare = STRIP.sub("", word).lower()
        found = self.known[word] = 0.0 if bare in self.harmless else self.lexicon.weight(bare)
        return found

    def features(self, text: str | None) -> list[float]:
        """Strongest window, sum of windows (as a logarithm), hits per word."""
        parts = WORDS.findall(text or "")
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        weights = [known[x] if x in known else self._weight(x) for x in parts]
        hits = [i for i, x in enumerate(weights) if x] if any(weights) else []
        best = total = 0.0
        for i in hits:
            start = max(0, i - WINDOW)
            around = parts[start:i + WINDOW + 1]
            near = sum(weights[start:i + WINDOW + 1]) - weights[i]
            opened = any(x[0] in QUOTES for x in parts[start:i + 1])
            closed = any(x.rstrip(".,;:!?")[-1:] in QUOTES and x.rstrip(".,;:!?") for x in parts[i:i + WINDOW + 1])
            quoted = (opened and closed) or any(x.lower() in REPORTING for x in around)
            value = weights[i] * (0.4 if quoted else 1.0) * (1 + 0.5 * min(near, 2.0))
            best, total = max(best, value), total + value
        return [best, math.log1p(total), min(1.0, 20 * len(hits) / max(len(parts), 20))]

    def score(self, text: str | None) -> float:
        z = self.model[0] + self.model[1:] @ np.array(self.features(text))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _spellings(word: str) -> list[tuple[str, bool]]:
    """The word and its beginnings, as terms."""
    return [(word, False), *((word[:n], True) for n in PREFIX if n < len(word))] if len(word) > 2 else []


def learn_terms(rows: list[tuple[int, int, list[str]]]) -> tuple[list[Term], frozenset[str]]:
    """Terms, and harmless words that only resemble one, from (key, label,
    different words) of labelled texts.

    A term stands in several toxic texts and few others.  Copies of a text count
    once: they share the long words of the smallest hashes, or all words if few are
    long.  A beginning is made as
    long as it can be without losing texts, and stands for all words that start
    with it; whole words stay beside it, as they are also found misspelled.
    """
    texts: dict[tuple[bool, tuple[int, ...]], set[str]] = {}
    for _, label, found in rows:
        clean = {STRIP.sub("", x).lower() for x in found}
        long = [x for x in clean if len(x) > 7]
        hashes = sorted(zlib.crc32(x.encode()) for x in (long if len(long) >= ALIKE else clean))
        copy = tuple(hashes[:ALIKE] if len(long) >= ALIKE else hashes)
        texts.setdefault((label == 1, copy), set()).update(clean)
    toxic_texts = [found for (label, _), found in texts.items() if label]
    clean_texts = [found for (label, _), found in texts.items() if not label]
    toxic = Counter(x for found in toxic_texts for x in {y for word in found for y in _spellings(word)})
    least = max(LEAST_DOCS, len(toxic_texts) // 200)
    toxic = Counter({x: n for x, n in toxic.items() if n >= least})
    words = Counter(word for found in clean_texts for word in found)
    named = {word: held for word in words if (held := [x for x in _spellings(word) if x in toxic])}
    clean = Counter(x for found in clean_texts for x in {y for word in found & named.keys() for y in named[word]})
    share = {x: n / (n + clean[x] + 1) for x, n in toxic.items()}
    good = {x for x, y in share.items() if y >= LEAST_SHARE}
    longer = {(text[:-1], True) for text, prefix in good if toxic[text, prefix] >= 0.9 * toxic[text[:-1], True]}
    beginnings = {text for text, prefix in good - longer if prefix}
    inside = lambda text: any(text[:n] in beginnings for n in PREFIX if n < len(text))
    terms = [Term(text, prefix, share[text, prefix]) for text, prefix in good - longer if not (prefix and inside(text))]
    terms = sorted(terms, key=lambda x: (-toxic[x.text, x.prefix], x))[:MAX_TERMS]
    lexicon, toxic_words = Lexicon(terms), Counter(word for found in toxic_texts for word in found)
    return terms, frozenset(x for x in words if toxic_words[x] < 3 * words[x] and lexicon.weight(x))


def fit_logistic(features: np.ndarray, labels: np.ndarray, rounds: int = 50, ridge: float = 0.01) -> np.ndarray:
    """Intercept and weights, by Newton steps."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + ridge * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
    return weights


def fit_rows(rows: list[tuple[int, int, str]]) -> Scorer:
    """A scorer from (key, label, text) of labelled texts.

    Two thirds of them give a first lexicon, on whose hits in the other third the
    logistic model is fitted; all of them give the final lexicon.  Without any row
    every text scores one half.
    """
    found = [(key, label, list(set(WORDS.findall(text or "")))) for key, label, text in rows]
    first = Scorer(*learn_terms([x for x in found if x[0] % 3]))
    held = [x for x in rows if x[0] % 3 == 0]
    model = fit_logistic(np.array([first.features(text) for _, _, text in held]).reshape(-1, 3),
                         np.array([label for _, label, _ in held]))
    del first
    return Scorer(*learn_terms(found), model)


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Scorer:
    """Fit on at most ``rows`` labelled documents (doc_id, toxic), in one task."""
    chosen = labels.where("toxic is not null").select("doc_id", F.col("toxic").alias("label")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((x for batch in batches for x in zip(*(c.to_pylist() for c in batch.columns))), key=lambda x: x[:2])
        scorer = fit_rows(rows)
        yield pa.RecordBatch.from_pydict(
            {"learned": [pickle.dumps((list(map(tuple, scorer.terms)), scorer.harmless, scorer.model))]})

    learned = sample.repartition(1).mapInArrow(run, "learned binary").first()
    terms, harmless, model = pickle.loads(learned.learned) if learned else ([], frozenset(), np.zeros(4))
    return Scorer([Term(*x) for x in terms], harmless, model)


def scored(docs: DataFrame, scorer: Scorer, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) for every row; a null text counts as empty."""
    learned = scorer.terms, scorer.harmless, scorer.model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Scorer(*learned)
        for batch in batches:
            scores = [own.score(x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["key", "score"])

    kept = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return kept.mapInArrow(run, f"key {kept.schema['key'].dataType.simpleString()}, score double")


def fit_on_folder(spark: SparkSession, folder: str) -> Scorer:
    """Fit on the labelled documents of ``folder`` but for the held-out third."""
    return fit(table(spark, folder, "documents"), table(spark, folder, "labels").where(crc_bucket(F.col("doc_id"), 3) != 1))


def keep_clean(docs: DataFrame, scorer: Scorer, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, columns as they were, that score below ``threshold``."""
    learned = scorer.terms, scorer.harmless, scorer.model
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Scorer(*learned)
        for batch in batches:
            texts = batch.column(names.index(text)).to_pylist()
            yield batch.filter(pa.array([own.score(x) < threshold for x in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return scored(table(spark, folder, "documents"), fit_on_folder(spark, folder)).select(
        F.col("key").alias("doc_id"), (crc_bucket(F.col("key"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
