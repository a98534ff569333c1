"""Toxicity scores from misspelling-tolerant lexicon matches in context.

A lexicon of word stems is learned from labelled documents.  Levenshtein
automata of its terms are run as one: their intersection with the trie of the
lexicon is determinised step by step as words arrive, so a word costs one
lookup per letter and most words leave the trie after a few.  Each match is
weighed by its context window, which tells a quoted or reported term from
one thrown at somebody, and a logistic model turns the sums into a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from salesmesh.llm.storage import small_enough, stored
from salesmesh.session import ship_package

THRESHOLD = 0.3
#: Labelled documents that the lexicon and the model are learned from, at most.
TRAINING_DOCUMENTS = 10_000
#: Lexicon terms, at most.
LEXICON_TERMS = 500
#: Terms of this many letters are also found with one letter wrong, missing, added or swapped.
FUZZY_LETTERS = 6
#: Letters before and after a match that are read as its context.
CONTEXT = 60

_TOKEN = re.compile(r"\w+")
_QUOTES = re.compile("[\"“”„«»‟]")
_ADDRESS = re.compile(r"\b(?:you|your|u|ur|du|dein|ihr|tu|toi|vous|tú|usted|eres)\b")
_REPORT = re.compile(r"\b(?:said|says|called|word|term|quote|wrote|sagte|wort|dit|mot|dijo|palabra)\b")
_END = "\0"


class LexiconAutomaton(dict):
    """Maps a lower-case word to 0 (no match), 1 (a term) or 2 (a misspelled term).

    A term ending in ``_END`` must fill the word; others match at its start.
    """

    REMEMBERED = 500_000

    def __init__(self, terms: list[str]):
        super().__init__()
        self.nodes: list[dict[str, int]] = [{}]
        self.length: dict[int, int] = {}  # accepting node -> letters of its term
        for term in terms:
            node = 0
            for c in term:
                node = self.nodes[node].setdefault(c, len(self.nodes))
                if node == len(self.nodes):
                    self.nodes.append({})
            self.length[node] = len(term.rstrip(_END))
        self.steps: dict[tuple[int, str], int] = {}
        self.states: list[frozenset] = []
        self.verdict: list[int] = []
        self.numbers: dict[frozenset, int] = {}
        self.start = self._number(self._skips({(0, 0, "")}))

    def _skips(self, places: set) -> set:
        """Add the places reached when the word lacks a letter of the term."""
        more = {(to, 1, "") for node, errors, owed in places if not errors and not owed for to in self.nodes[node].values()}
        return places | more

    def _number(self, places: set) -> int:
        key = frozenset(places)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            ends = [errors for node, errors, owed in key if not owed and self.length.get(node, 0) >= (FUZZY_LETTERS if errors else 1)]
            self.verdict.append(1 if 0 in ends else 2 if ends else 0)
        return self.numbers[key]

    def _step(self, state: int, c: str) -> int:
        """The places (trie node, errors, swapped letter still owed) after one more letter."""
        after = set()
        for node, errors, owed in self.states[state]:
            if owed:
                if c == owed:
                    after.add((node, 1, ""))
                continue
            if c in self.nodes[node]:
                after.add((self.nodes[node][c], errors, ""))
            if not errors and c != _END:
                after.add((node, 1, ""))  # a letter too many
                for letter, to in self.nodes[node].items():
                    if letter != _END:
                        after.add((to, 1, ""))  # a wrong letter
                    if letter != c and c in self.nodes[to]:
                        after.add((self.nodes[to][c], 1, letter))  # two letters swapped
        return self._number(self._skips(after))

    def __missing__(self, word: str) -> int:
        state, best = self.start, 0
        for c in word + _END:
            key = (state, c)
            if (to := self.steps.get(key)) is None:
                to = self.steps[key] = self._step(state, c)
            state = to
            if found := self.verdict[state]:
                best = found
                if found == 1:
                    break
            elif not self.states[state]:
                break
        if len(self) >= self.REMEMBERED:
            self.clear()
        self[word] = best
        return best


FEATURES = ("terms", "misspelled", "addressed", "quoted", "reported", "share")


def context_features(text: str | None, automaton: LexiconAutomaton) -> list[float]:
    """Sums over the matches of a text (see ``FEATURES``); all 0 without a match."""
    lowered = (text or "").lower()
    words = _TOKEN.findall(lowered)
    if not any(map(automaton.__getitem__, words)):
        return [0.0] * len(FEATURES)
    exact = fuzzy = addressed = quoted = reported = 0
    for m in _TOKEN.finditer(lowered):
        if kind := automaton[m[0]]:
            before = lowered[max(0, m.start() - CONTEXT) : m.start()]
            after = lowered[m.end() : m.end() + CONTEXT]
            exact, fuzzy = exact + (kind == 1), fuzzy + (kind == 2)
            inside = len(_QUOTES.findall(before)) % 2 == 1 and _QUOTES.search(after)
            quoted += bool(inside)
            reported += bool(_REPORT.search(before))
            addressed += not inside and bool(_ADDRESS.search(before[-CONTEXT // 2 :] + " " + after[: CONTEXT // 2]))
    return [*map(math.log1p, (exact, fuzzy, addressed, quoted, reported)), math.sqrt((exact + fuzzy) / len(words))]


@dataclass
class ToxicityModel:
    """Lexicon terms, and weights of the bias and of ``FEATURES``."""

    terms: list[str]
    weights: list[float]
    _automaton: LexiconAutomaton | None = field(default=None, repr=False)

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        if self._automaton is None:
            self._automaton = LexiconAutomaton(self.terms)
        rows = np.array([context_features(t, self._automaton) for t in texts]).reshape(-1, len(FEATURES))
        return 1 / (1 + np.exp(-(self.weights[0] + rows @ np.array(self.weights[1:]))))

    def score_column(self, text: Column) -> Column:
        """The score as a column expression, from 0 to 1; NULL and empty texts have one too."""
        plain = ToxicityModel(self.terms, self.weights)

        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:  # one text at a time as a Python string
                yield pa.array(plain.score(t.as_py() for t in texts))

        scores.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
        return F.arrow_udf(scores, DoubleType())(text)


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """Words and word stems that mark toxic documents, from columns text and toxic."""
    spaced = F.trim(F.regexp_replace(F.lower("text"), "[^\\p{L}\\p{N}_]+", " "))
    stems = F.flatten(
        F.transform(
            F.array_distinct(F.split(spaced, " ")),
            lambda w: F.concat(F.array(F.concat(w, F.lit(_END))), F.transform(F.filter(F.sequence(F.lit(4), F.lit(8)), lambda n: n <= F.length(w)), lambda n: F.substring(w, F.lit(1), n))),
        )
    )
    counts = (
        labelled.select("toxic", F.explode(F.array_distinct(stems)).alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all"))
    )
    toxic_docs = labelled.where("toxic = 1").count()
    telling = counts.where((F.col("toxic") >= max(4, toxic_docs / 100)) & (F.col("toxic") >= 0.8 * F.col("all")) & (F.length("term") > 1))
    found = {r["term"]: r["toxic"] for r in telling.orderBy(F.desc("toxic"), "term").limit(20 * LEXICON_TERMS).collect()}
    # a stem is as long as it can be without losing documents; what it covers is not listed again
    chosen: list[str] = []
    for term in sorted(found, key=lambda t: (len(t), t)):
        longer = [t for t in found if len(t) == len(term) + 1 and t.startswith(term)]
        if not any(found[t] >= 0.9 * found[term] for t in longer) and not any(term.startswith(c) for c in chosen):
            chosen.append(term)
    return sorted(chosen, key=lambda t: (-found[t], t))[:LEXICON_TERMS]


def fit_weights(rows: np.ndarray, labels: np.ndarray, rounds: int = 30) -> list[float]:
    """Ridge logistic regression by Newton's method; ``rows`` have no bias column."""
    x = np.column_stack([np.ones(len(rows)), rows])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ w))
        curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 0.1 * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (labels - p) - 0.1 * w)
    return w.tolist()


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn lexicon and weights from at most ``limit`` labelled documents, picked by a hash of their id.

    ``labels`` has doc_id and toxic (other values than 0 and 1 are left out).
    Without labelled documents every text scores low.
    """
    ship_package(docs.sparkSession)
    picked = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = stored(picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit), "toxicity-labels")
    sample = stored(docs.select("doc_id", "text").join(small_enough(picked), "doc_id").repartition(8, "doc_id"), "toxicity-sample")
    terms = learn_lexicon(sample)

    def features(texts: pa.Array) -> pa.Array:
        automaton = LexiconAutomaton(terms)
        return pa.array([context_features(t.as_py(), automaton) for t in texts], pa.list_(pa.float64()))

    features.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    rows = sample.select("toxic", F.arrow_udf(features, ArrayType(DoubleType()))("text").alias("x")).collect()
    if not rows:
        return ToxicityModel([], [-5.0] + [0.0] * len(FEATURES))
    return ToxicityModel(terms, fit_weights(np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows], dtype=float)))


def held_out() -> Column:
    """The quarter of the documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score_column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
