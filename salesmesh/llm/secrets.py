"""Secret scans: fixed patterns, and a conditional random field for what they miss.

The patterns find assignments to password-like names, cloud access ids and long
hexadecimal strings.  A linear-chain conditional random field then tags the
tokens around credential names, long mixed-case words and long words with
digits as secret begin, inside or outside, from their shape, their neighbours
and features of the whole text, and the best tag sequence is decoded by
Viterbi.  Any token may be tagged, also one of letters only; the learned
weights decide.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmesh.llm.secret_examples import example_lines
from salesmesh.session import ship_package

# name, separator and value of an assignment; the name in either case
ASSIGN = re.compile("(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
HEX = re.compile("[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "tagged")

# signs that end no word, a word with the signs in it, any other sign
_TOKEN = re.compile(r"[+/.@~-]++(?!\w)|[\w+/.@~-]*\w=*|[^\w\s]", re.A)
_PART = re.compile(r"[\w+/.@~=-]", re.A)
_REST = re.compile(r"[\w+/.@~=-]*", re.A)
_DIGIT = re.compile(r"[0-9][\w+/.@~=-]*", re.A)
_NAME = re.compile(r"pass|pwd|secret|token|key|auth|cred|bearer", re.I)
_SIGNS, _GIVEN = frozenset(":='\""), frozenset(":=")
_LINK = re.compile(r"https?:|www\.|@|//", re.I)
_LETTERS = re.compile(r"[A-Za-z+/_-]{16,}")
_MIXED = re.compile(r"[a-z][A-Z]")
#: Characters around a name or word that are tagged together with it.
AROUND = 48
OUTSIDE, BEGIN, INSIDE = range(3)
TRAINING_LINES = 2000


def base_spans(text: str) -> list[tuple[int, int, int, int]]:
    """Pattern matches as (start, kind, end, start of the value)."""
    spans = [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(spans)


def _long_with_digit(token: str) -> bool:
    return len(token) >= 8 and any("0" <= c <= "9" for c in token)


def _shape(token: str) -> list[str]:
    """Features of one token's own characters."""
    return _known_shape(token) if len(token) < 100 else _known_shape.__wrapped__(token)


@lru_cache(1 << 16)
def _known_shape(token: str) -> list[str]:
    if not (token[-1].isalnum() or token[-1] in "_=") or len(token) == 1 and not token.isalnum():
        return [f"sign {token[0]}"]
    lower, upper, digits = (any(a <= c <= b for c in token) for a, b in ("az", "AZ", "09"))
    kinds = f"{'a' * lower}{'A' * upper}{'0' * digits}"
    found = [f"kinds {kinds}", f"length {min(len(token) // 8, 5)} {kinds}"]
    if digits:
        turns = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:]))
        found += [f"turns {min(turns, 6)}", f"variety {min(len(set(token)) // 4, 5)}"]
    elif len(token) >= 8:
        turns = sum(a.isupper() != b.isupper() for a, b in zip(token[1:], token[2:]))
        found += [f"case turns {min(turns * 8 // len(token), 5)}", f"letters {min(len(token) // 4, 8)}"]
    if "." in token.strip("."):
        found.append("dotted")
    if _LINK.search(token):
        found.append("link")
    return found


def token_features(tokens: list[str], context: list[str]) -> list[list[str]]:
    """Features of every token: its shape, its neighbours and the ``context`` of the text."""
    shapes = [_shape(t) for t in tokens]
    named = ["name" if _NAME.search(t) and not _long_with_digit(t) else "" for t in tokens]
    rows = []
    for i, shape in enumerate(shapes):
        row = ["bias", *shape]
        for step in (-2, -1, 1):
            j = i + step
            row.append(f"{step} {shapes[j][0]}" if 0 <= j < len(tokens) else f"{step} edge")
        if any(named[max(0, i - 4) : i]):
            row.append("after a name")
        j = i - 1
        while j >= 0 and tokens[j] in _SIGNS:
            j -= 1
        if j >= 0 and named[j] and tokens[i] not in _SIGNS:
            row.append(f"{'given' if _GIVEN.intersection(tokens[j + 1 : i]) else 'next'} to a name {shape[0]} {min(len(tokens[i]) // 4, 6)}")
        if any(_LINK.search(t) for t in tokens[max(0, i - 4) : i]):
            row.append("in a link")
        rows.append(row + [f"{c} {_long_with_digit(tokens[i])}" for c in context])
    return rows


def text_context(text: str) -> list[str]:
    """Features of a whole text: whether it reads like settings or code."""
    signs = text.count("=") + text.count("{") + text.count(";")
    return [f"signs {min(3, int(200 * signs / (len(text) + 200)))}"]


class SecretTagger:
    """A linear-chain conditional random field over the tags outside, begin and inside."""

    def __init__(self, lines: list[tuple[str, list[tuple[int, int]]]], rounds: int = 80):
        self.index: dict[str, int] = {}
        chains, tags = [], []
        for text, spans in lines:
            found = list(_TOKEN.finditer(text))
            rows = token_features([m[0] for m in found], text_context(text))
            chains.append([[self.index.setdefault(f, len(self.index)) for f in row] for row in rows])
            tag = [OUTSIDE] * len(found)
            for start, end in spans:
                inside = [i for i, m in enumerate(found) if m.start() < end and m.end() > start]
                for n, i in enumerate(inside):
                    tag[i] = INSIDE if n else BEGIN
            tags.append(tag)
        self.weights = np.zeros((len(self.index), 3))
        self.moves = np.zeros((3, 3))
        self.moves[OUTSIDE, INSIDE] = -1e4  # a secret starts with its beginning
        self._fit(chains, tags, rounds)

    def _fit(self, chains: list, tags: list, rounds: int) -> None:
        """Maximise the likelihood of the tags by gradient steps (Adam) with forward-backward sums."""
        longest, count = max(map(len, chains)), len(chains)
        where = [(n, t, f) for n, chain in enumerate(chains) for t, row in enumerate(chain) for f in row]
        n, t, f = np.array(where).T
        tokens = np.flatnonzero(np.diff(n * longest + t, prepend=-1))  # where each token's features begin
        real = np.arange(longest) < np.array([len(c) for c in chains])[:, None]
        gold = np.zeros((count, longest, 3))
        steps = np.zeros((3, 3))
        for i, tag in enumerate(tags):
            gold[i, np.arange(len(tag)), tag] = 1
            np.add.at(steps, (tag[:-1], tag[1:]), 1)
        size = self.weights.size
        mean, spread = np.zeros(size + 9), np.zeros(size + 9)
        for turn in range(1, rounds + 1):
            scores = np.zeros((count, longest, 3))
            scores[n[tokens], t[tokens]] = np.add.reduceat(self.weights[f], tokens)
            scores = np.exp(scores - scores.max(axis=2, keepdims=True))
            scores[~real] = 1 / 3
            move = np.exp(self.moves)
            ahead, back = np.empty_like(scores), np.ones_like(scores)
            ahead[:, 0] = scores[:, 0] * move[OUTSIDE]
            ahead[:, 0] /= ahead[:, 0].sum(axis=1, keepdims=True)
            for k in range(1, longest):
                ahead[:, k] = (ahead[:, k - 1] @ move) * scores[:, k]
                ahead[:, k] /= ahead[:, k].sum(axis=1, keepdims=True)
            pairs = np.zeros((3, 3))
            for k in range(longest - 2, -1, -1):
                coming = scores[:, k + 1] * back[:, k + 1] * real[:, k + 1, None]
                both = ahead[:, k, :, None] * move * coming[:, None, :]
                total = both.sum(axis=(1, 2), keepdims=True)
                pairs += np.where(total > 0, both / np.where(total > 0, total, 1), 0).sum(axis=0)
                after = coming @ move.T
                norm = after.sum(axis=1, keepdims=True)
                back[:, k] = np.where(norm > 0, after / np.where(norm > 0, norm, 1), 1)
            belief = ahead * back
            belief /= belief.sum(axis=2, keepdims=True)
            off = (gold - belief)[n, t]
            slope = np.column_stack([np.bincount(f, off[:, tag], len(self.weights)) for tag in range(3)])
            grad = np.concatenate([(slope - 0.1 * self.weights).ravel(), (steps - pairs - 0.1 * np.maximum(self.moves, -10)).ravel()])
            mean, spread = 0.9 * mean + 0.1 * grad, 0.99 * spread + 0.01 * grad**2
            step = 0.15 * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-6)
            self.weights += step[:size].reshape(-1, 3)
            self.moves += step[size:].reshape(3, 3)
            self.moves[OUTSIDE, INSIDE] = -1e4

    def decode(self, tokens: list[str], context: list[str]) -> list[int]:
        """The likeliest tags (Viterbi)."""
        best, came = np.array([0.0, -1e9, -1e9]), []
        for i, row in enumerate(token_features(tokens, context)):
            score = self.weights[[self.index[f] for f in row if f in self.index]].sum(axis=0)
            through = best[:, None] + self.moves
            came.append(through.argmax(axis=0))
            best = through.max(axis=0) + score
        tags = [int(best.argmax())]
        for step in reversed(came[1:]):
            tags.append(int(step[tags[-1]]))
        return tags[::-1] if tokens else []

    def spans(self, text: str) -> list[tuple[int, int]]:
        """The (start, end) of the secrets tagged in a whole text."""
        hints = [(m.start(), m.end() + AROUND) for m in _NAME.finditer(text)]  # secrets follow their names
        hints += [(m.start() - AROUND, m.end() + AROUND) for m in _LETTERS.finditer(text) if _MIXED.search(m[0])]
        for m in _DIGIT.finditer(text):
            lo = m.start()
            while lo and m.end() - lo < 8 and _PART.match(text, lo - 1):
                lo -= 1
            if m.end() - lo >= 8:
                hints.append((m.start() - AROUND, m.end() + AROUND))
        regions: list[list[int]] = []
        for lo, hi in sorted(hints):
            if regions and lo <= regions[-1][1]:
                regions[-1][1] = max(hi, regions[-1][1])
            else:
                regions.append([max(0, lo), hi])
        found, context, done = [], None, 0
        for lo, hi in regions:
            if hi <= done:
                continue
            lo = max(lo, done)
            while lo > done and _PART.match(text, lo - 1):  # begin with a whole word
                lo -= 1
            hi = done = _REST.match(text, min(hi, len(text))).end()  # and end with one
            tokens = list(_TOKEN.finditer(text, lo, hi))
            context = context or text_context(text)
            tags = self.decode([m[0] for m in tokens], context)
            for m, tag in zip(tokens, tags):
                if tag == BEGIN:
                    found.append((m.start(), m.end()))
                elif tag == INSIDE and found:
                    found[-1] = (found[-1][0], m.end())
        return found


@cache
def trained_tagger() -> SecretTagger:
    """The tagger learned from the made-up example lines; the same in every process."""
    return SecretTagger(example_lines(TRAINING_LINES, seed=1))


def secret_spans(text: str | None, tagger: SecretTagger) -> list[tuple[int, int, int, int]]:
    """All secrets of a text as (start, kind, end, start of the value); tagged ones only where no pattern matched."""
    base = base_spans(text or "")
    extra = [(s, 3, e, s) for s, e in tagger.spans(text or "") if not any(s < b[2] and b[0] < e for b in base)]
    return sorted(base + extra)


def _listed(spans: list[tuple[int, int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every text: doc_id, n_assign, n_access, n_hex, n_tagged, base_sha256 and spans.

    ``spans`` lists ``kind:start:end`` (characters, end exclusive) by start;
    ``base_sha256`` digests the same list without the tagged ones.  NULL and
    empty texts have no secrets; repeated rows are scanned one by one.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(trained_tagger())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, lists = [], [], []
            for text in batch.column(1):
                spans = secret_spans(text.as_py(), shared.value)
                kinds = [s[1] for s in spans]
                counts.append([kinds.count(k) for k in range(4)])
                digests.append(hashlib.sha256(_listed([s for s in spans if s[1] < 3]).encode()).hexdigest())
                lists.append(_listed(spans))
            numbers = [pa.array([c[k] for c in counts], pa.int64()) for k in range(4)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *numbers, pa.array(digests, pa.string()), pa.array(lists, pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "n_tagged", "base_sha256", "spans"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(scan, "doc_id long, n_assign long, n_access long, n_hex long, n_tagged long, base_sha256 string, spans string")


def without_secrets(spark: SparkSession, text: Column, mask: str = "[removed]") -> Column:
    """``text`` with every secret value replaced by ``mask``; names before values stay, and so do NULL texts."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(trained_tagger())

    def masked(old: str) -> str | None:
        """The text without its secrets, None if it has none."""
        parts, at = [], 0
        for start, end in sorted((s[3], s[2]) for s in secret_spans(old, shared.value)):
            if start >= at:
                parts += [old[at:start], mask]
            at = max(at, end)
        return "".join(parts) + old[at:] if parts else None

    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:  # only changed texts are held a second time
            new = [masked(t.as_py() or "") for t in texts]
            changed = pa.array([n is not None for n in new])
            yield pc.replace_with_mask(texts, changed, pa.array([n for n in new if n is not None], texts.type))

    clean.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(clean, "string")(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
