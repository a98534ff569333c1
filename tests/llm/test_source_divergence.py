"""Source divergence against plain counting, and the skyband against its definition."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from salesmesh.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(rows, min_docs, k):
    docs, uses = defaultdict(Counter), defaultdict(Counter)
    sources = defaultdict(set)
    for text, lang, source in ((t or "", g or "", s or "") for t, g, s in rows):
        terms = [t.translate(LOWER) for t in TERM.findall(text)]
        sources[lang].add(source)
        docs[lang].update(set(terms))
        uses[lang, source].update(terms)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        whole = sum((uses[lang, s] for s in names), Counter())

        def table(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        p, q = {s: table(uses[lang, s]) for s in names}, table(whole)
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in names:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in names if o != s]
            terms = [(-f(p[s][t], q[t]), t.encode()) for t in kept if uses[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:k])):
                out |= {(lang, s, part, i.decode(), -v, n) for n, (v, i) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_plain_counting(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = spark.read.parquet(f"{base}/documents.parquet").select("text", "lang", "source").collect()
    found = [tuple(r) for r in source_divergence.document_sources(spark, base).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows, 10, 10)


def test_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "COUNTED_TERMS", 3)
    rows = [("Ab ab ÄB äb x1y", "en", "a"), ("ab　c", "en", "b"), (None, "en", "c"), ("", None, None), ("ab", None, "b"), ("ab", "fr", "b")]
    rows += [("ab", "en", "a")] * 3 + [("z" * 100_000 + " 12 " * 1000, "en", "b")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int")
    for min_docs in (1, 2, 9):
        found = {tuple(r) for r in source_divergence.compare_sources(docs, min_docs, 2).collect()}
        assert found == brute_force(rows, min_docs, 2)
    assert source_divergence.compare_sources(docs.limit(0)).count() == 0


@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5), st.text(max_size=2)), unique_by=lambda r: r[2]), st.integers(1, 3))
def test_skyband_definition(rows, k):
    high, low = (np.array([r[i] for r in rows], dtype=np.int64) for i in (0, 1))
    beats = lambda a, b: a[0] >= b[0] and a[1] <= b[1] and a[2].encode() < b[2].encode()
    wanted = {i for i, r in enumerate(rows) if sum(beats(o, r) for o in rows) < k}
    for block in (1, 3, 512):
        assert set(source_divergence.skyband(high, low, [r[2] for r in rows], k, block).tolist()) == wanted


def test_exact_frequencies():
    counts, totals = [0, 7, 10**12, 5 * 10**14], [3, 10**6 + 1, 3 * 10**12 + 7, 8 * 10**15 + 1]
    found = source_divergence.frequency(np.array(counts), np.array(totals)).tolist()
    assert found == [1 + 10**9 * (c + 2) // t for c, t in zip(counts, totals)]
