"""Repeated passages against counting every window."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest

from salesmesh.llm import repeated_passages
from salesmesh.llm.fm_index import FMIndex

WORD = re.compile("[^\x20\x09-\x0d]+")


def brute_force(docs):
    texts = [(i, WORD.findall(t or "")) for i, t in docs]
    counts = Counter(tuple(w[s : s + 35]) for _, w in texts for s in range(len(w) - 34))
    out = []
    for i, w in texts:
        cut = set()
        for s in range(len(w) - 34):
            if counts[tuple(w[s : s + 35])] > 1:
                cut |= set(range(s, s + 35))
        kept = " ".join(x for k, x in enumerate(w) if k not in cut)
        out.append((i, len(w), len(cut), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("folder, crowd", [("odd", 5000), ("sf0.01", 5000), ("odd", 1)])
def test_matches_counting(spark, monkeypatch, folder, crowd):
    monkeypatch.setattr(repeated_passages, "PASSAGES", crowd)
    monkeypatch.setattr(repeated_passages, "SHARD_RUNS", 20_000)
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()
    expected = brute_force(docs)
    assert any(r[2] for r in expected)
    assert sorted(tuple(r) for r in repeated_passages.unrepeated_documents(spark, base).collect()) == expected


def test_odd_rows(spark):
    words = [f"w{k}" for k in range(80)]
    texts = [None, "", "the " * 34, "the " * 90, " ".join(words), "x " + "\t".join(words[10:45]) + " y", " ".join(words[46:80]), "A " + " ".join(words[50:])]
    rows = [*enumerate(texts), (4, " ".join(words[:40])), (9, "q r s " * 20), (9, "q r s " * 20)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_words int")
    cleaned = repeated_passages.without_repeated_passages(docs).collect()
    found = sorted((r["doc_id"], r["n_words"], r["n_removed"], hashlib.sha256(r["kept"].encode()).hexdigest()) for r in cleaned)
    assert found == brute_force(rows)
    assert repeated_passages.without_repeated_passages(docs.limit(0)).count() == 0


def test_a_widely_shared_text_is_indexed_once(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PASSAGES", 10)
    shared = " ".join(f"s{k}" for k in range(60))
    rows = [(i, " ".join([*(f"a{i}x{k}" for k in range(20)), shared, *(f"b{i}x{k}" for k in range(20))])) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    searched, map_in_arrow = [], type(docs).mapInArrow

    def watched(self, func, *args, **kwargs):
        if func.__name__.startswith("_search"):
            searched.append(self)
        return map_in_arrow(self, func, *args, **kwargs)

    monkeypatch.setattr(type(docs), "mapInArrow", watched)
    cleaned = repeated_passages.without_repeated_passages(docs).collect()
    found = sorted((r["doc_id"], r["n_words"], r["n_removed"], hashlib.sha256(r["kept"].encode()).hexdigest()) for r in cleaned)
    assert found == brute_force(rows)
    assert searched and all(df.groupBy("runs").count().where("count > 1").isEmpty() for df in searched)


def test_index_counts_patterns():
    rng = np.random.default_rng(1)
    for top in (2, 5, 300):
        text = np.append(rng.integers(1, top, 700), 0)
        windows = np.lib.stride_tricks.sliding_window_view(text, 4)
        patterns = np.concatenate([windows[:-1], rng.integers(1, top, (50, 4))])
        patterns = patterns[patterns.max(axis=1) <= text.max()]
        expected = [(windows == p).all(axis=1).sum() for p in patterns]
        assert FMIndex(text, 4).occurrences(patterns).tolist() == expected
