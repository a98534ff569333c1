"""Mixing plans against targets filled step by step."""

import os
import re

import pytest

from salesmesh.llm import mixing

WORD = re.compile("[^\x20\x09-\x0d]+")


def filled(sizes, weights=(5, 2, 1), budget=1.5, most=2.0):
    """Share out by weight, stop full sources, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[n % len(weights)] for n, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(sizes, 0.0), budget * sum(sizes.values()), set(sizes)
    while open_ and left > 1e-9:
        unit = left / sum(weight[s] for s in open_)
        for s in open_:
            target[s] += unit * weight[s]
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in open_)
        full = {s for s in open_ if target[s] >= most * sizes[s]}
        for s in full:
            target[s] = most * sizes[s]
        open_ -= full
    return target


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_sources_meet_their_targets(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    rows = mixing.mixed_words(spark, base).collect()
    assert len(rows) == len(docs)
    sizes, taken = {}, {}
    for r in rows:
        doc = docs[r["doc_id"]]
        assert r["size"] == len(WORD.findall(doc["text"] or "")) and r["taken"] in (0, r["size"], 2 * r["size"])
        sizes[doc["source"]] = sizes.get(doc["source"], 0) + r["size"]
        taken[doc["source"]] = taken.get(doc["source"], 0) + r["taken"]
    targets = filled(sizes)
    for r in rows:
        source = docs[r["doc_id"]]["source"]
        assert r["source_size"] == sizes[source] and r["target"] == pytest.approx(targets[source])
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.05)
    assert sorted(rows) == sorted(mixing.mixed_words(spark, base).collect())


def test_copies_of_documents(spark):
    rows = [(1, "a b", "x", 7), (2, None, None, 7), (3, "", "y", 7), (4, "c d e", "y", 7), (4, "c d e", "y", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    plan = {(r["doc_id"], r["size"]): r["copies"] for r in mixing.mixing_plan(docs, budget=2.0).collect()}
    assert plan == {(1, 2): 2, (2, 0): 0, (3, 0): 2, (4, 3): 2}
    mixed = mixing.mix_documents(docs, budget=2.0)
    assert mixed.columns == [*docs.columns, "copy"]
    assert sorted(r["doc_id"] for r in mixed.collect()) == [1, 1, 3, 3, 4, 4, 4, 4]
    assert mixing.mix_documents(docs.limit(0)).count() == 0
    assert mixing.mix_documents(docs.where("doc_id = 2")).count() == 0
