"""The Jaccard join against comparing all pairs."""

import os
import random
import re

import pytest

import corpus_pipeline
from salesmesh.llm import shingle_join

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingles(text, length=3):
    w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[i : i + length]) for i in range(max(1, len(w) - length + 1))} if w else set()


def brute_force(docs, length=3, percent=90):
    sets = {i: shingles(t, length) for i, t in docs}
    holders, root = {}, {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in sorted(sets.items()):
        shared = {}
        for g in s:
            for j in holders.setdefault(g, []):
                shared[j] = shared.get(j, 0) + 1
            holders[g].append(i)
        for j, n in shared.items():
            if 100 * n >= percent * (len(s) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def result(df):
    rows = df.collect()
    assert len(rows) == len({r["doc_id"] for r in rows})
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_all_pairs(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()
    assert result(shingle_join.document_groups(spark, base)) == brute_force(docs)


@pytest.mark.parametrize("block, cluster", [(2000, 2_000_000), (15, 2_000_000), (15, 600)])
def test_many_copies_near_the_threshold(spark, monkeypatch, block, cluster):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    monkeypatch.setattr(shingle_join, "CLUSTER_SHINGLES", cluster)
    rng, docs = random.Random(5), []
    for family in range(6):
        text = [f"w{rng.randrange(400)}" for _ in range(rng.choice([40, 70, 130]))]
        for _ in range(40):
            copy = list(text)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(3 + 500 * (family % 2))}"
            docs.append(" ".join(copy[rng.randrange(3) :]))
    rng.shuffle(docs)
    rows = list(enumerate(docs))
    assert result(shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == brute_force(rows)


def test_copies_that_all_miss_the_threshold_narrowly(spark):
    """Every pair of a family passes the estimate and fails, but for one chain of links."""
    text = [f"w{i}" for i in range(200)]
    rows = []
    for n in range(60):
        copy = list(text)
        for k in range(4):  # 12 shingles of 198 differ from the text: any two copies are 88.5 % alike
            copy[10 + 40 * k + n % 20] = f"x{n}.{k}"
        rows.append((n, " ".join(copy)))
    rows += [(100, " ".join(text)), (101, rows[7][1] + " end")]
    found = result(shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found == brute_force(rows)


def test_very_long_text(spark):
    long = " ".join(f"w{i * i % 99991}" for i in range(300_000))
    rows = [(1, long), (2, long + " end"), (3, "w " * 200_000), (4, "w w w"), (5, "x" * 1_000_000)]
    assert result(shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == brute_force(rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one "), (6, "one two"), (7, "ONE\x0btwo"), (8, "one two three"), (9, "one two")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, component_id int")
    assert result(shingle_join.near_duplicates(docs)) == brute_force(rows)
    assert shingle_join.near_duplicates(docs.limit(0)).count() == 0
    assert shingle_join.near_duplicates(docs.where("doc_id < 3")).count() == 2


@pytest.mark.parametrize("length, percent", [(5, 80), (2, 60), (3, 100)])
def test_other_shingles_and_percentages(spark, length, percent):
    rng, docs = random.Random(7), []
    for _ in range(8):
        text = [f"w{rng.randrange(300)}" for _ in range(rng.choice([30, 60, 120]))]
        for _ in range(12):
            copy = text + [f"y{rng.randrange(900)}" for _ in range(rng.randrange(len(text) // 3))]
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(500)}"
            docs.append(" ".join(copy))
    rows = [*enumerate(docs), (1000, "one two three four"), (1001, "One two three four"), (1002, "one two three")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(shingle_join.near_duplicates(frame, length, percent)) == brute_force(rows, length, percent)


def test_pipeline_drops_a_copy_with_more_text(spark):
    text = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(text)), (2, " ".join(text + [f"more{i}" for i in range(15)])), (3, " ".join(text[:50]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}
