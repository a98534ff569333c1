"""Benchmark decontamination against a plain scan of every window."""

import hashlib
import os
import re

import pytest

from salesmesh.llm import decontamination

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items):
    windows = {}
    for item, text in items:
        w = words_of(text)
        for at in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[at : at + 13]), set()).add(str(item))
    lengths = {len(g) for g in windows}
    out = {}
    for doc, text in docs:
        w, hit, found = words_of(text), set(), set()
        for n in lengths:
            for at in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[at : at + n])):
                    hit |= set(range(at, at + n))
                    found |= ids
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc] = (len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w))
    return out


def result(df):
    rows = df.collect()
    assert len(rows) == len({r["doc_id"] for r in rows})
    return {r["doc_id"]: tuple(r)[1:] for r in rows}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_matches_a_plain_scan(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{base}/benchmark.parquet").select("item_id", "text").collect()
    expected = brute_force(docs, items)
    assert any(v[1] for v in expected.values())
    assert result(decontamination.contaminated_documents(spark, base)) == expected


# Invented words; item 7 is shorter than a window, item 8 has exactly seven words.
ITEM = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
ITEMS = [(1, ITEM), (2, ITEM.replace("one ", "uno ")), (7, "Red, blue!"), (8, "a b c d e f g"), (9, None), (10, "...")]
DOCS = [
    (1, ITEM.upper().replace(" ", "--")),
    (2, "x y " + ITEM + " z"),
    (3, "x " * 300 + ITEM),
    (4, "red blue red blue"),
    (5, None),
    (6, ""),
    (7, "?! .,"),
    (8, "q a b c d e f g q"),
    (9, "one two three four five six seven eight nine ten eleven twelve other"),
    (10, "Élan é " + ITEM),
]


@pytest.fixture
def small(spark):
    return (
        spark.createDataFrame([(*d, "x") for d in DOCS], "doc_id long, text string, n_words string"),
        spark.createDataFrame(ITEMS, "item_id long, text string"),
    )


def test_odd_rows(small):
    hits = {r["doc_id"]: (r["n_words"], r["n_hit"], len(r["items"])) for r in decontamination.benchmark_hits(*small).collect()}
    assert hits == {k: v[:3] for k, v in brute_force(DOCS, ITEMS).items()}


def test_removal(small):
    docs, items = small
    kept = decontamination.decontaminate(docs, items)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {3, 5, 6, 7, 9}
    cut = {r["doc_id"]: r["text"] for r in decontamination.decontaminate(docs, items, remove="spans").collect()}
    assert cut[1] == "" and cut[2] == "x y z" and cut[4] == "" and cut[5] is None and cut[7] == "?! .,"
    assert cut[8] == "q q" and cut[9] == DOCS[8][1] and cut[10] == "Élan é "


def test_empty_tables(small):
    docs, items = small
    assert decontamination.benchmark_hits(docs.limit(0), items).count() == 0
    clean = decontamination.benchmark_hits(docs, items.limit(0)).collect()
    assert len(clean) == len(DOCS) and not any(r["n_hit"] for r in clean)
