"""SimHash groups against comparing all fingerprints."""

import os
import random
import re

import pytest
from xxhash import xxh64

from salesmesh.llm import simhash

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_fingerprint(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(prints, bits):
    """Root of every fingerprint, comparing each with each."""
    values = sorted(set(prints))
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for n, v in enumerate(values):
        for w in values[:n]:
            if (v ^ w).bit_count() <= bits:
                root[find(v)] = find(w)
    return {v: find(v) for v in values}


def brute_force(rows, bits=3):
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    roots = grouped([p for _, p in prints], bits)
    first = {}
    for i, p in prints:
        first[roots[p]] = min(i, first.get(roots[p], i))
    return sorted((i, f"{p:016x}", first[roots[p]]) for i, p in prints)


def result(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_all_pairs(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()
    assert result(simhash.document_fingerprints(spark, base)) == brute_force(rows)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SLICE", 5)
    rng = random.Random(3)
    long = " ".join(rng.choice("abcdefg") * rng.randrange(1, 4) for _ in range(5000))
    rows = [(9, None), (3, ""), (4, " \t\n"), (5, "One"), (6, "one "), (7, "one Two"), (8, "ONE\x0btwo"), (8, "Ä b c d"), (10, long), (11, long + " x")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, bits int")
    assert result(simhash.similar_fingerprints(docs)) == brute_force(rows)
    assert simhash.similar_fingerprints(docs.limit(0)).count() == 0


@pytest.mark.parametrize("group", [simhash.GROUP, 4])
def test_links_connect_all_close_fingerprints(spark, group):
    """Families around random centres, so that many fingerprints share most blocks."""
    rng, values = random.Random(8), set()
    for _ in range(30):
        centre = rng.getrandbits(64)
        for _ in range(25):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "bits long")
    for bits in (1, 3):
        links = [(r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in simhash.close_pairs(prints, bits, group).collect()]
        assert all((a ^ b).bit_count() <= bits for a, b in links)
        root = {v: v for v in values}
        for a, b in links:
            old, new = root[a], root[b]
            root = {v: new if r == old else r for v, r in root.items()}
        wanted = grouped(values, bits)
        assert len({(root[v], wanted[v]) for v in values}) == len(set(wanted.values())) == len(set(root.values()))
