"""Toxicity scores: the automaton against edit distances, the model against held-out labels."""

import os

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmesh.llm import toxicity


def distance(a, b):
    """Edit distance with swaps of neighbouring letters."""
    rows = [[max(i, j) if not i * j else 0 for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            rows[i][j] = min(rows[i - 1][j] + 1, rows[i][j - 1] + 1, rows[i - 1][j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                rows[i][j] = min(rows[i][j], rows[i - 2][j - 2] + 1)
    return rows[-1][-1]


def match(word, terms):
    best = 0
    for term in terms:
        stem, whole = term.rstrip("\0"), term.endswith("\0")
        ends = [word] if whole else [word[:n] for n in range(len(word) + 1)]
        near = min(distance(stem, w) for w in ends)
        if near == 0:
            return 1
        if near == 1 and len(stem) >= toxicity.FUZZY_LETTERS:
            best = 2
    return best


letters = st.text("abc", min_size=1, max_size=9)


@settings(max_examples=400, deadline=None)
@given(st.lists(letters | letters.map(lambda t: t + "\0"), max_size=5), st.lists(letters, max_size=12))
def test_automaton_equals_edit_distance(terms, words):
    automaton = toxicity.LexiconAutomaton(terms)
    assert [automaton[w] for w in words] == [match(w, terms) for w in words]


def test_held_out_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = toxicity.document_toxicity(spark, base)
    labels = spark.read.parquet(f"{base}/labels.parquet").where("toxic in (0, 1)")
    rows = scored.join(labels, "doc_id").where("held_out").select("toxic", "predicted", "score").toPandas()
    caught = rows[rows.toxic == 1].predicted.mean()
    false = rows[rows.toxic == 0].predicted.mean()
    assert rows.score.between(0, 1).all() and caught > 0.75 and false < 0.03


def test_context_tells_quotation_from_abuse():
    automaton = toxicity.LexiconAutomaton(["wretched\0"])  # a stand-in for a toxic term
    thrown = dict(zip(toxicity.FEATURES, toxicity.context_features("You wretchd thing", automaton)))
    quoted = dict(zip(toxicity.FEATURES, toxicity.context_features('He called it "wretched" in print', automaton)))
    assert thrown["misspelled"] and thrown["addressed"] and not thrown["quoted"]
    assert quoted["terms"] and quoted["quoted"] and quoted["reported"] and not quoted["addressed"]


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(i, t, 9.0) for i, t in enumerate(["you gromblax fool", "a fine day", None, "", "gromblax " * 5000] * 8)], "doc_id long, text string, score double"
    )  # an invented insult
    labels = docs.select("doc_id", F.when(F.col("text").contains("gromblax"), 1).otherwise(0).alias("toxic"))
    model = toxicity.train(docs, labels)
    scores = model.score(pd.Series(["gromblax", "fine", None, ""])).tolist()
    assert scores[0] > 0.3 > max(scores[1:]) and scores[2] == scores[3]
    untaught = toxicity.train(docs, labels.limit(0))
    assert untaught.score(pd.Series(["gromblax"])).tolist() == pytest.approx([0.0], abs=0.01)
    assert docs.limit(0).select(model.score_column(F.col("text"))).count() == 0
