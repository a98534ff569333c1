"""The longest-match automaton against cutting words piece by piece."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from salesmesh.llm import token_counts


def greedy(word, pieces):
    rest, count = b" " + word, 0
    while rest:
        n = next((n for n in range(len(rest), 0, -1) if rest[:n] in pieces), 0)
        if not n:
            return None
        rest, count = rest[n:], count + 1
    return count


short = st.text("abc", min_size=1, max_size=6).map(str.encode)


@settings(max_examples=300, deadline=None)
@given(st.sets(short | short.map(lambda p: b" " + p), max_size=12), st.lists(short, max_size=20), st.booleans())
def test_counts_equal_greedy_cutting(pieces, words, closed):
    if closed:
        pieces = pieces | {b"a", b"b", b"c", b" "}
    counter = token_counts.PieceCounter(sorted(pieces))
    assert [counter[w] for w in words] == [greedy(w, pieces) for w in words]


def test_whole_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    pieces = set(token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)))
    known = {}
    rows = {r["doc_id"]: r for r in token_counts.document_token_counts(spark, base).collect()}
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()
    assert len(rows) == len(docs)
    for doc, text in docs:
        words = (text or "").encode().split()
        for w in set(words) - known.keys():
            known[w] = greedy(w, pieces)
        assert tuple(rows[doc])[1:] == (len(words), sum(known[w] for w in words), 0)


def test_odd_rows(spark, tmp_path):
    vocabulary = tmp_path / "pieces"
    vocabulary.write_bytes(b"IGE= 0\nYg== 1\n")  # " a" and "b"
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "ab abb\tx", 5), (3, "ab abb\tx", 5)], "doc_id long, text string, n_words int")
    counted = sorted(tuple(r) for r in token_counts.token_counts(docs, str(vocabulary)).collect())
    assert counted == [(1, 0, 0, 0), (2, 0, 0, 0), (3, 3, 6, 1), (3, 3, 6, 1)]
    assert token_counts.token_counts(docs.limit(0), str(vocabulary)).count() == 0
