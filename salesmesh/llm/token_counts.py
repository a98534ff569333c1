"""Greedy word-piece lengths by a linear longest-match automaton.

A word is cut into the longest vocabulary pieces from the left.  The automaton
is the trie of all pieces with, for every node, a failure link and the number
of pieces given off on following it, so a word is read once, byte by byte, and
its pieces are counted without being built.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmesh.session import ship_package

VOCABULARY = "byte_bpe_50k.tiktoken"
#: Distinct words whose lengths a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a vocabulary file with one ``base64-piece rank`` per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class PieceCounter(dict):
    """Maps a word (UTF-8 bytes) to its number of pieces; words begin with a space.

    ``None`` marks words that hold a byte no piece covers.
    """

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        edges: dict[int, int] = {}  # node * 256 + byte -> node
        whole, parent, byte_of = {0: False}, [0], [0]
        for piece in pieces:
            node = 0
            for b in piece:
                if (key := node << 8 | b) not in edges:
                    edges[key] = len(parent)
                    parent.append(node)
                    byte_of.append(b)
                node = edges[key]
            whole[node] = bool(piece)
        self.edges, self.fail, self.popped = edges, [-1] * len(parent), [0] * len(parent)
        depth = [0] * len(parent)
        for node in range(1, len(parent)):
            depth[node] = depth[parent[node]] + 1
        for node in sorted(range(1, len(parent)), key=depth.__getitem__):
            if whole.get(node):  # the piece itself is the longest match
                self.fail[node], self.popped[node] = 0, 1
                continue
            # what the parent gives off, then further until the last byte fits
            at, count = self.fail[parent[node]], self.popped[parent[node]]
            while at >= 0 and (at << 8 | byte_of[node]) not in edges:
                count += self.popped[at]
                at = self.fail[at]
            if at >= 0:
                self.fail[node], self.popped[node] = edges[at << 8 | byte_of[node]], count

    def __missing__(self, word: bytes) -> int | None:
        edges, fail, popped = self.edges, self.fail, self.popped
        node = count = 0
        for b in b" " + word:
            while (to := edges.get(node << 8 | b)) is None:
                count += popped[node]
                node = fail[node]
                if node < 0:
                    break
            if to is None:
                count = None
                break
            node = to
        while count is not None and node:
            count += popped[node]
            node = fail[node]
            if node < 0:
                count = None
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = count
        return count


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Words and greedy pieces of every text: doc_id, n_words, n_tokens, n_unknown.

    Words are separated by white space.  A word with a byte outside the
    vocabulary counts as one unknown token.  NULL and empty texts have none;
    repeated rows are counted one by one.  ``vocabulary`` is a file the
    Spark application can read; its automaton (a few MB) is broadcast.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(read_pieces(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for batch in batches:
            words, tokens, unknown = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                pieces = [counter[w] for w in (text.as_py() or b"").split()]
                missing = pieces.count(None)
                words.append(len(pieces))
                tokens.append(missing + (sum(filter(None, pieces)) if missing else sum(pieces)))
                unknown.append(missing)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (words, tokens, unknown))],
                ["doc_id", "n_words", "n_tokens", "n_unknown"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(count, "doc_id long, n_words long, n_tokens long, n_unknown long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents with the vocabulary in the folder TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
