"""Near-duplicate texts by SimHash fingerprints.

A fingerprint takes each bit by majority from the hashes of a text's word
shingles, so like texts get fingerprints that differ in few bits.  To find them,
fingerprints are cut into blocks.  Two that differ in at most ``bits`` bits agree
in all but ``bits`` of the blocks, so every choice of so many blocks is a join
key, and only fingerprints that share a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salesmesh.llm.components import connected_components
from salesmesh.llm.storage import small_enough, stored
from salesmesh.session import ship_package

#: Seed of the shingle hashes.
SEED = 42
#: Shingles of a long text that are hashed at once.
SLICE = 1 << 16
#: Different fingerprints of one key that a task compares with each other.
GROUP = 8192


def fingerprint(text: str | None, length: int = 3) -> int:
    """The 64 bits that are set in over half of the XXH64 hashes of a text's shingles, repeats included.

    Words are separated by ASCII white space, with A-Z lower-cased.  A text of fewer than
    ``length`` words is one shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    count = max(1, len(words) - length + 1) if words else 0
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, SLICE):
        upto = min(at + SLICE, count)
        runs = [words[at + k : upto + k] for k in range(length)] if len(words) >= length else [[w] for w in words]
        hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, zip(*runs)), repeat(SEED)), dtype=np.uint64, count=upto - at)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def _fingerprints(length: int):
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), length) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return fingerprints


def block_masks(blocks: int, bits: int) -> list[int]:
    """Masks of every choice of all but ``bits`` of the 64 bits' ``blocks`` blocks, as signed numbers."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def blocks_for(count: int, bits: int) -> int:
    """So many blocks that ``count`` random fingerprints seldom share a key by chance."""
    blocks = bits + 1
    while 64 * (blocks - bits) // blocks < count.bit_length() and blocks < bits + 5:
        blocks += 1
    return blocks


def _links(bits: int):
    """Pairs within ``bits`` bits that connect each key's fingerprints; rows come sorted by key."""

    def joined(values: np.ndarray) -> list[tuple[int, int]]:
        parts, found = np.arange(len(values)), []
        for k in range(len(values) - 1):
            near = np.flatnonzero(np.bitwise_count(values[k + 1 :] ^ values[k]) <= bits) + k + 1
            for other in near[parts[near] != parts[k]].tolist():
                if parts[other] != parts[k]:
                    found.append((values[k], values[other]))
                    parts[parts == parts[other]] = parts[k]
        return found

    def links_of(table: pa.Table) -> pa.RecordBatch:
        mask, key, values = (table.column(c).to_numpy() for c in ("mask", "key", "bits"))
        values = values.view(np.uint64)  # of signed numbers numpy counts the absolute value's bits
        starts = np.flatnonzero(np.concatenate([[True], (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])]))
        sizes = np.diff(np.append(starts, len(key)))
        twos = starts[sizes == 2]
        twos = twos[np.bitwise_count(values[twos] ^ values[twos + 1]) <= bits]
        pairs = [np.column_stack([values[twos], values[twos + 1]])]
        for lo, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            pairs.append(np.array(joined(values[lo : lo + size]), dtype=np.uint64).reshape(-1, 2))
        a, b = np.concatenate(pairs).view(np.int64).T
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([*waiting, batch])
            mask, key = table.column("mask").to_numpy(), table.column("key").to_numpy()
            done = int(np.argmax((mask == mask[-1]) & (key == key[-1])))  # the last key may go on in the next batch
            if done:
                yield links_of(table.slice(0, done))
            waiting = table.slice(done).combine_chunks().to_batches()
        if waiting:
            yield links_of(pa.Table.from_batches(waiting))

    return links


def close_pairs(prints: DataFrame, bits: int = 3, group: int = GROUP) -> DataFrame:
    """Links (a, b) between fingerprints of at most ``bits`` different bits, enough to connect all that are close.

    ``prints`` has each fingerprint once, as the number ``bits``.  Keys that more
    than ``group`` fingerprints share are left to a second pass over those
    fingerprints alone.  It cuts them into blocks of four bits, so that a key has
    at most ``2 ** (4 * bits)`` fingerprints, however alike they are.
    """
    links, blocks = None, blocks_for(prints.count(), bits)
    while True:
        last = blocks == 16
        masks = F.array(*(F.lit(m).cast("long") for m in block_masks(blocks, bits)))
        keyed = prints.select("bits", F.posexplode(masks).alias("mask", "chosen"))
        keyed = keyed.select("mask", F.col("bits").bitwiseAND(F.col("chosen")).alias("key"), "bits")
        shared = stored(keyed.groupBy("mask", "key").count().where("count > 1"), "shared-blocks")
        fitting = shared if last else shared.where(F.col("count") <= group)
        found = keyed.join(small_enough(fitting.select("mask", "key")), ["mask", "key"])
        found = found.repartition("mask", "key").sortWithinPartitions("mask", "key")
        found = found.select("mask", "key", "bits").mapInArrow(_links(bits), "a long, b long")
        links = found if links is None else links.union(found)
        crowded = shared.where(F.col("count") > group)
        if last or crowded.isEmpty():
            return links
        crowded = small_enough(crowded.select("mask", "key"))
        prints = stored(keyed.join(crowded, ["mask", "key"], "left_semi").select("bits").distinct(), "crowded-fingerprints")
        blocks = 16


def similar_fingerprints(docs: DataFrame, length: int = 3, bits: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``bits`` bits.

    ``docs`` has doc_id (whole numbers) and text; other columns are ignored.
    Returns for every row doc_id, fingerprint (16 hexadecimal digits) and
    component_id: the smallest doc_id that links lead to, the row's own included.
    NULL, empty and blank texts have the fingerprint 0 and link like any other.
    Rows that share an id are judged each by its own text.  Rows with a NULL id
    are grouped too, but never name a group unless it has no other row.
    """
    if length < 1 or not 0 <= bits <= 3:
        raise ValueError(f"no shingles of {length} words or not 0 to 3 bits: {bits}")
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = stored(texts.mapInArrow(_fingerprints(length), "doc_id long, bits long"), "fingerprints")
    classes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "fingerprint-classes")

    parts = connected_components(close_pairs(classes.select("bits"), bits)).withColumnRenamed("node", "bits")
    classes = classes.join(parts, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    named = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(classes.join(named, "component").select("bits", "component_id"), "named-fingerprints")
    fingerprint_text = F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint")
    return prints.join(small_enough(named), "bits").select("doc_id", fingerprint_text, "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents from three-word shingles, and groups within three bits."""
    return similar_fingerprints(spark.read.parquet(f"{data_dir}/documents.parquet"), length=3, bits=3)
