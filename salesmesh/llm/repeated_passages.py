"""Removing passages that repeat anywhere in a corpus, with one FM-index per shard.

A window of 35 words is repeated if the same words start anywhere else.  Equal
windows must meet in one shard: each window is anchored at the seven-word run in
it with the smallest hash, neighbouring windows with one anchor travel together
as a passage, and passages are dealt out by their anchor's hash.  Only passages
whose anchor occurs again are indexed, and equal ones at most twice.

A shard's index holds its passages as seven-word runs.  Backward search over its
wavelet matrix then follows each window in five steps and reports those that
occur at least twice.

A text that very many documents share with other words around it gives each of
them a passage of its own with the same anchor.  The windows of such crowded
anchors are counted first, and each different one is indexed once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmesh.llm.fm_index import FMIndex
from salesmesh.llm.storage import small_enough, stored
from salesmesh.llm.words import mix, powers, text_slices
from salesmesh.session import ship_package

WINDOW = 35
RUN = 7
STEPS = WINDOW // RUN
#: Anchor places within a window, and the most windows that can share an anchor.
PLACES = WINDOW - RUN + 1
#: Word runs in one index.
SHARD_RUNS = 1_500_000
#: Different passages of one anchor that are indexed together; of more frequent anchors, each different window is indexed once.
PASSAGES = 5000

_FACTORS = mix(np.arange(11, 11 + RUN, dtype=np.uint64)) | np.uint64(1)


def _runs(words: np.ndarray) -> np.ndarray:
    """Hash of the seven words from each position on."""
    count = len(words) - RUN + 1
    return mix(sum(words[k : k + count] * _FACTORS[k] for k in range(RUN))) if count > 0 else words[:0]


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text's windows, grouped by anchor: anchor, passage, key, start and number of windows."""
    for batch in batches:
        for row, bounds, words in text_slices(batch.column(1)):
            if len(words) < WINDOW:
                continue
            runs = _runs(words)
            anchor = np.lib.stride_tricks.sliding_window_view(mix(runs ^ np.uint64(0xA5A5)), PLACES).argmin(axis=1) + np.arange(len(runs) - PLACES + 1)
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            whole = text[: len(anchor)] == text[WINDOW - 1 :]
            new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1 : len(anchor)] != text[: len(anchor) - 1])])
            start = np.flatnonzero(new & whole)
            # windows of a text are contiguous, so a passage ends where the next begins or its text has no more
            stop = np.minimum(np.append(np.flatnonzero(new), len(anchor))[np.searchsorted(np.flatnonzero(new), start) + 1], bounds[text[start] + 1] - WINDOW + 1)
            power, inverse = powers(1 << (len(words) - 1).bit_length())
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power[: len(words)])])
            content = mix((sums[stop + WINDOW - 1] - sums[start]) * inverse[start] + (stop - start).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(runs[anchor[start]].view(np.int64)),
                    pa.array(content.view(np.int64)),
                    batch.column(0).take(pa.array(row + text[start])),
                    pa.array((start - bounds[text[start]]).astype(np.int32)),
                    pa.array((stop - start).astype(np.int32)),
                ],
                ["anchor", "passage", "key", "start", "windows"],
            )


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word runs of the asked passages of each text."""
    for batch in batches:
        asked = batch.column(1)
        for row, bounds, words in text_slices(batch.column(0)):
            rows, runs = [], _runs(words)
            for k in range(len(bounds) - 1):
                for p in asked[row + k].as_py():
                    at = int(bounds[k]) + p["start"]
                    rows.append((p["anchor"], p["passage"], p["copies"], runs[at : at + p["windows"] + WINDOW - RUN].tobytes()))
            columns = list(zip(*rows)) or [()] * 4
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["anchor", "passage", "copies", "runs"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the asked passages of each text, as the five word runs that make it up."""
    for batch in batches:
        asked = batch.column(1)
        for row, bounds, words in text_slices(batch.column(0)):
            rows, runs = [], _runs(words)
            for k in range(len(bounds) - 1):
                for p in asked[row + k].as_py():
                    at = int(bounds[k]) + p["start"]
                    for shift in range(p["windows"]):
                        rows.append((p["passage"], shift, p["copies"], runs[at + shift : at + shift + WINDOW - RUN + 1 : RUN].tobytes()))
            columns = list(zip(*rows)) or [()] * 4
            types = [pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["passage", "shift", "copies", "runs"])


def _repeated_windows(contents: list[np.ndarray], copies: np.ndarray, step: int = RUN) -> list[int]:
    """For each passage a number whose bit k says that its k-th window occurs twice or more.

    ``step`` is how far apart the runs of a window lie: 1 if ``contents`` has only these.
    """
    lengths = np.array([len(c) for c in contents])
    _, codes = np.unique(np.concatenate(contents), return_inverse=True)
    begin = np.cumsum(lengths) - lengths
    # runs a step apart follow on from each other: as many sequences per passage, each closed by a 0
    place = np.arange(len(codes)) - np.repeat(begin, lengths)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    order = np.lexsort((place, place % step, owner))
    sequence = owner[order] * step + place[order] % step
    ends = np.flatnonzero(np.diff(sequence, append=-1)) + 1
    text = np.insert(codes[order] + 1, ends, 0)
    twice = np.insert(copies[owner[order]] > 1, ends, copies[owner[order]][ends - 1] > 1)
    index = FMIndex(np.concatenate([text, text[twice]]), STEPS)

    first = np.flatnonzero(place <= np.repeat(lengths, lengths) - (step * (STEPS - 1) + 1))
    patterns = codes[first[:, None] + step * np.arange(STEPS)] + 1
    found = index.occurrences(patterns, least=2) > 1
    masks = np.bincount(owner[first], np.where(found, 2.0 ** place[first], 0), len(lengths))
    return masks.astype(np.int64).tolist()


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index and search the passages shard by shard; rows come sorted by anchor."""

    def flush(rows: list) -> pa.RecordBatch:
        masks = _repeated_windows([np.frombuffer(r[3], np.uint64) for r in rows], np.array([r[2] for r in rows]))
        hits = [(r[1], m) for r, m in zip(rows, masks) if m]
        columns = list(zip(*hits)) or [()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["passage", "mask"])

    waiting, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= SHARD_RUNS and row[0] != waiting[-1][0]:
                yield flush(waiting)
                waiting, size = [], 0
            waiting.append(row)
            size += len(row[3]) // 8
    if waiting:
        yield flush(waiting)


def _search_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index and search different windows, each with its number of copies; returns the repeated ones."""
    for batch in batches:
        if batch.num_rows:
            contents = [np.frombuffer(r.as_buffer(), np.uint64) for r in batch.column(0)]
            masks = _repeated_windows(contents, batch.column(1).to_numpy(), step=1)
            yield batch.select(["runs"]).filter(pa.array([m > 0 for m in masks]))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the words of the repeated windows out of each text."""
    for batch in batches:
        totals, removed, kept_texts = [], [], []
        for text, found in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
            words = (text.as_py() or b"").split()
            cut = np.zeros(len(words) + 1, dtype=np.int64)
            for hit in found.as_py() or ():
                for shift in range(PLACES):
                    if hit["mask"] >> shift & 1:
                        cut[hit["start"] + shift] += 1
                        cut[hit["start"] + shift + WINDOW] -= 1
            keep = np.cumsum(cut)[:-1] == 0
            kept = [w for w, k in zip(words, keep.tolist()) if k] if found.is_valid else words
            totals.append(len(words))
            removed.append(len(words) - len(kept))
            kept_texts.append(b" ".join(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept_texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def _asked_texts(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """The texts that hold the one place which stands for each of ``passages``, with these places."""
    asked = passages.select("at.key", F.struct("anchor", "passage", "copies", "at.start", "at.windows").alias("p"))
    asked = asked.groupBy("key").agg(F.collect_list("p").alias("asked"))
    return texts.join(asked, "key").dropDuplicates(["key"]).select("text", "asked")


def _crowded_masks(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """The repeated windows of ``passages``, whose anchors are crowded.

    Copies are added up before they meet, so a window costs no task more than
    one row from each other task, however many documents hold it.
    """
    windows = _asked_texts(texts, passages).mapInArrow(_windows, "passage long, shift int, copies long, runs binary")
    windows = stored(windows, "crowded-windows")
    counted = windows.groupBy("runs").agg(F.sum("copies").alias("copies"))
    repeated = stored(counted.mapInArrow(_search_windows, "runs binary"), "repeated-crowded-windows")
    return windows.join(small_enough(repeated), "runs").select("passage", F.expr("shiftleft(1L, shift)").alias("mask"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word that lies in a repeated window of 35 words.

    ``docs`` has doc_id (whole numbers) and text.  Returns one row per row of
    ``docs``: doc_id, n_words, n_removed and kept, the words left over joined
    by single spaces.  All copies of a repeated passage go, also within one
    document.  NULL texts have no words; texts below 35 words are never cut;
    each row counts as a document of its own, so two equal rows repeat each
    other.
    """
    ship_package(docs.sparkSession)
    # the id and a few bits of the text tell rows apart, and compress better than a hash of both
    key = F.shiftleft(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), 24).bitwiseXOR(F.xxhash64("text").bitwiseAND(F.lit((1 << 24) - 1)))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", key.alias("key"))
    places = stored(
        texts.select("key", "text").mapInArrow(_passages, "anchor long, passage long, key long, start int, windows int"), "passage-places"
    )

    # one place of every different passage stands for all; anchors that occur once cannot repeat
    different = places.groupBy("anchor", "passage").agg(F.count("*").alias("copies"), F.min(F.struct("key", "start", "windows")).alias("at"))
    anchors = stored(places.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    different = stored(different.join(anchors, "anchor"), "different-passages")
    crowded = stored(different.groupBy("anchor").count().where(F.col("count") > PASSAGES).select("anchor"), "crowded-anchors")
    few = different.join(small_enough(crowded), "anchor", "left_anti")
    contents = _asked_texts(texts, few).mapInArrow(_contents, "anchor long, passage long, copies long, runs binary")
    contents = contents.repartition("anchor").sortWithinPartitions("anchor")
    masks = contents.mapInArrow(_search, "passage long, mask long")
    if not crowded.isEmpty():
        masks = masks.union(_crowded_masks(texts, different.join(small_enough(crowded), "anchor", "left_semi")))
    masks = masks.groupBy("passage").agg(F.bit_or("mask").alias("mask"))
    masks = stored(masks, "repeated-windows")

    hits = places.select("passage", "key", "start").join(masks, "passage").select("key", "start", "mask").distinct()
    hits = hits.groupBy("key").agg(F.collect_list(F.struct("start", "mask")).alias("found"))
    return texts.join(hits, "key", "left").select("doc_id", "text", "found").mapInArrow(_remove, "doc_id long, n_words long, n_removed long, kept string")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words outside repeated passages, as counts and a digest."""
    cleaned = without_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
