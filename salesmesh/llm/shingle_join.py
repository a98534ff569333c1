"""Near-duplicate texts by an exact Jaccard join on word shingles.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a given percentage, say 90 %.  Then, with all shingles in one order,
rarest first, they share one among the first tenth of their shingles (the part
that may differ), and the join looks at no other pairs:

1. Documents with the same set form a class; one of each class goes on.
2. Classes are joined on the shingles of their prefixes.  Tasks hold the
   documents of a shingle (in random blocks, if they are many) and drop pairs by
   length, by position and by a lower bound on how far the sets differ, the
   suffix filter.  Of what is left they emit only links that join parts not
   connected yet, so copies do not multiply into all their pairs.
3. Each emitted pair is verified once on the whole sets, and verified links are
   merged into components.
4. Where a pair failed or documents were in different blocks, links may be
   missing between components.  The documents concerned are gathered in clusters
   and compared once more with their whole sets at hand, except within a
   component.  This settles every pair, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmesh.llm.components import connected_components
from salesmesh.llm.storage import small_enough, stored
from salesmesh.llm.words import mix, text_slices
from salesmesh.session import ship_package

#: Documents of one shingle that a task compares with each other.
BLOCK = 2000
#: Shingles of a cluster's documents that a task holds twice at most, at 8 bytes each.
CLUSTER_SHINGLES = 2_000_000


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of every text's shingles of ``length`` words, one array per row."""
    factors = mix(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)
    for _, bounds, words in text_slices(texts, lower=True):
        ends = len(words) - length + 1
        runs = mix(sum(words[k : k + ends] * factors[k] for k in range(length))) if ends > 0 else words[:0]
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if hi - lo >= length:
                ordered = np.sort(runs[lo : hi - length + 1])
                yield ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]
            elif hi > lo:  # a short text is one shingle, never equal to a full one
                yield mix(np.array([(words[lo:hi] * factors[: hi - lo]).sum() + np.uint64(hi - lo)], dtype=np.uint64))
            else:
                yield words[:0]


def prefix_length(n: int, percent: int) -> int:
    """A set of n shingles shares one of its first so many with every set it links to."""
    return n - -(-percent * n // 100) + 1 if n else 0


def counted_below(percent: int) -> int:
    """Shingles with hashes below this come first in the common order, rarest first.

    The others follow by hash.  These are twice the share of a set that its
    prefix takes, so they nearly always fill it, and only they need counting.
    """
    return min((1 << 64) * 2 * (100 - percent) // 100, (1 << 64) - 1)


def _parity_bits(shingles: np.ndarray, each: int = 2) -> bytes:
    """For each hash bucket whether it holds an odd number of shingles.

    Two sets differ in at least as many shingles as buckets.  The more buckets
    there are for each shingle, the closer is the bound.
    """
    buckets = 1 << max(6, (each * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _profiles(length: int, percent: int):
    """Size, signature, parity bits and the first shingles by hash of every text.

    These are the counted shingles and, if they are fewer than the prefix
    needs, as many of the others as it lacks.
    """
    limit = np.uint64(counted_below(percent))

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, bits, counted, first = [], [], [], [], []
            for shingles in shingle_sets(batch.column(1), length):
                sizes.append(len(shingles))
                sums.append((shingles.sum(), mix(shingles ^ np.uint64(0x5BD1E995)).sum()))
                bits.append(_parity_bits(shingles))
                counted.append(int(np.searchsorted(shingles, limit)))
                first.append(shingles[: max(counted[-1], prefix_length(len(shingles), percent))])
            ends = np.concatenate([[0], np.cumsum([len(f) for f in first])]).astype(np.int32)
            signature = np.array(sums, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(signature[:, 0]),
                    pa.array(signature[:, 1]),
                    pa.array(bits, pa.binary()),
                    pa.array(counted, pa.int32()),
                    pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*first, np.zeros(0, np.uint64)]).view(np.int64))),
                ],
                ["doc_id", "n_shingles", "sum_a", "sum_b", "bits", "counted", "first"],
            )

    return profiles


def _shared_places(classes: DataFrame, percent: int) -> DataFrame:
    """The places of every prefix whose shingle other documents hold too.

    A shingle that one document holds matches nothing.  It only moves the
    document's other shingles back, so it is counted and not sent on.
    """
    rows = classes.select("doc_id", "version", "n_shingles", "counted", F.posexplode("first").alias("place", "shingle"))
    holders = F.count("*").over(Window.partitionBy("shingle"))
    repeated = rows.withColumn("holders", holders).where("holders > 1")

    is_counted = F.col("place") < F.col("counted")
    of_document = Window.partitionBy("doc_id", "version", "is_counted")
    rank = F.row_number().over(of_document.orderBy("holders", "shingle"))
    alone = F.col("counted") - F.count("*").over(of_document)
    placed = repeated.withColumn("is_counted", is_counted).withColumn("rarest_first", alone + rank - 1)
    placed = placed.withColumn("place", F.when(F.col("is_counted"), F.col("rarest_first")).otherwise(F.col("place")).cast("long"))
    in_prefix = F.col("place") < F.expr(f"n_shingles - ceil({percent} * n_shingles / 100) + 1")
    return placed.where(in_prefix).select("doc_id", "version", "n_shingles", "place", "shingle")


def alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets of shingles have a Jaccard similarity of ``percent`` or more."""
    both = np.concatenate([x, y])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _links(docs, sizes, places, blocks, parts, bits, percent: int, sets=None) -> list[tuple[int, int]]:
    """Pairs of documents that pass the filters and join different parts.

    Documents of the same part or, unless all are in one, of the same block are not compared.
    With ``sets`` each pair is also verified, so that the parts are joined by links alone.
    """
    links = []
    if len(docs) == 2 and sets is None:  # most groups: settle them without arrays if they differ much in length
        (m, n), (i, j) = sizes.tolist(), places.tolist()
        if (min(i, j) + min(m - i, n - j)) * (100 + percent) < percent * (m + n):
            return links
    parts = parts.copy()
    widths = np.array([len(b) for b in bits])
    crossing = blocks.min() != blocks.max()
    for width in np.unique(widths):
        near = np.flatnonzero((widths == width) | (widths == 2 * width))  # sets twice as long cannot link
        rows = np.frombuffer(b"".join(bits[i] for i in near if widths[i] == width), np.uint64).reshape(-1, width // 8)
        table = np.empty((len(near), width // 8), np.uint64)
        table[widths[near] == width] = rows
        if (widths[near] > width).any():  # fold the halves: buckets of the shorter table
            longer = np.frombuffer(b"".join(bits[i] for i in near if widths[i] > width), np.uint64).reshape(-1, width // 4)
            table[widths[near] > width] = longer[:, : width // 8] ^ longer[:, width // 8 :]
        for k in np.flatnonzero(widths[near] == width):
            x = near[k]
            total = sizes[near] + sizes[x]
            wanted = -(-percent * total // (100 + percent))  # shingles that linked sets share
            fits = (parts[near] != parts[x]) & (np.minimum(sizes[near], sizes[x]) >= wanted)
            fits &= (near > x) | (widths[near] > width)
            if crossing:
                fits &= blocks[near] != blocks[x]
            # this shingle, those before it in the shorter prefix, and the shorter rest
            after = np.minimum(sizes[near] - places[near], sizes[x] - places[x]) - 1
            fits &= np.minimum(places[near], places[x]) + 1 + after >= wanted
            fits = np.flatnonzero(fits)
            if not len(fits):
                continue
            apart = np.bitwise_count(table[fits] ^ table[k]).sum(axis=1, dtype=np.int64)
            for y in near[fits[apart <= total[fits] - 2 * wanted[fits]]]:
                if parts[y] != parts[x] and (sets is None or alike(sets[x], sets[y], percent)):
                    links.append((docs[x], docs[y]))
                    parts[parts == parts[y]] = parts[x]
    return links


def _groups(batches: Iterator[pa.RecordBatch], *key: str) -> Iterator[pa.Table]:
    """Tables of whole groups from rows that come sorted by ``key``."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*waiting, batch])
        columns = [table.column(c).to_numpy() for c in key]
        done = int(np.argmax(np.logical_and.reduce([c == c[-1] for c in columns])))  # the last group may go on in the next batch
        if done:
            yield table.slice(0, done)
        waiting = table.slice(done).combine_chunks().to_batches()
    if waiting:
        yield pa.Table.from_batches(waiting)


def _bounds(table: pa.Table, *key: str) -> list[tuple[int, int]]:
    """First and last row (exclusive) of every group of two rows or more."""
    columns = [table.column(c).to_numpy() for c in key]
    starts = np.flatnonzero(np.concatenate([[True], np.logical_or.reduce([c[1:] != c[:-1] for c in columns])]))
    ends = np.append(starts[1:], len(table))
    several = ends - starts > 1
    return list(zip(starts[several].tolist(), ends[several].tolist()))


def _candidates(percent: int):
    """Pairs of each (shingle, block) that may link, enough to connect all that may; rows come sorted by these."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, "shingle", "block"):
            shingles, docs, sizes, places = (table.column(c).to_numpy() for c in ("shingle", "doc_id", "n_shingles", "place"))
            bits, links, of_group = table.column("bits").to_pylist(), [], []
            for lo, hi in _bounds(table, "shingle", "block"):
                one_block, apart = np.zeros(hi - lo, dtype=np.int8), np.arange(hi - lo)
                links += _links(docs[lo:hi], sizes[lo:hi], places[lo:hi], one_block, apart, bits[lo:hi], percent)
                of_group += [lo] * (len(links) - len(of_group))
            pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
            columns = [shingles[np.array(of_group, dtype=np.int64)], pairs.min(axis=1), pairs.max(axis=1)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "a", "b"])

    return search


def _cluster_links(percent: int):
    """Pairs of components that verified links join in each (cluster, low, high); rows come sorted by these."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, "cluster", "low", "high"):
            blocks, parts = (table.column(c).to_numpy() for c in ("block", "component"))
            links = []
            for lo, hi in _bounds(table, "cluster", "low", "high"):
                sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in table.column("shingles")[lo:hi]]
                sizes = np.array([len(x) for x in sets], dtype=np.int64)
                bits = [_parity_bits(x, each=16) for x in sets]
                links += _links(parts[lo:hi], sizes, np.zeros_like(sizes), blocks[lo:hi], parts[lo:hi], bits, percent, sets)
            a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return search


def _sets(length: int):
    """The shingle set of every text as bytes."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column(1), length)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return sets_of


def _verify(percent: int):
    """Whether the whole sets of each pair are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [[np.frombuffer(v.as_buffer(), np.uint64) for v in batch.column(k)] for k in (2, 3)]
            linked = [alike(x, y, percent) for x, y in zip(*sets)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_())], ["a", "b", "linked"])

    return verify


def _clusters(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Deal out the documents of unsettled shingles for one last comparison.

    ``members`` has shingle, doc_id and component.  Components that share a
    shingle form a cluster.  Its documents are cut into blocks that meet in pairs,
    but the blocks of its largest component only meet the others: if that holds most
    of the cluster, as with many copies, each of its documents is sent out once or a few times.
    """
    lowest = members.groupBy("shingle").agg(F.min("component").alias("lowest"), F.max("component").alias("highest")).where("lowest < highest")
    members = stored(members.join(lowest.drop("highest"), "shingle"), "unsettled-documents")
    joined = connected_components(members.select(F.col("component").alias("a"), F.col("lowest").alias("b")).distinct())
    docs = members.select("doc_id", "component").distinct().join(sets, "doc_id")
    docs = docs.join(joined.select(F.col("node").alias("component"), F.col("component").alias("cluster")), "component", "left")
    docs = stored(docs.withColumn("cluster", F.coalesce("cluster", "component")), "clustered-documents")

    shingles = F.sum(F.length("shingles") / 8).alias("shingles")
    parts = docs.groupBy("cluster", "component").agg(shingles)
    sizes = parts.groupBy("cluster").agg(F.max(F.struct("shingles", "component")).alias("largest"), F.sum("shingles").alias("all"))
    blocks = lambda n: F.ceil(n / CLUSTER_SHINGLES)
    sizes = sizes.select(
        "cluster",
        F.col("largest.component").alias("largest"),
        blocks(F.col("all") - F.col("largest.shingles")).alias("others"),
        blocks(F.col("largest.shingles")).alias("own"),
    )
    rows = docs.join(small_enough(stored(sizes.where("others > 0"), "cluster-sizes")), "cluster")
    in_largest = F.col("component") == F.col("largest")
    block = F.when(in_largest, F.col("others") + F.pmod(F.xxhash64("doc_id"), "own")).otherwise(F.pmod(F.xxhash64("doc_id"), "others"))
    meets = F.sequence(F.lit(0).cast("long"), F.col("others") - 1 + F.when(in_largest, 0).otherwise(F.col("own")))
    rows = rows.withColumn("block", block).withColumn("other", F.explode(meets))
    return rows.select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "doc_id", "component", "shingles")


def near_duplicates(docs: DataFrame, length: int = 3, percent: int = 90) -> DataFrame:
    """Group documents whose texts are nearly the same.

    Texts link when their sets of shingles of ``length`` words have a Jaccard
    similarity of ``percent`` (51 to 100) or more.

    ``docs`` has doc_id (whole numbers) and text.  Returns for every row
    doc_id, n_shingles and component_id: the smallest doc_id that links lead
    to, the row's own included.  NULL, empty and blank texts have no shingles
    and link with nothing, not even each other; texts of fewer than ``length``
    words are one shingle.  Rows with a NULL id are left out; rows that share an id count
    as one document.
    """
    if length < 1 or not 51 <= percent <= 100:
        raise ValueError(f"no shingles of {length} words or no similarity of 51 to 100 %: {percent}")
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    profiles = stored(
        texts.mapInArrow(
            _profiles(length, percent),
            "doc_id long, n_shingles long, sum_a long, sum_b long, bits binary, counted int, first array<long>",
        ),
        "shingle-profiles",
    )

    same_set = ["n_shingles", "sum_a", "sum_b"]
    one = F.min(F.struct("doc_id", "bits", "counted", "first")).alias("one")
    classes = stored(profiles.where("n_shingles > 0").groupBy(*same_set).agg(one).select(*same_set, "one.*"), "shingle-classes")
    # ids that stand for several texts: their prefixes are kept apart
    several = stored(classes.groupBy("doc_id").count().where("count > 1"), "ids-of-several-texts")
    classes = classes.join(small_enough(several), "doc_id", "left")
    classes = classes.withColumn("version", F.when(F.col("count") > 1, F.col("sum_a")).otherwise(F.lit(0)))

    places = stored(_shared_places(classes, percent), "shared-places")
    # of shingles with the same documents, one is enough to compare them
    groups = places.groupBy("shingle").agg(
        F.count("*").alias("n_docs"),
        F.bit_xor(F.xxhash64("doc_id")).alias("x"),
        F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("y"),
        F.min("n_shingles").alias("shortest"),
        F.max("n_shingles").alias("longest"),
    )
    # most groups are two documents that share a shingle by chance: lengths settle many of them here
    groups = groups.where(f"n_docs > 2 or n_docs = 2 and 100 * shortest >= {percent} * longest").groupBy("n_docs", "x", "y").agg(F.min("shingle").alias("shingle"))
    blocks = F.ceil(F.col("n_docs") / BLOCK)
    shared = places.join(groups.select("shingle", blocks.alias("blocks")), "shingle").join(classes.select("doc_id", "version", "bits"), ["doc_id", "version"])
    # other blocks for every shingle, so that the copies of one text meet in ever new company
    shared = stored(shared.withColumn("block", F.pmod(F.xxhash64("doc_id", "shingle"), F.col("blocks"))), "shared-shingles")

    rows = shared.select("shingle", "block", "doc_id", "n_shingles", "place", "bits")
    rows = rows.repartition("shingle", "block").sortWithinPartitions("shingle", "block")
    found = stored(rows.mapInArrow(_candidates(percent), "shingle long, a long, b long"), "candidate-pairs")
    pairs = stored(found.select("a", "b").distinct(), "compared-pairs")
    crowded = shared.where("blocks > 1")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(crowded.select("doc_id"))
    ids = small_enough(stored(ids.distinct(), "compared-documents"))
    sets = stored(texts.join(ids, "doc_id", "left_semi").mapInArrow(_sets(length), "doc_id long, shingles binary"), "shingle-sets")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    checked = pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b")
    checked = stored(checked.mapInArrow(_verify(percent), "a long, b long, linked boolean"), "verified-pairs")
    parts = connected_components(checked.where("linked").select("a", "b"))

    component = lambda node: parts.select(F.col("node").alias(node), F.col("component").alias(f"of_{node}"))
    failed = checked.where("not linked").join(component("a"), "a", "left").join(component("b"), "b", "left")
    failed = stored(failed.where("coalesce(of_a, a) <> coalesce(of_b, b)").select("a", "b"), "refuted-pairs")
    unsettled = found.join(small_enough(failed), ["a", "b"], "left_semi").select("shingle").union(crowded.select("shingle"))
    unsettled = stored(unsettled.distinct(), "unsettled-shingles")
    named = classes.select(*same_set, "doc_id").join(component("doc_id"), "doc_id", "left")
    named = named.select(*same_set, F.coalesce("of_doc_id", "doc_id").alias("component"))
    if not unsettled.isEmpty():
        members = shared.join(small_enough(unsettled), "shingle", "left_semi").select("shingle", "doc_id")
        members = members.join(component("doc_id"), "doc_id", "left").select("shingle", "doc_id", F.coalesce("of_doc_id", "doc_id").alias("component"))
        rows = _clusters(members, sets).repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high")
        joined = connected_components(rows.mapInArrow(_cluster_links(percent), "a long, b long"))
        joined = joined.select(F.col("node").alias("component"), F.col("component").alias("joined"))
        named = named.join(joined, "component", "left").select(*same_set, F.coalesce("joined", "component").alias("component"))

    return profiles.select("doc_id", *same_set).join(named, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 90 % alike."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), length=3, percent=90)
