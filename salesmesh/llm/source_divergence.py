"""How far the sources of a corpus differ in wording, and by which terms.

Term counts are gathered per language and source.  For every pair of sources the
squared differences of their smoothed term frequencies are added up.  The terms
that set a source apart from its language are found by a dominance skyband: a
term that k others beat in all of higher count in the source, lower count in the
language and earlier name cannot be among the k most telling.  Each task keeps
only its skyband, and the few terms left are ranked exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmesh.llm.storage import stored
from salesmesh.session import ship_package

#: Runs of ASCII letters and of characters beyond ASCII, in lower-cased UTF-8.
_TERM = re.compile(rb"[^\x00-\x60\x7B-\x7F]+")
#: Terms that a task counts before it hands its counts on.
COUNTED_TERMS = 400_000
#: Frequencies are counted in billionths.
UNIT_THOUSANDS = 3
#: (language, source) groups that every task may hold, at some 100 bytes each.
MOST_GROUPS = 1_000_000


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term, by language and source."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in counts.items():
            terms = list(uses)
            for at in range(0, len(terms), 50_000):
                part = terms[at : at + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(pa.scalar(lang), len(part)),
                        pa.repeat(pa.scalar(source), len(part)),
                        pa.array(part, pa.binary()).cast(pa.string()),
                        pa.array([uses[t] for t in part], pa.int64()),
                        pa.array([docs[t] for t in part], pa.int64()),
                    ],
                    ["lang", "source", "term", "uses", "docs"],
                )
        counts.clear()

    for batch in batches:
        langs, sources = (batch.column(k).to_pylist() for k in (0, 1))
        for lang, source, text in zip(langs, sources, batch.column(2)):
            terms = _TERM.findall(text.as_py().encode().lower())
            uses, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            uses.update(terms)
            docs.update(set(terms))
        if sum(len(uses) for uses, _ in counts.values()) > COUNTED_TERMS:
            yield from counted()
    yield from counted()


def frequency(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (count + 2) / total)`` by long division, exact for totals below 2**53."""
    whole, rest = np.divmod(count + 2, total)
    for _ in range(UNIT_THOUSANDS):
        digit, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digit
    return 1 + whole


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def skyband(high: np.ndarray, low: np.ndarray, names: list[str], k: int, block: int = 512) -> np.ndarray:
    """Indices of the rows that fewer than k others dominate.

    A row dominates another if its ``high`` is as high, its ``low`` as low and its
    name (in UTF-8) earlier.
    """
    place = np.empty(len(names), dtype=np.int64)
    place[sorted(range(len(names)), key=lambda i: names[i].encode())] = np.arange(len(names))
    order = np.lexsort((place, low, -high))  # no row is dominated by a later one
    kept = order[:0]
    for at in range(0, len(order), block):
        rows = order[at : at + block]
        others = np.concatenate([kept, rows])
        beaten = (high[others, None] >= high[rows]) & (low[others, None] <= low[rows]) & (place[others, None] < place[rows])
        kept = np.concatenate([kept, rows[beaten.sum(axis=0) < k]])
    return kept


class Groups:
    """For every language its sources in order, and the denominators of their frequencies."""

    def __init__(self, rows: list):
        self.of: dict[str, tuple[pa.Array, np.ndarray]] = {}
        by_lang: dict[str, list[tuple[str, int]]] = {}
        for lang, source, total in rows:
            by_lang.setdefault(lang, []).append((source, total))
        for lang, sources in by_lang.items():
            names, totals = zip(*sorted(sources))
            self.of[lang] = pa.array(names, pa.string()), np.array(totals, dtype=np.int64)


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for lang in pc.unique(batch.column("lang")):
        yield lang.as_py(), batch.filter(pc.equal(batch.column("lang"), lang))


def _places(rows: pa.RecordBatch, sources: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place of the source and count of every (term, source) of ``rows``."""
    column = rows.column("sources")
    each = column.flatten()
    row = np.repeat(np.arange(len(rows)), column.value_lengths().to_numpy())
    return row, pc.index_in(each.field("source"), value_set=sources).to_numpy(), each.field("uses").to_numpy()


def _pair_sums(groups: Groups):
    """Divergence of every two sources, summed over a task's terms."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in _by_language(batch):
                sources, totals = groups.of[lang]
                total = found.setdefault(lang, np.zeros((len(totals), len(totals)), dtype=np.int64))
                step = max(1, (1 << 20) // len(totals))
                for at in range(0, len(rows), step):
                    part = rows.slice(at, step)
                    row, place, uses = _places(part, sources)
                    counts = np.zeros((len(part), len(totals)), dtype=np.int64)
                    counts[row, place] = uses
                    p = frequency(counts, totals)
                    for a in range(len(totals) - 1):
                        total[a, a + 1 :] += divergence(p[:, a + 1 :], p[:, a : a + 1]).sum(axis=0)
        for lang, total in found.items():
            sources = groups.of[lang][0]
            a, b = np.triu_indices(len(sources), 1)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(lang), len(a)), sources.take(pa.array(a)), sources.take(pa.array(b)), pa.array(total[a, b])],
                ["lang", "source", "item", "value"],
            )

    return sums


def _telling_terms(groups: Groups, lang_totals: dict[str, int], k: int):
    """The skyband of every source's terms, among those of each batch of a task, with their divergence."""

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, rows in _by_language(batch):
                sources, totals = groups.of[lang]
                row, place, uses = _places(rows, sources)
                in_lang = rows.column("uses").to_numpy()[row]
                p, q = frequency(uses, totals[place]), frequency(in_lang, np.int64(lang_totals[lang]))
                terms = rows.column("term")
                above = np.flatnonzero(p > q)
                above = above[np.argsort(place[above], kind="stable")]
                for part in np.split(above, np.flatnonzero(np.diff(place[above])) + 1):
                    if not len(part):
                        continue
                    names = terms.take(pa.array(row[part]))
                    kept = skyband(uses[part], in_lang[part], names.to_pylist(), k)
                    source = sources[int(place[part[0]])]
                    part = part[kept]
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(pa.scalar(lang), len(kept)), pa.repeat(source, len(kept)), names.take(pa.array(kept)), pa.array(divergence(p[part], q[part]))],
                        ["lang", "source", "item", "value"],
                    )

    return telling


def compare_sources(docs: DataFrame, min_docs: int = 10, terms: int = 10) -> DataFrame:
    """How far every source's wording is from the others of its language, and its most telling terms.

    ``docs`` has text, lang and source; NULL counts as ''.  Terms are runs of
    letters and of characters beyond ASCII, with A-Z lower-cased.  A language
    keeps the terms that ``min_docs`` of its documents hold.  The frequency of a
    term is ``1 + floor(10**9 * (count + 2) / (N + 2 * V))`` for V kept terms that
    occur N times; two frequencies diverge by ``floor((p - q)**2 / (p + q))``.

    Returns lang, source, part, item, value and rank (by falling value, then item
    in UTF-8).  In part ``pair`` the item is another source of the language and the value
    their divergence over all kept terms.  In part ``term`` it is one of the
    ``terms`` terms that diverge most among those more frequent in the source
    than in its language.  Repeated rows count each time.  A source without terms
    has pairs, but no terms; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = texts.mapInArrow(_count_terms, "lang string, source string, term string, uses long, docs long")
    # tasks have added up their own counts; one shuffle brings each term of a language together
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("uses").alias("uses"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "uses")).alias("sources")
    )
    kept = stored(by_term.where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("uses").alias("uses"))
    sizes = kept.select("lang", F.explode("sources").alias("of")).groupBy("lang", "of.source").agg(F.sum("of.uses").alias("uses"))
    groups = texts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs.drop("uses"), "lang", "left")
    groups = stored(groups.select("lang", "source", F.expr("coalesce(uses, 0) + 2 * coalesce(terms, 0)").alias("total")), "corpus-groups")
    if groups.count() > MOST_GROUPS:
        raise ValueError(f"over {MOST_GROUPS} sources: merge them into fewer before comparing each with each")
    of_sources = Groups(groups.collect())
    of_langs = {r["lang"]: r["uses"] + 2 * r["terms"] for r in langs.collect()}

    schema = "lang string, source string, item string, value long"
    sums = kept.mapInArrow(_pair_sums(of_sources), schema).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = sums.union(sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = pairs.join(both, ["lang", "source", "item"], "left").select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))

    telling = kept.mapInArrow(_telling_terms(of_sources, of_langs, terms), schema)
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = pairs.withColumn("rank", rank)
    telling = telling.withColumn("rank", rank).where(F.col("rank") <= terms)
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", F.col("rank").cast("int").alias("rank")]
    return pairs.select(*columns("pair")).union(telling.select(*columns("term")))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the documents' sources, with the ten most telling terms of each."""
    return compare_sources(spark.read.parquet(f"{data_dir}/documents.parquet"), min_docs=10, terms=10)
