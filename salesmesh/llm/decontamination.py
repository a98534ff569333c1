"""Benchmark decontamination with DataFrame functions only.

A window is 13 consecutive normalised words of a benchmark item (the whole item
if it is shorter).  Two scans find them in the training documents:

1. A coarse scan takes every seventh run of seven words of a document.  Each
   13-word window holds one of them whole, wherever it starts, so a seventh of
   the positions is enough to find every document that can hold a window.
2. Only those documents are scanned window by window.  The windows are joined
   as text with the broadcast benchmark windows, so every hit is verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmesh.llm.storage import small_enough, stored

WINDOW = 13
#: Runs of this many words, taken at every multiple of it, touch each window.
PROBE = (WINDOW + 1) // 2
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    spaced = F.trim(F.regexp_replace(F.translate(text, _UPPER, _LOWER), SEPARATORS, " "))
    return F.when(F.length(spaced) > 0, F.split(spaced, " ")).otherwise(F.array().cast("array<string>"))


def windows(words: Column, length: int, step: int = 1) -> Column:
    """Every ``step``-th run of ``length`` words as (pos, length, gram); pos counts from 1."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - (length - 1), F.lit(step)))
    return F.transform(
        F.coalesce(starts, F.array().cast("array<int>")),
        lambda at: F.struct(at.alias("pos"), F.lit(length).alias("length"), F.array_join(F.slice(words, at, length), " ").alias("gram")),
    )


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """One row per distinct window text: gram, length and the ids of the items that hold it."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), normalised_words(F.col("text")).alias("words"))
    size = F.least(F.size("words"), F.lit(WINDOW))
    grams = items.where(F.size("words") > 0).select(
        "item",
        size.alias("length"),
        F.explode(
            F.transform(F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: F.array_join(F.slice("words", at, size), " "))
        ).alias("gram"),
    )
    return grams.groupBy("gram", "length").agg(F.collect_set("item").alias("items"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document inside a benchmark window.

    Returns one row per doc_id: n_words, n_hit, items (sorted ids of the items
    found) and spans (the covered word ranges, 1-based ``start`` to ``end``).
    NULL texts have no words; rows that share a doc_id are read as separate
    texts and reported together; an empty benchmark leaves everything clean.
    """
    found = stored(benchmark_windows(benchmark), "benchmark-windows")
    lengths = sorted(r["length"] for r in found.select("length").distinct().collect())  # at most 13
    short = [n for n in lengths if n < WINDOW]

    # runs that a document must share with the benchmark: parts of full windows, and short items whole
    grams = F.col("gram")
    probes = found.select(
        F.explode(
            F.when(
                F.col("length") == WINDOW,
                F.transform(F.sequence(F.lit(1), F.lit(WINDOW - PROBE + 1)), lambda at: F.array_join(F.slice(F.split(grams, " "), at, PROBE), " ")),
            ).otherwise(F.array(grams))
        ).alias("gram")
    )
    probes = stored(probes.select(F.xxhash64("gram").alias("probe")).distinct(), "benchmark-probes")

    texts = docs.select("doc_id", normalised_words(F.col("text")).alias("words"))
    sparse = [] if PROBE in short else [windows(F.col("words"), PROBE, step=PROBE)]
    coarse = F.concat(*sparse, *[windows(F.col("words"), n) for n in short])
    runs = texts.select("doc_id", F.size("words").alias("n_words"), F.posexplode_outer(F.transform(coarse, lambda w: F.xxhash64(w["gram"]))).alias("nth", "run"))
    marked = (
        runs.join(small_enough(probes), F.col("run") == F.col("probe"), "left")
        .where("probe is not null or nth is null or nth = 0")  # the first run stands for the document
        .groupBy("doc_id")
        .agg(
            F.sum(F.when(F.coalesce("nth", F.lit(0)) == 0, F.col("n_words")).otherwise(0)).cast("long").alias("n_words"),
            F.max(F.col("probe").isNotNull()).alias("suspect"),
        )
    )
    marked = stored(marked, "benchmark-suspects")

    suspects = small_enough(marked.where("suspect").select("doc_id"))
    close = docs.select("doc_id", "text").join(suspects, "doc_id", "left_semi").select("doc_id", normalised_words(F.col("text")).alias("words"))
    scanned = close.select("doc_id", F.explode(F.concat(*[windows(F.col("words"), n) for n in lengths or [WINDOW]])).alias("w"))
    hits = scanned.select("doc_id", "w.*").join(small_enough(found), ["gram", "length"])

    by_start = F.array_sort(F.collect_set(F.struct(F.col("pos").alias("start"), (F.col("pos") + F.col("length") - 1).alias("end"))))
    merged = F.aggregate(
        F.col("spans"),
        F.array().cast("array<struct<start:int,end:int>>"),
        lambda done, span: F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"] - 1),
            F.concat(
                F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(F.struct(F.try_element_at(done, F.lit(-1))["start"].alias("start"), F.greatest(F.try_element_at(done, F.lit(-1))["end"], span["end"]).alias("end"))),
            ),
        ).otherwise(F.concat(done, F.array(span))),
    )
    per_doc = (
        hits.groupBy("doc_id")
        .agg(by_start.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        .withColumn("spans", merged)
        .withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"] + 1))
    )
    none = F.array().cast("array<string>")
    return marked.join(per_doc, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
    )


def is_contaminated() -> Column:
    """At least a twentieth of the words lie in benchmark windows."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the words in ``spans`` (and the separators after them)."""
    word = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]"
    pieces = F.split(text, f"(?<!{word})(?={word})")  # each word with what follows it
    lead = F.when(text.rlike(f"^{word}"), 1).otherwise(0)  # else the first piece holds no word
    kept = F.filter(pieces, lambda p, i: ~F.exists(spans, lambda s: (i + lead >= s["start"]) & (i + lead <= s["end"])))
    return F.array_join(kept, "")


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents") -> DataFrame:
    """``docs`` without benchmark content, with all their columns.

    ``remove="documents"`` drops the contaminated documents and leaves the
    others as they are; ``remove="spans"`` keeps every document and cuts the
    covered words out of its text.  Rows without an id are kept unchanged.
    """
    hits = stored(benchmark_hits(docs, benchmark).where("n_hit > 0").withColumnRenamed("doc_id", "hit_id"), "benchmark-hits")
    if remove == "documents":
        dropped = small_enough(hits.where(is_contaminated()).select("hit_id"))
        return docs.join(dropped, docs["doc_id"] == dropped["hit_id"], "left_anti")
    if remove != "spans":
        raise ValueError("remove must be 'documents' or 'spans'")
    spans = small_enough(hits.select("hit_id", F.col("spans").alias("hit_spans")))
    text = F.when(F.col("hit_spans").isNull(), docs["text"]).otherwise(without_spans(docs["text"], F.col("hit_spans"))).alias("text")
    joined = docs.join(spans, docs["doc_id"] == spans["hit_id"], "left")
    return joined.select(*[text if c == "text" else docs[c] for c in docs.columns])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of every document that repeats benchmark items, and which items."""
    hits = benchmark_hits(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
