"""Mixing sources of documents to target weights.

The words of each source are totalled, the targets give every source a
repetition rate, and each document is then emitted ``floor(rate)`` times plus
one more copy with the probability that is left, drawn from a seeded hash of
its id.  Nothing but one row per source is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmesh.llm.storage import stored

WORD = "[^\\x20\\x09-\\x0D]+"
#: Hash seeds tried per source; the one whose draw comes nearest its target is used.
SEEDS = 32


def word_count(text: Column) -> Column:
    """Words of a text as a long; a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], budget: float, most: float) -> DataFrame:
    """Give each row of ``sources`` (source, source_size) the words it should supply.

    Sources in code-point order (NULL last) take ``weights`` in turn and share
    ``budget`` times all words by weight.  A target ends at ``most`` times its
    source's size and the excess is shared again by weight.  That fixed point
    is ``min(most * size, level * weight)`` for one common ``level``: with the
    sources in order of ``most * size / weight``, the first ones are full and
    the level is what the others share.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sources.withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
    cap = F.col("source_size") * F.lit(float(most))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    levels = (
        ranked.withColumn("cap", cap)
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(budget)))
        .withColumn("full", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("wanted") - F.col("full")) / F.col("open"))
        # the first source that stays below its cap sets the level for all; later ones would set a lower one
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything))
    )
    target = F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def mixing_plan(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    budget: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Copies that the mix takes of every document.

    Returns one row per row of ``docs``: doc_id, source, size, source_size,
    target and copies.  NULL or empty texts have size 0; a NULL source is a
    source of its own; rows with the same id and source draw alike; an empty
    table gives an empty plan.  Reruns give the same plan.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, budget, most).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    )
    targets = stored(targets.withColumnRenamed("source", "of_source"), "mixing-targets")

    planned = sized.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    whole = F.floor("rate")
    extra = F.col("rate") - whole

    def copies(draw: Column) -> Column:
        return whole + (F.pmod(F.xxhash64("doc_id", draw), F.lit(1 << 30)) < extra * (1 << 30)).cast("long")

    # every fixed seed is an equally good draw, so the nearest to the target may be kept
    draws = [F.sum(copies(F.lit(seed * SEEDS + k)) * F.col("size")).alias(f"words_{k}") for k in range(SEEDS)]
    misses = F.array(*[F.struct(F.abs(F.col(f"words_{k}") - F.col("target")), F.lit(seed * SEEDS + k).alias("draw")) for k in range(SEEDS)])
    chosen = (
        planned.groupBy("source", "target").agg(*draws)
        .select(F.col("source").alias("of_source"), F.array_min(misses)["draw"].alias("draw"))
    )
    return (
        planned.join(chosen, F.col("source").eqNullSafe(F.col("of_source")))
        .select("doc_id", "source", "size", "source_size", "target", copies(F.col("draw")).alias("copies"))
    )


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document as often as ``mixing_plan`` says, numbered by ``copy``.

    Settings are those of ``mixing_plan``.  Documents without words are drawn
    like others of their source.  A NULL doc_id is an id like any other, and an
    id that stands in two sources is drawn in each of them by that source's rate.
    """
    plan = mixing_plan(docs, **settings).where("copies > 0")
    plan = plan.select(*[F.col(c).alias(f"_planned_{c}") for c in ("doc_id", "source", "copies")]).distinct()
    same = docs["doc_id"].eqNullSafe(plan["_planned_doc_id"]) & docs["source"].eqNullSafe(plan["_planned_source"])
    copy = F.explode(F.sequence(F.lit(1), F.col("_planned_copies").cast("int"))).alias("copy")
    return docs.join(plan, same).select(*[docs[c] for c in docs.columns if c != "copy"], copy)


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of each document: three source weights, half again as many words."""
    plan = mixing_plan(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
