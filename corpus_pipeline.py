"""A training corpus from raw documents, in five stages.

Toxic documents go, of near-duplicates one stays, documents that repeat
benchmarks go, secrets are masked, and the rest is mixed by source.  Each stage
works on all that the stage before it kept and is stored before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmesh.llm import decontamination, mixing, secrets, shingle_join, toxicity
from salesmesh.llm.storage import small_enough, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.train(docs, labels.where(~toxicity.held_out()))
    return docs.where(model.score_column(F.col("text")) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of every group of near-duplicates.

    Copies count as near when four fifths of their five-word shingles agree.
    """
    groups = shingle_join.near_duplicates(docs, length=5, percent=80)
    extra = stored(groups.where("component_id < doc_id").select("doc_id"), "extra-copies")
    return docs.join(small_enough(extra), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that repeat benchmark items to a notable part."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask the secrets in every text and bring ``n_chars``, where there is such a column, up to date."""
    masked = docs.withColumn("text", secrets.without_secrets(spark, F.col("text")))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents so that the sources meet their target weights."""
    return mixing.mix_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
