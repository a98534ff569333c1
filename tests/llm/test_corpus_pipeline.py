"""The corpus pipeline's stages on small rows, and the whole of it on stored documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesmesh.llm import toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def test_secrets_are_masked_and_lengths_follow(spark):
    # made-up credentials
    texts = ["password = hunter2hunter2x and more", "nothing to hide", None, "", "AKIA" + "Q7" * 10]
    docs = spark.createDataFrame([(i, t, "en", "web", -1) for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r for r in corpus_pipeline.mask_secrets(spark, docs, "").collect()}
    assert "hunter2" not in found[0]["text"] and found[0]["text"].endswith("and more") and "Q7Q7" not in found[4]["text"]
    assert [found[i]["text"] for i in (1, 2, 3)] == texts[1:4]
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in found.values())
    without = corpus_pipeline.mask_secrets(spark, docs.drop("n_chars"), "")
    assert without.columns == ["doc_id", "text", "lang", "source"] and without.count() == len(texts)


def test_mixing_keeps_rows_without_id_and_tells_sources_apart(spark):
    rows = [(i, "one two three", "en", "a", 13) for i in range(200)] + [(i, "one two", "en", None, 7) for i in range(100)]
    rows += [(None, "four five", "en", "a", 9)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = corpus_pipeline.mix_sources(spark, docs, "").groupBy("doc_id", "source").count().collect()
    copies = {(r["doc_id"], r["source"]): r["count"] for r in mixed}
    # 802 words times 1.5, shared 5 to 2
    assert (None, "a") in copies and set(copies.values()) <= {1, 2}
    words = {s: sum(n * (3 if s and i is not None else 2) for (i, t), n in copies.items() if t == s) for s in ("a", None)}
    assert words == {"a": pytest.approx(1203 * 5 / 7, rel=0.05), None: pytest.approx(1203 * 2 / 7, rel=0.05)}


def test_every_stage_keeps_columns_and_takes_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, small_dir)
    assert clean.columns == docs.columns
    learned = labels.where(~toxicity.held_out())
    left = clean.join(learned, "doc_id").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("fine")).first()
    before = learned.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("fine")).first()
    assert left["toxic"] <= before["toxic"] / 2 and left["fine"] >= 0.95 * before["fine"]

    corpus = corpus_pipeline.run(spark, small_dir)
    assert set(docs.columns) <= set(corpus.columns) and not corpus.isEmpty()
    assert corpus.join(clean, "doc_id", "left_anti").isEmpty()
    assert corpus.where("text rlike 'AKIA[A-Z0-9]{14}'").isEmpty()
