"""Chats from quoting messages, with DataFrame functions only.

Messages in mail and forum style repeat what they answer as quoted lines
(``> text``, ``>> text``).  Neighbouring lines of one quote level form a
passage.  The hashes of its lines and sentences are joined to the message that
first said them, and each message is returned without the passages found so,
under the message that started its thread.  Sentences are hashed without their
line breaks, so quotes that a mail program wrapped anew are found too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmesh.llm.storage import stored

_MARK = "(?dm)(?:^|\\G)[ \\t]*>"
_PASSAGE = "(?d)\\n((>*+).*+(?:\\n\\2(?!>).*+)*+)"  # each after its line break
_SENTENCE_END = "[.!?。！？]++\\s++"


def passages(text: Column) -> Column:
    """A text's runs of lines with equally many quote marks, which stand together at the start of each line."""
    lines = F.regexp_replace(F.coalesce(text, F.lit("")), "\r\n", "\n")
    return F.regexp_extract_all(F.concat(F.lit("\n"), F.regexp_replace(lines, _MARK, ">")), F.lit(_PASSAGE), 1)


def _level(passage: Column) -> Column:
    return F.length(F.regexp_extract(passage, "^>*+", 0))


def _fingerprints(passage: Column) -> Column:
    """Hashes of the letters and digits of every line and every sentence."""
    said = F.lower(passage)
    lines = F.regexp_replace(said, "[^\\p{L}\\p{N}\n]++", "")
    sentences = F.regexp_replace(F.regexp_replace(said, _SENTENCE_END, "\v"), "[^\\p{L}\\p{N}\v]++", "")
    plain = F.array_distinct(F.concat(F.split(lines, "\n"), F.split(sentences, "\v")))
    return F.transform(F.array_remove(plain, ""), lambda x: F.xxhash64(x, F.length(x)))


def linked_conversations(messages: DataFrame) -> DataFrame:
    """Order messages by reply and take out the quotes that were found.

    ``messages`` has conv_id, turn, role and text.  A message answers the
    earlier message of its conversation that its outermost quotes come from:
    of those, the one with the most quoted lines and sentences, then the
    latest.  Returns one row per message: conv_id, thread (the turn that began
    its thread), reply_to (or NULL), turn, role, text and chat (the message in
    chat markup).  The text loses each quoted passage of which a part was said
    earlier in the conversation; quotes from elsewhere, such as a poem, stay.
    Sorted by conv_id, thread and turn, every reply follows what it answers.
    NULL texts become empty; messages without a turn answer nothing and keep
    their quotes; rows that share conv_id and turn are linked alike.
    """
    parsed = messages.select("conv_id", "turn", "role", passages(F.col("text")).alias("passages"))
    said_or_quoted = parsed.where("turn is not null").select("conv_id", "turn", F.explode("passages").alias("passage"))
    prints = stored(
        said_or_quoted.select(
            "conv_id", "turn", _level(F.col("passage")).alias("level"), F.xxhash64("passage").alias("passage"), F.explode(_fingerprints(F.col("passage"))).alias("print")
        ),
        "quote-prints",
    )
    said = prints.where("level = 0").groupBy("conv_id", "print").agg(F.min("turn").alias("origin"))
    quotes = prints.where("level > 0").groupBy("conv_id", "turn", "print").agg(F.min("level").alias("level"), F.collect_set("passage").alias("found"))
    linked = quotes.join(said, ["conv_id", "print"]).where("origin < turn")
    votes = linked.groupBy("conv_id", "turn", "level", "origin").agg(F.count("print").alias("count"), F.flatten(F.collect_set("found")).alias("found"))
    best = F.min(F.struct("level", (-F.col("count")).alias("fewer"), (-F.col("origin")).alias("later")))
    found = F.array_distinct(F.flatten(F.collect_list("found"))).alias("found")
    replies = stored(votes.groupBy("conv_id", "turn").agg((-best["later"]).alias("reply_to"), found), "replies")

    # follow replies to the start of their thread, doubling the step each time
    threads = replies.select("conv_id", "turn", F.col("reply_to").alias("thread"))
    while True:
        above = threads.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("higher"))
        further = threads.join(above, ["conv_id", "thread"], "left")
        threads = stored(further.select("conv_id", "turn", F.coalesce("higher", "thread").alias("thread"), F.col("higher").isNotNull().alias("moved")), "reply-threads")
        if threads.where("moved").isEmpty():
            break

    answers = parsed.join(replies.join(threads.drop("moved"), ["conv_id", "turn"]), ["conv_id", "turn"], "left")
    own = F.filter("passages", lambda p: ~p.startswith(">") | F.col("found").isNull() | ~F.array_contains("found", F.xxhash64(p)))
    text = F.regexp_replace(F.array_join(own, "\n"), "^\\s+|\\s+$", "")
    ordered = answers.select("conv_id", F.coalesce("thread", "turn").alias("thread"), "reply_to", "turn", "role", text.alias("text"))
    chat = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.col("text"), F.lit("\n<|end|>"))
    return ordered.withColumn("chat", chat).orderBy("conv_id", "thread", "turn")
