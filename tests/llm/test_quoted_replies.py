"""Quotes are linked to their messages and taken out."""

import random
import re

from salesmesh.llm import quoted_replies

# chat turns made up for this test
MESSAGES = [
    (1, 0, "user", "Which lamp fits?\nThe tall one?"),
    (1, 1, "user", "And the desk?"),
    (1, 2, "assistant", "> which LAMP fits?\nThe short one."),
    (1, 3, "assistant", ">And the desk?\r\n\r\nOak."),
    (1, 4, "user", "> > Which lamp fits?\n> The short one.\n> \nThanks!\n"),
    (1, 5, "user", ">> The tall one?\n> never said\nHm"),
    (1, 6, None, "> Thanks!\n> Oak.\n> And nothing else"),
    (2, 0, "user", None),
    (2, 1, "user", "> Which lamp fits?"),
    (2, None, "user", "> x\ny"),
    (2, 3, "user", "same"),
    (2, 3, "user", "same"),
]


def test_threads_and_texts(spark):
    found = quoted_replies.linked_conversations(spark.createDataFrame(MESSAGES, "conv_id long, turn int, role string, text string"))
    rows = [(r["conv_id"], r["thread"], r["reply_to"], r["turn"], r["text"]) for r in found.collect()]
    assert rows == [
        (1, 0, None, 0, "Which lamp fits?\nThe tall one?"),
        (1, 0, 0, 2, "The short one."),
        (1, 0, 2, 4, "Thanks!"),
        (1, 0, 0, 5, "> never said\nHm"),
        (1, 0, 4, 6, ""),
        (1, 1, None, 1, "And the desk?"),
        (1, 1, 1, 3, "Oak."),
        (2, None, None, None, "> x\ny"),
        (2, 0, None, 0, ""),
        (2, 1, None, 1, "> Which lamp fits?"),
        (2, 3, None, 3, "same"),
        (2, 3, None, 3, "same"),
    ]


def test_long_chains_and_empty_tables(spark):
    rows = [(1, n, "user", f"> line {n - 1}\n> line {n - 2}\nline {n}", 0) for n in range(40)] + [(2, 0, "user", "> \n" * 30000, 0)]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, thread int")
    found = quoted_replies.linked_conversations(messages)
    assert [(r["thread"], r["reply_to"]) for r in found.collect()] == [(0, n - 1 if n else None) for n in range(40)] + [(0, None)]
    assert quoted_replies.linked_conversations(messages.limit(0)).count() == 0


def test_quotes_wrapped_anew_and_quotes_from_elsewhere(spark):
    # chat turns made up for this test
    rows = [
        (1, 0, "user", "The lamp in the hall is broken. Could you send somebody who\ncan mend it? Thanks."),
        (1, 1, "user", "Unrelated."),
        (1, 2, "assistant", "> The lamp in the hall\n> is broken. Could you send\n> somebody who can mend it?\nTomorrow. A poem:\n> Light, oh light\n> be bright"),
    ]
    found = quoted_replies.linked_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert [(r["turn"], r["reply_to"]) for r in found] == [(0, None), (2, 0), (1, None)]
    assert found[1]["text"] == "Tomorrow. A poem:\n> Light, oh light\n> be bright"


def by_hand(texts):
    """(reply_to, text) of each message of one conversation, line by line."""

    def parts(lines):
        whole = "\n".join(lines)
        plain = (re.sub(r"[\W_]+", "", x.lower()) for x in lines + re.split(r"[.!?]+\s+", whole))
        return {x for x in plain if x}

    first, results = {}, []
    for turn, text in enumerate(texts):
        runs = []
        for line in text.split("\n"):
            level = len(line) - len(line.lstrip(">"))
            if not runs or runs[-1][0] != level:
                runs.append((level, []))
            runs[-1][1].append(line[level:])
        levels, kept = {}, []
        for level, lines in runs:
            known = {x for x in parts(lines) if x in first} if level else set()
            for x in known:
                levels[x] = min(level, levels.get(x, level))
            if not known:
                kept += [">" * level + line for line in lines]
        outermost = [first[x] for x, level in levels.items() if level == min(levels.values())]
        results.append((max(outermost, key=lambda t: (outermost.count(t), t), default=None), "\n".join(kept).strip()))
        for level, lines in runs:
            for x in parts(lines) if level == 0 else ():
                first.setdefault(x, turn)
    return results


def test_matches_linking_by_hand(spark):
    # random lines of a few words, many of them quoting each other
    rng = random.Random(5)

    def line():
        return ">" * rng.choice([0, 0, 1, 1, 2]) + " ".join(rng.choice(["ab", "cd.", "ef?", "", "g"]) for _ in range(rng.randrange(4)))
    talks = [["\n".join(line() for _ in range(rng.randrange(1, 7))) for _ in range(8)] for _ in range(60)]
    rows = [(c, t, "user", text) for c, texts in enumerate(talks) for t, text in enumerate(texts)]
    found = quoted_replies.linked_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {(r["conv_id"], r["turn"]): (r["reply_to"], r["text"]) for r in found.collect()}
    assert got == {(c, t): want for c, texts in enumerate(talks) for t, want in enumerate(by_hand(texts))}
