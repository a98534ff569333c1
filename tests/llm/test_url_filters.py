"""Dated lists against looking every capture up by hand."""

import datetime as dt
import random

import pytest

from salesmesh.llm import url_filters


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def ruling(host, when, entries):
    """The longest listed domain above ``host`` whose last entry up to ``when`` is no removal."""
    labels = (host or "").split(".")
    for n in range(len(labels)):
        domain = ".".join(labels[n:])
        past = [(d, url_filters.ACTIONS.index(a)) for x, a, d in entries if x == domain and d and when and d <= when and a in url_filters.ACTIONS]
        if host and past and max(past)[1]:
            return domain, max(past)[1] == 2
    return None, False


@pytest.mark.parametrize("domain_visits", [url_filters.DOMAIN_VISITS, 7])
def test_matches_a_lookup_by_hand(spark, domain_visits):
    rng = random.Random(3)
    domains = ["com", "a.com", "b.a.com", "c.b.a.com", "d.com", "x.org"]
    entries = [(rng.choice(domains), rng.choice(url_filters.ACTIONS), day(rng.randrange(40))) for _ in range(60)]
    entries += [entries[0], (None, "block", day(1)), ("x.org", "block", None), ("x.org", "ban", day(0)), ("com", None, day(39))]
    captures = [(n, rng.choice(["c.b.a.com", "b.a.com", "d.com", "x.org", "net"]), day(rng.randrange(45))) for n in range(300)]
    rows = [(n, f"HTTPS://u@{h.upper()}:80/p?q=http://a.com", d, "x") for n, h, d in captures] + [(900, None, day(3), "x"), (901, "no url", day(3), "x"), (902, "http://d.com", None, "x")]
    judged = url_filters.judge_captures(
        spark.createDataFrame(rows, "page_id long, url string, fetched_on date, host string"),
        spark.createDataFrame(entries, "domain string, action string, listed_on date"),
        domain_visits,
    )
    captures += [(900, None, day(3)), (901, None, day(3)), (902, "d.com", None)]
    assert {r["page_id"]: (r["host"], r["rule"], r["blocked"]) for r in judged.collect()} == {n: (h, *ruling(h, d, entries)) for n, h, d in captures}
    assert judged.count() == len(captures)


def test_empty_lists(spark):
    captures = spark.createDataFrame([(1, "http://a.com/", day(0))] * 2, "page_id long, url string, fetched_on date")
    entries = spark.createDataFrame([], "domain string, action string, listed_on date")
    assert [r["blocked"] for r in url_filters.judge_captures(captures, entries).collect()] == [False, False]
    assert url_filters.judge_captures(captures.limit(0), entries).count() == 0
