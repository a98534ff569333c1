"""URL filters by dated lists, with DataFrame functions only.

Lists of blocked and allowed domains change over time.  Each entry holds from
its date until the next entry for the same domain, and every capture is judged
by the entries that held when it was fetched.  The as-of join runs once per
host and day, so a host with a third of all captures costs no more than others.
Domains above very many hosts, such as ``com``, are dropped before the join if
no list names them, and split over several tasks if one does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmesh.llm.storage import small_enough, stored

#: Visits (a host on a day) of one domain that a task joins with the lists.
DOMAIN_VISITS = 200_000

ACTIONS = ("remove", "allow", "block")  # of entries on one day, the last in this order counts


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without user, port or final dot; NULL if there is none."""
    host = F.regexp_extract(F.lower(url), "^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    host = F.regexp_replace(host, "\\.+$", "")
    return F.when(F.length(host) > 0, host)


def list_intervals(entries: DataFrame) -> DataFrame:
    """Turn list entries (domain, action, listed_on) into intervals: domain, action, since, until.

    ``until`` is the first day the entry no longer holds, or NULL.  An entry
    ``remove`` ends the one before it.  Entries without domain or date, or with
    another action, are left out; repeated entries count once.
    """
    rank = F.array_position(F.array(*map(F.lit, ACTIONS)), F.lower("action"))
    valid = entries.select(F.lower("domain").alias("domain"), F.to_date("listed_on").alias("since"), rank.alias("rank"))
    daily = valid.where("domain is not null and since is not null and rank > 0").groupBy("domain", "since").agg(F.max("rank").alias("rank"))
    held = daily.withColumn("until", F.lead("since").over(Window.partitionBy("domain").orderBy("since")))
    return held.where("rank > 1").select("domain", F.when(F.col("rank") == 3, "block").otherwise("allow").alias("action"), "since", "until")


def _split_crowded(asked: DataFrame, listed: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Number the parts in which each domain is joined, on both sides of the join.

    Domains with more than ``most`` visits are few: at most the number of visits
    times their labels, divided by ``most``.
    """
    crowds = asked.groupBy("domain").count().where(F.col("count") > most)
    names = listed.select("domain", F.lit(True).alias("named")).distinct()
    parts = F.when(F.col("named"), F.ceil(F.col("count") / most).cast("int")).otherwise(0)
    crowded = stored(crowds.join(names, "domain", "left").select("domain", parts.alias("parts")), "crowded-domains")
    crowded = small_enough(crowded)
    spread = F.coalesce(F.pmod(F.xxhash64("host", "fetched_on"), F.col("parts")), F.lit(0)).cast("int")
    left = asked.join(crowded, "domain", "left").where("parts is null or parts > 0").withColumn("part", spread)
    right = listed.join(crowded, "domain", "left").withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    return left.drop("parts"), right.drop("parts")


def judge_captures(captures: DataFrame, entries: DataFrame, domain_visits: int = DOMAIN_VISITS) -> DataFrame:
    """Judge each capture by the list entry in force for its host when it was fetched.

    ``captures`` has page_id, url and fetched_on.  An entry covers its domain
    and all below it; the longest domain decides.  Returns one row per capture:
    page_id, host, fetched_on (a date), rule (the deciding domain, or NULL) and
    blocked.  Captures without a host or date are kept and not blocked.
    ``domain_visits`` changes how the work is split, not the result.
    """
    seen = captures.select("page_id", host_of(F.col("url")).alias("host"), F.to_date("fetched_on").alias("fetched_on"))
    labels = F.split("host", "\\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    visits = seen.where("host is not null and fetched_on is not null").select("host", "fetched_on").distinct()
    visits = stored(visits, "visits")
    asked = visits.select("host", "fetched_on", F.explode(domains).alias("domain"))
    holds = (F.col("fetched_on") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_on") < F.col("until")))
    asked, listed = _split_crowded(asked, list_intervals(entries), domain_visits)
    active = asked.join(listed, ["domain", "part"]).where(holds)
    ruling = active.groupBy("host", "fetched_on").agg(F.max(F.struct(F.length("domain").alias("length"), "domain", "action")).alias("entry"))
    return seen.join(ruling, ["host", "fetched_on"], "left").select(
        "page_id", "host", "fetched_on", F.col("entry.domain").alias("rule"), F.coalesce(F.col("entry.action") == "block", F.lit(False)).alias("blocked")
    )
