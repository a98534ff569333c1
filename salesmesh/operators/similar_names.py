"""Product ids whose names are nearly the same: probably one product entered twice."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salesmesh.session import ship_package

#: One edit is allowed for so many characters of the longer name (similarity 0.8).
CHARACTERS_PER_EDIT = 5


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Lower case, composed accents, no outer white space and single spaces inside."""
    return names.map(lambda name: " ".join(unicodedata.normalize("NFC", name.lower()).split()))


def product_names(order_lines: DataFrame) -> DataFrame:
    """The different plain names of every product: product_id, name and name_id (a digest of the name).

    Rows are reduced to distinct spellings before any name is rewritten.
    Missing and blank names are left out.
    """
    ship_package(order_lines.sparkSession)
    spellings = order_lines.select("product_id", "product_name").dropna().distinct()
    names = spellings.select("product_id", plain_name("product_name").alias("name")).where("name <> ''")
    return names.distinct().withColumn("name_id", F.unhex(F.md5("name")))


def _pieces(names: DataFrame) -> DataFrame:
    """Each name cut into one piece more than edits are allowed, so that one piece survives them all."""
    n, count = F.col("n"), F.expr(f"int(n div {CHARACTERS_PER_EDIT}) + 1")
    cut = names.withColumn("count", count).withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
    start, end = F.expr("int(piece * n div count)"), F.expr("int((piece + 1) * n div count)")
    return cut.select(
        F.col("id").alias("long_id"), n.alias("long_n"), "piece", (F.col("count") - 1).alias("edits"),
        start.alias("long_at"), F.substring("name", start + 1, end - start).alias("text"),
    )


def _substrings(names: DataFrame) -> DataFrame:
    """All parts of each name that are as long as a piece can be."""
    widths = F.when(F.col("n") < 4 * CHARACTERS_PER_EDIT, F.array(*map(F.lit, (2, 3, 4, 5)))).otherwise(F.array(F.lit(4), F.lit(5)))
    spread = names.withColumn("width", F.explode(widths)).where("width <= n")
    spread = spread.withColumn("short_at", F.explode(F.sequence(F.lit(0), F.col("n") - F.col("width"))))
    text = F.substring("name", F.col("short_at") + 1, F.col("width"))
    return spread.select(F.col("id").alias("short_id"), F.col("n").alias("short_n"), "short_at", text.alias("text"))


def _may_match() -> Column:
    """Whether a shared piece lies where an alignment within the allowed edits could put it.

    Some unharmed piece number i (from 0) has at most i edits before it and at
    most ``edits - i`` after it, and each edit shifts the text by one at most.
    """
    ahead = F.col("long_at") - F.col("short_at")
    longer = F.col("long_n") - F.col("short_n")
    return (
        longer.between(0, F.col("edits"))
        & (F.abs(ahead) <= F.col("piece"))
        & (F.abs(longer - ahead) <= F.col("edits") - F.col("piece"))
        & (F.col("long_id") != F.col("short_id"))
    )


def similar_product_names(named: DataFrame) -> DataFrame:
    """Pairs of product ids with names at least 0.8 alike: product_a < product_b, and their similarity.

    ``named`` is a stored result of ``product_names``.  Similarity is 1 less the
    edits between two names over the length of the longer, and two products are
    as similar as their closest names.  No pair is missed: names meet on pieces
    that the allowed edits cannot all change, each pair is compared once, and
    only then are names replaced by their products.
    """
    names = named.select(F.col("name_id").alias("id"), "name", F.length("name").alias("n")).distinct()
    meetings = _pieces(names.where(F.col("n") >= CHARACTERS_PER_EDIT)).join(_substrings(names), "text").where(_may_match())
    pairs = meetings.select("long_id", "short_id").distinct()

    side = lambda role: names.select(*[F.col(c).alias(f"{role}_{c}") for c in names.columns])
    edits = F.levenshtein("long_name", "short_name")
    compared = pairs.join(side("long"), "long_id").join(side("short"), "short_id").withColumn("edits", edits)
    alike = compared.where(F.col("edits") * CHARACTERS_PER_EDIT <= F.col("long_n")).select(
        "long_id", "short_id", (1 - F.col("edits") / F.col("long_n")).alias("similarity")
    )
    same = names.select(F.col("id").alias("long_id"), F.col("id").alias("short_id"), F.lit(1.0).alias("similarity"))

    products = lambda role: named.select(F.col("name_id").alias(f"{role}_id"), F.col("product_id").alias(f"{role}_product"))
    both = alike.union(same).join(products("long"), "long_id").join(products("short"), "short_id")
    return (
        both.where("long_product <> short_product")
        .groupBy(F.least("long_product", "short_product").alias("product_a"), F.greatest("long_product", "short_product").alias("product_b"))
        .agg(F.max("similarity").alias("similarity"))
    )
