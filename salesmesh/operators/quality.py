"""Data-quality operators: required fields, cleaning, deduplication, renames,
load stamps, counts and table profiles.

All functions are lazy: they add nodes to the logical plan and never run an
action, except ``get_row_count`` which returns a Python int.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmesh.functions.dates import parse_iso_date
from salesmesh.schema import REQUIRED_COLUMNS


def all_present(columns: Sequence[str]) -> Column:
    """True when none of ``columns`` is NULL (NaN and empty text count as present)."""
    if not columns:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def require_not_null(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows with NULL in any of ``columns``; an empty list keeps every row."""
    if not columns:
        return df
    return df.where(all_present(columns))


def positive_quantity_and_price() -> Column:
    """The cleaning filter: quantity > 0 and unit_price > 0 (NULL fails, NaN passes)."""
    return (F.col("quantity") > 0) & (F.col("unit_price") > 0)


def clean_sales(df: DataFrame, strict_dates: bool = False, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Parse ``order_date`` strictly as ``yyyy-MM-dd``, default a NULL discount to
    0.0, and keep rows with positive quantity and price.

    A malformed date becomes NULL and its row is kept (``strict_dates=True``
    raises instead; ``date_format`` names another layout).  Discounts
    outside 0..1 are left as they are.
    """
    return df.withColumns(
        {
            "order_date": parse_iso_date("order_date", strict=strict_dates, date_format=date_format),
            "discount": F.coalesce(F.col("discount"), F.lit(0.0)),
        }
    ).where(positive_quantity_and_price())


def reject_reason() -> Column:
    """The first rule a landed order line breaks, or NULL if it breaks none."""
    return (
        F.when(~all_present(REQUIRED_COLUMNS), F.lit("missing_required"))
        .when(F.col("quantity") <= 0, F.lit("bad_quantity"))
        .when(F.col("unit_price") <= 0, F.lit("bad_price"))
    )


def reject_quarantine(df: DataFrame) -> DataFrame:
    """Rows rejected by the required-field or cleaning rules, unchanged, plus ``reason``.

    Unparseable dates are not a rejection: those rows flow on with a NULL date.
    """
    return df.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (NULL = NULL, NaN = NaN)."""
    return df.distinct()


def survivor_order(df: DataFrame, keys: Sequence[str], latest: str | None = None) -> list[Column]:
    """Sort order that puts a key's survivor first: ``latest`` descending, then
    the remaining columns in table order ascending, NULLs last (Spark orders
    NaN above every number and strings by code point)."""
    rest = [c for c in df.columns if c not in keys and c != latest]
    order = [F.col(latest).desc_nulls_last()] if latest else []
    return order + [F.col(c).asc_nulls_last() for c in rest]


def dedup_by_key(df: DataFrame, keys: Sequence[str], latest: str | None = None) -> DataFrame:
    """Keep one row per key, choosing the survivor repeatably.

    The survivor has the greatest ``latest`` value (if given, NULLs last), then
    the smallest values of the remaining columns in table order, NULLs last,
    strings by code point and NaN above every number.  NULL keys form one key.
    The result does not depend on how the input is split or ordered.

    Spark plans the ``row_number() = 1`` filter as a window group limit that
    keeps only the best row per key inside every map task before the
    shuffle, so a hot key reaches its reducer as at most one row per map
    task, and all comparisons run in generated sort code.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("dedup_by_key needs at least one key column")
    missing = [k for k in keys + ([latest] if latest else []) if k not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    unorderable = [
        c for c in df.columns if c not in keys and isinstance(df.schema[c].dataType, T.MapType)
    ]
    if unorderable:
        raise TypeError(f"map columns cannot break ties: {unorderable}")
    window = Window.partitionBy(*keys).orderBy(*survivor_order(df, keys, latest))
    return (
        df.withColumn("__survivor", F.row_number().over(window))
        .where(F.col("__survivor") == 1)
        .drop("__survivor")
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Apply old-to-new renames one after another, in mapping order.

    Renames chain (``{a: b, b: c}`` turns ``a`` into ``c``); unknown names are
    ignored.
    """
    for old, new in mapping.items():
        df = df.withColumnRenamed(old, new)
    return df


def add_ingestion_timestamp(df: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Add ``ingestion_timestamp``: one instant for the whole query, or ``at`` if given."""
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn("ingestion_timestamp", stamp)


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``rows``: the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def get_row_count(df: DataFrame) -> int:
    """The number of rows of ``df`` as a Python int (runs an action)."""
    return int(row_count(df).first()["rows"])


def table_profile(df: DataFrame, label: str = "DataFrame") -> DataFrame:
    """Describe ``df``: one row per column with its 1-based position, name, SQL
    type name and nullability, plus the table's row count on every row."""
    meta = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(bool(f.nullable)).alias("nullable"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(
        F.lit(label).alias("label"), F.inline(meta), F.col("row_count")
    ).select("label", "position", "column_name", "data_type", "nullable", "row_count")
