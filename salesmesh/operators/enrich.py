"""Enrichment operators: revenue and calendar columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmesh.functions.dates import date_parts


def add_revenue_columns(df: DataFrame) -> DataFrame:
    """Add ``gross_revenue = quantity * unit_price`` and
    ``net_revenue = gross_revenue * (1 - discount)``, unrounded doubles.

    The multiplication order is fixed so results match bit for bit.
    """
    gross = F.col("quantity") * F.col("unit_price")
    return df.withColumns(
        {"gross_revenue": gross, "net_revenue": gross * (F.lit(1) - F.col("discount"))}
    )


def add_date_parts(df: DataFrame, date_column: str = "order_date") -> DataFrame:
    """Add integer ``year``, ``month`` and ``day`` (of month); NULL for a NULL date."""
    return df.withColumns(date_parts(date_column))
