"""The silver build: landed order lines to one clean, enriched row per order id.

Order matters: required fields are checked before dates are parsed (a
missing date is dropped, a malformed one flows on as NULL), and cleaning
precedes deduplication, so an invalid row never displaces a valid one with
the same order id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesmesh.operators.enrich import add_date_parts, add_revenue_columns
from salesmesh.operators.quality import clean_sales, dedup_by_key, require_not_null
from salesmesh.schema import REQUIRED_COLUMNS


def cleaned_rows(order_lines: DataFrame) -> DataFrame:
    """Rows passing the required-field and cleaning rules, before deduplication."""
    return clean_sales(require_not_null(order_lines, REQUIRED_COLUMNS))


def silver_rows(order_lines: DataFrame, latest: str | None = "landed_at") -> DataFrame:
    """One row per order id: the latest-landed clean version, with revenue and date parts.

    Ties (and inputs without ``latest``) are broken by the smallest cleaned
    values of the remaining columns in table order, NULLs last.
    """
    cleaned = cleaned_rows(order_lines)
    if latest is not None and latest not in cleaned.columns:
        latest = None
    survivors = dedup_by_key(cleaned, ["order_id"], latest=latest)
    return add_date_parts(add_revenue_columns(survivors))
