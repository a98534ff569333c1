"""Scalar column expressions shared by the operators (all JVM-side)."""

from salesmesh.functions.dates import date_parts, parse_iso_date, is_bad_date_text

__all__ = [
    "date_parts",
    "parse_iso_date",
    "is_bad_date_text",
]
