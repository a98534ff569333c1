"""Lazy DataFrame-to-DataFrame operators: quality rules, enrichment, reports."""
