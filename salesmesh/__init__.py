"""salesmesh: sales analytics on Spark.

Landed order feeds (typed order lines, raw CSV text lines, raw JSON bodies) are
validated, cleaned and deduplicated into bronze and silver tables, and turned
into revenue reports.  Every operator is a lazy DataFrame-to-DataFrame
function built from Spark's own expressions; jobs that store tables take
their locations as arguments.
"""

__all__ = ["schema"]
