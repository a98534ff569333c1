"""Date expressions: strict ISO parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c, strict: bool = False, date_format: str = "yyyy-MM-dd") -> Column:
    """Parse text that is exactly ``yyyy-MM-dd`` and names a real day.

    Anything else (unpadded parts, times, other layouts, spaces, words,
    impossible days such as ``2023-02-30``) becomes NULL, whatever the
    session's ANSI setting.  With ``strict=True`` a non-NULL text that does
    not parse raises an error instead.  Another ``date_format`` (a Spark
    datetime pattern) parses with that pattern alone.
    """
    c = _col(c)
    if date_format == "yyyy-MM-dd":
        shaped = (F.length(c) == 10) & c.rlike(ISO_DATE_PATTERN)
        parsed = F.when(shaped, F.try_to_date(c, date_format))
    else:
        parsed = F.try_to_date(c, date_format)
    if strict:
        return F.when(
            c.isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit("unparseable order_date: "), c)),
        ).otherwise(parsed).cast("date")
    return parsed


def is_bad_date_text(c) -> Column:
    """True for a non-NULL date text that ``parse_iso_date`` turns into NULL."""
    c = _col(c)
    return c.isNotNull() & parse_iso_date(c).isNull()


def date_parts(c) -> dict[str, Column]:
    """Integer year, month and day of month of a date column."""
    c = _col(c)
    return {"year": F.year(c), "month": F.month(c), "day": F.dayofmonth(c)}
