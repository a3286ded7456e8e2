"""Rounding that agrees with Python's ``round(x, 1)`` on the exact binary value."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round1(col: Column | str) -> Column:
    """One-decimal rounding of the exact double, half to even (0.15 -> 0.1, 0.25 -> 0.2).

    ``format_number`` rounds the exact binary value the way Python does, unlike ``round``
    and ``bround``, which work on the decimal text. The grouping commas are removed before
    casting back.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.format_number(c, 1), ",", "").cast("double")


def mean1(total: Column | str, count: Column | str) -> Column:
    """``round1(total / count)``, or 0.0 when the count is 0 or null."""
    t = F.col(total) if isinstance(total, str) else total
    n = F.col(count) if isinstance(count, str) else count
    return F.coalesce(round1(F.try_divide(t.cast("double"), n.cast("double"))), F.lit(0.0))
