"""Batch assignment, push ages and UTC formatting."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_SECONDS = 60


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def batch_end(ts: Column | str, seconds: int = BATCH_SECONDS) -> Column:
    """End of the tumbling batch holding ``ts``: truncated to the period, plus one period.

    Computed on epoch seconds, so it does not depend on the session time zone.
    """
    secs = F.unix_seconds(_c(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)) + F.lit(seconds))


def age_seconds(pushed_at: Column | str, as_of: Column | str) -> Column:
    """Whole seconds from a push to ``as_of``; negative for pushes after it, null if unknown."""
    return F.unix_seconds(_c(as_of)) - F.unix_seconds(_c(pushed_at))


def is_recent(pushed_at: Column | str, as_of: Column | str, seconds: int = BATCH_SECONDS) -> Column:
    """True when the push is at most ``seconds`` old at ``as_of``; future pushes count, null never."""
    return F.coalesce(age_seconds(pushed_at, as_of) <= F.lit(seconds), F.lit(False))


def parse_pushed_at(col: Column | str) -> Column:
    """ISO-8601 date-time with ``Z`` or an offset to an instant; anything else null.

    Seconds may be missing, and offsets may be written ``+02:00``, ``+0200`` or ``+02``.
    """
    text = _c(col)
    zoned = text.rlike(r"T[0-9:.]+(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")
    return F.when(zoned, F.try_to_timestamp(
        text, F.lit("yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS][.SSS][.S][XXX][XX][X]")))


def format_utc(ts: Column | str, pattern: str) -> Column:
    """Render an instant as UTC wall-clock time; ``pattern`` may use yyyy, MM, dd, HH, mm and ss.

    Computed from epoch seconds: a session's time zone would shift hours that its clock skips.
    """
    seconds = F.unix_seconds(_c(ts))
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).cast("string")
    clock = F.pmod(seconds, F.lit(86400))
    fields = {"yyyy": F.substring(day, 1, 4), "MM": F.substring(day, 6, 2), "dd": F.substring(day, 9, 2)}
    for name, size, most in (("HH", 3600, 24), ("mm", 60, 60), ("ss", 1, 60)):
        fields[name] = F.lpad((F.floor(clock / size) % most).cast("string"), 2, "0")
    parts = re.split("(yyyy|MM|dd|HH|mm|ss)", pattern.replace("'", ""))
    return F.concat(*[fields.get(p, F.lit(p)) for p in parts if p])
