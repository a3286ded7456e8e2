"""Column-to-column helpers built from Spark's own expressions (no Python UDFs)."""

from repopulse.functions.labels import route_language
from repopulse.functions.numbers import round1
from repopulse.functions.text import clean_description, tokenize
from repopulse.functions.time import (age_seconds, batch_end, format_utc, is_recent,
                                      parse_pushed_at)

__all__ = ["age_seconds", "batch_end", "clean_description", "format_utc", "is_recent",
           "parse_pushed_at", "round1", "route_language", "tokenize"]
