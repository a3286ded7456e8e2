"""The catch-all language label used by the coded semantics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# These two languages are recognised by name; every other value is labelled Go.
NAMED_LABELS = ("Python", "Java")
DEFAULT_LABEL = "Go"
LABEL_ORDER = ("Python", "Java", "Go")


def route_language(col: Column | str) -> Column:
    """Python if the value is exactly 'Python', Java if 'Java', otherwise Go."""
    c = F.col(col) if isinstance(col, str) else col
    out = F.lit(DEFAULT_LABEL)
    for name in reversed(NAMED_LABELS):
        out = F.when(c == F.lit(name), F.lit(name)).otherwise(out)
    return out
