"""Description cleaning and word splitting.

Words are what remains of a description after deleting every character that is not an
ASCII letter or a space, split on runs of spaces. Characters are deleted, not replaced,
so ``real-time`` becomes ``realtime`` and a tab glues its neighbours together. Case is kept.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a description keeps: ASCII letters and the plain space.
_NOT_KEPT = "[^a-zA-Z ]"
_WORD = "[a-zA-Z]+"


def clean_description(col: Column | str) -> Column:
    """Delete every character except ASCII letters and the space; null stays null."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _NOT_KEPT, "")


def tokenize(col: Column | str) -> Column:
    """Words of a description, in order, without empty strings; null for a null input."""
    return F.regexp_extract_all(clean_description(col), F.lit(_WORD), 0)


def is_one_json_value(col: Column | str) -> Column:
    """True if the text is exactly one JSON value, with nothing after it.

    The lenient reader ends at the first complete value, and takes quotes and numbers that JSON
    doesn't have; an array around the text shows what follows it.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    text = F.col(col) if isinstance(col, str) else col
    return F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", options)) == 1
