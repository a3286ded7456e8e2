"""A ledger of quality rules: evaluate each rule once, decide later.

One pass over the texts measures every document and stores which rules it fails as bits of a
long. Policies are named sets of rules; applying one, comparing versions or asking what a rule
costs only needs the narrow ledger and bitwise operations, never the texts again.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.llm import textscan as ts
from repopulse.llm.annotate import annotate
from repopulse.llm.staging import documents

WINDOW = 5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_letters", "n_capitals", "n_marks"]

# Rules by bit: a name and when a document fails it, over the measurements.
RULES = [
    ("too_few_words", "n_words < 10"),
    ("repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 14 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("duplicate_lines", "n_lines > 3 AND 10 * n_dup_lines > 3 * n_lines"),
    ("capitals", "n_letters >= 20 AND 2 * n_capitals > n_letters"),
    ("marks", "n_words >= 10 AND 10 * n_marks > 3 * n_words"),
    ("few_letters", "2 * n_letters < word_chars"),
]

# Versions of the policy: the rules each enforces.
POLICIES = {
    "base": ["too_few_words", "repeated_windows"],
    "v1": ["too_few_words", "repeated_windows", "symbols", "few_letters"],
    "v2": [name for name, _ in RULES],
}

_SYMBOL, _LETTER, _CAPITAL, _MARK, _HEAD = (np.zeros(256, dtype=bool) for _ in range(5))
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL[0x41:0x5B] = True
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = _LETTER[0xC3:0xF5] = True
_MARK[list(b"!?|")] = True
_HEAD[:0x80] = _HEAD[0xC0:] = True


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """True flags in each text."""
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])


def repeated_words(hashes: np.ndarray, words: ts.Words, width: int) -> np.ndarray:
    """Per text, the words that lie in a run of ``width`` words found twice or more in it."""
    first = ts.full_runs(words, width)
    covered = np.zeros(len(hashes) + 1, dtype=np.int64)
    if len(first):
        keys = ts.run_hashes(hashes, width)[first] ^ ts.mix(words.owners[first].astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(keys), dtype=bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        np.add.at(covered, first[twice], 1)
        np.add.at(covered, first[twice] + width, -1)
    return _sums(np.cumsum(covered)[:-1] > 0, words.bounds)


def measure(s: ts.Slice) -> dict[str, np.ndarray]:
    """All measurements of the texts of a slice."""
    words = ts.find_words(s, ts.SPACED_WORD)
    prefix = ts.rolling_prefix(s.data)
    inside = ts.SPACED_WORD[s.data]

    breaks = np.flatnonzero(s.data == 0x0A)
    begins = np.union1d(breaks + 1, s.offsets[:-1])
    begins = begins[begins < len(s.data)]
    begins = begins[s.data[begins] != 0x0A]
    ends = np.union1d(breaks, s.offsets[1:])
    ends = ends[np.searchsorted(ends, begins, side="right")]
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, begins)
    begins, ends = begins[filled], ends[filled]
    owner = np.searchsorted(s.offsets, begins, side="right") - 1
    lines = np.bincount(owner, minlength=s.n)
    keys = ts.range_hashes(prefix, begins, ends) ^ ts.mix(owner.astype(np.uint64) + np.uint64(1))
    _, at = np.unique(keys, return_index=True)
    return {
        "n_words": words.counts,
        "word_chars": _sums(inside & _HEAD[s.data], s.offsets),
        "n_symbols": _sums(_SYMBOL[s.data], s.offsets),
        "n_dup_lines": lines - np.bincount(owner[at], minlength=s.n),
        "n_repeat_words": repeated_words(ts.range_hashes(prefix, words.starts, words.ends), words, WINDOW),
        "n_lines": lines,
        "n_letters": _sums(_LETTER[s.data], s.offsets),
        "n_capitals": _sums(_CAPITAL[s.data], s.offsets),
        "n_marks": _sums(_MARK[s.data], s.offsets),
    }


def measure_texts(texts: pa.Array) -> list[np.ndarray]:
    parts = [measure(s) for s in ts.slices(texts)]
    return [np.concatenate([p[m] for p in parts]) for m in MEASURES]


def ledger(docs: DataFrame, keep: list[str], text_column: str = "text") -> DataFrame:
    """The columns ``keep`` of each document, every measurement, and ``failed``, the bits of failed rules.

    A null text counts as empty: no words, no lines. Whole texts are measured, however long.
    Rows are kept one for one, repeated ids included.
    """
    fields = T.StructType([T.StructField(m, T.LongType()) for m in MEASURES])
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, rule) in enumerate(RULES)]
    failed = reduce(lambda a, b: a.bitwiseOR(b), bits)
    return annotate(docs, text_column, fields, measure_texts, keep).withColumn("failed", failed.cast("long"))


def mask(policy: str) -> int:
    """The bits of the rules that a policy enforces."""
    return sum(1 << i for i, (name, _) in enumerate(RULES) if name in POLICIES[policy])


def passes(policy: str) -> F.Column:
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and that only it rejects.

    The second number is what switching the rule off would bring back. One aggregation over the
    ledger; a row per rule.
    """
    failed = F.col("failed").bitwiseAND(F.lit(mask(policy)))
    named = [(i, name) for i, (name, _) in enumerate(RULES) if name in POLICIES[policy]]
    sums = rows.agg(*[F.count_if(failed.bitwiseAND(F.lit(1 << i)) != 0).alias(f"fails_{i}") for i, _ in named],
                    *[F.count_if(failed == F.lit(1 << i)).alias(f"only_{i}") for i, _ in named])
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"fails_{i}").alias("fails"), F.col(f"only_{i}").alias("only"))
        for i, name in named])))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, and whether the current policy keeps it."""
    rows = ledger(documents(spark, data_dir), ["doc_id"])
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~passes("base")).alias("base_failed"), passes("v2").alias("kept"), "failed")
