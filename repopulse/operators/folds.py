"""Order-dependent folds over per-batch summaries.

Two running figures are not expressible as window aggregates: the rounded running mean,
whose rounding makes every step depend on the previous one, and the running top-k of
cumulative word counts. Both fold over per-batch summaries that Spark has already
reduced, grouped by language, so each group holds a bounded number of rows per batch
(one summary row, or at most k candidate words) no matter how many sightings arrived.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle

# The grouped and per-partition functions below run in Python workers. Pickling this module
# by value ships them with the task, so workers need only pandas, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def merge_rounded_mean(state: tuple[float, int] | None, batch_sum: int, batch_count: int):
    """One step of the rounded running mean.

    The batch mean is rounded to one decimal; the first batch with stars sets the state;
    later ones merge the rounded products and round again: m = r((r(m*n) + r(b*c)) / (n+c)).
    Batches without stars leave the state unchanged.
    """
    if batch_count <= 0:
        return state
    parts = [(round(batch_sum / batch_count, 1), batch_count)]
    if state is None:
        return parts[0]
    parts.insert(0, state)
    seen = sum(count for _, count in parts)
    return round(sum(round(mean * count, 1) for mean, count in parts) / seen, 1), seen


def fold_rounded_means(batches: Iterable[tuple[object, int, int]]):
    """Yield (batch_end, mean, n) for (batch_end, star_sum, count) rows in batch order."""
    state = None
    for be, s, c in batches:
        state = merge_rounded_mean(state, int(s or 0), int(c or 0))
        yield be, (state[0] if state else 0.0), (state[1] if state else 0)


def merge_top(state: dict[str, int], updates: Iterable[tuple[str, int]], k: int) -> dict[str, int]:
    """New running top-k from the previous top-k and the batch's updated cumulative counts.

    Counts never decrease, so a word outside the previous top-k that did not change stays
    beaten by the k words above it; the previous top-k plus the updated words suffice.
    """
    merged = dict(state)
    for word, n in updates:
        merged[word] = int(n)
    best = sorted(merged.items(), key=lambda t: (-t[1], t[0]))[:k]
    return dict(best)


def rounded_mean_series(per_batch: DataFrame, key: str = "language") -> DataFrame:
    """Fold (key, batch_end, star_sum, n) per key in batch order into (mean, n) per batch."""
    out_schema = f"{key} string, batch_end timestamp, mean double, n bigint"

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("batch_end", kind="stable")
        k = pdf[key].iloc[0]
        rows = [(k, be, m, n) for be, m, n in
                fold_rounded_means(zip(pdf["batch_end"], pdf["star_sum"], pdf["n"]))]
        return pd.DataFrame(rows, columns=[key, "batch_end", "mean", "n"])

    return (per_batch.select(key, "batch_end", "star_sum", "n")
            .groupBy(key).applyInPandas(fold, out_schema))


def running_top_words(cum_counts: DataFrame, batch_ends: DataFrame, key: str = "language",
                      k: int = 10) -> DataFrame:
    """Top-k words per key as they stand at each batch end.

    ``cum_counts`` holds (key, batch_end, word, cum): a word's cumulative count at each
    batch where it changed. Only the k best changed words of each batch can enter a top-k
    (the others are beaten by k words of the same batch), so those candidates are cut per
    batch in Spark first. ``batch_ends`` (key, batch_end) lists every batch to report;
    quiet batches repeat the previous list. Output: (batch_end, key, rank, word, n).
    """
    from repopulse.operators.words import top_k

    cands = top_k(cum_counts.withColumnRenamed("cum", "n"), [key, "batch_end"], k)
    feed = (cands.select(key, "batch_end", "word", "n")
            .unionByName(batch_ends.select(key, "batch_end",
                                           F.lit(None).cast("string").alias("word"),
                                           F.lit(None).cast("bigint").alias("n"))))
    out_schema = f"batch_end timestamp, {key} string, rank int, word string, n bigint"

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        kv = pdf[key].iloc[0]
        state: dict[str, int] = {}
        rows = []
        for be, grp in pdf.groupby("batch_end", sort=True):
            upd = grp.dropna(subset=["word"])
            if len(upd):
                state = merge_top(state, zip(upd["word"], upd["n"]), k)
            for rank, (word, n) in enumerate(sorted(state.items(), key=lambda t: (-t[1], t[0])), 1):
                rows.append((be, kv, rank, word, n))
        return pd.DataFrame(rows, columns=["batch_end", key, "rank", "word", "n"])

    return feed.groupBy(key).applyInPandas(fold, out_schema)
