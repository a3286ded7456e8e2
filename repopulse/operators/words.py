"""Word occurrence counts and top-k word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.text import tokenize


def word_occurrences(df: DataFrame, keys: list[str], text: str = "description") -> DataFrame:
    """One row per word occurrence, carrying ``keys``; null texts give no rows."""
    return df.select(*keys, F.explode(tokenize(text)).alias("word"))


def count_words(df: DataFrame, keys: list[str], text: str = "description") -> DataFrame:
    """Occurrences per (keys, word). Partial aggregation combines hot words map-side."""
    return word_occurrences(df, keys, text).groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def top_k(df: DataFrame, group: list[str], k: int = 10, score: str = "n", tie: str = "word") -> DataFrame:
    """Keep the ``k`` highest rows per group, ties by ``tie`` ascending, with ``rank`` from 1.

    ``row_number() <= k`` is planned as a window group limit, which also trims each
    partition before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(F.col(score).desc(), F.col(tie).asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def gather_words(ranked: DataFrame, group: list[str], out: str = "words") -> DataFrame:
    """Collect ranked (word, n) rows into one list per group, in rank order (at most k items)."""
    pairs = F.sort_array(F.collect_list(F.struct("rank", "word", "n")))
    as_words = F.transform(pairs, lambda p: F.struct(p["word"].alias("word"), p["n"].alias("n")))
    return ranked.groupBy(*group).agg(as_words.alias(out))


def empty_words():
    """An empty word list of the result type."""
    return F.array().cast("array<struct<word:string,n:bigint>>")
