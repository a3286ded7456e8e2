"""Per-batch figures of the language report, over first sightings or first rows per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions.time import batch_end, is_recent
from repopulse.operators.dedup import earliest_per_key
from repopulse.operators.words import count_words


def first_sightings(rows: DataFrame, order: list[str], ts: str = "observed_at",
                    seconds: int = 60) -> DataFrame:
    """First sighting per full_name by ``order``, with the ``batch_end`` it arrived in."""
    fs = earliest_per_key(rows, ["full_name"], order)
    return fs.withColumn("batch_end", batch_end(ts, seconds))


def batch_firsts(rows: DataFrame, order: list[str], ts: str = "observed_at",
                 seconds: int = 60) -> DataFrame:
    """First row per (batch_end, full_name) by ``order``."""
    batched = rows.withColumn("batch_end", batch_end(ts, seconds))
    return earliest_per_key(batched, ["batch_end", "full_name"], order)


def sighting_totals(fs: DataFrame, key: str = "language") -> DataFrame:
    """Per (batch_end, key): new repositories, star sum and count, and recent first sightings."""
    return fs.groupBy("batch_end", key).agg(
        F.count(F.lit(1)).alias("new_repos"),
        F.coalesce(F.sum("stargazers_count"), F.lit(0)).cast("bigint").alias("star_sum"),
        F.count("stargazers_count").alias("n"),
        F.count_if(is_recent("pushed_at", "batch_end")).alias("recent"),
    )


def recent_per_batch(firsts: DataFrame, key: str = "language") -> DataFrame:
    """Per (batch_end, key): repositories whose first row of the batch is a recent push."""
    return (firsts.where(is_recent("pushed_at", "batch_end"))
            .groupBy("batch_end", key).agg(F.count(F.lit(1)).alias("pushes")))


def batch_word_counts(fs: DataFrame, key: str = "language") -> DataFrame:
    """Word occurrences per (batch_end, key, word) in first-sighting descriptions."""
    return count_words(fs, ["batch_end", key])
