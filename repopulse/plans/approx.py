"""Approximate monitoring figures with bounded error, for fleet-scale use without exact state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators.metrics import first_sightings
from repopulse.operators.words import word_occurrences
from repopulse.plans.common import tracked_observations
from repopulse.sources.tables import observations


def approx_distinct_repos(spark: SparkSession, data_dir: str, rsd: float = 0.004) -> DataFrame:
    """HyperLogLog++ estimate of distinct repositories per raw language value.

    With a relative standard deviation of 0.4%, the 2% bound is five standard deviations.
    """
    obs = observations(spark, data_dir).select("language", "full_name")
    return obs.groupBy("language").agg(
        F.approx_count_distinct("full_name", rsd).cast("double").alias("estimate"))


def frequent_words(words: DataFrame, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent words per language with estimated counts, from rows (language, word).

    Each task keeps at most ``tracked`` words a language. An estimate is off by less than 3.5 / ``tracked``
    of the language's words.
    """
    top = F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})")
    found = words.groupBy("language").agg(top.alias("top")).select("language", F.inline("top").alias("word", "n"))
    return found.select("language", "word", F.col("n").cast("double").alias("estimate"))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent first-sighting words per tracked language, without a count for every word."""
    obs, _ = tracked_observations(spark, data_dir)
    return frequent_words(word_occurrences(first_sightings(obs, ["seq"]), ["language"]))
