"""Running figures since the start of the feed, per batch and tracked language.

Per-batch summaries are reduced by aggregation first (a few rows per batch and language),
then accumulated with windows over that small table, so the cost of the running step
follows the length of the run, not the number of sightings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions.numbers import mean1, round1
from repopulse.functions.time import batch_end
from repopulse.operators import metrics
from repopulse.operators.batches import batch_range, language_grid, running_sum
from repopulse.operators.folds import rounded_mean_series, running_top_words as fold_top_words
from repopulse.operators.words import top_k
from repopulse.session import materialize
from repopulse.plans.common import (SQL_FIRST_WORDS, SQL_ROUND1, SQL_TRACKED_FIRSTS, sql_rounded_fold,
                                     tracked_observations)
from repopulse.sources.tables import observations


class RunningState:
    """First sightings of tracked languages and the dense grid they are reported on."""

    def __init__(self, spark: SparkSession, data_dir: str):
        obs, self.languages = tracked_observations(spark, data_dir)
        self.observations = obs
        ends = observations(spark, data_dir).select(batch_end("observed_at").alias("batch_end"))
        self.grid = language_grid(batch_range(ends), self.languages)

    @property
    def first(self) -> DataFrame:
        """First sightings with all their columns."""
        return metrics.first_sightings(self.observations, ["seq"])

    def totals(self) -> DataFrame:
        """Grid rows with per-batch sums and their running totals."""
        # Descriptions are long and not part of any total.
        per = metrics.sighting_totals(metrics.first_sightings(self.observations.drop("description"), ["seq"]))
        g = self.grid.join(per, ["batch_end", "language"], "left").fillna(
            0, subset=["new_repos", "star_sum", "n", "recent"])
        return (g.withColumn("total", running_sum("new_repos"))
                .withColumn("pushes_total", running_sum("recent"))
                .withColumn("star_sum_total", running_sum("star_sum"))
                .withColumn("n_total", running_sum("n")))

    def word_cumulative(self) -> DataFrame:
        """(language, batch_end, word, cum): cumulative count at each batch where a word changed."""
        per = metrics.batch_word_counts(self.first)
        w = (Window.partitionBy("language", "word").orderBy("batch_end")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return per.withColumn("cum", F.sum("n").over(w)).select("language", "batch_end", "word", "cum")

    def top_words_by_batch(self, k: int = 10) -> DataFrame:
        return fold_top_words(self.word_cumulative(), self.grid, "language", k)


def running_repo_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct repositories per tracked language seen up to each batch."""
    t = RunningState(spark, data_dir).totals()
    return t.select("batch_end", "language", F.col("total").cast("bigint").alias("total"))


def running_recent_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded push counter: first sightings recent at their batch end, summed since the start."""
    t = RunningState(spark, data_dir).totals()
    return t.select("batch_end", "language", F.col("pushes_total").cast("bigint").alias("pushes"))


def running_avg_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """True running mean of first-sighting stars, rounded once to one decimal."""
    t = RunningState(spark, data_dir).totals()
    return t.select("batch_end", "language",
                    F.col("star_sum_total").cast("bigint").alias("star_sum"),
                    F.col("n_total").cast("bigint").alias("n"),
                    mean1("star_sum_total", "n_total").alias("mean"))


def running_avg_stars_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drifting mean: rounded batch means merged into a rounded running mean."""
    t = RunningState(spark, data_dir).totals()
    folded = rounded_mean_series(t.select("language", "batch_end", "star_sum", "n"))
    return folded.select("batch_end", "language", "mean", "n")


def mean_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated and coded running means side by side, with their rounded difference."""
    t = materialize(RunningState(spark, data_dir).totals())
    stated = t.select("batch_end", "language", mean1("star_sum_total", "n_total").alias("stated"))
    coded = (rounded_mean_series(t.select("language", "batch_end", "star_sum", "n"))
             .select("batch_end", "language", F.col("mean").alias("coded")))
    return (stated.join(coded, ["batch_end", "language"])
            .select("batch_end", "language", "stated", "coded",
                    round1(F.col("coded") - F.col("stated")).alias("diff")))


def running_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole vocabulary per tracked language over all first sightings, never pruned."""
    st = RunningState(spark, data_dir)
    per = metrics.batch_word_counts(st.first)
    return (per.groupBy("language", "word")
            .agg(F.sum("n").cast("bigint").alias("n"), F.min("batch_end").alias("first_batch_end")))


def top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent first-sighting words per tracked language."""
    st = RunningState(spark, data_dir)
    from repopulse.operators.words import count_words
    counts = count_words(st.first, ["language"])
    return top_k(counts, ["language"], k).select("language", "rank", "word", "n")


def running_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The top k words per tracked language as they stood at the end of every batch."""
    return RunningState(spark, data_dir).top_words_by_batch(k).select(
        "batch_end", "language", "rank", "word", "n")


# DuckDB reference SQL for the jobs above.
_SQL_PER_BATCH = f"""
WITH {SQL_TRACKED_FIRSTS.strip()},
per AS (SELECT grid.e, grid.language, count(firsts.seq) AS new_repos,
               count(firsts.seq) FILTER (WHERE firsts.e - epoch(firsts.pushed_at)::BIGINT <= 60) AS recent,
               coalesce(sum(firsts.stargazers_count), 0) AS star_sum, count(firsts.stargazers_count) AS n
        FROM grid LEFT JOIN firsts ON firsts.e = grid.e AND firsts.language = grid.language GROUP BY ALL),
run AS (SELECT e, language,
               sum(new_repos) OVER w AS total, sum(recent) OVER w AS pushes,
               sum(star_sum) OVER w AS star_sum, sum(n) OVER w AS n
        FROM per WINDOW w AS (PARTITION BY language ORDER BY e))"""

RUNNING_REPO_TOTALS_SQL = _SQL_PER_BATCH + """
SELECT to_timestamp(e) AS batch_end, language, total::BIGINT AS total FROM run"""

RUNNING_RECENT_PUSHES_SQL = _SQL_PER_BATCH + """
SELECT to_timestamp(e) AS batch_end, language, pushes::BIGINT AS pushes FROM run"""

RUNNING_AVG_STARS_SQL = _SQL_PER_BATCH + f"""
SELECT to_timestamp(e) AS batch_end, language, star_sum::BIGINT AS star_sum, n::BIGINT AS n,
       CASE WHEN n = 0 THEN 0.0 ELSE {SQL_ROUND1.format(x="star_sum / n")} END AS mean FROM run"""

RUNNING_WORD_COUNTS_SQL = f"""
WITH {SQL_TRACKED_FIRSTS.strip()}, {SQL_FIRST_WORDS.strip()}
SELECT language, word, sum(n)::BIGINT AS n, to_timestamp(min(e)) AS first_batch_end FROM word_counts GROUP BY ALL"""

TOP_WORDS_SQL = f"""
WITH {SQL_TRACKED_FIRSTS.strip()}, {SQL_FIRST_WORDS.strip()},
totals AS (SELECT language, word, sum(n) AS n FROM word_counts GROUP BY ALL)
SELECT language, rank::INTEGER AS rank, word, n::BIGINT AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY language ORDER BY n DESC, word) AS rank FROM totals)
WHERE rank <= 10"""

# Brute force: every word's cumulative count at every batch, ranked.
RUNNING_TOP_WORDS_SQL = f"""
WITH {SQL_TRACKED_FIRSTS.strip()}, {SQL_FIRST_WORDS.strip()},
cum AS (SELECT grid.e, grid.language, w.word, sum(w.n) AS n
        FROM grid JOIN word_counts w ON w.language = grid.language AND w.e <= grid.e GROUP BY ALL)
SELECT to_timestamp(e) AS batch_end, language, rank::INTEGER AS rank, word, n::BIGINT AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY e, language ORDER BY n DESC, word) AS rank FROM cum)
WHERE rank <= 10"""

RUNNING_AVG_STARS_ROUNDED_SQL = f"""
WITH RECURSIVE {SQL_TRACKED_FIRSTS.strip()},
per AS (SELECT grid.e, grid.language, coalesce(sum(firsts.stargazers_count), 0) AS s,
               count(firsts.stargazers_count) AS c
        FROM grid LEFT JOIN firsts ON firsts.e = grid.e AND firsts.language = grid.language GROUP BY ALL),
{sql_rounded_fold("language").strip()}
SELECT to_timestamp(e) AS batch_end, language, coalesce(m, 0.0) AS mean, n::BIGINT AS n FROM fold"""

MEAN_DRIFT_REPORT_SQL = f"""
WITH RECURSIVE {SQL_TRACKED_FIRSTS.strip()},
per AS (SELECT grid.e, grid.language, coalesce(sum(firsts.stargazers_count), 0) AS s,
               count(firsts.stargazers_count) AS c
        FROM grid LEFT JOIN firsts ON firsts.e = grid.e AND firsts.language = grid.language GROUP BY ALL),
{sql_rounded_fold("language").strip()},
stated AS (SELECT e, language, sum(s) OVER w AS s, sum(c) OVER w AS c
           FROM per WINDOW w AS (PARTITION BY language ORDER BY e)),
both_ AS (SELECT fold.e, fold.language, coalesce(fold.m, 0.0) AS coded,
                 CASE WHEN stated.c = 0 THEN 0.0 ELSE {SQL_ROUND1.format(x="stated.s / stated.c")} END AS stated
          FROM fold JOIN stated USING (e, language))
SELECT to_timestamp(e) AS batch_end, language, stated, coded, {SQL_ROUND1.format(x="coded - stated")} AS diff
FROM both_"""
