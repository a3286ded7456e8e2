"""Per-batch jobs: what each one-minute batch added, per tracked language."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.labels import route_language
from repopulse.functions.numbers import mean1
from repopulse.functions.time import batch_end, format_utc, is_recent
from repopulse.operators import metrics
from repopulse.operators.batches import batch_range, language_grid
from repopulse.operators.words import gather_words, top_k
from repopulse.session import fresh_folder
from repopulse.sinks.text import append_log
from repopulse.plans.common import (SQL_BATCH_END, SQL_FIRST_WORDS, SQL_ROUND1, SQL_TRACKED_FIRSTS,
                                     tracked_observations)
from repopulse.sources.tables import observations


def _grid(spark: SparkSession, data_dir: str, langs: list[str]) -> DataFrame:
    """Every batch from the first to the last of the whole feed, times each language."""
    obs = observations(spark, data_dir).select(batch_end("observed_at").alias("batch_end"))
    return language_grid(batch_range(obs), langs)


def _tracked_firsts(spark, data_dir, columns=None):
    """First sightings of tracked languages; ``columns`` limits what the scan reads."""
    obs, langs = tracked_observations(spark, data_dir)
    if columns:
        obs = obs.select("seq", "observed_at", "language", "full_name", *columns)
    return metrics.first_sightings(obs, ["seq"]), langs


def batch_repo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New repositories per batch and tracked language, 0 for quiet cells."""
    fs, langs = _tracked_firsts(spark, data_dir, [])
    counts = fs.groupBy("batch_end", "language").agg(F.count(F.lit(1)).alias("new_repos"))
    return (_grid(spark, data_dir, langs).join(counts, ["batch_end", "language"], "left")
            .select("batch_end", "language", F.coalesce("new_repos", F.lit(0)).alias("new_repos")))


def batch_recent_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories pushed in the last 60 s, each counted once per batch (stated form)."""
    obs, langs = tracked_observations(spark, data_dir)
    obs = obs.select("seq", "observed_at", "language", "full_name", "pushed_at")
    pushes = metrics.recent_per_batch(metrics.batch_firsts(obs, ["seq"]))
    return (_grid(spark, data_dir, langs).join(pushes, ["batch_end", "language"], "left")
            .select("batch_end", "language", F.coalesce("pushes", F.lit(0)).alias("pushes")))


def batch_recent_pushes_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent pushes among first sightings only, per catch-all label (coded form)."""
    obs = observations(spark, data_dir).select("seq", "observed_at", "language", "full_name", "pushed_at")
    fs = metrics.first_sightings(obs, ["seq"]).withColumn("label", route_language("language"))
    return fs.groupBy("batch_end", "label").agg(F.count_if(is_recent("pushed_at", "batch_end")).alias("pushes"))


def batch_star_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star sum, count and one-decimal mean of each batch's new repositories."""
    fs, langs = _tracked_firsts(spark, data_dir, ["pushed_at", "stargazers_count"])
    tot = metrics.sighting_totals(fs)
    return (_grid(spark, data_dir, langs).join(tot, ["batch_end", "language"], "left")
            .select("batch_end", "language",
                    F.coalesce("star_sum", F.lit(0)).cast("bigint").alias("star_sum"),
                    F.coalesce("n", F.lit(0)).alias("n"),
                    mean1(F.coalesce("star_sum", F.lit(0)), F.coalesce("n", F.lit(0))).alias("mean")))


def batch_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences in each batch's new-repository descriptions per language."""
    fs, _ = _tracked_firsts(spark, data_dir)
    return metrics.batch_word_counts(fs).select("batch_end", "language", "word", "n")


def batch_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent words of each batch's new repositories, one list per batch and language."""
    fs, _ = _tracked_firsts(spark, data_dir)
    ranked = top_k(metrics.batch_word_counts(fs), ["batch_end", "language"], k)
    return gather_words(ranked, ["batch_end", "language"]).select("batch_end", "language", "words")


def push_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent pushes per batch with one column per tracked language, for a line chart."""
    pushes = batch_recent_pushes(spark, data_dir)
    _, langs = tracked_observations(spark, data_dir)
    wide = pushes.groupBy("batch_end").pivot("language", langs).agg(F.sum("pushes"))
    return wide.select("batch_end", format_utc("batch_end", "HH:mm:ss").alias("label"),
                       *[F.coalesce(F.col(f"`{x}`"), F.lit(0)).cast("bigint").alias(x) for x in langs])


def batch_log(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """One 'start:end' line per batch, each time as yyyyMMddHHmmss in UTC, appended to a run log."""
    obs = observations(spark, data_dir).select(batch_end("observed_at").alias("batch_end"))
    ends = batch_range(obs)
    end_next = F.col("batch_end") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(60))
    lines = ends.select("batch_end", F.concat_ws(":", format_utc("batch_end", "yyyyMMddHHmmss"),
                                                 format_utc(end_next, "yyyyMMddHHmmss")).alias("line"))
    append_log(lines.orderBy("batch_end").select("line"), log_path or fresh_folder(spark, "batch-log"))
    return lines


# DuckDB reference SQL for the jobs above.
_SQL_RECENT = "(e - epoch(pushed_at)::BIGINT <= 60)"

BATCH_REPO_COUNTS_SQL = f"""
WITH {SQL_TRACKED_FIRSTS.strip()}
SELECT to_timestamp(grid.e) AS batch_end, grid.language, count(firsts.seq) AS new_repos
FROM grid LEFT JOIN firsts ON firsts.e = grid.e AND firsts.language = grid.language GROUP BY ALL"""

BATCH_RECENT_PUSHES_SQL = f"""
WITH {SQL_TRACKED_FIRSTS.strip()},
batch_firsts AS (SELECT *, {SQL_BATCH_END} AS e FROM tracked
                 QUALIFY row_number() OVER (PARTITION BY {SQL_BATCH_END}, full_name ORDER BY seq) = 1)
SELECT to_timestamp(grid.e) AS batch_end, grid.language,
       count(b.seq) FILTER (WHERE b.e - epoch(b.pushed_at)::BIGINT <= 60) AS pushes
FROM grid LEFT JOIN batch_firsts b ON b.e = grid.e AND b.language = grid.language GROUP BY ALL"""

BATCH_RECENT_PUSHES_CODED_SQL = f"""
WITH f AS (SELECT *, {SQL_BATCH_END} AS e,
                  CASE WHEN language = 'Python' THEN 'Python' WHEN language = 'Java' THEN 'Java' ELSE 'Go' END AS label
           FROM observations QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY seq) = 1)
SELECT to_timestamp(e) AS batch_end, label, count(*) FILTER (WHERE {_SQL_RECENT}) AS pushes FROM f GROUP BY ALL"""

BATCH_STAR_STATS_SQL = f"""
WITH {SQL_TRACKED_FIRSTS.strip()},
s AS (SELECT grid.e, grid.language, coalesce(sum(firsts.stargazers_count), 0)::BIGINT AS star_sum,
             count(firsts.stargazers_count) AS n
      FROM grid LEFT JOIN firsts ON firsts.e = grid.e AND firsts.language = grid.language GROUP BY ALL)
SELECT to_timestamp(e) AS batch_end, language, star_sum, n,
       CASE WHEN n = 0 THEN 0.0 ELSE {SQL_ROUND1.format(x="star_sum / n")} END AS mean FROM s"""

BATCH_WORD_COUNTS_SQL = f"""
WITH {SQL_TRACKED_FIRSTS.strip()}, {SQL_FIRST_WORDS.strip()}
SELECT to_timestamp(e) AS batch_end, language, word, n FROM word_counts"""

BATCH_TOP_WORDS_SQL = f"""
WITH {SQL_TRACKED_FIRSTS.strip()}, {SQL_FIRST_WORDS.strip()}
SELECT to_timestamp(e) AS batch_end, language, list({{'word': word, 'n': n}} ORDER BY n DESC, word) AS words
FROM (SELECT *, row_number() OVER (PARTITION BY e, language ORDER BY n DESC, word) AS rk FROM word_counts)
WHERE rk <= 10 GROUP BY ALL"""

PUSH_SERIES_SQL = f"""
WITH p AS ({BATCH_RECENT_PUSHES_SQL})
SELECT batch_end, strftime(batch_end AT TIME ZONE 'UTC', '%H:%M:%S') AS label,
       sum(pushes) FILTER (WHERE language = 'Python')::BIGINT AS Python,
       sum(pushes) FILTER (WHERE language = 'Java')::BIGINT AS Java,
       sum(pushes) FILTER (WHERE language = 'Go')::BIGINT AS Go
FROM p GROUP BY batch_end"""

BATCH_LOG_SQL = f"""
SELECT to_timestamp(e) AS batch_end,
       strftime(to_timestamp(e) AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') || ':' ||
       strftime(to_timestamp(e + 60) AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') AS line
FROM range((SELECT min({SQL_BATCH_END}) FROM observations),
           (SELECT max({SQL_BATCH_END}) FROM observations) + 60, 60) r(e)"""
