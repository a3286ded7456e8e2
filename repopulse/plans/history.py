"""Backfill of the per-batch language history from landed observations, and the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.time import batch_end
from repopulse.operators.history import coded_history, coded_hours, coded_result, stated_history
from repopulse.plans.common import (SQL_BATCH_END, SQL_CODED_FIRSTS, SQL_FIRST_WORDS, SQL_ROUND1,
                                     SQL_TRACKED_FIRSTS, SQL_WORDS, sql_rounded_fold, tracked_observations)
from repopulse.session import fresh_folder, materialize
from repopulse.sinks.tables import read_history, write_history
from repopulse.sources.tables import observations


def _batch_ends(spark, data_dir):
    return observations(spark, data_dir).select(batch_end("observed_at").alias("batch_end"))


def stated_language_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stated history as a DataFrame plan (not written)."""
    obs, langs = tracked_observations(spark, data_dir)
    return stated_history(obs, langs, _batch_ends(spark, data_dir), ["seq"], "observed_at")


def coded_language_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coded history as a DataFrame plan (not written)."""
    return coded_history(observations(spark, data_dir), _batch_ends(spark, data_dir), ["seq"], "observed_at")


def observation_language_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stated history table keyed by batch_end and language, and read it back.

    Rewriting a batch_end replaces only that batch's rows.
    """
    out = out_dir or fresh_folder(spark, "history")
    write_history(stated_language_history(spark, data_dir), out)
    return read_history(spark, out).select(
        "batch_end", "language", "countrepository", "countoneminutepush", "AverageStar", "Toptenwords")


def observation_language_history_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-batch numbers under coded semantics."""
    return coded_language_history(spark, data_dir)


def language_summary(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Final per-language result (stated): the history's row at its last batch.

    Computed directly rather than by building every batch's row: totals, mean and top words
    over all first sightings, and recent pushes of the last batch only. The last batch's
    bounds are one scalar, so that read becomes a time-range filter pushed into the scan.
    """
    from repopulse.operators import metrics
    from repopulse.operators.words import count_words, empty_words, gather_words, top_k
    from repopulse.functions.numbers import mean1
    obs, langs = tracked_observations(spark, data_dir)
    last = observations(spark, data_dir).agg(F.max(F.unix_seconds(batch_end("observed_at")))).first()[0]
    first = materialize(metrics.first_sightings(obs, ["seq"]))
    stats = first.groupBy("language").agg(
        F.count(F.lit(1)).alias("countrepository"),
        F.sum("stargazers_count").alias("s"), F.count("stargazers_count").alias("c"))
    words = gather_words(top_k(count_words(first, ["language"]), ["language"], k), ["language"], "Toptenwords")
    names = spark.createDataFrame([(x,) for x in langs], "language string")
    if last is None:
        pushes = spark.createDataFrame([], "language string, pushes bigint")
    else:
        # Epoch seconds, since a local datetime is ambiguous when clocks change.
        recent_rows = obs.where((F.col("observed_at") >= F.timestamp_seconds(F.lit(last - 60)))
                                & (F.col("observed_at") < F.timestamp_seconds(F.lit(last))))
        slim = recent_rows.select("seq", "observed_at", "language", "full_name", "pushed_at")
        pushes = metrics.recent_per_batch(metrics.batch_firsts(slim, ["seq"])).drop("batch_end")
    return (names.join(stats, "language", "left").join(pushes, "language", "left")
            .join(words, "language", "left")
            .select("language", F.coalesce("countrepository", F.lit(0)).cast("bigint").alias("countrepository"),
                    F.coalesce("pushes", F.lit(0)).cast("bigint").alias("countoneminutepush"),
                    mean1(F.coalesce("s", F.lit(0)), F.coalesce("c", F.lit(0))).alias("AverageStar"),
                    F.coalesce("Toptenwords", empty_words()).alias("Toptenwords")))


def language_summary_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final result under coded semantics after the last batch, ordered by label."""
    return coded_result(observations(spark, data_dir), ["seq"], "observed_at").drop("first_batch_end").orderBy("LanguageName")


def results_view(spark: SparkSession, data_dir: str, name: str = "results") -> DataFrame:
    """Register the final result as a SQL view and select it back ordered by language."""
    summary = language_summary(spark, data_dir).withColumnRenamed("language", "LanguageName")
    summary.createOrReplaceTempView(name)
    return spark.sql(
        f"SELECT LanguageName, countrepository, countoneminutepush, AverageStar, Toptenwords "
        f"FROM {name} ORDER BY LanguageName")


def fill_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tracked language looked up in the coded result; a missing one reads as zero."""
    _, langs = tracked_observations(spark, data_dir)
    coded = language_summary_coded(spark, data_dir)
    names = spark.createDataFrame([(x,) for x in langs], "language string")
    return (names.join(coded, names["language"] == coded["LanguageName"], "left")
            .select("language",
                    F.coalesce("countrepository", F.lit(0)).cast("bigint").alias("countrepository"),
                    F.coalesce("countoneminutepush", F.lit(0)).cast("bigint").alias("countoneminutepush"),
                    F.coalesce("AverageStar", F.lit(0.0)).alias("AverageStar"),
                    F.col("LanguageName").isNotNull().alias("has_row")))


def top_word_slots(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Final top words as rank x tracked language, ten rows, null where a list is short."""
    from repopulse.plans.running import top_words
    _, langs = tracked_observations(spark, data_dir)
    top = top_words(spark, data_dir, k)
    ranks = spark.range(1, k + 1).select(F.col("id").cast("int").alias("rank"))
    wide = top.groupBy("rank").pivot("language", langs).agg(F.first(F.struct("word", "n")))
    return (ranks.join(wide, "rank", "left").orderBy("rank")
            .select("rank", *[F.col(f"`{x}`").alias(x) for x in langs]))


# DuckDB reference SQL for the stated history and the final result (brute-force top words).
OBSERVATION_LANGUAGE_HISTORY_SQL = f"""
WITH {SQL_TRACKED_FIRSTS.strip()}, {SQL_FIRST_WORDS.strip()},
per AS (SELECT grid.e, grid.language, count(firsts.seq) AS new_repos,
               coalesce(sum(firsts.stargazers_count), 0) AS star_sum, count(firsts.stargazers_count) AS n
        FROM grid LEFT JOIN firsts ON firsts.e = grid.e AND firsts.language = grid.language GROUP BY ALL),
run AS (SELECT e, language, sum(new_repos) OVER w AS total, sum(star_sum) OVER w AS star_sum,
               sum(n) OVER w AS n FROM per WINDOW w AS (PARTITION BY language ORDER BY e)),
batch_firsts AS (SELECT *, {SQL_BATCH_END} AS e FROM tracked
                 QUALIFY row_number() OVER (PARTITION BY {SQL_BATCH_END}, full_name ORDER BY seq) = 1),
pushes AS (SELECT e, language, count(*) FILTER (WHERE e - epoch(pushed_at)::BIGINT <= 60) AS pushes
           FROM batch_firsts GROUP BY ALL),
cum AS (SELECT grid.e, grid.language, w.word, sum(w.n) AS n
        FROM grid JOIN word_counts w ON w.language = grid.language AND w.e <= grid.e GROUP BY ALL),
top AS (SELECT e, language, list({{'word': word, 'n': n::BIGINT}} ORDER BY n DESC, word) AS words FROM (
          SELECT *, row_number() OVER (PARTITION BY e, language ORDER BY n DESC, word) AS rk FROM cum)
        WHERE rk <= 10 GROUP BY ALL)
SELECT to_timestamp(run.e) AS batch_end, run.language, total::BIGINT AS countrepository,
       coalesce(pushes.pushes, 0)::BIGINT AS countoneminutepush,
       CASE WHEN run.n = 0 THEN 0.0 ELSE {SQL_ROUND1.format(x="run.star_sum / run.n")} END AS AverageStar,
       coalesce(top.words, []) AS Toptenwords
FROM run LEFT JOIN pushes USING (e, language) LEFT JOIN top USING (e, language)"""

LANGUAGE_SUMMARY_SQL = f"""
WITH h AS ({OBSERVATION_LANGUAGE_HISTORY_SQL})
SELECT language, countrepository, countoneminutepush, AverageStar, Toptenwords
FROM h WHERE batch_end = (SELECT max(batch_end) FROM h)"""

RESULTS_VIEW_SQL = f"""
WITH s AS ({LANGUAGE_SUMMARY_SQL})
SELECT language AS LanguageName, countrepository, countoneminutepush, AverageStar, Toptenwords
FROM s ORDER BY LanguageName"""

OBSERVATION_LANGUAGE_HISTORY_CODED_SQL = f"""
WITH RECURSIVE {SQL_CODED_FIRSTS.strip()},
per AS (SELECT grid.e, grid.label, count(firsts.seq) AS new_repos,
               count(firsts.seq) FILTER (WHERE firsts.e - epoch(firsts.pushed_at)::BIGINT <= 60) AS recent,
               coalesce(sum(firsts.stargazers_count), 0) AS s, count(firsts.stargazers_count) AS c
        FROM grid LEFT JOIN firsts ON firsts.e = grid.e AND firsts.label = grid.label GROUP BY ALL),
{sql_rounded_fold("label").strip()},
run AS (SELECT e, label, sum(new_repos) OVER w AS total, sum(recent) OVER w AS pushes
        FROM per WINDOW w AS (PARTITION BY label ORDER BY e)),
words AS (SELECT e, label, unnest({SQL_WORDS}) AS word FROM firsts WHERE description IS NOT NULL),
word_counts AS (SELECT e, label, word, count(*) AS n FROM words GROUP BY ALL),
cum AS (SELECT grid.e, grid.label, w.word, sum(w.n) AS n
        FROM grid JOIN word_counts w ON w.label = grid.label AND w.e <= grid.e GROUP BY ALL),
top AS (SELECT e, label, list({{'word': word, 'n': n::BIGINT}} ORDER BY n DESC, word) AS words FROM (
          SELECT *, row_number() OVER (PARTITION BY e, label ORDER BY n DESC, word) AS rk FROM cum)
        WHERE rk <= 10 GROUP BY ALL)
SELECT to_timestamp(run.e) AS batch_end, run.label AS LanguageName, total::BIGINT AS countrepository,
       pushes::BIGINT AS countoneminutepush, coalesce(fold.m, 0.0) AS AverageStar, top.words AS Toptenwords
FROM run JOIN fold USING (e, label) JOIN top USING (e, label)"""

LANGUAGE_SUMMARY_CODED_SQL = f"""
WITH h AS ({OBSERVATION_LANGUAGE_HISTORY_CODED_SQL})
SELECT LanguageName, countrepository, countoneminutepush, AverageStar, Toptenwords
FROM h WHERE batch_end = (SELECT max(batch_end) FROM h) ORDER BY LanguageName"""

FILL_LANGUAGES_SQL = f"""
WITH s AS ({LANGUAGE_SUMMARY_CODED_SQL})
SELECT l.name AS language, coalesce(s.countrepository, 0)::BIGINT AS countrepository,
       coalesce(s.countoneminutepush, 0)::BIGINT AS countoneminutepush,
       coalesce(s.AverageStar, 0.0) AS AverageStar, s.LanguageName IS NOT NULL AS has_row
FROM language_catalog l LEFT JOIN s ON s.LanguageName = l.name WHERE l.tracked"""

TOP_WORD_SLOTS_SQL = """
WITH tracked AS (SELECT * FROM observations WHERE language IN (SELECT name FROM language_catalog WHERE tracked)),
firsts AS (SELECT * FROM tracked QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY seq) = 1),
words AS (SELECT language, unnest(list_filter(string_split(regexp_replace(description, '[^a-zA-Z ]', '', 'g'), ' '),
                                              lambda x: x <> '')) AS word FROM firsts WHERE description IS NOT NULL),
ranked AS (SELECT language, word, n, row_number() OVER (PARTITION BY language ORDER BY n DESC, word) AS rank
           FROM (SELECT language, word, count(*) AS n FROM words GROUP BY ALL))
SELECT r.range::INTEGER AS rank,
       max({'word': word, 'n': n}) FILTER (WHERE language = 'Python') AS Python,
       max({'word': word, 'n': n}) FILTER (WHERE language = 'Java') AS Java,
       max({'word': word, 'n': n}) FILTER (WHERE language = 'Go') AS Go
FROM range(1, 11) r LEFT JOIN ranked ON ranked.rank = r.range GROUP BY r.range"""


def history_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly view of the stated history, for dashboards that plot one point per hour.

    A batch belongs to the UTC hour in which its minute started (batch_end - 60 s); hour_end
    closes that hour. Per hour and tracked language: repositories first seen in the hour,
    recent pushes summed over its batches, and the running total and mean at its last batch.
    """
    from pyspark.sql import Window
    h = materialize(stated_language_history(spark, data_dir))
    start = F.unix_seconds("batch_end") - F.lit(60)
    hour_end = F.timestamp_seconds(start - F.pmod(start, F.lit(3600)) + F.lit(3600))
    g = h.withColumn("hour_end", hour_end).groupBy("hour_end", "language").agg(
        F.sum("countoneminutepush").cast("bigint").alias("pushes"),
        F.max_by(F.struct("countrepository", "AverageStar"), "batch_end").alias("last"))
    before = F.lag("last.countrepository").over(Window.partitionBy("language").orderBy("hour_end"))
    return g.select("hour_end", "language",
                    (F.col("last.countrepository") - F.coalesce(before, F.lit(0))).cast("bigint").alias("new_repos"),
                    "pushes", F.col("last.countrepository").alias("countrepository"),
                    F.col("last.AverageStar").alias("AverageStar"))


HISTORY_HOURLY_ROLLUP_SQL = f"""
WITH h AS ({OBSERVATION_LANGUAGE_HISTORY_SQL}),
g AS (SELECT to_timestamp(((epoch(batch_end)::BIGINT - 60) // 3600) * 3600 + 3600) AS hour_end, language,
             sum(countoneminutepush) AS pushes, arg_max(countrepository, batch_end) AS countrepository,
             arg_max(AverageStar, batch_end) AS AverageStar
      FROM h GROUP BY ALL)
SELECT hour_end, language,
       (countrepository - coalesce(lag(countrepository) OVER (PARTITION BY language ORDER BY hour_end), 0))::BIGINT
         AS new_repos,
       pushes::BIGINT AS pushes, countrepository, AverageStar
FROM g"""


def history_hourly_rollup_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly view of the coded history, to set beside the stated one."""
    return coded_hours(observations(spark, data_dir), ["seq"], "observed_at")


HISTORY_HOURLY_ROLLUP_CODED_SQL = f"""
WITH RECURSIVE {SQL_CODED_FIRSTS.strip()},
per AS (SELECT grid.e, grid.label, count(firsts.seq) AS new_repos,
               count(firsts.seq) FILTER (WHERE firsts.e - epoch(firsts.pushed_at)::BIGINT <= 60) AS recent,
               coalesce(sum(firsts.stargazers_count), 0) AS s, count(firsts.stargazers_count) AS c
        FROM grid LEFT JOIN firsts ON firsts.e = grid.e AND firsts.label = grid.label GROUP BY ALL),
{sql_rounded_fold("label").strip()},
begins AS (SELECT label, min(e) AS first FROM firsts WHERE len({SQL_WORDS}) > 0 GROUP BY label),
hours AS (SELECT (e - 60) // 3600 AS h, label, sum(new_repos) AS new_repos, sum(recent) AS recent, arg_max(m, e) AS m
          FROM per JOIN fold USING (e, label) GROUP BY ALL),
run AS (SELECT *, sum(new_repos) OVER (PARTITION BY label ORDER BY h) AS total FROM hours)
SELECT to_timestamp(h * 3600) AS hour, label AS LanguageName, new_repos::BIGINT AS new_repos, recent::BIGINT AS recent_pushes,
       total::BIGINT AS countrepository, coalesce(m, 0.0) AS AverageStar
FROM run JOIN begins USING (label) WHERE h >= (first - 60) // 3600"""
