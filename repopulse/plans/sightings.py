"""Row-level jobs over the observations: deduplication, labels, flags and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.labels import route_language as label_of
from repopulse.functions.text import clean_description
from repopulse.functions.time import age_seconds, batch_end, is_recent
from repopulse.operators import dedup
from repopulse.operators.batches import batch_range, language_grid
from repopulse.operators.words import top_k
from repopulse.plans.common import SQL_BATCH_END, SQL_TRACKED_FIRSTS, SQL_WORDS, distinct_rows, tracked_observations
from repopulse.sources.tables import language_catalog, observations, tracked_languages


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repository's first sighting over all languages: the lowest-seq row per full_name."""
    return dedup.first_seen(observations(spark, data_dir))


def first_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repository once per one-minute batch: its lowest-seq row in that batch."""
    return dedup.first_in_batch(observations(spark, data_dir))


def filter_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations whose language is a tracked catalog name; repeated rows stay repeated."""
    obs, _ = tracked_observations(spark, data_dir)
    return obs


def route_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catch-all label per distinct sighting: Python, Java, everything else Go."""
    obs = distinct_rows(observations(spark, data_dir).select("seq", "language"))
    return obs.select("seq", "language", label_of("language").alias("label"))


def recent_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sighting's batch end, push age at that end, and whether it is a recent push."""
    obs = distinct_rows(observations(spark, data_dir).select("seq", "observed_at", "pushed_at"))
    be = batch_end("observed_at")
    return obs.select("seq", be.alias("batch_end"),
                      age_seconds("pushed_at", be).alias("age_seconds"),
                      is_recent("pushed_at", be).alias("is_recent"))


def description_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned description and its words for each distinct sighting with a description."""
    obs = distinct_rows(observations(spark, data_dir).select("seq", "description"))
    cleaned = clean_description("description")
    words = F.filter(F.split(cleaned, " "), lambda w: w != F.lit(""))
    return (obs.where(F.col("description").isNotNull())
            .select("seq", cleaned.alias("cleaned"), words.alias("words")))


def batch_language_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch x tracked language with its raw row count, so quiet batches show as 0."""
    langs = tracked_languages(language_catalog(spark, data_dir))
    obs = observations(spark, data_dir).select("seq", "observed_at", "language")
    batched = obs.withColumn("batch_end", batch_end("observed_at"))
    grid = language_grid(batch_range(batched.select("batch_end")), langs)
    counts = (distinct_rows(batched.where(F.col("language").isin(langs)))
              .groupBy("batch_end", "language").agg(F.count(F.lit(1)).alias("rows")))
    return (grid.join(counts, ["batch_end", "language"], "left")
            .select("batch_end", "language", F.coalesce("rows", F.lit(0)).alias("rows")))


def cross_language_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories seen under two or more languages, with the language they count under."""
    obs = observations(spark, data_dir).select("seq", "language", "full_name")
    per_lang = (obs.groupBy("full_name", "language")
                .agg(F.min("seq").alias("first_seq"), F.count_distinct("seq").alias("sightings")))
    # A repository's distinct seqs are split across its languages, except a seq is one row,
    # so per-language distinct counts add up exactly.
    return (per_lang.groupBy("full_name")
            .agg(F.count(F.lit(1)).alias("n_lang"),
                 F.min(F.struct("first_seq", "language")).alias("first"),
                 F.sort_array(F.collect_list("language")).alias("languages"),
                 F.sum("sightings").alias("sightings"))
            .where(F.col("n_lang") >= 2)
            .select("full_name", F.col("first.language").alias("first_language"),
                    "languages", F.col("sightings").cast("bigint").alias("sightings")))


def latest_per_language(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k most recently pushed repositories per language, from each one's latest sighting."""
    latest = dedup.latest_per_key(observations(spark, data_dir), ["full_name"], ["seq"])
    ranked = top_k(latest.where(F.col("pushed_at").isNotNull()), ["language"], k,
                   score="pushed_at", tie="full_name")
    return ranked.select("language", "rank", "full_name", "pushed_at", "stargazers_count", "description")


def routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw language value is labelled, whether it is tracked, its rows and repos."""
    langs = tracked_languages(language_catalog(spark, data_dir))
    obs = observations(spark, data_dir).select("seq", "language", "full_name")
    rows = obs.groupBy("language").agg(F.count_distinct("seq").alias("rows"))
    repos = (dedup.first_seen(obs).groupBy("language").agg(F.count(F.lit(1)).alias("repos")))
    return (rows.join(repos, "language", "left")
            .select("language", label_of("language").alias("label"),
                    F.col("language").isin(langs).alias("tracked"),
                    "rows", F.coalesce("repos", F.lit(0)).cast("bigint").alias("repos")))


# DuckDB reference SQL for the jobs above.
FIRST_SEEN_SQL = """
SELECT seq, observed_at, language, full_name, pushed_at, stargazers_count, description
FROM observations QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY seq) = 1"""

FIRST_IN_BATCH_SQL = f"""
SELECT to_timestamp({SQL_BATCH_END}) AS batch_end, seq, observed_at, language, full_name, pushed_at,
       stargazers_count, description
FROM observations QUALIFY row_number() OVER (PARTITION BY {SQL_BATCH_END}, full_name ORDER BY seq) = 1"""

FILTER_LANGUAGES_SQL = """
SELECT * FROM observations WHERE language IN (SELECT name FROM language_catalog WHERE tracked)"""

ROUTE_LANGUAGE_SQL = """
SELECT DISTINCT seq, language,
       CASE WHEN language = 'Python' THEN 'Python' WHEN language = 'Java' THEN 'Java' ELSE 'Go' END AS label
FROM observations"""

RECENT_FLAGS_SQL = f"""
SELECT DISTINCT seq, to_timestamp(e) AS batch_end, e - epoch(pushed_at)::BIGINT AS age_seconds,
       coalesce(e - epoch(pushed_at)::BIGINT <= 60, false) AS is_recent
FROM (SELECT *, {SQL_BATCH_END} AS e FROM observations)"""

DESCRIPTION_TOKENS_SQL = f"""
SELECT DISTINCT seq, regexp_replace(description, '[^a-zA-Z ]', '', 'g') AS cleaned, {SQL_WORDS} AS words
FROM observations WHERE description IS NOT NULL"""

BATCH_LANGUAGE_GRID_SQL = f"""
WITH {SQL_TRACKED_FIRSTS.strip()},
rows_ AS (SELECT DISTINCT seq, language, {SQL_BATCH_END} AS e FROM observations)
SELECT to_timestamp(grid.e) AS batch_end, grid.language, count(rows_.seq) AS rows
FROM grid LEFT JOIN rows_ ON rows_.e = grid.e AND rows_.language = grid.language GROUP BY ALL"""

CROSS_LANGUAGE_REPOS_SQL = """
SELECT full_name, arg_min(language, seq) AS first_language, list_sort(list(DISTINCT language)) AS languages,
       count(DISTINCT seq) AS sightings
FROM observations GROUP BY full_name HAVING count(DISTINCT language) >= 2"""

LATEST_PER_LANGUAGE_SQL = """
WITH latest AS (SELECT * FROM observations
                QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY seq DESC) = 1)
SELECT language, rank, full_name, pushed_at, stargazers_count, description FROM (
  SELECT *, row_number() OVER (PARTITION BY language ORDER BY pushed_at DESC, full_name) AS rank
  FROM latest WHERE pushed_at IS NOT NULL) WHERE rank <= 50"""

ROUTING_AUDIT_SQL = """
WITH f AS (SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY seq) = 1),
r AS (SELECT language, count(DISTINCT seq) AS rows FROM observations GROUP BY language),
p AS (SELECT language, count(*) AS repos FROM f GROUP BY language)
SELECT r.language,
       CASE WHEN r.language = 'Python' THEN 'Python' WHEN r.language = 'Java' THEN 'Java' ELSE 'Go' END AS label,
       r.language IN (SELECT name FROM language_catalog WHERE tracked) AS tracked,
       rows, coalesce(repos, 0) AS repos
FROM r LEFT JOIN p USING (language)"""
