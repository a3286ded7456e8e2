"""Shared loading steps for jobs over the observations table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.sources.tables import language_catalog, observations, tracked_languages


def tracked_observations(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Observations of tracked languages (exact names) and the tracked names in poll order.

    The names become an ``IN`` filter that the Parquet scan evaluates.
    """
    langs = tracked_languages(language_catalog(spark, data_dir))
    obs = observations(spark, data_dir)
    return obs.where(F.col("language").isin(langs)), langs


def distinct_rows(df: DataFrame) -> DataFrame:
    """Identical repeated sightings collapse to one (rows equal in ``seq`` are copies)."""
    return df.dropDuplicates(["seq"])


# DuckDB reference SQL pieces, shared by the reference queries of the jobs.
# A sighting's batch end in epoch seconds: its minute, plus one minute.
SQL_BATCH_END = "((epoch(observed_at)::BIGINT // 60) * 60 + 60)"
# Words of a description: delete all but ASCII letters and space, split on spaces, drop empties.
SQL_WORDS = ("list_filter(string_split(regexp_replace(description, '[^a-zA-Z ]', '', 'g'), ' '), "
             "lambda x: x <> '')")
# Python's round(x, 1) on the exact double.
SQL_ROUND1 = "CAST(printf('%.1f', {x}) AS DOUBLE)"
# Tracked rows, their first sightings (with batch end e), and the batch x tracked language grid.
SQL_TRACKED_FIRSTS = f"""
tracked AS (SELECT * FROM observations WHERE language IN (SELECT name FROM language_catalog WHERE tracked)),
firsts AS (SELECT *, {SQL_BATCH_END} AS e FROM tracked
           QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY seq) = 1),
grid AS (SELECT r.range AS e, l.name AS language
         FROM range((SELECT min({SQL_BATCH_END}) FROM observations),
                    (SELECT max({SQL_BATCH_END}) FROM observations) + 60, 60) r
         CROSS JOIN (SELECT name FROM language_catalog WHERE tracked) l)"""
# Word occurrences of first sightings, per batch and language.
SQL_FIRST_WORDS = f"""
words AS (SELECT e, language, unnest({SQL_WORDS}) AS word FROM firsts WHERE description IS NOT NULL),
word_counts AS (SELECT e, language, word, count(*) AS n FROM words GROUP BY ALL)"""
# Coded semantics: every row, labelled Python, Java or Go; first sightings over all rows.
SQL_CODED_FIRSTS = f"""
firsts AS (SELECT *, {SQL_BATCH_END} AS e,
                  CASE WHEN language = 'Python' THEN 'Python' WHEN language = 'Java' THEN 'Java' ELSE 'Go' END AS label
           FROM observations QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY seq) = 1),
grid AS (SELECT r.range AS e, l.label
         FROM range((SELECT min({SQL_BATCH_END}) FROM observations),
                    (SELECT max({SQL_BATCH_END}) FROM observations) + 60, 60) r
         CROSS JOIN (VALUES ('Python'), ('Java'), ('Go')) l(label))"""


def sql_rounded_fold(key: str) -> str:
    """Recursive CTE ``fold(key, rn, e, m, n)``: the rounded running mean over ``per(e, key, s, c)``.

    The first batch with stars sets m = r(s/c); later ones m = r((r(m*n) + r(r(s/c)*c)) / (n+c)).
    """
    b = SQL_ROUND1.format(x="p.s / p.c")
    merged = SQL_ROUND1.format(
        x=f"({SQL_ROUND1.format(x='f.m * f.n')} + {SQL_ROUND1.format(x=f'{b} * p.c')}) / (f.n + p.c)")
    return f"""
seqd AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY e) AS rn FROM per),
fold AS (
  SELECT {key}, rn, e, CASE WHEN c > 0 THEN {SQL_ROUND1.format(x="s / c")} END AS m, c AS n
  FROM seqd WHERE rn = 1
  UNION ALL
  SELECT p.{key}, p.rn, p.e,
         CASE WHEN p.c = 0 THEN f.m WHEN f.m IS NULL THEN {b} ELSE {merged} END,
         f.n + p.c
  FROM fold f JOIN seqd p ON p.{key} = f.{key} AND p.rn = f.rn + 1)"""
