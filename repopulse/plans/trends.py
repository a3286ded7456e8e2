"""How repositories change over time: gains of stars by hour, and their past states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions.time import batch_end
from repopulse.operators.changes import versions
from repopulse.operators.merge import merge_latest
from repopulse.operators.words import top_k
from repopulse.session import fresh_folder
from repopulse.sources.tables import observations


def star_gains(obs: DataFrame) -> DataFrame:
    """Stars that each repository gained in each hour it was seen in: hour, full_name, language, stars, gain.

    The count before is the latest one of any earlier hour, or the first of this hour. Sightings are
    reduced to one row per repository and hour before repositories are looked at as a whole.
    """
    seconds = F.unix_seconds("observed_at")
    hours = (obs.where("stargazers_count IS NOT NULL")
             .groupBy("full_name", F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("hour"))
             .agg(F.max(F.struct("seq", "stargazers_count", "language")).alias("last"),
                  F.min(F.struct("seq", "stargazers_count")).alias("first")))
    earlier = Window.partitionBy("full_name").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.max("last").over(earlier)["stargazers_count"], F.col("first.stargazers_count"))
    return hours.select("hour", "full_name", "last.language", F.col("last.stargazers_count").alias("stars"),
                        (F.col("last.stargazers_count") - before).alias("gain"))


def trending_repositories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The repositories that gained the most stars, by hour and language."""
    gains = star_gains(observations(spark, data_dir)).where("gain > 0")
    return top_k(gains, ["hour", "language"], k, "gain", "full_name").select(
        "hour", "language", "rank", "full_name", "stars", "gain")


def repo_change_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge all observations into the stored sightings and read every repository's past states.

    A state ends where the next one begins. What is stored are distinct sightings, in the partition of
    their hour, so rows that come late or again find their place and count once.
    """
    root = root or fresh_folder(spark, "changes")
    merge_latest(observations(spark, data_dir).withColumn("batch_end", batch_end("observed_at")), root)
    return versions(spark.read.parquet(root))


TRENDING_REPOSITORIES_SQL = """
WITH hours AS (
  SELECT full_name, date_trunc('hour', observed_at) AS hour, max(seq) AS seq, arg_max(stargazers_count, seq) AS stars,
         arg_max(language, seq) AS language, arg_min(stargazers_count, seq) AS first
  FROM observations WHERE stargazers_count IS NOT NULL GROUP BY ALL),
gains AS (
  SELECT h.hour, h.language, h.full_name, h.stars,
         h.stars - coalesce((SELECT arg_max(e.stars, e.seq) FROM hours e WHERE e.full_name = h.full_name AND e.hour < h.hour),
                            h.first) AS gain
  FROM hours h)
SELECT hour, language, row_number() OVER (PARTITION BY hour, language ORDER BY gain DESC, full_name) AS rank, full_name, stars, gain
FROM gains WHERE gain > 0 QUALIFY rank <= 10"""

REPO_CHANGE_HISTORY_SQL = """
WITH rows_ AS (SELECT DISTINCT ON (seq) * FROM observations),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(language) OVER w IS NOT DISTINCT FROM language
                  AND lag(stargazers_count) OVER w IS NOT DISTINCT FROM stargazers_count
                  AND lag(description) OVER w IS NOT DISTINCT FROM description THEN 0 ELSE 1 END AS begins
  FROM rows_ WINDOW w AS (PARTITION BY full_name ORDER BY seq)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY full_name ORDER BY seq) AS version FROM marked),
found AS (
  SELECT full_name, version, min(seq) AS first_seq, arg_min(observed_at, seq) AS valid_from, count(*) AS sightings,
         arg_min_null(language, seq) AS language, arg_min_null(stargazers_count, seq) AS stargazers_count,
         arg_min_null(description, seq) AS description
  FROM numbered GROUP BY full_name, version)
SELECT full_name, version, first_seq, valid_from, lead(valid_from) OVER (PARTITION BY full_name ORDER BY version) AS valid_to,
       sightings, language, stargazers_count, description
FROM found"""
