"""Keyed repository tables maintained from the observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.time import batch_end
from repopulse.operators.merge import merge_earliest, merge_latest, read_latest
from repopulse.session import fresh_folder
from repopulse.sources.tables import observations

SEEN_COLUMNS = ["full_name", "first_seq", "language", "observed_at", "stargazers_count", "description"]


def seen_batch(obs: DataFrame) -> DataFrame:
    """Observations shaped as seen-table rows."""
    return obs.select("full_name", F.col("seq").alias("first_seq"), "language", "observed_at",
                      "stargazers_count", "description")


def seen_repositories(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge all observations into the seen table (first sighting per repository) and read it."""
    root = root or fresh_folder(spark, "seen")
    path = merge_earliest(spark, root, seen_batch(observations(spark, data_dir)), ["full_name"], ["first_seq"])
    return spark.read.parquet(path).select(*SEEN_COLUMNS)


def repo_latest_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge all observations into the latest-state table and read one row per repository."""
    root = root or fresh_folder(spark, "latest")
    obs = observations(spark, data_dir).withColumn("batch_end", batch_end("observed_at"))
    merge_latest(obs, root)
    t = read_latest(spark, root)
    return t.select("full_name", "first_seq", "last_seq", "sightings",
                    *[F.col(f"latest.{c}").alias(c) for c in
                      ["language", "observed_at", "pushed_at", "stargazers_count", "description"]])


# DuckDB reference SQL for the tables above.
SEEN_REPOSITORIES_SQL = """
SELECT full_name, seq AS first_seq, language, observed_at, stargazers_count, description
FROM observations QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY seq) = 1"""

REPO_LATEST_UPSERT_SQL = """
SELECT full_name, min(seq) AS first_seq, max(seq) AS last_seq, count(DISTINCT seq) AS sightings,
       arg_max_null(language, seq) AS language, arg_max_null(observed_at, seq) AS observed_at,
       arg_max_null(pushed_at, seq) AS pushed_at, arg_max_null(stargazers_count, seq) AS stargazers_count,
       arg_max_null(description, seq) AS description
FROM observations GROUP BY full_name"""
