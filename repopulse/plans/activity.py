"""How often repositories are pushed to, and for how long after they were first seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.plans.common import tracked_observations
from repopulse.session import materialize
from repopulse.sources.tables import observations

PERCENTS = (10, 50, 90, 99)


def push_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distribution of the time between consecutive pushes of a repository, per language.

    A push counts once however often it was seen, and a repository belongs to the language it was
    first seen under. Sightings are reduced to one row per push before repositories are looked at as
    a whole, and intervals to one row per length, so exact percentiles need no sorted list of all.
    """
    pushes = observations(spark, data_dir).groupBy("full_name", "pushed_at").agg(F.min(F.struct("seq", "language")).alias("first"))
    repo = Window.partitionBy("full_name")
    before = F.lag("pushed_at").over(repo.orderBy("pushed_at"))
    gap = F.floor((F.unix_micros("pushed_at") - F.unix_micros(before)) / F.lit(1_000_000)).cast("bigint")
    gaps = pushes.select("pushed_at", gap.alias("gap"), F.min("first").over(repo)["language"].alias("language"))
    # A repository's first push has no gap, so the row without one counts the repositories.
    lengths = gaps.where("pushed_at IS NOT NULL").groupBy("language", "gap").agg(F.count(F.lit(1)).alias("n"))
    within = F.when(F.col("gap").isNotNull(), F.col("n"))
    language = Window.partitionBy("language")
    ranked = lengths.select("language", "gap", "n", F.sum(within).over(language).alias("all"),
                            F.sum(within).over(language.orderBy("gap")).alias("up_to"))
    reached = [F.min(F.when(F.col("up_to") * 100 >= F.col("all") * p, F.col("gap"))).alias(f"p{p}") for p in PERCENTS]
    return ranked.groupBy("language").agg(
        F.coalesce(F.sum(F.when(F.col("gap").isNull(), F.col("n"))), F.lit(0)).alias("repos"), F.sum("n").alias("pushes"),
        F.coalesce(F.max("all"), F.lit(0)).alias("intervals"), *reached)


def _hour(column: str):
    return F.floor(F.unix_seconds(column) / F.lit(3600)).cast("bigint")


def repository_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the repositories first seen in an hour are pushed to in each hour from then on.

    A repository keeps the hours of its pushes, each once, so a hot one stays as small as the run is long.
    """
    obs, _ = tracked_observations(spark, data_dir)
    last = obs.agg(F.max(_hour("observed_at"))).first()[0]
    repos = obs.select("full_name", "seq", "language", _hour("observed_at").alias("seen"), _hour("pushed_at").alias("pushed"))
    repos = repos.groupBy("full_name").agg(F.min(F.struct("seq", "language", "seen")).alias("first"),
                                           F.collect_set("pushed").alias("pushed"))
    # Each repository counts once without an hour, which gives the size of its cohort.
    hours = F.concat(F.array(F.lit(None).cast("bigint")),
                     F.filter("pushed", lambda h: (h >= F.col("first.seen")) & (h <= F.lit(last))))
    counts = materialize(repos.select("first.language", "first.seen", F.explode(hours).alias("hour"))
                         .groupBy("language", "seen", "hour").agg(F.count(F.lit(1)).alias("n")))
    cohorts = counts.where("hour IS NULL").select("language", "seen", F.col("n").alias("cohort_repos"),
                                                  F.explode(F.sequence("seen", F.lit(last))).alias("hour"))
    active = F.coalesce("n", F.lit(0))
    return cohorts.join(counts, ["language", "seen", "hour"], "left").select(
        "language", F.timestamp_seconds(F.col("seen") * 3600).alias("cohort_hour"),
        (F.col("hour") - F.col("seen")).cast("int").alias("hours_later"), "cohort_repos", active.alias("active_repos"),
        (active / F.col("cohort_repos")).alias("share"))


# DuckDB reference SQL for the jobs above.
PUSH_INTERVALS_SQL = """
WITH owners AS (SELECT full_name, arg_min(language, seq) AS language FROM observations GROUP BY full_name),
pushes AS (SELECT DISTINCT full_name, pushed_at FROM observations WHERE pushed_at IS NOT NULL),
gaps AS (SELECT full_name, (epoch_us(pushed_at) - lag(epoch_us(pushed_at)) OVER (PARTITION BY full_name ORDER BY pushed_at))
                           // 1000000 AS gap FROM pushes),
per AS (SELECT language, count(DISTINCT full_name) AS repos, count(*) AS pushes, count(gap) AS intervals,
               list_sort(list(gap) FILTER (WHERE gap IS NOT NULL)) AS gaps
        FROM gaps JOIN owners USING (full_name) GROUP BY language)
SELECT language, repos, pushes, intervals, gaps[(intervals * 10 + 99) // 100] AS p10, gaps[(intervals * 50 + 99) // 100] AS p50,
       gaps[(intervals * 90 + 99) // 100] AS p90, gaps[(intervals * 99 + 99) // 100] AS p99
FROM per"""

REPOSITORY_RETENTION_SQL = """
WITH tracked AS (SELECT * FROM observations WHERE language IN (SELECT name FROM language_catalog WHERE tracked)),
members AS (SELECT full_name, arg_min(language, seq) AS language, date_trunc('hour', arg_min(observed_at, seq)) AS cohort_hour
            FROM tracked GROUP BY full_name),
cohorts AS (SELECT language, cohort_hour, count(*) AS cohort_repos FROM members GROUP BY ALL),
grid AS (SELECT *, unnest(generate_series(cohort_hour, (SELECT date_trunc('hour', max(observed_at)) FROM tracked),
                                          INTERVAL 1 HOUR)) AS hour FROM cohorts),
active AS (SELECT m.language, m.cohort_hour, date_trunc('hour', t.pushed_at) AS hour, count(DISTINCT full_name) AS n
           FROM members m JOIN tracked t USING (full_name) GROUP BY ALL)
SELECT language, cohort_hour, (date_diff('hour', cohort_hour, hour))::INTEGER AS hours_later, cohort_repos,
       coalesce(n, 0) AS active_repos, coalesce(n, 0) / cohort_repos AS share
FROM grid LEFT JOIN active USING (language, cohort_hour, hour)"""
