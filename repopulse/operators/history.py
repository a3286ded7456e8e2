"""The per-batch language history: the figures the report shows after every batch.

Both forms are built from DataFrames, so the backfill over landed observations and the
streaming job over feed lines share them. ``rows`` carries the ordering columns named by
``order`` (a sighting's arrival order), the arrival time ``ts``, ``language``,
``full_name``, ``pushed_at``, ``stargazers_count`` and ``description``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.labels import LABEL_ORDER, route_language
from repopulse.functions.numbers import mean1
from repopulse.functions.text import tokenize
from repopulse.operators import metrics
from repopulse.operators.batches import batch_range, language_grid, running_sum
from repopulse.operators.folds import rounded_mean_series, running_top_words
from repopulse.operators.words import count_words, empty_words, gather_words, top_k
from repopulse.session import materialize

def _word_cumulative(per_words: DataFrame, key: str) -> DataFrame:
    """(key, batch_end, word, cum) from per-batch word counts (key, batch_end, word, n)."""
    w = (Window.partitionBy(key, "word").orderBy("batch_end")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_words.withColumn("cum", F.sum("n").over(w)).select(key, "batch_end", "word", "cum")


def _running(per_totals: DataFrame, grid: DataFrame, key: str) -> DataFrame:
    g = grid.join(per_totals, ["batch_end", key], "left").fillna(
        0, subset=["new_repos", "star_sum", "n", "recent"])
    return (g.withColumn("countrepository", running_sum("new_repos", key).cast("bigint"))
            .withColumn("recent_total", running_sum("recent", key).cast("bigint"))
            .withColumn("star_sum_total", running_sum("star_sum", key))
            .withColumn("n_total", running_sum("n", key)))


def _word_lists(per_words: DataFrame, grid: DataFrame, key: str, k: int) -> DataFrame:
    top = running_top_words(_word_cumulative(per_words, key), grid, key, k)
    return gather_words(top, ["batch_end", key], "Toptenwords")


def stated_from_batches(per_totals: DataFrame, per_words: DataFrame, pushes: DataFrame,
                        grid: DataFrame, k: int = 10) -> DataFrame:
    """Stated history from per-batch aggregates keyed by (batch_end, language).

    ``per_totals``: new_repos, star_sum, n, recent (of first sightings in the batch);
    ``per_words``: word occurrence counts of those first sightings; ``pushes``: recent
    repositories of the batch counted once per batch. Their size follows batches x
    languages (x words), not the number of sightings, so the history can be rebuilt from
    them cheaply after every micro-batch.
    """
    run = _running(per_totals, grid, "language")
    words = _word_lists(per_words, grid, "language", k)
    return (run.join(pushes, ["batch_end", "language"], "left")
            .join(words, ["batch_end", "language"], "left")
            .select("batch_end", "language", "countrepository",
                    F.coalesce("pushes", F.lit(0)).cast("bigint").alias("countoneminutepush"),
                    mean1("star_sum_total", "n_total").alias("AverageStar"),
                    F.coalesce("Toptenwords", empty_words()).alias("Toptenwords")))


def coded_from_batches(per_totals: DataFrame, per_words: DataFrame, grid: DataFrame, k: int = 10) -> DataFrame:
    """Coded history from per-batch aggregates keyed by (batch_end, LanguageName)."""
    key = "LanguageName"
    run = _running(per_totals, grid, key)
    means = rounded_mean_series(run.select(key, "batch_end", "star_sum", "n"), key=key)
    words = _word_lists(per_words, grid, key, k)
    return (run.join(means, ["batch_end", key]).join(words, ["batch_end", key])
            .select("batch_end", key, "countrepository", F.col("recent_total").alias("countoneminutepush"),
                    F.col("mean").alias("AverageStar"), "Toptenwords"))


def stated_history(rows: DataFrame, languages: list[str], batch_ends: DataFrame,
                   order: list[str], ts: str, k: int = 10, seconds: int = 60) -> DataFrame:
    """History as the report describes it.

    ``rows`` must already be restricted to tracked languages. Per batch and language:
    repositories first seen so far, repositories of this batch whose first row in it is a
    recent push, the true running mean of first-sighting stars rounded once, and the top-k
    words of first sightings so far (an empty list before any word).
    """
    first = materialize(metrics.first_sightings(rows, order, ts, seconds))
    grid = language_grid(batch_range(batch_ends, seconds), languages)
    slim = rows.select(*order, ts, "language", "full_name", "pushed_at")
    pushes = metrics.recent_per_batch(metrics.batch_firsts(slim, order, ts, seconds))
    return stated_from_batches(metrics.sighting_totals(first), metrics.batch_word_counts(first),
                               pushes, grid, k)


def coded_history(rows: DataFrame, batch_ends: DataFrame, order: list[str], ts: str,
                  k: int = 10, seconds: int = 60) -> DataFrame:
    """History under coded semantics.

    Every row counts, labelled Python, Java or Go (the catch-all); the push count is
    cumulative over first sightings; the mean is the rounded fold; a label appears from
    the first batch where it has a word (the result joins on word lists).
    """
    labelled = rows.withColumn("language", route_language("language"))
    first = materialize(metrics.first_sightings(labelled, order, ts, seconds)
                        .withColumnRenamed("language", "LanguageName"))
    grid = language_grid(batch_range(batch_ends, seconds), list(LABEL_ORDER), key="LanguageName")
    return coded_from_batches(metrics.sighting_totals(first, "LanguageName"),
                              metrics.batch_word_counts(first, "LanguageName"), grid, k)


def coded_result(rows: DataFrame, order: list[str], ts: str, k: int = 10, seconds: int = 60) -> DataFrame:
    """The coded history's rows at its last batch, without the rows of the batches before.

    Only the rounded mean needs the order of batches, and it folds one sum per batch. A label
    without words has no row. ``first_batch_end`` is the label's first batch with a word, where
    its history begins.
    """
    key = "LanguageName"
    labelled = rows.withColumn(key, route_language("language")).drop("language")
    first = materialize(metrics.first_sightings(labelled, order, ts, seconds))
    per_batch = materialize(metrics.sighting_totals(first, key))
    totals = per_batch.groupBy(key).agg(F.sum("new_repos").alias("countrepository"), F.sum("recent").alias("countoneminutepush"))
    means = rounded_mean_series(per_batch, key).groupBy(key).agg(F.max_by("mean", "batch_end").alias("AverageStar"))
    begins = first.where(F.size(tokenize("description")) > 0).groupBy(key).agg(F.min("batch_end").alias("first_batch_end"))
    words = gather_words(top_k(count_words(first, [key]), [key], k), [key], "Toptenwords")
    return (words.join(totals, key).join(means, key).join(begins, key)
            .select(key, "countrepository", "countoneminutepush", "AverageStar", "Toptenwords", "first_batch_end"))


def coded_hours(rows: DataFrame, order: list[str], ts: str) -> DataFrame:
    """The coded figures by UTC hour and label: new repositories and recent pushes of the hour, then the totals.

    A batch belongs to the hour its rows arrived in. Every hour from the first row's to the last one's
    has a row for each label that had a word by then.
    """
    key = "LanguageName"
    # One row per batch and label from here on; only those enter the ordered steps.
    hour = F.floor((F.unix_seconds("batch_end") - 60) / 3600).cast("bigint")
    labelled = rows.withColumn(key, route_language("language")).drop("language")
    first = materialize(metrics.first_sightings(labelled, order, ts))
    per_batch = materialize(metrics.sighting_totals(first, key))
    sums = per_batch.groupBy(key, hour.alias("h")).agg(F.sum("new_repos").alias("new"), F.sum("recent").alias("pushes"))
    means = rounded_mean_series(per_batch, key).groupBy(key, hour.alias("h")).agg(F.max_by("mean", "batch_end").alias("mean"))
    begins = first.where(F.size(tokenize("description")) > 0).groupBy(key).agg(F.min(hour).alias("begins"))
    arrived = F.floor(F.unix_seconds(ts) / 3600).cast("bigint")
    hours = rows.agg(F.min(arrived).alias("lo"), F.max(arrived).alias("hi")).select(F.explode(F.sequence("lo", "hi")).alias("h"))
    grid = hours.select("h", F.explode(F.array(*[F.lit(x) for x in LABEL_ORDER])).alias(key))
    so_far = Window.partitionBy(key).orderBy("h")
    new = F.coalesce("new", F.lit(0)).cast("bigint")
    figures = grid.join(sums, [key, "h"], "left").join(means, [key, "h"], "left").select(
        "h", key, new.alias("new_repos"), F.coalesce("pushes", F.lit(0)).cast("bigint").alias("recent_pushes"),
        F.sum(new).over(so_far).alias("countrepository"),
        F.coalesce(F.last("mean", ignorenulls=True).over(so_far), F.lit(0.0)).alias("AverageStar"))
    return figures.join(begins, key).where("h >= begins").select(
        F.timestamp_seconds(F.col("h") * 3600).alias("hour"), key, "new_repos", "recent_pushes", "countrepository", "AverageStar")


def at_last_batch(history: DataFrame) -> DataFrame:
    """Rows of the latest batch_end only.

    A history holds one row per batch and language, so a single window over it is small,
    and it avoids evaluating the history twice (once for the maximum, once for the rows).
    """
    last = F.max("batch_end").over(Window.partitionBy())
    return history.withColumn("_last", last).where(F.col("batch_end") == F.col("_last")).drop("_last")
