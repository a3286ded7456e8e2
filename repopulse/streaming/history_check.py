"""The streaming report beside the batch history, to show where lost feed lines made them differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.operators.batches import batch_range, language_grid
from repopulse.operators.words import empty_words
from repopulse.plans.history import stated_language_history
from repopulse.session import fresh_folder, materialize
from repopulse.sources.tables import language_catalog, stream_glob, tracked_languages
from repopulse.streaming.feed_report import FeedReportJob


def carried(history: DataFrame, grid: DataFrame, name: str) -> DataFrame:
    """``history`` at every batch of ``grid``: pushes are 0 where it has no row, other figures stay as they were."""
    so_far = Window.partitionBy("language").orderBy("batch_end").rowsBetween(Window.unboundedPreceding, 0)
    last = lambda column, none: F.coalesce(F.last(column, ignorenulls=True).over(so_far), none)
    return grid.join(history, ["batch_end", "language"], "left").select(
        "batch_end", "language", last("countrepository", F.lit(0)).cast("bigint").alias(f"{name}_repos"),
        F.coalesce("countoneminutepush", F.lit(0)).cast("bigint").alias(f"{name}_pushes"),
        last("AverageStar", F.lit(0.0)).alias(f"{name}_stars"), last("Toptenwords", empty_words()).alias(f"{name}_words"))


def compare_histories(feed: DataFrame, table: DataFrame, languages: list[str]) -> DataFrame:
    """Both histories batch by batch, from the first batch of either to the last."""
    grid = language_grid(batch_range(feed.select("batch_end").unionByName(table.select("batch_end"))), languages)
    both = carried(feed, grid, "feed").join(carried(table, grid, "table"), ["batch_end", "language"])
    figures = ["repos", "pushes", "stars"]
    same = F.col("feed_words") == F.col("table_words")
    agrees = same
    for name in figures:
        agrees = agrees & (F.col(f"feed_{name}") == F.col(f"table_{name}"))
    return both.select("batch_end", "language", *[f"{source}_{name}" for name in figures for source in ("feed", "table")],
                       same.alias("same_words"), agrees.alias("agrees"))


def stream_history_check(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the polls' text lines into the report and compare it with the history of the observations.

    With a ``work_dir`` of an earlier run, only lines that are new since then are read.
    """
    languages = tracked_languages(language_catalog(spark, data_dir))
    job = FeedReportJob(spark, work_dir or fresh_folder(spark, "history-check"), languages, keep_history=False)
    feed = materialize(job.run(stream_glob(data_dir, "poll_lines")).history())
    return compare_histories(feed, materialize(stated_language_history(spark, data_dir)), languages)
