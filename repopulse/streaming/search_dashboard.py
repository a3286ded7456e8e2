"""From landed search responses to the dashboard, as two streams.

The first stream is the collector: it reads responses landed as JSON, sets damaged ones aside, skips
error responses and sends on one text line per page with the repositories that no earlier page had.
The second stream reads those text lines, keeps the language report, and after every micro-batch prints
each one-minute batch in it and hands its snapshot to a delivery callback. Each stream has its own
checkpoint and tables under one folder, so either can stop at any point and go on from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.plans.reports import snapshot_bodies
from repopulse.schemas import RESULT_COLUMNS
from repopulse.session import materialize
from repopulse.sinks.console import print_batches
from repopulse.sinks.post import deliver, log_body
from repopulse.sources.feed import read_text_lines
from repopulse.sources.pages import read_landed_pages
from repopulse.streaming.collector import CollectorStreamJob
from repopulse.streaming.feed_report import FeedReportJob


class SearchDashboardJob:
    """The application's streams and tables under ``work_dir``.

    ``tokens`` maps the search tokens of the tracked languages to their names. ``callback`` gets every
    snapshot as ``callback(batch_end, body)``, on the executors; a failure is logged and not tried again.
    """

    def __init__(self, spark: SparkSession, work_dir: str, tokens: dict[str, str],
                 callback: Callable[[object, str], None] = log_body):
        self.spark, self.work, self.callback = spark, work_dir, callback
        self.collector = CollectorStreamJob(spark, f"{work_dir}/collector", tokens)
        self.report = FeedReportJob(spark, f"{work_dir}/report", list(tokens.values()), from_collector=True,
                                    on_batch=self._publish)

    def collect(self, landed: str, max_files_per_trigger: int | None = None) -> None:
        """Turn the responses that are new under ``landed`` into text lines."""
        pages = read_landed_pages(self.spark, landed, streaming=True, max_files_per_trigger=max_files_per_trigger)
        self.collector.run(pages)

    def analyse(self, max_files_per_trigger: int | None = None) -> None:
        """Bring report, console and dashboard up to date with the text lines."""
        self.report.run(read_text_lines(self.spark, f"{self.collector.work}/lines", max_files_per_trigger=max_files_per_trigger))

    def run(self, landed: str) -> SearchDashboardJob:
        self.collect(landed)
        self.analyse()
        return self

    def _publish(self, history: DataFrame, batch_id: int) -> None:
        """Show the one-minute batches that this micro-batch had lines of."""
        new = self.spark.read.parquet(self.report.table("batches")).where(F.col("batch_id") == batch_id).select("batch_end")
        shown = materialize(history.join(new, "batch_end", "left_semi").withColumnRenamed("language", "LanguageName"))
        print_batches(shown)
        deliver(snapshot_bodies(shown), self.callback)

    def damaged(self) -> DataFrame:
        """Landed lines that were no whole responses."""
        return self.spark.read.parquet(f"{self.collector.work}/damaged").select("language", "damaged")

    def result(self) -> DataFrame:
        """The result after every one-minute batch so far."""
        return materialize(self.report.history()).select(
            "batch_end", F.col("language").alias("LanguageName"), *RESULT_COLUMNS[1:])
