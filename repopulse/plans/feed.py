"""Jobs over raw feed lines: ingest, rejects, resends and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions.time import batch_end, format_utc
from repopulse.session import fresh_folder
from repopulse.sinks.tables import merge_rows
from repopulse.sources import feed
from repopulse.sources.tables import read_table


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def ingest_lines(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Merge parsed rows and rejected lines into the tables under ``out_dir``.

    Both are partitioned by the UTC hour of the poll and keyed by line, so late lines join what is
    stored and lines ingested again replace themselves.
    """
    lines = lines.withColumn("poll_hour", format_utc("poll_at", "yyyyMMddHH"))
    rows_path, rejects_path = f"{out_dir}/observations", f"{out_dir}/rejects"
    parsed = feed.explode_envelopes(feed.envelope_parts(lines), ["line_id", "poll_at", "poll_hour"])
    merge_rows(parsed.select("line_id", "pos", F.col("poll_at").alias("observed_at"), "language",
                             "full_name", "pushed_at", "stargazers_count", "description", "poll_hour"),
               rows_path, "poll_hour", ["line_id"])
    rejects = feed.envelope_parts(lines).where(~F.col("valid")).select("line_id", "poll_at", "value", "poll_hour")
    merge_rows(rejects, rejects_path, "poll_hour", ["line_id"])
    return rows_path, rejects_path


def feed_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse feed lines into flat observation rows, land them and divert bad lines."""
    out = out_dir or fresh_folder(spark, "feed-ingest")
    rows_path, _ = ingest_lines(feed_lines(spark, data_dir), out)
    return spark.read.parquet(rows_path).select(
        "line_id", "pos", "observed_at", "language", "full_name", "pushed_at", "stargazers_count", "description")


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that cannot be read as envelopes."""
    return feed.feed_rejects(feed_lines(spark, data_dir))


def resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines repeating the exact text of an earlier line of the same poll, with the original's id."""
    lines = feed_lines(spark, data_dir).select("line_id", "poll_at", "value")
    w = Window.partitionBy("poll_at", "value")
    return (lines.withColumn("original_line_id", F.min("line_id").over(w))
            .where(F.col("line_id") > F.col("original_line_id"))
            .select("line_id", "original_line_id", "poll_at"))


def late_feed_lines(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Lines stored more than one batch interval after their poll."""
    lines = feed_lines(spark, data_dir).select("line_id", "poll_at", "received_at")
    delay_us = F.unix_micros("received_at") - F.unix_micros("poll_at")
    return (lines.where(delay_us > F.lit(seconds * 1_000_000))
            .select("line_id", "poll_at", "received_at",
                    F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
                    batch_end("poll_at").alias("batch_end")))


# DuckDB reference SQL for the jobs above.
RESENT_LINES_SQL = """
SELECT line_id, min(line_id) OVER (PARTITION BY poll_at, value) AS original_line_id, poll_at
FROM feed_lines QUALIFY line_id > original_line_id"""

LATE_FEED_LINES_SQL = """
SELECT line_id, poll_at, received_at,
       floor((epoch_us(received_at) - epoch_us(poll_at)) / 1000000)::BIGINT AS delay_seconds,
       to_timestamp((epoch(poll_at)::BIGINT // 60) * 60 + 60) AS batch_end
FROM feed_lines WHERE epoch_us(received_at) - epoch_us(poll_at) > 60000000"""
