"""Text outputs: envelope lines, run logs and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def write_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-column DataFrame as text, keeping its order across the output files.

    A sorted DataFrame is range-partitioned, and part files are numbered in that order.
    """
    lines.write.mode(mode).text(path)


def land_lines(lines: DataFrame, path: str, mode: str = "append") -> None:
    """Write feed lines (line_id, poll_at, value) as plain text whose place tells their poll and order.

    Lines lie under ``poll=<epoch seconds>/line=<id of the first one>/`` and are numbered onwards
    from there, so a gap in the ids begins another file. :func:`repopulse.sources.feed.read_text_lines`
    reads them back. Values must not hold line breaks, and ids must be unique.
    """
    in_poll = Window.partitionBy("poll").orderBy("line_id")
    rows = lines.select("line_id", F.unix_seconds("poll_at").alias("poll"), "value")
    rows = rows.withColumn("run", F.col("line_id") - F.row_number().over(in_poll))
    rows = rows.withColumn("line", F.min("line_id").over(Window.partitionBy("poll", "run")))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("line_id", "value"))), lambda x: x["value"])
    files = rows.groupBy("poll", "line").agg(F.array_join(in_order, "\n").alias("value"))
    files.write.mode(mode).partitionBy("poll", "line").text(path)


def write_single_file(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a small, ordered set of lines (a report) as one text file."""
    lines.coalesce(1).write.mode(mode).text(path)


def append_log(lines: DataFrame, path: str) -> None:
    """Append ordered lines to a text log: one new part file per call, lines in order.

    ``lines`` must already be sorted; a sorted DataFrame is range-partitioned, and merging
    its partitions in index order into one file keeps that order.
    """
    lines.coalesce(1).write.mode("append").text(path)
