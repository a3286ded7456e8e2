"""Text and JSON outputs: the run report, the dashboard payload and re-encoded feed lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions.labels import LABEL_ORDER
from repopulse.functions.time import batch_end, format_utc
from repopulse.operators.history import coded_result
from repopulse.plans.common import distinct_rows, tracked_observations
from repopulse.plans.history import coded_language_history, language_summary
from repopulse.session import fresh_folder, materialize
from repopulse.sinks.console import print_batches
from repopulse.sinks.post import deliver, log_body
from repopulse.sinks.text import write_lines, write_single_file
from repopulse.sources.tables import observations


def _words_text(words, sep=",", pair=None):
    return F.array_join(F.transform(words, pair), sep)


def _report(result: DataFrame, bounds: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Header line, then 'name:count:mean' lines, then 'name:(word,n),...' lines, numbered from 1.

    ``bounds`` has one row with the first and the last batch end, ``lo`` and ``hi``.
    """
    spark = result.sparkSession
    header = bounds.select(F.lit(0).alias("section"), F.lit(0).alias("idx"),
                           F.concat_ws(":", (F.unix_seconds("lo") - 60).cast("string"),
                                       F.unix_seconds("hi").cast("string")).alias("line"))
    rank = spark.createDataFrame([(n, i) for i, n in enumerate(order)], f"{key} string, idx int")
    final = materialize(result.join(rank, key))
    counts = final.select(F.lit(1).alias("section"), "idx",
                          F.concat_ws(":", F.col(key), F.col("countrepository").cast("string"),
                                      F.format_string("%.1f", "AverageStar")).alias("line"))
    pair = lambda p: F.concat(F.lit("("), p["word"], F.lit(","), p["n"].cast("string"), F.lit(")"))
    words = final.select(F.lit(2).alias("section"), "idx",
                         F.concat(F.col(key), F.lit(":"), _words_text(F.col("Toptenwords"), ",", pair)).alias("line"))
    lines = header.unionByName(counts).unionByName(words)
    # At most 1 + 2 x (number of languages) rows: a single ordered window is fine here.
    w = Window.orderBy("section", "idx")
    return lines.select(F.row_number().over(w).cast("int").alias("line_no"), "line")


def _write_report(spark, lines: DataFrame, path: str | None, name: str) -> DataFrame:
    lines = materialize(lines)
    write_single_file(lines.orderBy("line_no").select("line"), path or fresh_folder(spark, name))
    return lines


def report_lines(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The run report with the stated figures, tracked languages in poll order, written as one file."""
    _, langs = tracked_observations(spark, data_dir)
    ends = observations(spark, data_dir).select(batch_end("observed_at").alias("end"))
    bounds = ends.agg(F.min("end").alias("lo"), F.max("end").alias("hi"))
    return _write_report(spark, _report(language_summary(spark, data_dir), bounds, "language", langs), path, "report")


def report_lines_coded(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The run report with the coded figures, labels in the order Python, Java, Go."""
    obs = observations(spark, data_dir)
    result = materialize(coded_result(obs, ["seq"], "observed_at"))
    # The coded history begins with its first word and ends with the last row.
    ends = result.select("first_batch_end").union(obs.agg(F.max(batch_end("observed_at"))))
    bounds = ends.agg(F.min("first_batch_end").alias("lo"), F.max("first_batch_end").alias("hi"))
    return _write_report(spark, _report(result, bounds, "LanguageName", list(LABEL_ORDER)), path, "report-coded")


def snapshot_bodies(history: DataFrame) -> DataFrame:
    """Column-oriented JSON body per batch of a coded history, entries in LanguageName order."""
    rows = history.groupBy("batch_end").agg(F.sort_array(F.collect_list(F.struct(
        "LanguageName", "countrepository", "countoneminutepush", "AverageStar", "Toptenwords"))).alias("r"))

    def column(name):
        return F.to_json(F.transform("r", lambda x: x[name]))

    pair = lambda p: F.concat(F.lit("["), F.regexp_replace(F.to_json(F.array(p["word"])), r"^\[|\]$", ""),
                              F.lit(","), p["n"].cast("string"), F.lit("]"))
    words = F.concat(F.lit("["), F.array_join(F.transform(
        "r", lambda x: F.concat(F.lit("["), F.array_join(F.transform(x["Toptenwords"], pair), ","), F.lit("]"))),
        ","), F.lit("]"))
    body = F.concat(F.lit('{"LanguageName":'), column("LanguageName"),
                    F.lit(',"countrepository":'), column("countrepository"),
                    F.lit(',"countoneminutepush":'), column("countoneminutepush"),
                    F.lit(',"AverageStar":'), column("AverageStar"),
                    F.lit(',"Toptenwords":'), words, F.lit("}"))
    return rows.select("batch_end", body.alias("body"))


def snapshot_payload(spark: SparkSession, data_dir: str,
                     callback: Callable[[object, str], None] = log_body) -> DataFrame:
    """The JSON body for the dashboard after each batch (coded figures), each handed to ``callback``.

    A failed delivery is logged and not tried again; the body is returned all the same.
    """
    bodies = materialize(snapshot_bodies(coded_language_history(spark, data_dir)))
    deliver(bodies, callback)
    return bodies


def envelopes(obs: DataFrame) -> DataFrame:
    """Observations back to feed lines: one envelope per (observed_at, language), rows by seq."""
    repo = F.struct(
        "full_name",
        format_utc("pushed_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("pushed_at"),
        "stargazers_count", "description")
    grouped = distinct_rows(obs).groupBy("observed_at", "language").agg(
        F.sort_array(F.collect_list(F.struct(F.col("seq"), repo.alias("r")))).alias("rows"))
    return grouped.select(
        "observed_at", "language",
        F.col("rows")[0]["seq"].alias("first_seq"),
        F.to_json(F.create_map(F.col("language"), F.transform("rows", lambda x: x["r"])),
                  {"ignoreNullFields": "false"}).alias("value"))


def encode_envelopes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feed lines re-encoded from observations; written as text ordered by poll, then first seq."""
    env = materialize(envelopes(observations(spark, data_dir)))
    write_lines(env.orderBy("observed_at", "first_seq").select("value"), out_dir or fresh_folder(spark, "envelopes"))
    return env.select("observed_at", "language", "value")


def console_batch_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the result table and the four running states after every batch, and return those rows."""
    history = materialize(coded_language_history(spark, data_dir))
    print_batches(history)
    return history.orderBy("batch_end", "LanguageName")
