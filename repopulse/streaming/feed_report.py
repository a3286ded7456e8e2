"""The streaming language report over feed lines.

``FeedReportJob`` reads landed feed lines as a file stream with a declared schema and,
in ``foreachBatch``, for every micro-batch:

1. writes the lines that are not envelopes to a rejects table;
2. updates two first-sighting logs over the repository rows: the earliest arrival of
   each repository (line_id, then array position) and its earliest row in each batch;
3. appends signed deltas (a new first row +1, the row it displaces -1), keyed by batch_end
   and language: repositories, star sums, recent pushes, and description words;
4. rebuilds the history from the delta tables, whose size follows batches x languages
   (x words) rather than the number of repositories, and rewrites only the hours at or
   after the earliest batch this micro-batch touched;
5. records the batches seen, so quiet batches still get a row.

Every state table is compacted into snapshots every ``compact_every`` micro-batches. All
writes replace the micro-batch's own partition, so a replayed micro-batch changes nothing,
and the stream's checkpoint resumes after a stop without counting twice. Late lines join
the batch of their poll time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.time import batch_end, format_utc
from repopulse.functions.labels import LABEL_ORDER, route_language
from repopulse.functions.time import is_recent
from repopulse.operators.batches import batch_range, language_grid
from repopulse.operators.history import coded_from_batches, stated_from_batches
from repopulse.operators.words import count_words
from repopulse.session import fresh_folder, path_exists
from repopulse.sinks.tables import read_history, replace_hours
from repopulse.sources import feed
from repopulse.sources.tables import language_catalog, stream_glob, tracked_languages
from repopulse.streaming.state import CompactedTable, FirstSightingLog, write_batch

ORDER = ["line_id", "pos"]
# Stands for the missing name of a repository; no name holds this character.
NO_NAME = "\0"
ROW_COLUMNS = ["line_id", "pos", "poll_at", "batch_end", "language", "full_name", "pushed_at",
               "stargazers_count", "description"]


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return feed.read_lines(spark, source, streaming=True, max_files_per_trigger=max_files_per_trigger)


class FeedReportJob:
    """State and outputs of the streaming report under ``work_dir``.

    ``languages`` restricts envelopes to tracked keys (stated semantics); ``None`` keeps
    every key and labels them the catch-all way (coded semantics).

    ``from_collector`` is for lines in which every repository comes once, as the collector sends them:
    a batch's recent pushes are then those of its first sightings, and all repositories without a
    name count as one. Otherwise elements without a name are ignored.
    """

    def __init__(self, spark: SparkSession, work_dir: str, languages: list[str] | None,
                 semantics: str = "stated", on_batch: Callable[[DataFrame, int], None] | None = None,
                 keep_history: bool = True, compact_every: int = 50, from_collector: bool = False):
        self.from_collector = from_collector
        self.spark, self.work, self.languages, self.semantics = spark, work_dir, languages, semantics
        self.keep_history, self.compact_every, self.on_batch = keep_history, compact_every, on_batch
        self.key = "LanguageName" if semantics == "coded" else "language"
        self.seen = FirstSightingLog(spark, f"{work_dir}/seen", ["full_name"], ORDER)
        self.batch_first = FirstSightingLog(spark, f"{work_dir}/batch_first", ["batch_end", "full_name"], ORDER)
        k = self.key
        sums = ["new_repos", "star_sum", "n", "recent"]
        self.total_deltas = CompactedTable(spark, f"{work_dir}/total_deltas", lambda df: df.groupBy(
            "batch_end", k).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums]))
        self.word_deltas = CompactedTable(spark, f"{work_dir}/word_deltas", lambda df: df.groupBy(
            "batch_end", k, "word").agg(F.sum("n").cast("bigint").alias("n")))
        self.push_deltas = CompactedTable(spark, f"{work_dir}/push_deltas", lambda df: df.groupBy(
            "batch_end", k).agg(F.sum("pushes").cast("bigint").alias("pushes")))
        self.batch_ends = CompactedTable(spark, f"{work_dir}/batches", lambda df: df.distinct())

    # Paths of the job's tables.
    def table(self, name: str) -> str:
        return f"{self.work}/{name}"

    def process(self, lines: DataFrame, batch_id: int) -> None:
        # Parse each line once per micro-batch; every later step reuses the parsed rows.
        parts = feed.envelope_parts(lines.withColumn("batch_end", batch_end("poll_at"))).persist()
        write_batch(parts.where(~F.col("valid")).select("line_id", "poll_at", "value"),
                    self.table("rejects"), batch_id)
        write_batch(parts.select("batch_end").distinct(), self.table("batches"), batch_id)
        rows = feed.explode_envelopes(parts, ["line_id", "poll_at", "batch_end"])
        if self.from_collector:
            rows = rows.withColumn("full_name", F.coalesce("full_name", F.lit(NO_NAME)))
        rows = rows.where(F.col("pos").isNotNull() & F.col("full_name").isNotNull())
        if self.languages is not None:
            rows = rows.where(F.col("language").isin(self.languages))
        rows = rows.select(*ROW_COLUMNS).persist()
        self._write_first_deltas(*self.seen.update(rows, batch_id), batch_id)
        self._write_push_deltas(*self.batch_first.update(rows, batch_id), batch_id)
        touched = parts.agg(F.min(F.unix_seconds("batch_end"))).first()[0]
        if touched is not None and self.keep_history:
            self._refresh_history(touched)
        if self.on_batch is not None:
            self.on_batch(self.history(), batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)
        rows.unpersist()
        parts.unpersist()

    def compact(self, batch_id: int) -> None:
        """Snapshot every state table up to ``batch_id`` so later reads skip older partitions."""
        for table in (self.seen, self.batch_first, self.total_deltas, self.word_deltas, self.push_deltas,
                      self.batch_ends):
            table.compact(batch_id)

    def _signed(self, winners: DataFrame, displaced: DataFrame | None) -> DataFrame:
        """New first rows count +1, the rows they displace -1, under the job's key."""
        signed = winners.withColumn("sign", F.lit(1))
        if displaced is not None:
            signed = signed.unionByName(displaced.withColumn("sign", F.lit(-1)))
        label = route_language("language") if self.semantics == "coded" else F.col("language")
        return signed.withColumn(self.key, label)

    def _write_first_deltas(self, winners: DataFrame, displaced: DataFrame | None, batch_id: int) -> None:
        signed = self._signed(winners, displaced)
        sign = F.col("sign")
        totals = signed.groupBy("batch_end", self.key).agg(
            F.sum(sign).cast("bigint").alias("new_repos"),
            F.sum(sign * F.coalesce("stargazers_count", F.lit(0))).cast("bigint").alias("star_sum"),
            F.sum(F.when(F.col("stargazers_count").isNotNull(), sign).otherwise(0)).cast("bigint").alias("n"),
            F.sum(F.when(is_recent("pushed_at", "batch_end"), sign).otherwise(0)).cast("bigint").alias("recent"))
        write_batch(totals, self.table("total_deltas"), batch_id)
        words = (count_words(signed, ["batch_end", self.key, "sign"])
                 .groupBy("batch_end", self.key, "word")
                 .agg(F.sum(F.col("n") * F.col("sign")).cast("bigint").alias("n")))
        write_batch(words, self.table("word_deltas"), batch_id)

    def _write_push_deltas(self, winners: DataFrame, displaced: DataFrame | None, batch_id: int) -> None:
        signed = self._signed(winners, displaced)
        pushes = signed.groupBy("batch_end", self.key).agg(
            F.sum(F.when(is_recent("pushed_at", "batch_end"), F.col("sign")).otherwise(0))
            .cast("bigint").alias("pushes"))
        write_batch(pushes, self.table("push_deltas"), batch_id)

    def history(self) -> DataFrame:
        """The history rebuilt from the per-batch delta tables (batches x languages x words)."""
        ends = batch_range(self.batch_ends.read())
        per_totals = self.total_deltas.read()
        per_words = self.word_deltas.read().where(F.col("n") != 0)
        if self.semantics == "coded":
            grid = language_grid(ends, list(LABEL_ORDER), key=self.key)
            return coded_from_batches(per_totals, per_words, grid)
        grid = language_grid(ends, self.languages)
        if self.from_collector:
            pushes = per_totals.select("batch_end", self.key, F.col("recent").alias("pushes"))
        else:
            pushes = self.push_deltas.read().where(F.col("pushes") != 0)
        return stated_from_batches(per_totals, per_words, pushes, grid)

    def _refresh_history(self, touched) -> None:
        if not path_exists(self.spark, self.table("total_deltas")):
            return
        # History partitions hold whole UTC hours, so refresh every hour from the touched one on.
        hour = "yyyyMMddHH"
        changed = self.history().where(format_utc("batch_end", hour) >= format_utc(F.timestamp_seconds(F.lit(touched)), hour))
        replace_hours(changed, self.table("history"))

    # Durable counts after the last processed micro-batch.
    def totals(self) -> DataFrame:
        return self.total_deltas.read().groupBy(self.key).agg(
            F.sum("new_repos").cast("bigint").alias("repos"), F.sum("star_sum").cast("bigint").alias("star_sum"),
            F.sum("n").cast("bigint").alias("n"))

    def word_counts(self) -> DataFrame:
        return (self.word_deltas.read().groupBy(self.key, "word").agg(F.sum("n").cast("bigint").alias("n"))
                .where(F.col("n") > 0))

    def recent_pushes(self) -> DataFrame:
        return self.push_deltas.read().where(F.col("pushes") > 0)

    def start(self, source: str | DataFrame, checkpoint: str | None = None, available_now: bool = True,
              processing_time: str | None = None, max_files_per_trigger: int | None = None):
        stream = source if isinstance(source, DataFrame) else read_feed_stream(self.spark, source, max_files_per_trigger)
        writer = (stream.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", checkpoint or self.table("_checkpoint")))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time or "60 seconds")
        return writer.start()

    def run(self, source: str | DataFrame, **kw) -> "FeedReportJob":
        query = self.start(source, **kw)
        query.awaitTermination()
        return self


def _job(spark: SparkSession, data_dir: str, semantics: str = "stated", keep_history: bool = False) -> FeedReportJob:
    langs = tracked_languages(language_catalog(spark, data_dir))
    work = fresh_folder(spark, f"feed-report-{semantics}")
    job = FeedReportJob(spark, work, langs if semantics == "stated" else None, semantics,
                        keep_history=keep_history)
    return job.run(stream_glob(data_dir, "feed_lines"))


def _history(job: FeedReportJob) -> DataFrame:
    if not path_exists(job.spark, job.table("history")):
        return job.history().limit(0)
    return read_history(job.spark, job.table("history"))


def feed_language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed lines and return the per-batch, per-language history it maintained."""
    return _history(_job(spark, data_dir, keep_history=True)).select(
        "batch_end", "language", "countrepository", "countoneminutepush", "AverageStar", "Toptenwords")


def feed_language_report_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming report under coded semantics."""
    return _history(_job(spark, data_dir, "coded", keep_history=True)).select(
        "batch_end", "LanguageName", "countrepository", "countoneminutepush", "AverageStar", "Toptenwords")


def stream_seen_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival of every repository in the feed, all keys, kept across micro-batches."""
    work = fresh_folder(spark, "stream-seen")
    job = FeedReportJob(spark, work, None, "coded", keep_history=False).run(stream_glob(data_dir, "feed_lines"))
    return job.seen.current().select("full_name", "line_id", "pos", "language", "poll_at", "stargazers_count")


def stream_recent_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and tracked language, repositories whose first row in the batch is a recent push."""
    return _job(spark, data_dir).recent_pushes().select("batch_end", "language", "pushes")


def stream_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines the streaming report quarantined because they are not envelopes."""
    job = _job(spark, data_dir)
    return spark.read.parquet(job.table("rejects")).select("line_id", "poll_at", "value")
