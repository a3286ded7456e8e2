"""Totals, star sums and word rankings of the feed, renewed after every micro-batch.

Spark's keyed state holds each repository's first sighting (lowest line_id, then array position).
A micro-batch touches only the repositories it names. What comes out are changes: a new first
sighting counts +1 and the one it displaces, when a late line holds an earlier one, counts -1. The
changes are added to the figures stored by the micro-batch before, so its cost follows the new lines
and the vocabulary, not the number of repositories seen.

Each micro-batch writes partitions of its own. One that is replayed after a failure replaces them,
and the stream's checkpoint keeps the state over a stop.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from repopulse.functions.numbers import mean1
from repopulse.operators.words import count_words, top_k
from repopulse.session import fresh_folder, path_exists
from repopulse.sources import feed
from repopulse.sources.tables import language_catalog, stream_glob, tracked_languages
from repopulse.streaming.state import CompactedTable, write_batch

SIGHTING = "line_id long, pos int, language string, stars long, description string"
FIGURES = ["repos", "star_sum", "n"]


def _place(row: str) -> tuple[int, int]:
    sighting = json.loads(row)
    return sighting["line_id"], sighting["pos"]


def first_sighting_changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep a repository's earliest row; give it with sign 1, and the row it displaces with sign -1.

    A row is one JSON text, since every column costs time for each repository.
    """
    stored = state.get[0] if state.exists else None
    best = stored
    for frame in frames:
        row = min(frame["row"], key=_place)
        if best is None or _place(row) < _place(best):
            best = row
    if best is stored:
        return
    state.update((best,))
    yield pd.DataFrame({"row": [best], "sign": [1]} if stored is None else {"row": [best, stored], "sign": [1, -1]})


class LiveTotals:
    """The figures per tracked language under ``work_dir``.

    ``on_update(totals, ranking, batch_id)`` is called after every micro-batch with the totals
    (language, repos, star_sum, n) and the top words (language, rank, word, n) as they then stand.
    """

    def __init__(self, spark: SparkSession, work_dir: str, languages: list[str], k: int = 10,
                 on_update: Callable[[DataFrame, DataFrame, int], None] | None = None, compact_every: int = 50):
        self.spark, self.work, self.languages, self.k = spark, work_dir, languages, k
        self.on_update, self.compact_every = on_update, compact_every
        self.words = CompactedTable(spark, f"{work_dir}/words", lambda df: df.groupBy("language", "word").agg(
            F.sum("n").cast("bigint").alias("n")))

    def run(self, source: str, max_files_per_trigger: int | None = None) -> LiveTotals:
        """Read all landed lines that no earlier run has read."""
        lines = feed.read_lines(self.spark, source, max_files_per_trigger=max_files_per_trigger)
        rows = feed.repo_rows(lines, self.languages).where(F.col("full_name").isNotNull()).select(
            "full_name", F.to_json(F.struct("line_id", "pos", "language", F.col("stargazers_count").alias("stars"), "description")).alias("row"))
        changes = rows.groupBy("full_name").applyInPandasWithState(
            first_sighting_changes, "row string, sign int", "row string", "update", GroupStateTimeout.NoTimeout)
        (changes.writeStream.outputMode("update").foreachBatch(self._add)
         .option("checkpointLocation", f"{self.work}/_checkpoint").trigger(availableNow=True).start().awaitTermination())
        return self

    def _add(self, changes: DataFrame, batch_id: int) -> None:
        # Read more than once below; the state is to be worked through once.
        changes = changes.select(F.from_json("row", SIGHTING).alias("row"), "sign").select("row.*", "sign").persist()
        stars = F.col("stars")
        new = changes.groupBy("language").agg(
            F.sum("sign").alias("repos"), F.sum(stars * F.col("sign")).alias("star_sum"),
            F.sum(F.when(stars.isNotNull(), F.col("sign"))).alias("n"))
        totals = self.totals(batch_id - 1).unionByName(new).groupBy("language").agg(
            *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in FIGURES])
        write_batch(totals.coalesce(1), f"{self.work}/totals", batch_id)
        words = count_words(changes, ["language", "sign"]).groupBy("language", "word").agg(
            F.sum(F.col("n") * F.col("sign")).cast("bigint").alias("n"))
        write_batch(words, f"{self.work}/words", batch_id)
        write_batch(top_k(self.word_counts(batch_id), ["language"], self.k).coalesce(1), f"{self.work}/ranking", batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.words.compact(batch_id)
        changes.unpersist()
        if self.on_update is not None:
            self.on_update(self.totals(batch_id), self.ranking(batch_id), batch_id)

    def _stored(self, name: str, schema: str, batch_id: int | None) -> DataFrame:
        """What micro-batch ``batch_id`` stored, or the last one; no rows if there was none."""
        folder = f"{self.work}/{name}"
        if batch_id is None and path_exists(self.spark, folder):
            batch_id = self.spark.read.parquet(folder).agg(F.max("batch_id")).first()[0]
        # The folder's name is enough to find it, so older micro-batches need not be listed.
        part = f"{folder}/batch_id={batch_id}"
        if not path_exists(self.spark, part):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(part)

    def totals(self, batch_id: int | None = None) -> DataFrame:
        """Per tracked language: repositories, sum of their stars, and how many of them have stars."""
        stored = self._stored("totals", "language string, repos long, star_sum long, n long", batch_id)
        names = self.spark.createDataFrame([(x,) for x in self.languages], "language string")
        return names.join(stored, "language", "left").fillna(0, FIGURES)

    def ranking(self, batch_id: int | None = None) -> DataFrame:
        """The most frequent description words per tracked language, ties by word."""
        return self._stored("ranking", "language string, rank int, word string, n long", batch_id)

    def word_counts(self, batch_id: int | None = None) -> DataFrame:
        """Occurrences of every word in the descriptions of first sightings."""
        counts = self.words.read(None if batch_id is None else batch_id + 1)
        if counts is None:
            return self.spark.createDataFrame([], "language string, word string, n long")
        return counts.where(F.col("n") > 0)


def _live(spark: SparkSession, data_dir: str) -> LiveTotals:
    languages = tracked_languages(language_catalog(spark, data_dir))
    return LiveTotals(spark, fresh_folder(spark, "live-totals"), languages).run(stream_glob(data_dir, "feed_lines"))


def stream_repo_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct repositories per tracked language from the feed, each counted once."""
    return _live(spark, data_dir).totals().select("language", F.col("repos").alias("total"))


def stream_star_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stars of first sightings per tracked language, rounded once."""
    return _live(spark, data_dir).totals().select("language", "star_sum", "n", mean1("star_sum", "n").alias("mean"))


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Durable word occurrence counts per tracked language over first sightings."""
    return _live(spark, data_dir).word_counts().select("language", "word", "n")


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top words per tracked language, ranked anew after every micro-batch."""
    return _live(spark, data_dir).ranking().select("language", "rank", "word", "n")
