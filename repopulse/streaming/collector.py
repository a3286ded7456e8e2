"""The collector as an endless stream over landed search responses.

For every micro-batch of responses: skip error pages, keep tracked successful pages, and
emit one envelope line per page holding only repositories never seen in an earlier page
(or earlier in the same page). The seen list is a first-sighting log keyed by full_name,
ordered by (page_id, position), and survives restarts because it is a table, not memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.schemas import SEARCH_PAGE_SCHEMA
from repopulse.session import fresh_folder
from repopulse.sinks.text import land_lines
from repopulse.sources import pages as src
from repopulse.sources.tables import language_catalog, stream_glob, tracked_tokens
from repopulse.streaming.state import FirstSightingLog, read_before, write_batch

REPO_TYPE = "array<struct<full_name:string,pushed_at:string,stargazers_count:bigint,description:string>>"


def envelope_lines(pages: DataFrame, items: DataFrame, winners: DataFrame) -> DataFrame:
    """One JSON line per page: its catalog name mapped to the items that are first sightings."""
    kept = items.join(winners.select("page_id", "pos"), ["page_id", "pos"], "left_semi")
    repo = F.struct("full_name", "pushed_at", "stargazers_count", "description")
    per_page = kept.groupBy("page_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct(F.col("pos"), repo.alias("r")))),
                    lambda x: x["r"]).alias("repos"))
    return (pages.join(per_page, "page_id", "left")
            .select("page_id", "fetched_at", "language",
                    F.to_json(F.create_map(F.col("language"), F.coalesce("repos", F.array().cast(REPO_TYPE))),
                              {"ignoreNullFields": "false"}).alias("value")))


class CollectorStreamJob:
    """Tables of the collector under ``work_dir``, and the text lines that it sends on in ``lines``.

    Each micro-batch lands one line per page in its own folder there. A page that comes late can take
    a repository from a later page whose line is out already; readers that keep the first sighting by
    line number count it once, where it belongs.
    """

    def __init__(self, spark: SparkSession, work_dir: str, tokens: dict[str, str], compact_every: int = 50):
        self.spark, self.work, self.tokens, self.compact_every = spark, work_dir, tokens, compact_every
        self.seen = FirstSightingLog(spark, f"{work_dir}/seen", ["name"], ["page_id", "pos"])

    def _tracked(self, pages: DataFrame) -> DataFrame:
        ok = pages.where(src.successful(pages) & F.col("language").isin(list(self.tokens)))
        name = F.coalesce(*[F.when(F.col("language") == F.lit(t), F.lit(n)) for t, n in self.tokens.items()])
        return ok.withColumn("name", name)

    def process(self, pages: DataFrame, batch_id: int) -> None:
        if "damaged" in pages.columns:
            write_batch(pages.where("damaged IS NOT NULL").select("language", "damaged"), f"{self.work}/damaged", batch_id)
        ok = self._tracked(pages).persist()
        page_rows = ok.select("page_id", "fetched_at", F.col("name").alias("language"))
        items = src.page_items(ok).select("page_id", "pos", "full_name", "pushed_at", "stargazers_count",
                                          "description")
        write_batch(page_rows, f"{self.work}/pages", batch_id)
        write_batch(items, f"{self.work}/items", batch_id)
        # Items without a name are one repository, and a null never equals another.
        name = F.coalesce(F.concat(F.lit("="), "full_name"), F.lit(""))
        self.seen.update(items.select(name.alias("name"), "page_id", "pos"), batch_id)
        lines = envelope_lines(page_rows, items, self.seen.current())
        # The minute of the page is time enough for reports by minute, and leaves fewer files.
        minute = F.timestamp_seconds(F.unix_seconds("fetched_at") - F.pmod(F.unix_seconds("fetched_at"), F.lit(60)))
        land_lines(lines.select(F.col("page_id").alias("line_id"), minute.alias("poll_at"), "value"),
                   f"{self.work}/lines/batch_id={batch_id}", "overwrite")
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.seen.compact(batch_id)
        ok.unpersist()

    def result(self) -> DataFrame:
        pages = read_before(self.spark, f"{self.work}/pages")
        items = read_before(self.spark, f"{self.work}/items")
        return envelope_lines(pages, items, self.seen.current()).drop("fetched_at")

    def run(self, source: str | DataFrame, max_files_per_trigger: int | None = None) -> "CollectorStreamJob":
        """Process what is new in ``source``: a folder of Parquet files, or a stream of responses."""
        if isinstance(source, str):
            reader = self.spark.readStream.schema(SEARCH_PAGE_SCHEMA)
            if max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
            source = reader.parquet(source)
        (source.writeStream.foreachBatch(self.process)
         .option("checkpointLocation", f"{self.work}/_checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
        return self


def stream_collector_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming collector over the landed responses and return its envelope lines."""
    tokens = tracked_tokens(language_catalog(spark, data_dir))
    job = CollectorStreamJob(spark, fresh_folder(spark, "collector"), tokens)
    return job.run(stream_glob(data_dir, "search_pages")).result()
