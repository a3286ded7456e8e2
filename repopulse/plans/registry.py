"""One master table of repositories, gathered from every source that mentions them.

A stored row holds, for each field, the latest value together with its place in time, so rows
from any source can be merged in any order: the later place wins, and what is merged again loses to
itself. Merges read and write only the parts of the table, by a hash of the name, that hold the
names that arrive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.time import format_utc
from repopulse.session import fresh_folder, materialize
from repopulse.sinks.tables import declare_table, merge_rows, read_partitioned
from repopulse.sources import feed, pages
from repopulse.sources.tables import language_catalog, observations, read_table

# Of two sightings at the same time, the one from the source named earlier counts as the later one.
SOURCES = ("observations", "poll_lines", "feed_lines", "search_pages")
FIELDS = ("language", "pushed_at", "stargazers_count", "description")


def sightings_of(rows: DataFrame, source: str, row_id: str, pos: Column | None = None) -> DataFrame:
    """Repository rows of ``source`` as registry rows; those without a name are left out."""
    place = [F.col("observed_at").alias("at"), F.lit(-SOURCES.index(source)).alias("source"),
             F.col(row_id).cast("bigint").alias("id"), (F.lit(0) if pos is None else pos).cast("int").alias("pos")]
    latest = [F.when(F.col(f).isNotNull(), F.struct(*place, F.col(f).alias("value"))).alias(f) for f in FIELDS]
    return rows.where("full_name IS NOT NULL").select(
        "full_name", F.col("observed_at").alias("first_seen_at"), F.col("observed_at").alias("last_seen_at"),
        F.array(F.lit(source)).alias("sources"), *latest)


def combined(rows: DataFrame) -> DataFrame:
    """One registry row per name. Each task reduces its own rows first, so a hot name stays small."""
    return rows.groupBy("full_name").agg(
        F.min("first_seen_at").alias("first_seen_at"), F.max("last_seen_at").alias("last_seen_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("sources")))).alias("sources"),
        *[F.max(f).alias(f) for f in FIELDS])


def merge_sightings(rows: DataFrame, path: str, parts: int = 64) -> None:
    """Merge registry rows into the table at ``path``, which keeps its number of ``parts`` for good."""
    part = F.pmod(F.xxhash64("full_name"), F.lit(parts)).cast("int")
    new = combined(rows).withColumn("part", part)
    declare_table(new, path, "part")
    new = materialize(new)
    touched = [r[0] for r in new.select("part").distinct().collect()]
    stored = read_partitioned(new.sparkSession, path, new).where(F.col("part").isin(touched))
    known = stored.join(new.select("full_name"), "full_name", "left_semi").select(*new.columns)
    merge_rows(combined(new.unionByName(known).drop("part")).withColumn("part", part), path, "part", ["full_name"])


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """The stored table with plain values."""
    return spark.read.parquet(path).select("full_name", "first_seen_at", "last_seen_at", "sources",
                                           *[F.col(f"{f}.value").alias(f) for f in FIELDS])


def rejected_lines(lines: DataFrame, source: str) -> DataFrame:
    return feed.feed_rejects(lines).select(F.lit(source).alias("source"), F.col("line_id").alias("id"),
                                           F.col("poll_at").alias("at"), F.col("value").alias("content"))


def rejected_pages(responses: DataFrame) -> DataFrame:
    content = F.concat(F.lit("status "), F.coalesce(F.col("http_status").cast("string"), F.lit("unknown")))
    return pages.error_pages(responses).select(F.lit("search_pages").alias("source"), F.col("page_id").cast("bigint").alias("id"),
                                               F.col("fetched_at").alias("at"), content.alias("content"))


def merge_rejects(rows: DataFrame, path: str) -> None:
    """Store what could not be read, with its source, by hour; a row merged again replaces itself."""
    merge_rows(rows.withColumn("hour", format_utc("at", "yyyyMMddHH")), path, "hour", ["source", "id"])


def repository_registry(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge all four sources into the registry under ``root`` and read it.

    ``root`` holds two tables: ``repositories``, and ``rejects`` for unreadable lines and error responses.
    """
    root = root or fresh_folder(spark, "registry")
    lines = {source: read_table(spark, data_dir, source) for source in ("poll_lines", "feed_lines")}
    responses = read_table(spark, data_dir, "search_pages")
    # A search asks for a token; the catalog has one name for it.
    names = language_catalog(spark, data_dir).groupBy(F.col("search_token").alias("language")).agg(F.min("name").alias("name"))
    found = pages.page_repo_rows(responses).join(names, "language", "left").withColumn("language", F.coalesce("name", "language"))
    rows = [sightings_of(observations(spark, data_dir), "observations", "seq"),
            *[sightings_of(feed.parse_feed(x), source, "line_id", F.col("pos")) for source, x in lines.items()],
            sightings_of(found, "search_pages", "page_id", F.col("pos"))]
    merge_sightings(reduce(DataFrame.unionByName, rows), f"{root}/repositories")
    rejects = [*[rejected_lines(x, source) for source, x in lines.items()], rejected_pages(responses)]
    merge_rejects(reduce(DataFrame.unionByName, rejects), f"{root}/rejects")
    return read_registry(spark, f"{root}/repositories")
