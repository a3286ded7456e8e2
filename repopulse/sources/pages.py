"""Landed search API responses: one row per language and poll, items as an array of structs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.functions.time import parse_pushed_at
from repopulse.schemas import SEARCH_PAGE_SCHEMA

LANDED_TIME = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX"

ITEM_FIELDS = ["id", "full_name", "owner_login", "pushed_at", "updated_at", "stargazers_count",
               "forks_count", "language", "description", "fork", "archived", "topics"]


def page_items(pages: DataFrame) -> DataFrame:
    """One row per returned item with its 0-based position, page id, time and requested language."""
    exploded = (pages.where(F.col("items").isNotNull())
                .select("page_id", "fetched_at", F.col("language").alias("request_language"),
                        "http_status", F.posexplode("items").alias("pos", "item")))
    return exploded.select("page_id", "pos", "fetched_at", "request_language", "http_status",
                           *[F.col(f"item.{f}").alias(f) for f in ITEM_FIELDS])


def successful(pages: DataFrame) -> Column:
    return (F.col("http_status") == 200) & F.col("items").isNotNull()


def page_repo_rows(pages: DataFrame) -> DataFrame:
    """Items of successful responses as four-field repository rows of the requested language."""
    items = page_items(pages.where(successful(pages)))
    return items.select("page_id", "pos", F.col("fetched_at").alias("observed_at"),
                        F.col("request_language").alias("language"), "full_name",
                        parse_pushed_at("pushed_at").alias("pushed_at"), "stargazers_count", "description")


def error_pages(pages: DataFrame) -> DataFrame:
    """Responses that carry no usable items: an error status or a null item list."""
    return pages.where(~F.coalesce(successful(pages), F.lit(False)))


def read_landed_pages(spark, path: str, streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Search responses landed as JSON, one to a line, under ``language=<search token>/``.

    The language is the one that was asked for, which a response doesn't repeat. Other folder levels,
    such as a day, may lie above it. A line that isn't a whole response, for example because its
    transfer broke off, has its text in ``damaged`` and nulls elsewhere.
    """
    fields = [f for f in SEARCH_PAGE_SCHEMA if f.name != "language"]
    schema = T.StructType([*fields, T.StructField("damaged", T.StringType())])
    reader = (spark.readStream if streaming else spark.read).schema("value string").option("recursiveFileLookup", "true")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    token = F.regexp_extract("_metadata.file_path", r"/language=([^/]+)/", 1)
    page = F.from_json("value", schema, {"columnNameOfCorruptRecord": "damaged", "timestampFormat": LANDED_TIME})
    pages = reader.text(path).where(F.trim("value") != "").select(F.url_decode(token).alias("language"), page.alias("page"))
    pages = pages.select("language", "page.*")
    # What was read of a line before it broke off is no response.
    return pages.select(*[F.when(F.col("damaged").isNull(), F.col(c)).alias(c) if c != "language" else F.col(c)
                          for c in SEARCH_PAGE_SCHEMA.names], "damaged")
