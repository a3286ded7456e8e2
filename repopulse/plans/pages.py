"""Jobs over landed search responses: flattening, error counts and the collector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.numbers import mean1
from repopulse.operators.dedup import earliest_per_key
from repopulse.plans.common import SQL_ROUND1, SQL_WORDS
from repopulse.operators.words import count_words, empty_words, gather_words, top_k
from repopulse.session import fresh_folder, materialize
from repopulse.sinks.text import write_lines
from repopulse.sources import pages as src
from repopulse.sources.tables import language_catalog, read_table, tracked_tokens


def search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_pages")


def search_page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every returned repository with all item fields, whatever the response status."""
    return src.page_items(search_pages(spark, data_dir)).drop("http_status")


def pages_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Four-field repository rows from successful responses; error responses go to rejects."""
    pages = search_pages(spark, data_dir)
    out = out_dir or fresh_folder(spark, "pages-ingest")
    src.page_repo_rows(pages).write.mode("overwrite").parquet(f"{out}/observations")
    src.error_pages(pages).drop("items").write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/observations")


def search_page_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses per requested language and status: incomplete, empty, first and last time."""
    pages = search_pages(spark, data_dir)
    return pages.groupBy("language", "http_status").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.coalesce(F.col("incomplete_results"), F.lit(False))).alias("incomplete"),
        F.count_if((F.col("http_status") == 200) & (F.size("items") == 0)).alias("empty"),
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"))


def _tracked_items(spark, data_dir):
    """Items of successful tracked-language pages, with the catalog name as language."""
    tokens = tracked_tokens(language_catalog(spark, data_dir))
    pages = search_pages(spark, data_dir)
    ok = pages.where(src.successful(pages) & F.col("language").isin(list(tokens)))
    name = F.coalesce(*[F.when(F.col("language") == F.lit(t), F.lit(n)) for t, n in tokens.items()]) \
        if tokens else F.lit(None).cast("string")
    return ok.withColumn("name", name), tokens


def page_language_summary(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per tracked language straight from responses: repositories, mean stars, top words."""
    ok, tokens = _tracked_items(spark, data_dir)
    items = src.page_items(ok.drop("language").withColumnRenamed("name", "language")).select(
        "page_id", "pos", F.col("request_language").alias("language"), "full_name",
        "stargazers_count", "description")
    first = materialize(earliest_per_key(items, ["full_name"], ["page_id", "pos"]))
    stats = first.groupBy("language").agg(
        F.count(F.lit(1)).alias("countrepository"),
        F.sum("stargazers_count").alias("s"), F.count("stargazers_count").alias("c"))
    words = gather_words(top_k(count_words(first, ["language"]), ["language"], k), ["language"], "Toptenwords")
    names = spark.createDataFrame([(n,) for n in tokens.values()], "language string")
    return (names.join(stats, "language", "left").join(words, "language", "left")
            .select("language", F.coalesce("countrepository", F.lit(0)).cast("bigint").alias("countrepository"),
                    mean1(F.coalesce("s", F.lit(0)), F.coalesce("c", F.lit(0))).alias("AverageStar"),
                    F.coalesce("Toptenwords", empty_words()).alias("Toptenwords")))


def collector_envelopes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One envelope line per tracked successful page with items never seen in an earlier page."""
    ok, _ = _tracked_items(spark, data_dir)
    items = src.page_items(ok).select("page_id", "pos", "full_name", "pushed_at", "stargazers_count",
                                      "description")
    first = earliest_per_key(items.select("full_name", "page_id", "pos"), ["full_name"], ["page_id", "pos"])
    # A page and position name one item, also one without a name.
    kept = items.join(first, ["page_id", "pos"], "left_semi")
    repo = F.struct("full_name", "pushed_at", "stargazers_count", "description")
    per_page = kept.groupBy("page_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct(F.col("pos"), repo.alias("r")))),
                    lambda x: x["r"]).alias("repos"))
    out = (ok.select("page_id", "name").join(per_page, "page_id", "left")
           .select("page_id", F.col("name").alias("language"),
                   F.to_json(F.create_map(F.col("name"), F.coalesce(
                       "repos", F.array().cast("array<struct<full_name:string,pushed_at:string,"
                                               "stargazers_count:bigint,description:string>>"))),
                       {"ignoreNullFields": "false"}).alias("value")))
    out = materialize(out)
    write_lines(out.orderBy("page_id").select("value"), out_dir or fresh_folder(spark, "collector-lines"))
    return out


# DuckDB reference SQL for the jobs above.
_SQL_ITEMS = """
items_ AS (SELECT page_id, fetched_at, language, http_status, unnest(range(len(items))) AS pos,
                  unnest(items) AS it FROM search_pages WHERE items IS NOT NULL)"""

SEARCH_PAGE_ITEMS_SQL = f"""
WITH {_SQL_ITEMS.strip()}
SELECT page_id, pos::INTEGER AS pos, fetched_at, language AS request_language, it.id, it.full_name,
       it.owner_login, it.pushed_at, it.updated_at, it.stargazers_count, it.forks_count, it.language,
       it.description, it.fork, it.archived, it.topics
FROM items_"""

PAGES_INGEST_SQL = f"""
WITH {_SQL_ITEMS.strip()}
SELECT page_id, pos::INTEGER AS pos, fetched_at AS observed_at, language, it.full_name,
       try_strptime(it.pushed_at, '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMP AT TIME ZONE 'UTC' AS pushed_at,
       it.stargazers_count, it.description
FROM items_ WHERE http_status = 200"""

SEARCH_PAGE_ERRORS_SQL = """
SELECT language, http_status, count(*) AS pages, count(*) FILTER (WHERE incomplete_results) AS incomplete,
       count(*) FILTER (WHERE http_status = 200 AND len(items) = 0) AS empty,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM search_pages GROUP BY ALL"""

PAGE_LANGUAGE_SUMMARY_SQL = f"""
WITH {_SQL_ITEMS.strip()},
tracked AS (SELECT search_token, name FROM language_catalog WHERE tracked),
firsts AS (SELECT t.name AS language, it.full_name AS full_name, it.stargazers_count AS stars,
                  it.description AS description
           FROM items_ JOIN tracked t ON items_.language = t.search_token WHERE http_status = 200
           QUALIFY row_number() OVER (PARTITION BY it.full_name ORDER BY page_id, pos) = 1),
stats AS (SELECT language, count(*) AS c, sum(stars) AS s, count(stars) AS n FROM firsts GROUP BY ALL),
words AS (SELECT language, unnest({SQL_WORDS}) AS word FROM firsts WHERE description IS NOT NULL),
wc AS (SELECT language, word, count(*) AS n FROM words GROUP BY ALL),
top AS (SELECT language, list({{'word': word, 'n': n}} ORDER BY n DESC, word) AS words FROM (
          SELECT *, row_number() OVER (PARTITION BY language ORDER BY n DESC, word) AS rk FROM wc)
        WHERE rk <= 10 GROUP BY ALL)
SELECT t.name AS language, coalesce(stats.c, 0)::BIGINT AS countrepository,
       CASE WHEN coalesce(stats.n, 0) = 0 THEN 0.0 ELSE {SQL_ROUND1.format(x="stats.s / stats.n")} END AS AverageStar,
       coalesce(top.words, []) AS Toptenwords
FROM tracked t LEFT JOIN stats ON stats.language = t.name LEFT JOIN top ON top.language = t.name"""
