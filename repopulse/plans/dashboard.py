"""The dashboard's views of the posted result snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions.time import format_utc
from repopulse.sources import dashboard as src
from repopulse.sources.tables import language_catalog, read_table, tracked_languages


def dashboard_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_posts")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last valid snapshot received (last write wins), one row per language entry."""
    return src.snapshot_rows(src.latest_valid(dashboard_posts(spark, data_dir)))


def _names(spark, data_dir):
    langs = tracked_languages(language_catalog(spark, data_dir))
    return langs, spark.createDataFrame([(x,) for x in langs], "language string")


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories, recent pushes and mean stars per tracked language; zeros when missing."""
    _, names = _names(spark, data_dir)
    snap = latest_snapshot(spark, data_dir)
    return (names.join(snap, "language", "left")
            .select("language",
                    F.coalesce("countrepository", F.lit(0)).cast("bigint").alias("countrepository"),
                    F.coalesce("countoneminutepush", F.lit(0)).cast("bigint").alias("countoneminutepush"),
                    F.coalesce("AverageStar", F.lit(0.0)).alias("AverageStar")))


def dashboard_word_slots(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The three word lists as rank x language, looked up by language name."""
    langs, _ = _names(spark, data_dir)
    snap = latest_snapshot(spark, data_dir).select("language", "words")
    # A global pivot yields exactly one row, also when no post is valid.
    wide = snap.groupBy().pivot("language", langs).agg(F.first("words"))
    slots = wide.select(F.explode(F.sequence(F.lit(1), F.lit(k))).alias("rank"),
                        *[F.col(f"`{x}`") for x in langs])
    return slots.select("rank", *[F.try_element_at(F.col(f"`{x}`"), F.col("rank")).alias(x) for x in langs])


def dashboard_push_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One point per valid post: recent pushes per tracked language, 0 when missing."""
    langs, _ = _names(spark, data_dir)
    posts = src.parsed_posts(dashboard_posts(spark, data_dir)).where("valid")

    def pushes(name):
        i = F.array_position(F.col("snap.LanguageName"), F.lit(name))
        return F.when(i > 0, F.try_element_at(F.col("snap.countoneminutepush"), i.cast("int")))

    return posts.select("post_id", "received_at", format_utc("received_at", "HH:mm:ss").alias("label"),
                        *[F.coalesce(pushes(x), F.lit(0)).cast("bigint").alias(x) for x in langs])


def dashboard_setbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The times when the dashboard showed fewer repositories of a tracked language than before.

    A setback lasts while posts stay below the highest number shown so far, which can't rise
    meanwhile. Posts come once a batch, so one language's fit a single ordered pass.
    """
    langs, _ = _names(spark, data_dir)
    posts = src.parsed_posts(dashboard_posts(spark, data_dir)).where("valid")
    names = F.explode(F.array(*[F.lit(x) for x in langs]).cast("array<string>")).alias("language")
    at = F.array_position("snap.LanguageName", F.col("language")).cast("int")
    count = F.when(at > 0, F.try_element_at("snap.countrepository", at))
    shown = posts.select("post_id", "received_at", "snap", names).select(
        "post_id", "received_at", "language", F.coalesce(count, F.lit(0)).alias("shown"))
    order = Window.partitionBy("language").orderBy("received_at", "post_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    low = F.coalesce(F.col("shown") < F.col("highest"), F.lit(False))
    marked = shown.withColumn("highest", F.max("shown").over(earlier)).withColumn("low", low)
    # Posts of one setback have the same number of ordinary posts before them.
    marked = marked.withColumn("setback", F.count_if(~F.col("low")).over(order)).withColumn("next_at", F.lead("received_at").over(order))
    return marked.where("low").groupBy("language", "setback").agg(
        F.min(F.struct("received_at", "post_id")).alias("first"), F.max(F.struct("received_at", "post_id", "next_at")).alias("last"),
        F.max("highest").alias("highest_before"), F.min("shown").alias("lowest"), F.count(F.lit(1)).alias("posts")).select(
        "language", "first.post_id", F.col("first.received_at").alias("started_at"), F.col("last.next_at").alias("ended_at"),
        "highest_before", "lowest", "posts")
