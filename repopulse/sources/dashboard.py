"""Result snapshots as the dashboard receives them: column-oriented JSON bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions.text import is_one_json_value

RESULT_KEYS = ("LanguageName", "countrepository", "countoneminutepush", "AverageStar", "Toptenwords")


def parsed_posts(posts: DataFrame) -> DataFrame:
    """Posts with the body read into typed lists and a ``valid`` flag.

    Valid: one JSON object whose five result keys hold lists of equal length, no language
    twice, and each word list made of [text, integer] pairs. Counts and means may be null.
    """
    # Each list is read on its own, so that a key may repeat; its last value counts.
    raw = F.from_json("body", ", ".join(f"{key} string" for key in RESULT_KEYS))
    lists_only = F.from_json("body", ", ".join(f"{key} array<string>" for key in RESULT_KEYS))
    posts = posts.withColumn("_raw", raw).withColumn("_lists", lists_only)

    def values(key, kind):
        found = F.try_variant_get(F.try_parse_json(F.col("_raw")[key]), "$", f"array<{kind}>")
        return F.when(F.col("_lists")[key].isNotNull(), found)

    def numbers(key, kind):
        return F.transform(values(key, "variant"), lambda x: F.try_variant_get(x, "$", kind))

    names, words = values("LanguageName", "string"), values("Toptenwords", "array<array<variant>>")
    lists = [numbers("countrepository", "bigint"), numbers("countoneminutepush", "bigint"),
             numbers("AverageStar", "double"), words]
    first, second = (lambda pair, i=i: F.try_element_at(pair, F.lit(i)) for i in (1, 2))
    is_pair = lambda p: F.coalesce((F.size(p) == 2) & (F.schema_of_variant(first(p)) == "STRING")
                                   & (F.schema_of_variant(second(p)) == "BIGINT"), F.lit(False))
    is_object = F.col("body").rlike(r"^\s*\{") & is_one_json_value("body")
    valid = is_object & (F.size(F.array_distinct(names)) == F.size(names))
    for values_ in lists:
        valid = valid & values_.isNotNull() & (F.size(values_) == F.size(names))
    valid = valid & F.forall(names, lambda x: x.isNotNull())
    valid = valid & F.forall(words, lambda lst: lst.isNotNull() & F.coalesce(F.forall(lst, is_pair), F.lit(False)))
    valid = F.coalesce(valid, F.lit(False))
    pairs = F.transform(words, lambda lst: F.transform(lst, lambda p: F.struct(
        F.try_variant_get(first(p), "$", "string").alias("word"),
        F.try_variant_get(second(p), "$", "bigint").alias("n"))))
    typed = F.struct(names.alias("LanguageName"), lists[0].alias("countrepository"),
                     lists[1].alias("countoneminutepush"), lists[2].alias("AverageStar"), pairs.alias("Toptenwords"))
    return posts.select("post_id", "received_at", F.when(valid, typed).alias("snap"), valid.alias("valid"))


def latest_valid(posts: DataFrame) -> DataFrame:
    """The one latest valid post (highest received_at, then post_id) as a single row, or none."""
    valid = parsed_posts(posts).where("valid")
    best = valid.agg(F.max(F.struct("received_at", "post_id", "snap")).alias("best"))
    return best.where(F.col("best").isNotNull()).select("best.*")


def snapshot_rows(latest: DataFrame) -> DataFrame:
    """One row per language entry of a snapshot, values taken from the same list position."""
    s = latest.select("post_id", "received_at",
                      F.posexplode("snap.LanguageName").alias("i", "language"), "snap")
    at = lambda c: F.col(f"snap.{c}")[F.col("i")]
    return s.select("post_id", "received_at", "language",
                    at("countrepository").alias("countrepository"),
                    at("countoneminutepush").alias("countoneminutepush"),
                    at("AverageStar").alias("AverageStar"),
                    at("Toptenwords").alias("words"))
