"""Words that tell the languages' descriptions apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.operators.metrics import first_sightings
from repopulse.operators.words import count_words, top_k
from repopulse.plans.common import SQL_FIRST_WORDS, SQL_TRACKED_FIRSTS, tracked_observations
from repopulse.session import materialize


def distinctive(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words per language whose share is most surely above their share elsewhere.

    ``counts`` holds (language, word, n). Words are ranked by the log-likelihood ratio of the two
    shares, so a rare word doesn't win by chance. Without words in other languages there is
    nothing to compare with, and the language has no rows.
    """
    counts = materialize(counts)
    sizes = counts.groupBy("language").agg(F.sum("n").alias("c"))
    sizes = sizes.withColumn("d", F.sum("c").over(Window.partitionBy()) - F.col("c")).where("d > 0")
    used = counts.withColumn("b", F.sum("n").over(Window.partitionBy("word")) - F.col("n"))
    a, b, c, d = (F.col(x).cast("double") for x in ("n", "b", "c", "d"))
    expected = (a + b) / (c + d)
    score = 2 * (a * F.ln(a / (c * expected)) + F.when(b > 0, b * F.ln(b / (d * expected))).otherwise(0.0))
    scored = used.join(sizes, "language").select("language", "word", "n", (a / c).alias("share"),
                                                 (b / d).alias("share_elsewhere"), score.alias("score"))
    return top_k(scored.where("share > share_elsewhere"), ["language"], k, "score").select(
        "language", "rank", "word", "n", "share", "share_elsewhere", "score")


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that set each tracked language's descriptions apart from the others'."""
    obs, _ = tracked_observations(spark, data_dir)
    return distinctive(count_words(first_sightings(obs, ["seq"]), ["language"]))


DISTINCTIVE_WORDS_SQL = f"""
WITH {SQL_TRACKED_FIRSTS.strip()}, {SQL_FIRST_WORDS.strip()},
w AS (SELECT language, word, sum(n)::BIGINT AS a FROM word_counts GROUP BY ALL),
f AS (SELECT language, word, a, (SELECT coalesce(sum(o.a), 0) FROM w o WHERE o.word = w.word AND o.language <> w.language) AS b,
             (SELECT sum(o.a) FROM w o WHERE o.language = w.language) AS c,
             (SELECT coalesce(sum(o.a), 0) FROM w o WHERE o.language <> w.language) AS d FROM w),
s AS (SELECT *, a / c AS share, b / d AS share_elsewhere, (a + b) / (c + d) AS t FROM f WHERE d > 0),
g AS (SELECT *, 2 * (a * ln(a / (c * t)) + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (d * t)) END) AS score
      FROM s WHERE share > share_elsewhere)
SELECT language, row_number() OVER (PARTITION BY language ORDER BY score DESC, word) AS rank, word, a AS n, share, share_elsewhere, score
FROM g QUALIFY rank <= 10"""
