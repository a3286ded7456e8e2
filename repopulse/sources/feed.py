"""Raw feed lines: JSON envelopes ``{"<Language>": [repo, ...]}`` as the receiver lands them.

Parsing stays inside Spark's JSON reader. The envelope is first read as a map of raw
JSON texts, which keeps key order, so the first key and its value are found even when
later keys hold something else. The value must be an array of objects; each object is
then read with all four fields as text, so a star count quoted as digits can still be
told apart from other text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.functions.text import is_one_json_value
from repopulse.functions.time import parse_pushed_at

_REPO_TEXT = "struct<full_name:string,pushed_at:string,stargazers_count:string,description:string>"
_QUOTED_STARS = r'"stargazers_count"\s*:\s*"'
# An object whose first value is an array.
_OPENS_WITH_LIST = r'(?s)^\s*\{\s*"(?:[^"\\]|\\.)*+"\s*:\s*\['


def envelope_parts(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``language`` (first key), ``elems`` (its array, each element's raw JSON) and ``valid``.

    Keys may repeat, at any depth; the last value of a key counts.
    """
    entries = F.map_entries(F.from_json(value, "map<string,string>"))
    first = F.try_element_at("_entries", F.lit(1))["key"]
    same = F.filter("_entries", lambda e: e["key"] == first)
    read = (lines.withColumn("_entries", entries)
            .withColumn("language", first).withColumn("_raw", F.try_element_at(same, F.lit(-1))["value"])
            # The raw text of a string looks like the value it quotes, so the line itself tells them apart.
            .withColumn("_listed", (F.size(same) > 1) | F.col(value).rlike(_OPENS_WITH_LIST))
            .withColumn("elems", F.from_json("_raw", "array<string>")))
    objects = F.forall(F.from_json("_raw", "array<map<string,string>>"), lambda e: e.isNotNull())
    valid = F.col("language").isNotNull() & F.col("_listed") & objects & is_one_json_value(value)
    return read.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_entries", "_raw", "_listed")


def star_count(elem: Column, raw: Column) -> Column:
    """A JSON integer, or a string of decimal digits read as a number; anything else null."""
    quoted = elem.rlike(_QUOTED_STARS)
    as_int = F.when(raw.rlike(r"^-?[0-9]+$"), raw.try_cast("bigint"))
    as_digits = F.when(raw.rlike(r"^[0-9]+$"), raw.try_cast("bigint"))
    return F.when(quoted, as_digits).otherwise(as_int)


def explode_envelopes(parts: DataFrame, keep: list[str]) -> DataFrame:
    """One row per array element of valid envelopes, and a marker row (pos null) for an empty array.

    Output: ``keep`` columns, pos, language, full_name, pushed_at, stargazers_count, description.
    """
    valid = parts.where(F.col("valid"))
    exploded = valid.select(*keep, "language", F.posexplode_outer("elems").alias("pos", "elem"))
    repo = F.from_json("elem", _REPO_TEXT)
    return exploded.select(
        *keep, "pos", "language",
        repo["full_name"].alias("full_name"),
        parse_pushed_at(repo["pushed_at"]).alias("pushed_at"),
        star_count(F.col("elem"), repo["stargazers_count"]).alias("stargazers_count"),
        repo["description"].alias("description"),
    )


def parse_feed(lines: DataFrame) -> DataFrame:
    """Feed lines to flat repository rows: line_id, pos, observed_at (= poll_at), language and fields."""
    rows = explode_envelopes(envelope_parts(lines), ["line_id", "poll_at"])
    return rows.select("line_id", "pos", F.col("poll_at").alias("observed_at"), "language", "full_name",
                       "pushed_at", "stargazers_count", "description")


def feed_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not envelopes: blank, invalid or truncated JSON, error bodies, wrong shapes."""
    return envelope_parts(lines).where(~F.col("valid")).select("line_id", "poll_at", "value")


def repo_rows(lines: DataFrame, languages: list[str] | None = None) -> DataFrame:
    """Repository rows of valid envelopes (no empty-array markers), optionally tracked keys only."""
    rows = explode_envelopes(envelope_parts(lines), ["line_id", "poll_at"]).where(F.col("pos").isNotNull())
    if languages is not None:
        rows = rows.where(F.col("language").isin(languages))
    return rows


def read_lines(spark, path: str, streaming: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed lines with the declared schema: a file stream by default, or a table."""
    from repopulse.schemas import FEED_LINE_SCHEMA
    if not streaming:
        return spark.read.schema(FEED_LINE_SCHEMA).parquet(path)
    reader = spark.readStream.schema(FEED_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_text_lines(spark, path: str, streaming: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines landed as plain text, as (line_id, poll_at, value).

    Text carries no time or order, so both come from the file's place, as ``land_lines`` writes it:
    ``poll=<epoch seconds>/line=<id of the first line>/``. A file holds lines of one poll and is read
    whole. Files elsewhere are not feed lines and give no rows.
    """
    reader = (spark.readStream if streaming else spark.read).schema("value string").option("recursiveFileLookup", "true")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    place = lambda group: F.regexp_extract("place", r"/poll=(-?\d+)/line=(-?\d+)/[^/]*$", group).try_cast("bigint")
    files = reader.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("place"), "value")
    # The last line ends with a line break too.
    lines = F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)).alias("nth", "value")
    return (files.select(place(1).alias("poll"), place(2).alias("line"), lines).where("poll IS NOT NULL")
            .select((F.col("line") + F.col("nth")).alias("line_id"), F.timestamp_seconds("poll").alias("poll_at"), "value"))
