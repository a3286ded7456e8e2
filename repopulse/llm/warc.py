"""Write pages as WARC archives and read archives back in parallel.

An archive is split among tasks anywhere. Each task lists places that look like the start of a
record, with the place where that record would end. Text inside a payload can look like a record
too, so a candidate counts only if a chain of records leads to it from the start of its file;
pointer jumping finds those in a logarithmic number of steps.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.staging import staged
from repopulse.session import fresh_folder

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"

# Bits that tell which digests may be repeated; the set is this large at most, whatever the number of pages.
FILTER_BITS = 1 << 26

# Pages carry no capture time; archives need one.
NO_DATE = "1970-01-01T00:00:00Z"


def base32_sha1(content: Column) -> Column:
    """SHA-1 in upper-case base32, as digests are written in archives."""
    digest = F.sha1(content)
    # Ten hexadecimal digits are eight digits to the base 32.
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def header_value(text: Column) -> Column:
    """Text as it can stand in a header line: line breaks and per cent signs are escaped."""
    for plain, escaped in (("%", "%25"), ("\r", "%0D"), ("\n", "%0A")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def with_bits(rows: DataFrame, key: str, some: DataFrame) -> DataFrame:
    """Add ``listed``: false if ``key`` isn't in ``some``, and true, but for few others, only if it is."""
    mark = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1
    bits = some.groupBy(F.bitmap_bucket_number(mark).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("bits"))
    place = F.bitmap_bit_position(mark)
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(bits), F.bitmap_bucket_number(mark) == F.col("bucket"), "left")
            .withColumn("listed", F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))).drop("bucket", "bits"))


def write_archives(pages: DataFrame, path: str, date: str = NO_DATE) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) into WARC files under ``path``.

    Of the pages with equal content the one with the largest id is stored as a response; the
    others become revisit records, which name it and keep the digest and length but not the
    content. A null html is empty. Rows without an id are written too; they have no record id.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("string").alias("id"), "page_id", "url", html.alias("html"),
                        base32_sha1(html.cast("binary")).alias("digest"))
    latest = staged(rows.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
                    .where("n > 1").select("digest", "latest"), "repeated")
    # Contents that occur once are written where they are read; only those that may be repeated look up their page.
    rows = with_bits(rows, "digest", latest)
    rows = (rows.where("NOT listed").withColumn("latest", F.lit(None).cast("long"))
            .unionByName(rows.where("listed").join(latest, "digest", "left")))
    revisit = F.col("latest").isNotNull() & ~F.col("latest").eqNullSafe(F.col("page_id"))
    body = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    record = F.concat(
        F.lit(MAGIC), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "id", F.lit(">"))),
        line("WARC-Date", F.lit(date)), line("WARC-Target-URI", header_value(F.col("url"))),
        line("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("latest").cast("string"), F.lit(">")))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Payload-Length", F.octet_length("html").cast("string")),
        line("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"), body)
    rows.select(record.alias("record")).write.option("lineSep", END).text(path)


def chain(starts: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Which candidates a chain of records from place 0 leads to; ``starts`` ascend.

    Each step doubles how far a candidate sees ahead, and with it the number of records reached.
    """
    n = len(starts)
    jump = np.searchsorted(starts, follows)
    # Place n stands for every end at which no candidate begins.
    jump = np.append(np.where(starts[np.minimum(jump, n - 1)] == follows, jump, n), n) if n else np.zeros(1, np.int64)
    reached = np.zeros(n + 1, dtype=bool)
    reached[0] = n > 0 and starts[0] == 0
    for _ in range(n.bit_length()):
        reached[jump[reached]] = True
        jump = jump[jump]
    return reached[:n]


def _assign(pieces: pd.DataFrame) -> pd.DataFrame:
    """Which record each piece of one file belongs to, and its place in it."""
    pieces = pieces.sort_values(["block", "nth"])
    size = pieces["size"].to_numpy()
    # The first piece is what stands before the first magic.
    start = np.cumsum(size) - size - len(MAGIC)
    head = pieces["head"].to_numpy(dtype=float, na_value=np.nan)
    likely = np.flatnonzero((start >= 0) & ~np.isnan(head))
    follow = start[likely] + len(MAGIC) + head[likely].astype(np.int64) + len(END)
    true = likely[chain(start[likely], follow)]
    own = np.searchsorted(true, np.arange(len(start)), side="right") - 1
    some = own >= 0
    first = true[own[some]]
    nth = pieces["nth"].to_numpy()
    return pd.DataFrame({"nth": nth[some], "record": start[first], "first": nth[first],
                         "place": np.flatnonzero(some) - first, "alone": np.bincount(own[some])[own[some]] == 1})


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the WARC files under ``path``, in any order.

    Columns: file, record (byte offset), header, payload_bytes, payload_digest, complete (false if
    the file ends within the payload) and, if ``payloads``, the payload itself. Payloads are read
    as UTF-8 text. Files may be split among tasks at any byte. What looks like records of one file
    meets in one task, with a few numbers each; contents stay where they were read, but for those
    that hold the magic themselves. A file that doesn't begin with a record has none.
    """
    scanned = spark.read.schema("value string").option("lineSep", MAGIC).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("nth"))
    # Contents stay in the archives; what is written down is what each piece would be as a record.
    pieces = staged(described(scanned, False, "block", (F.octet_length("value").cast("long") + len(MAGIC)).alias("size"),
                              (header_bytes() + content_length()).alias("head")), "pieces")
    # What can't be a header has no length, and so no end.
    owned = staged(pieces.select("file", "block", "nth", "size", "head")
                   .groupBy("file").applyInPandas(_assign, "nth long, record long, first long, place long, alone boolean"),
                   "owned")
    alone, parts = owned.where("alone").select("nth", "record"), owned.where("NOT alone").drop("alone")
    single = described(scanned, True) if payloads else pieces.drop("block", "size", "head")
    single = single.join(alone, "nth")
    if parts.isEmpty():
        return single.drop("nth")
    # A record whose payload holds the magic has several pieces; only those are read again and brought together.
    several = (scanned.join(parts, "nth").groupBy("file", "first", "record")
               .agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("parts"))
               .select("file", "record", F.col("first").alias("nth"),
                       F.array_join(F.col("parts.value"), MAGIC).alias("value")))
    several = described(several, payloads, "record")
    return single.unionByName(several).drop("nth")


def header_bytes() -> Column:
    return (F.octet_length(F.substring_index("value", END, 1)) + len(END)).cast("long")


def content_length() -> Column:
    head = F.substring_index("value", END, 1)
    return F.regexp_extract(head, r"(?i)(?:^|\n)Content-Length: *(\d{1,15})(?:\r|$)", 1).try_cast("long")


def described(records: DataFrame, payloads: bool, *more: Column | str) -> DataFrame:
    """Header and payload of records given as text from after the magic (``value``)."""
    payload = F.expr("substring(CAST(value AS BINARY), CAST(begin AS INT) + 1, CAST(length AS INT))")
    records = records.withColumns({"begin": header_bytes(), "length": content_length()})
    return records.select("file", "nth", *more, F.substring_index("value", END, 1).alias("header"),
                          F.octet_length(payload).cast("long").alias("payload_bytes"), base32_sha1(payload).alias("payload_digest"),
                          (F.octet_length(payload) == F.col("length")).alias("complete"),
                          *([payload.cast("string").alias("payload")] if payloads else []))


def field(name: str) -> Column:
    """The value of a header line, or null."""
    found = F.regexp_extract("header", rf"(?i)(?:^|\n){name}: *([^\r]*)", 1)
    return F.when(found != "", found)


def page_records(spark: SparkSession, path: str) -> DataFrame:
    """Page, length, digest and type of each record that :func:`write_archives` wrote under ``path``.

    Length and digest of a revisited page are those in its header, since the content is stored
    with the response that it refers to.
    """
    page = lambda name: F.regexp_extract(F.coalesce(field(name), F.lit("")), r"<urn:page:(-?\d+)>", 1).try_cast("long")
    revisit = field("WARC-Type") == "revisit"
    return read_archives(spark, path, payloads=False).select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(revisit, field("WARC-Payload-Length").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.substring(field("WARC-Payload-Digest"), 6, 32)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages into archives in the shared folder, read them back and describe each record."""
    path = fresh_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"), path)
    return page_records(spark, path)
