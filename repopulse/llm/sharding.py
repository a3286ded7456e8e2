"""Contiguous shards of near-equal byte size, cut from global prefix sums.

Rows are put in one global order by range partitions. Each partition's byte total is summed
first; the running totals of those few rows say where every partition begins, so a row's global
byte position needs no pass over the rows before it. Shards are cut where that position crosses
equal targets. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.llm.staging import documents, staged

# Bytes a stored row needs besides its text.
ROW_OVERHEAD = 16
SHARDS = 40


def balanced_shards(rows: DataFrame, size: str, order: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (position in the shard, from 0).

    Shards are contiguous in ``order``; a row belongs to the shard that holds the middle of its
    bytes, so each shard is within one row of the target. ``size`` is a positive long; a null
    counts as 0. Repeated rows and ties in ``order`` keep the order in which they are read, so
    even a third of all rows with one key is spread over many tasks. An empty table gives an
    empty result. ``rows`` must be narrow (no texts): it is shuffled twice. Columns of ``rows``
    named ``shard`` or ``slot`` are replaced.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")]
    rows = rows.select(F.struct(*kept).alias("row"), F.coalesce(F.col(size), F.lit(0)).alias("size"),
                       *[F.col(c).alias(f"key{i}") for i, c in enumerate(order)],
                       F.monotonically_increasing_id().alias("arrival"))
    keys = [f"key{i}" for i in range(len(order))] + ["arrival"]
    # Range boundaries come from a sample, so the partition of a row is written down once.
    ranged = staged(rows.repartitionByRange(*keys).withColumn("part", F.spark_partition_id()), "ranges")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("part").agg(F.sum("size").alias("bytes"))
    parts = parts.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("offset"),
                         F.sum("bytes").over(Window.partitionBy()).alias("total"))
    running = Window.partitionBy("part").orderBy(*keys)
    placed = (ranged.join(parts, "part")
              .withColumn("end", F.col("offset") + F.sum("size").over(
                  running.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("nth", F.row_number().over(running))
              .withColumn("shard", F.least(F.lit(shards - 1), F.floor(
                  (F.col("end") - F.col("size") / 2) * shards / F.greatest("total", F.lit(1)))).cast("int")))

    # A shard's rows in one partition are a run; runs are few, and their counts give the slots.
    runs = placed.groupBy("part", "shard").agg(F.min("nth").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("part", "shard", (F.coalesce(F.sum("n").over(earlier), F.lit(0))
                                         - F.col("first")).alias("shift"))
    return (placed.join(runs, ["part", "shard"])
            .select("row.*", "shard", (F.col("nth") + F.col("shift")).cast("long").alias("slot")))


def shard_rows(docs: DataFrame) -> DataFrame:
    """The narrow rows that are sharded: id, byte size and checksum of the text, content key."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("content"))


def shard_list(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every row of ``docs`` (doc_id, text), in shards of near-equal bytes.

    The order is by content key, then id: equal texts are neighbours and shards are otherwise
    shuffled. A null text has no bytes. ``grown_shard`` is null, because a cut by bytes moves
    rows between shards when their number changes.
    """
    placed = balanced_shards(shard_rows(docs), "size", ["content", "doc_id"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in shards of near-equal bytes."""
    return shard_list(documents(spark, data_dir))
