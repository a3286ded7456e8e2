"""Keyed tables maintained batch by batch on plain Parquet.

Without a transactional table format there is no MERGE statement, so each keyed table is
kept in a form where merging is idempotent and order-independent:

* the seen table keeps, per key, the row with the lowest order, in parts by a hash of the key;
  merging a batch twice changes nothing;
* the latest-state table keeps every distinct sighting, in hourly partitions merged by
  order value; reading it combines them per key.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.time import format_utc
from repopulse.operators.dedup import earliest_per_key
from repopulse.session import materialize
from repopulse.sinks.tables import declare_table, merge_rows, read_partitioned, with_stored, write_partition


def merge_earliest(spark: SparkSession, root: str, batch: DataFrame, key: list[str],
                   order: list[str], parts: int = 64) -> str:
    """Merge ``batch`` into the keyed table at ``root``; the lowest ``order`` per key wins.

    The table is divided into ``parts`` by a hash of the key, the same number at every merge. Only
    parts in which a row is new or earlier than the stored one are written again, so a small batch
    leaves most files as they are, and one that was merged before leaves all of them.
    """
    rows = earliest_per_key(batch, key, order).withColumn("part", F.pmod(F.xxhash64(*key), F.lit(parts)).cast("int"))
    declare_table(rows, root, "part")
    rows = materialize(rows)
    touched = [r[0] for r in rows.select("part").distinct().collect()]
    stored = read_partitioned(spark, root, rows).where(F.col("part").isin(touched))
    old = stored.select(*[F.col(c).alias(f"old_{c}") for c in {*key, *order}])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in key])
    not_later = F.struct(*[F.col(f"old_{c}").alias(c) for c in order]) <= F.struct(*order)
    merge_rows(rows.join(old, same & not_later, "left_anti"), root, "part", key)
    return root


def merge_latest(batch: DataFrame, root: str, order: str = "seq") -> None:
    """Merge a batch's sightings; one that is already stored replaces itself.

    Sightings are kept apart, by hour, because counts of several merges can't be added up when a
    row arrives in more than one of them. Rows are sorted into tasks by hour and order value, which
    brings copies together and divides an hour that holds many rows.
    """
    rows = batch.withColumn("hour", format_utc("batch_end", "yyyyMMddHH"))
    declare_table(rows, root, "hour")
    merged = with_stored(rows, root, "hour", [order]).repartitionByRange("hour", order)
    write_partition(merged.dropDuplicates(["hour", order]), root, "hour")


def read_latest(spark: SparkSession, root: str, key: str = "full_name", order: str = "seq") -> DataFrame:
    """One row per key: first and last order value, distinct sightings, and the latest row."""
    rows = spark.read.parquet(root)
    rest = [c for c in rows.columns if c not in (key, order, "batch_end", "hour")]
    return rows.groupBy(key).agg(
        F.min(order).alias("first_seq"), F.max(order).alias("last_seq"), F.count(order).alias("sightings"),
        F.max(F.struct(order, *rest)).alias("latest"))
