"""Partitioned tables that are maintained by key.

Partitions are replaced as a whole, so a write first combines the stored rows of the partitions
it touches with the new ones. Rows that arrive late or again then change only their own keys.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.time import format_utc
from repopulse.session import materialize, path_exists


def declare_table(rows: DataFrame, path: str, partition: str) -> None:
    """Make sure that the table can be read, also while it has no rows.

    A write of no rows to a partitioned table leaves no file that tells its columns; an empty
    file in the partition for nulls does.
    """
    folder = f"{path}/{partition}=__HIVE_DEFAULT_PARTITION__"
    if not path_exists(rows.sparkSession, folder):
        rows.drop(partition).limit(0).write.mode("append").parquet(folder)


def write_partition(rows: DataFrame, path: str, partition: str) -> None:
    """Replace the partitions that ``rows`` holds; others stay as they are."""
    declare_table(rows, path, partition)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def read_partitioned(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table at ``path`` with the columns and types of ``like``."""
    return spark.read.schema(like.schema).parquet(path)


def _same(rows: DataFrame, columns: list[str]) -> tuple[DataFrame, Column]:
    """The values of ``columns`` in ``rows``, and the condition that another row has them; nulls are equal."""
    values = rows.select(*[F.col(c).alias(f"new_{c}") for c in columns]).distinct()
    return values, reduce(and_, [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in columns])


def with_stored(rows: DataFrame, path: str, partition: str, key: list[str]) -> DataFrame:
    """``rows`` and the stored rows of the partitions they touch, but for those with the same key.

    The result can be written over these partitions: they are replaced when all of it is written.
    """
    # Partitions are few, and their names let the scan leave out all others.
    names = {r[0] for r in rows.select(partition).distinct().collect()}
    place = F.col(partition)
    here = place.isin(sorted(names - {None}))
    touched = read_partitioned(rows.sparkSession, path, rows).where(here | place.isNull() if None in names else here)
    if touched.isEmpty():
        return rows
    return touched.join(*_same(rows, key), "left_anti").unionByName(rows)


def merge_rows(rows: DataFrame, path: str, partition: str, key: list[str]) -> None:
    """Put ``rows`` into the table at ``path``; stored rows with the same key give way.

    Only the partitions that ``rows`` touches are read and written. Merging the same rows twice,
    or parts of them in another order, leaves the same table. Several tasks write a large partition.
    """
    declare_table(rows, path, partition)
    merged = with_stored(materialize(rows), path, partition, key)
    write_partition(merged.hint("rebalance", partition), path, partition)


def write_history(history: DataFrame, path: str) -> None:
    """Merge a history into its table; a batch_end written again replaces its own rows only.

    Sixty one-minute batches share the partition of their UTC hour, which keeps files few.
    """
    merge_rows(history.withColumn("batch_hour", format_utc("batch_end", "yyyyMMddHH")), path, "batch_hour", ["batch_end"])


def replace_hours(history: DataFrame, path: str) -> None:
    """Replace the UTC hours that ``history`` holds in full; no stored row has to be read."""
    write_partition(history.withColumn("batch_hour", format_utc("batch_end", "yyyyMMddHH")), path, "batch_hour")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("batch_hour")
