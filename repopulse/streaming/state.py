"""Durable per-key state kept as micro-batch partitions of Parquet tables.

Every table written here is partitioned by ``batch_id`` and each micro-batch overwrites
only its own partition, so a replayed micro-batch (``foreachBatch`` is at-least-once)
leaves the tables as they were. Readers of micro-batch N look only at partitions below N.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators.dedup import earliest_per_key
from repopulse.session import path_exists
from repopulse.sinks.tables import write_partition


def _snapshots(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of complete snapshots (folders ``upto=K`` with a success marker) under ``root``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[5:]))
    return sorted(out)


class CompactedTable:
    """A ``batch_id``-partitioned table read through its latest snapshot.

    ``compact(k)`` stores the combined state of partitions up to ``k`` as a snapshot; a read
    before batch N takes the latest snapshot below N plus only the partitions after it, so
    the cost of reading stops growing with the number of micro-batches. Older partitions
    stay where they are.
    """

    def __init__(self, spark: SparkSession, path: str, combine):
        self.spark, self.path, self.combine = spark, path, combine
        self.snapshot_root = f"{path}_snapshots"

    def read(self, before: int | None = None, snapshot_below: int | None = None,
             keys: DataFrame | None = None) -> DataFrame | None:
        """Combined state before ``before``; with ``keys``, only the rows of those keys.

        Restricting by a left semi join before combining keeps a lookup for a micro-batch's
        keys from shuffling the whole table: the key side is small, so adaptive execution
        can broadcast it once it has measured its size.
        """
        limit = snapshot_below if snapshot_below is not None else before
        snaps = [k for k in _snapshots(self.spark, self.snapshot_root) if limit is None or k < limit]
        base = self.spark.read.parquet(f"{self.snapshot_root}/upto={snaps[-1]}") if snaps else None
        rows = None
        if path_exists(self.spark, self.path):
            rows = self.spark.read.parquet(self.path)
            if snaps:
                rows = rows.where(F.col("batch_id") > F.lit(snaps[-1]))
            if before is not None:
                rows = rows.where(F.col("batch_id") < F.lit(before))
            rows = rows.drop("batch_id")
        if base is None and rows is None:
            return None
        parts = [x for x in (base, rows) if x is not None]
        merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        if keys is not None:
            merged = merged.join(keys, keys.columns, "left_semi")
        return self.combine(merged)

    def compact(self, batch_id: int) -> None:
        # Built from older snapshots only, so re-running a compaction never reads its own output.
        state = self.read(before=batch_id + 1, snapshot_below=batch_id)
        if state is not None:
            state.write.mode("overwrite").parquet(f"{self.snapshot_root}/upto={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace partition ``batch_id`` of the table at ``path`` with ``df``."""
    write_partition(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, "batch_id")


def read_before(spark: SparkSession, path: str, batch_id: int | None = None) -> DataFrame | None:
    """Rows of partitions below ``batch_id`` (all when None); None if nothing was written yet."""
    if not path_exists(spark, path):
        return None
    df = spark.read.parquet(path)
    if batch_id is not None:
        df = df.where(F.col("batch_id") < F.lit(batch_id))
    return df.drop("batch_id")


class FirstSightingLog:
    """The earliest row per key, as per-micro-batch winners.

    ``update`` compares a micro-batch's earliest row per key with the current winners and
    records the rows that win. It returns them with the rows they displace, so additive
    tables downstream can add the new row and retract the old one. The result does not
    depend on how rows are cut into micro-batches or on late arrival.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str], order: list[str]):
        self.spark, self.path, self.key, self.order = spark, path, key, order
        self.table = CompactedTable(spark, path, lambda df: earliest_per_key(df, key, order))

    def current(self, before: int | None = None, keys: DataFrame | None = None) -> DataFrame | None:
        return self.table.read(before, keys=keys)

    def compact(self, batch_id: int) -> None:
        self.table.compact(batch_id)

    def update(self, rows: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame | None]:
        cand = earliest_per_key(rows, self.key, self.order)
        prev = self.current(before=batch_id, keys=cand.select(*self.key))
        if prev is None:
            write_batch(cand, self.path, batch_id)
            return self._written(batch_id), None
        cols = [c for c in rows.columns if c not in self.key]
        old = prev.select(*self.key, *[F.col(c).alias(f"_old_{c}") for c in cols])
        joined = cand.join(old, self.key, "left")
        mine = F.struct(*[F.col(c) for c in self.order])
        theirs = F.struct(*[F.col(f"_old_{c}") for c in self.order])
        wins = F.col(f"_old_{self.order[0]}").isNull() | (mine < theirs)
        write_batch(joined.where(wins).select(*rows.columns), self.path, batch_id)
        displaced = joined.where(F.col(f"_old_{self.order[0]}").isNotNull() & (mine < theirs)).select(
            *self.key, *[F.col(f"_old_{c}").alias(c) for c in cols]).select(*rows.columns)
        return self._written(batch_id), displaced

    def _written(self, batch_id: int) -> DataFrame:
        return (self.spark.read.parquet(self.path).where(F.col("batch_id") == F.lit(batch_id))
                .drop("batch_id"))
