"""Earliest and latest row per key, without per-key windows.

A window partitioned by repository puts every sighting of a hot repository into one task.
Taking the minimum of a struct led by the ordering columns is an aggregate instead, so
each map task reduces its share of a hot key to one row before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions.time import batch_end


def _pick(df: DataFrame, keys: list[str], order: list[str], fn) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    picked = df.groupBy(*keys).agg(fn(packed).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in order + rest]).select(*df.columns)


def earliest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple (exact copies collapse)."""
    return _pick(df, keys, order, F.min)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple."""
    return _pick(df, keys, order, F.max)


def first_seen(obs: DataFrame) -> DataFrame:
    """Each repository's first sighting (lowest ``seq``) over every row given, for ever."""
    return earliest_per_key(obs, ["full_name"], ["seq"])


def with_batch(obs: DataFrame, ts: str = "observed_at", seconds: int = 60) -> DataFrame:
    """Add ``batch_end``: the end of the tumbling batch the row arrived in."""
    return obs.withColumn("batch_end", batch_end(ts, seconds))


def first_in_batch(obs: DataFrame, seconds: int = 60) -> DataFrame:
    """One row per (batch_end, full_name): the lowest-``seq`` row of that batch."""
    batched = with_batch(obs, seconds=seconds)
    cols = ["batch_end"] + [c for c in obs.columns]
    return earliest_per_key(batched.select(*cols), ["batch_end", "full_name"], ["seq"])
