"""Dense batch x language grids and running (cumulative) sums over them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def batch_range(batches: DataFrame, seconds: int = 60, col: str = "batch_end") -> DataFrame:
    """Every batch end from the first to the last present in ``batches``, none skipped.

    The bounds are one global aggregate row; the range is generated from it, so its size
    follows the length of the run, not the number of input rows.
    """
    bounds = batches.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))
    return bounds.select(F.explode(F.sequence("lo", "hi", step)).alias("batch_end"))


def language_grid(batch_ends: DataFrame, languages: list[str], key: str = "language") -> DataFrame:
    """Cross every batch end with each language, by exploding a literal array (no join)."""
    langs = F.array(*[F.lit(x) for x in languages]).cast("array<string>")
    return batch_ends.select("batch_end", F.explode(langs).alias(key))


def running_window(key: str = "language") -> Window:
    return (Window.partitionBy(key).orderBy("batch_end")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def running_sum(col: str, key: str = "language") -> Column:
    return F.sum(F.col(col)).over(running_window(key))
