"""Landed Parquet tables: one folder (or file) per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.schemas import OBSERVATION_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stream_glob(data_dir: str, name: str) -> str:
    """A path pattern a file stream source accepts whether the table is one file or a folder."""
    return table_path(data_dir, name) + "*"


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations").select(*OBSERVATION_COLUMNS)


def language_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "language_catalog")


def tracked_languages(catalog: DataFrame) -> list[str]:
    """Names of the tracked languages in poll order (then name).

    The catalog lists programming languages, so it stays small however large the feed is; the
    names become a pushed-down ``IN`` filter on the fact scans.
    """
    rows = catalog.where(F.col("tracked")).select("name", "poll_order").collect()
    rows.sort(key=lambda r: (r["poll_order"] is None, r["poll_order"] or 0, r["name"]))
    names: list[str] = []
    for r in rows:
        if r["name"] not in names:
            names.append(r["name"])
    return names


def tracked_tokens(catalog: DataFrame) -> dict[str, str]:
    """Search token -> catalog name for the tracked languages."""
    rows = catalog.where(F.col("tracked")).select("search_token", "name").collect()
    return {r["search_token"]: r["name"] for r in rows}
