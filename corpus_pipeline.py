"""Turn a table of documents into the shards of a training corpus.

Each stage takes the documents that the one before it kept. Between stages the documents are
written to the shared folder, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.llm import decontamination, language, mixing, near_duplicates, sharding
from repopulse.llm.staging import documents, staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out texts without letters, and those that no known language explains."""
    return language.with_language(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents, or leave them out, until every source has its share of the words."""
    return mixing.repeat_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """List the shard and place of every document, a row for each of its copies."""
    return sharding.shard_list(docs)


STAGES = [
    ("known languages", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark passages", remove_benchmark),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard list of all documents under ``data_dir`` that pass every stage."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
