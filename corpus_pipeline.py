"""Preparation of the documents for training, as stages that each read what the last one kept.

A stage takes ``(spark, documents, source_dir)`` and returns documents.  Its result is
written and read again, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import decontaminate, mixing, quality, sharding, simhash
from marquee.session import Stages


def accept_quality(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_accepted(documents, spark.read.parquet(f"{source_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(documents, Stages(spark, "near-duplicates"))


def drop_contaminated(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontaminate.remove_contaminated(documents, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """All documents, those of scarce languages repeated towards the target weights: one row for each ``epoch``."""
    return mixing.mix(documents, Stages(spark, "mixture"), total_share=None)


def assign_shards(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """The documents with the number of their shard."""
    return sharding.shard_documents(documents, Stages(spark, "shards"), sharding.SHARDS)


STAGES = [
    ("quality classifier", accept_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    written = Stages(spark, "corpus")
    for _, stage in STAGES:
        documents = written.save(stage(spark, documents, source_dir))
    written.close(keep=(documents,))
    return documents
