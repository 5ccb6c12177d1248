"""From raw documents to token-id shards.

Quality rules, near-duplicate removal, benchmark decontamination, mixing and token output, in
this order. Every stage is written as Parquet and the next one reads it, so a stopped run has
whole stages behind it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cinerank.llm import decontaminate, mixing, near_duplicates, quality_rules, token_shards
from cinerank.llm.common import shared_folder, table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the table `benchmark`."""
    return decontaminate.drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target words."""
    return mixing.repeat_to_targets(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token-id shards of the mix, described per document."""
    return token_shards.encode_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplicated),
    ("decontamination", decontaminated),
    ("mixing", mixed),
    ("token ids", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` in `sf_dir`."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
