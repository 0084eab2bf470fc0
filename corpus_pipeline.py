"""From raw documents to a training corpus in shards.

Toxic documents go, then near duplicates, then documents that hold benchmark
items. What is left is sampled to the target mix and placed in shards. Each
stage is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import decontaminate, raking, simhash_dedup, toxicity, weighted_tree
from marquee.llm.common import stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that a classifier trained on the folder's labels doesn't call toxic."""
    chain = toxicity.train_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return toxicity.without_positives(docs, chain)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.keep_one_of_each(docs, shingle_words=3, max_distance=3)


def drop_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that hold no item of the folder's benchmark."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents sampled to tempered shares of sources, languages and topics."""
    return raking.sampled_documents(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents with the shard that each belongs to."""
    return weighted_tree.with_shard(docs, 24)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"stage-{name.replace(' ', '-')}")
    return docs
