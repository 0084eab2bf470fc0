"""Corpus jobs over a folder of tables: each takes (spark, base_dir) and returns its full result.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id,
quality, toxic), `benchmark` (item_id, text), `pages` (page_id, url, html) and
`embeddings` (vec_id, embedding, label), as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import class_ngrams, decontaminate, host_rules, html_text, raking, simhash_dedup, token_store, toxicity, vector_codes, weighted_tree


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document by a class-based bigram model; one in seven is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return class_ngrams.score_texts(table(spark, base_dir, "documents"), held_out)


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of toxicity of every document, and whether it counts as toxic."""
    docs = table(spark, base_dir, "documents")
    return toxicity.score_documents(docs, toxicity.train_toxicity(docs, table(spark, base_dir, "labels")))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(table(spark, base_dir, "pages"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule measures of every document and whether to keep it, by itself and by its host."""
    return host_rules.judge(table(spark, base_dir, "documents")).drop("failed", "host")


def shard_placements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document among 24 shards, and its shard among 25."""
    return weighted_tree.shard_documents(table(spark, base_dir, "documents"), 24)


def mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability in a mix with tempered shares of sources, languages and topics, and the draw."""
    return raking.mix_documents(table(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicates(table(spark, base_dir, "documents"))


def token_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position and checksum of every document's token ids, read back from a binary store by key.

    The environment variable TOKENIZER_DIR names the folder of the tokenizer file.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_store.stored_tokens(table(spark, base_dir, "documents"), tokenizer)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.find_leaks(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code of 16 bytes for every embedding, with the error it leaves."""
    return vector_codes.compress(table(spark, base_dir, "embeddings"))
