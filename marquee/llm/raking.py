"""Mixing a corpus to target shares by iterative proportional fitting.

Tokens are summed by cell (a combination of source, language and topic). The
cells' weights are scaled to the target share of each source, then of each
language, then of each topic, again and again until all hold. Documents are
then sampled in proportion to their cell's weight per token, those of scarce
cells more than once, so that the mix has the tokens asked for.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marquee.llm.common import WORD, stored

log = logging.getLogger(__name__)

DIMENSIONS = ("source", "lang", "topic")
UNKNOWN = "(unknown)"
# Targets are token shares to this power: 1 keeps the corpus as it is, 0 makes all shares equal.
TEMPERATURE = 0.85
SEED = 17
TOLERANCE = 1e-6


def text_topic(text: Column) -> Column:
    """A coarse topic for corpora that carry none, by the kind of text: notice, table, list or prose."""
    return (
        F.when(text.rlike(r"(?i)licen[sc]e|copyright|all rights reserved"), "notice")
        .when(text.rlike(r"\|[^|\n]+\|"), "table")
        .when(text.rlike(r"(?m)^\s*([-*•]|\d+[.)])\s"), "list")
        .otherwise("prose")
    )


def tempered_targets(cells: DataFrame, dimension: str, temperature: float) -> DataFrame:
    """Target shares (value, share) of one dimension: token shares to the power `temperature`, scaled to 1."""
    sums = cells.groupBy(F.col(dimension).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(temperature)).alias("raw"))
    total = sums.agg(F.sum("raw")).first()[0] or 1.0
    return sums.select("value", (F.col("raw") / F.lit(total)).alias("share"))


def fit(tokens: np.ndarray, values: list[np.ndarray], shares: list[np.ndarray], tolerance: float, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Weight of each cell, and by what part the worst met of its targets is missed.

    `values` numbers the cells' values for each dimension, `shares` has the
    target of each number.
    """
    weight, before = tokens / tokens.sum(), np.inf
    for done in range(1, rounds + 1):
        for value, share in zip(values, shares, strict=True):
            weight = weight * (share / np.bincount(value, weight, len(share)))[value]
        sums = [np.bincount(value, weight, len(share)) for value, share in zip(values, shares, strict=True)]
        missed = np.max([np.abs(s / share - 1)[value] for s, value, share in zip(sums, values, shares, strict=True)], axis=0)
        if missed.max() <= tolerance:
            break
        if done >= 32 and done & (done - 1) == 0:
            # targets that contradict each other leave an error that twice the rounds don't lower
            left = sum(np.abs(s - share).sum() for s, share in zip(sums, shares, strict=True))
            if left > 0.9 * before:
                break
            before = left
    return weight, missed


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE, rounds: int = 10_000) -> DataFrame:
    """Add `weight` to the cells so that each dimension's sums meet its target shares, and `missed`.

    `cells` has the dimensions and tokens; each target has (value, share). Ends
    once no share is off by more than `tolerance` of itself. Targets can
    contradict each other where combinations are empty; then the last dimension
    is met exactly, and `missed` says by what part the worst met target of the
    cell is off. One task fits the whole table, which has a row per combination,
    not per document.
    """
    joined = cells
    for name, target in targets.items():
        joined = joined.join(target.select(F.col("value").alias(name), F.col("share").alias(f"_{name}")), name)
    names, columns = list(targets), cells.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts).combine_chunks()
        values, shares = [], []
        for name in names:
            value = table[name].chunk(0).dictionary_encode().indices.to_numpy()
            share = np.zeros(value.max() + 1)
            share[value] = table[f"_{name}"].to_numpy()
            values.append(value)
            shares.append(share)
        weight, missed = fit(table["tokens"].to_numpy().astype(float), values, shares, tolerance, rounds)
        table = table.select(columns).append_column("weight", pa.array(weight)).append_column("missed", pa.array(missed))
        yield from table.to_batches()

    schema = StructType([*cells.schema.fields, StructField("weight", DoubleType()), StructField("missed", DoubleType())])
    return stored(joined.select(*columns, *[f"_{n}" for n in names]).repartition(1).mapInArrow(run, schema), "cells")


def cell_columns(docs: DataFrame) -> dict[str, Column]:
    """Source, language and topic of documents; a missing one counts as a value of its own."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    topic = F.col("topic").cast("string") if "topic" in docs.columns else text_topic(text)
    found = {"source": F.col("source").cast("string"), "lang": F.col("lang").cast("string"), "topic": topic}
    return {name: F.coalesce(column, F.lit(UNKNOWN)) for name, column in found.items()}


def token_counts(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, source, lang, topic, n_tokens) of all documents; tokens are words."""
    words = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(WORD)).cast("long")
    return docs.select("doc_id", *[c.alias(n) for n, c in cell_columns(docs).items()], words.alias("n_tokens"))


def expected_copies(counts: DataFrame, temperature: float, budget: float | None) -> DataFrame:
    """Rows (source, lang, topic, expected, missed): how often the mix holds a document of the cell on average.

    The whole mix has `budget` tokens, by default as many as the corpus. A cell
    with fewer tokens than its part of the mix has documents more than once, so
    that a scarce cell takes nothing from the others. `missed` is as in `rake`;
    a warning tells of targets that can't be met together.
    """
    cells = stored(counts.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0"), "cell-tokens")
    fitted = rake(cells, {d: stored(tempered_targets(cells, d, temperature), "targets") for d in DIMENSIONS})
    sums = fitted.agg(F.sum("tokens").alias("tokens"), F.sum("weight").alias("weight"), F.max("missed").alias("missed")).first()
    if (sums.missed or 0) > TOLERANCE:
        log.warning("The targets of the mix contradict each other: a share is off by %.2g of itself", sums.missed)
    scale = (sums.tokens if budget is None else budget) / sums.weight if sums.weight else 1.0
    return fitted.select(*DIMENSIONS, (F.col("weight") * F.lit(float(scale)) / F.col("tokens")).alias("expected"), "missed")


def drawn_copies(doc_id: Column, expected: Column, seed: int) -> Column:
    """How often a document is taken: the whole part of `expected`, and once more if its id's hash, from 0 to 1, is below the rest."""
    hashed = F.xxhash64(doc_id, F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52))
    return (F.floor(expected) + (hashed < expected - F.floor(expected)).cast("int")).cast("int")


def mix_documents(docs: DataFrame, temperature: float = TEMPERATURE, seed: int = SEED, budget: float | None = None) -> DataFrame:
    """Sample documents so that sources, languages and topics reach tempered token shares.

    `docs` has doc_id, text, source and lang, and may have topic; without it
    `text_topic` makes one. The mix has `budget` tokens, by default as many as
    the corpus. Returns one row per document: doc_id, source, lang, topic,
    n_tokens (words), probability (of being in the mix), sampled, copies (how
    often the mix holds it) and missed (by what part the worst met target of its
    source, language and topic is off). The draw hashes doc_id, so a rerun samples the same
    documents and repeated rows share their fate. Documents without a word have
    no tokens to weigh and are taken like others of their cell, or once if all
    of the cell's texts are blank.
    """
    counts = stored(token_counts(docs), "token-counts")
    cells = expected_copies(counts, temperature, budget)
    return (
        counts.join(cells, list(DIMENSIONS), "left")
        .withColumn("expected", F.coalesce("expected", F.lit(1.0)))
        .withColumn("copies", drawn_copies(F.col("doc_id"), F.col("expected"), seed))
        .select("doc_id", *DIMENSIONS, "n_tokens", F.least("expected", F.lit(1.0)).alias("probability"), (F.col("copies") > 0).alias("sampled"), "copies", "missed")
    )


def sampled_documents(docs: DataFrame, temperature: float = TEMPERATURE, seed: int = SEED, budget: float | None = None) -> DataFrame:
    """The documents that `mix_documents` samples, with their own columns, each as often as the mix holds it."""
    chances = stored(expected_copies(token_counts(docs), temperature, budget), "chances")
    cells = docs.select(F.struct("*").alias("document"), "doc_id", *[c.alias(f"of_{n}") for n, c in cell_columns(docs).items()])
    copies = drawn_copies(F.col("doc_id"), F.coalesce("expected", F.lit(1.0)), seed)
    found = cells.join(chances, [cells[f"of_{d}"] == chances[d] for d in DIMENSIONS], "left")
    return found.select("document", F.explode(F.array_repeat(F.lit(0), copies))).select("document.*")
