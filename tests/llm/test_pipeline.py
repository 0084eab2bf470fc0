"""The whole corpus pipeline over made-up documents with planted copies, insults and test items, and odd columns."""

from __future__ import annotations

import os
import random
import sys

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from marquee.llm import html_text

CLASHING = ["label_0", "places", "_source", "_expected", "_copy", "shard", "document", "seeds", "kept_id", "leaking_id", "start"]
PART = "A long paragraph of the story, with commas, and plain words. " * 6


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(n))


def test_pipeline_keeps_clean_documents_whatever_their_columns(spark, scratch):
    item = prose("item", 30)
    # "zorg" and "blarf" stand for insults
    toxic = {i: f"{prose(i, 20)} zorg you blarf {prose(-i, 10)} blarf" for i in range(100, 140)}
    clean = {i: prose(i) for i in range(100)}
    planted = {200: clean[0], 201: f"{prose(201)} {item} {prose(202)}", 202: None, 203: ""}
    docs = [(i, t, "en", "web") for i, t in {**clean, **toxic, **planted}.items()]
    made = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    made.select("*", *[F.lit("x").alias(c) for c in CLASHING]).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i >= 100)) for i in [*range(60), *range(100, 130)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == [*made.columns, *CLASHING]
    ids = {r.doc_id for r in found.collect()}
    assert set(clean) <= ids and not ids & {*toxic, 200, 201}
    assert {r.shard for r in found.select(F.col("shard").cast("int").alias("shard")).collect()} <= set(range(24))


@pytest.mark.parametrize(
    "page",
    [
        '<div class="content no-sidebar"><p>{0}</p></div>',
        '<div class="layout with-sidebar"><div class="sidebar">menu</div><div><p>{0}</p></div></div>',
        '<div title="a hidden gem"><p>{0}</p></div>',
    ],
)
def test_names_of_layouts_and_titles_hide_no_text(page):
    assert html_text.main_text(f"<body>{page.format(PART)}</body>") == PART.strip()


def test_headings_beside_the_text_are_kept():
    page = f"<div><div><h1>Title</h1><p>A lead.</p></div><div><p>{PART}</p><p>{PART}</p></div><div>Imprint</div></div>"
    assert html_text.main_text(page).split("\n") == ["Title", "A lead.", PART.strip(), PART.strip()]


def test_deep_nesting_takes_little_time():
    assert html_text.main_text("<div>" * 100_000 + PART) == PART.strip()
