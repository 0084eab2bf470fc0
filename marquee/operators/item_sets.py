"""Genres and performers that often occur together."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import key

UNKNOWN_KEY = "unknown"
# Items in more titles than this are hot: equal titles are added up before they meet in one task.
HOT = 100_000


def _grown(first: np.ndarray, sizes: np.ndarray, later: np.ndarray, titles: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Frequent sets that begin with the items in `first`, with their titles; all pairs, then all sets of three, and so on.

    Each row has an item, `sizes` of the `later` items beside it and a number of titles.
    Only sets that are frequent themselves grow on.
    """
    begun, of = np.unique(first, return_inverse=True)
    sets = begun[:, None]
    while len(later):
        row = np.repeat(np.arange(len(sizes)), sizes)
        items, code = np.unique(later, return_inverse=True)
        found, which = np.unique(of[row] * len(items) + code, return_inverse=True)
        counts = np.bincount(which, weights=titles[row]).astype(np.int64)
        often = counts >= least
        sets = np.column_stack([sets[found[often] // len(items)], items[found[often] % len(items)]])
        yield sets, counts[often]
        kept = often[which]
        row, later, of = row[kept], later[kept], (np.cumsum(often) - 1)[which[kept]]
        # each item that is left opens a row of the items after it
        at = np.arange(len(row))
        sizes = np.searchsorted(row, row, "right") - at - 1
        later = later[np.repeat(at + 1 - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        titles = titles[row]


def _mined(rows: DataFrame, least: int) -> DataFrame:
    """Rows (ids, titles) of all frequent sets, from rows (first, later, titles) that are dealt out and sorted by `first`."""

    def sets(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts).combine_chunks()
        later = table["later"].combine_chunks()
        sizes = np.diff(later.offsets.to_numpy())
        for ids, titles in _grown(table["first"].to_numpy(), sizes, later.flatten().to_numpy(), table["titles"].to_numpy(), least):
            ends = pa.array(np.arange(len(ids) + 1) * ids.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(ids.reshape(-1))), pa.array(titles)], ["ids", "titles"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # rows of the last item may go on in the next batch
            first = batch.column("first").to_numpy()
            cut = int(np.searchsorted(first, first[-1]))
            if cut or (held and held[-1].column("first")[-1].as_py() != first[0]):
                yield from sets([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from sets(held)

    return rows.mapInArrow(run, "ids array<long>, titles long")


def frequent_sets(genres: DataFrame, cast: DataFrame, min_titles: int) -> DataFrame:
    """Sets of two or more genres and performers that share at least `min_titles` titles.

    Returns (genres, performers, titles), both lists sorted. Names that differ in
    case or trailing spaces are one, in their smallest spelling. Unknown genres and
    performers are left out.

    Items are numbered from the rarest on. Each title goes to each of its items
    with the later ones, and every set is found at its rarest item. So an item in
    very many titles gathers only the few that are in even more.
    """
    named = genres.select("show_id", F.lit("genre").alias("kind"), F.col("genre").alias("name"))
    named = named.unionByName(cast.select("show_id", F.lit("performer").alias("kind"), F.col("cast").alias("name")))
    # a name that a title has twice counts twice here, which only lets some more items in
    spelled = named.groupBy("kind", "name").agg(F.count("*").alias("n")).withColumn("_k", key("name")).where(F.col("_k") != UNKNOWN_KEY)
    items = spelled.groupBy("kind", "_k").agg(F.sum("n").alias("n"), F.min("name").alias("name"), F.collect_list("name").alias("spellings"))
    numbered = items.where(F.col("n") >= min_titles).orderBy("n", "kind", "_k").withColumn("id", F.monotonically_increasing_id()).checkpoint()
    hot = numbered.where(F.col("n") > HOT).agg(F.min("id")).first()[0]

    links = named.join(numbered.select("id", "kind", F.explode("spellings").alias("name")), ["kind", "name"])
    titles = links.groupBy("show_id").agg(F.array_sort(F.collect_set("id")).alias("ids")).where(F.size("ids") > 1)
    sent = titles.select("ids", F.posexplode("ids").alias("at", "first")).where(F.col("at") < F.size("ids") - 1)
    sent = sent.select("first", F.slice("ids", F.col("at") + 2, F.size("ids")).alias("later"), F.lit(1).cast("long").alias("titles"))
    if hot is not None:
        alike = sent.where(F.col("first") >= hot).groupBy("first", "later").agg(F.sum("titles").alias("titles"))
        sent = sent.where(F.col("first") < hot).unionByName(alike)
    found = _mined(sent.repartition("first").sortWithinPartitions("first"), min_titles)

    members = found.select("ids", "titles", F.explode("ids").alias("id")).join(numbered.select("id", "kind", "name"), "id")

    def of(kind: str) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.col("name"))))

    return members.groupBy("ids", "titles").agg(of("genre").alias("genres"), of("performer").alias("performers")).select("genres", "performers", "titles")
