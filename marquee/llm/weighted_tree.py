"""Placement of documents by a weighted hash tree of regions, racks and shards.

On the way down every child of a node draws a number from the document's key
and its own name, scaled by its weight, and the smallest draw wins. Draws of
other children don't depend on a weight, so a change of weights moves documents
only into and out of the subtrees whose weights changed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import stored

ROWS_PER_BLOCK = 50_000


@dataclass(frozen=True)
class Node:
    """A region, a rack or, without children, a shard."""

    name: str
    weight: float = 1.0
    shard: int | None = None
    children: tuple[Node, ...] = field(default=())

    @property
    def total(self) -> float:
        return sum(c.total for c in self.children) if self.children else self.weight


def topology(shards: int, base: int = 24, racks: int = 2, shards_per_rack: int = 4) -> Node:
    """A tree of equal shards: `base` of them in full regions, each later one in a region of its own.

    A later shard changes no weight below an existing region, so it takes
    documents only into itself. Below `base` shards a further one joins a region
    that others are in, and some documents move between these as well.
    """

    def leaf(i: int) -> Node:
        return Node(f"shard-{i}", shard=i)

    regions = []
    per_region = racks * shards_per_rack
    for start in range(0, min(shards, base), per_region):
        ids = range(start, min(start + per_region, shards, base))
        groups = [ids[i : i + shards_per_rack] for i in range(0, len(ids), shards_per_rack)]
        regions.append(
            Node(
                f"region-{start // per_region}",
                children=tuple(
                    Node(f"rack-{start // per_region}-{r}", children=tuple(map(leaf, g))) for r, g in enumerate(groups)
                ),
            )
        )
    regions += [Node(f"region-of-shard-{i}", children=(Node(f"rack-of-shard-{i}", children=(leaf(i),)),)) for i in range(base, shards)]
    return Node("root", children=tuple(regions))


def draw(key: Column, node: Node) -> Column:
    """An exponential draw with the node's weight as its rate; the smallest of several wins in proportion to weight."""
    bits = F.xxhash64(key, F.lit(node.name)).bitwiseAND(F.lit((1 << 52) - 1))
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 52))) / F.lit(node.total)


def place(key: Column, node: Node) -> Column:
    """Shard that the key descends to below `node`; children without weight get nothing."""
    if not node.children:
        return F.lit(node.shard)
    open_ = [c for c in node.children if c.total > 0]
    if not open_:
        raise ValueError(f"{node.name} has no child with a weight")
    draws = [F.struct(draw(key, c).alias("draw"), F.lit(i).alias("child")) for i, c in enumerate(open_)]
    winner = F.array_min(F.array(*draws)).getField("child")
    return F.get(F.array(*[place(key, c) for c in open_]), winner)


def with_slots(df: DataFrame, group: str, order: list[str], slot: str = "slot", rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    A group is numbered in hashed blocks side by side: block sizes are counted
    first, and each block starts where the blocks before it end. So no task
    holds a whole group, however large.
    """
    blocks = max(1, math.ceil(df.count() / rows_per_block))
    rows = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    sizes = rows.groupBy(F.col(group).alias("_group"), F.col("_block").alias("_of")).agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_group", "_of", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*order))
    numbered = rows.withColumn("_row", within)
    joined = numbered.join(starts, (numbered[group] == starts["_group"]) & (numbered["_block"] == starts["_of"]))
    return joined.select(*df.columns, (F.col("_start") + F.col("_row") - 1).cast("long").alias(slot))


def with_shard(docs: DataFrame, shards: int = 24) -> DataFrame:
    """The documents with their `shard`, placed by doc_id and the number of shards; a column of that name is replaced."""
    return docs.withColumn("shard", place(F.col("doc_id").cast("string"), topology(shards)).cast("int"))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Put every document into a shard by its doc_id and the number of shards.

    Returns one row per document: doc_id, size (UTF-8 bytes of the text plus
    8), text_crc32, law ("key": the id and the shard count decide), shard, slot
    (gapless from 0 in each shard) and grown_shard (the shard if there were one
    more). A missing text has size 8 and the CRC of an empty one; rows without
    doc_id and repeated rows go to one shard and keep slots of their own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.col("doc_id").cast("string")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        place(key, topology(shards)).cast("int").alias("shard"),
        place(key, topology(shards + 1)).cast("int").alias("grown_shard"),
    )
    return with_slots(stored(rows, "placed"), "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
