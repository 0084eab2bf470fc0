"""Short codes for vectors: product quantisation with codebooks trained over cover trees.

Vectors are cut into parts, and each part position has a codebook of its own.
Blocks of vectors keep one cover tree per part position. A round of Lloyd's
algorithm walks down the trees: where the nearest entry to a node's centre
stays nearest over the node's whole reach, all its vectors are assigned at once
with sums taken from running totals. Only vectors of leaves that stay unclear
are compared one by one. The result equals comparing every vector with every
entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import stored

SCALE = 256
BLOCK_VECTORS = 1 << 14
LEAF_VECTORS = 32
# Whole numbers of this size keep squared distances exact.
LARGEST = 1 << 24
NODE = np.dtype([("begin", "<i4"), ("end", "<i4"), ("child", "<i4"), ("children", "<i4"), ("centre", "<i4"), ("reach", "<f8")])


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries, exact for whole numbers up to LARGEST."""
    out = np.zeros((len(points), len(entries)))
    for x, y in zip(points.T, entries.T, strict=True):
        out += (x[:, None] - y) ** 2
    return out


@dataclass
class CoverTree:
    """Nested balls over points; each node covers one stretch of `order`.

    The balls below a node have half its reach, and their centres lie farther
    apart than that. Children of a node follow each other in `nodes`.
    """

    nodes: np.ndarray
    order: np.ndarray

    @staticmethod
    def build(points: np.ndarray) -> CoverTree:
        order, rows = np.arange(len(points), dtype=np.int32), [(0, len(points), 0)]
        nodes = []
        for begin, end, centre in rows:
            inside = order[begin:end]
            away = ((points[inside] - points[centre]) ** 2).sum(axis=1)
            widest = away.max()
            child = len(rows)
            if end - begin > LEAF_VECTORS and widest:
                groups = []
                while len(inside):
                    near = away <= widest / 4
                    groups.append(inside[near])
                    rows.append((begin, begin + len(groups[-1]), int(centre)))
                    begin += len(groups[-1])
                    inside = inside[~near]
                    if len(inside):
                        centre = inside[0]
                        away = ((points[inside] - points[centre]) ** 2).sum(axis=1)
                order[end - sum(map(len, groups)) : end] = np.concatenate(groups)
            first, last, middle = rows[len(nodes)]
            nodes.append((first, last, child, len(rows) - child, middle, widest**0.5))
        return CoverTree(np.array(nodes, NODE), order)

    def assign(self, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, ...]:
        """Nearest entries: stretches (begin, end, entry) of `order` settled as a whole, and (place, entry) of all others.

        Of equally near entries the first counts.
        """
        # equal entries never part, so only the first of them takes part
        _, kept = np.unique(entries, axis=0, return_index=True)
        kept.sort()
        settled, places, front = [], [], np.zeros(1, np.int64)
        while len(front):
            nodes = self.nodes[front]
            away = np.sqrt(distances(points[nodes["centre"]], entries[kept]))
            nearest = away.argmin(axis=1)
            two = np.partition(away, 1, axis=1) if len(kept) > 1 else np.hstack([away, away + np.inf])
            # a margin for rounding
            sure = two[:, 1] - two[:, 0] > 2 * nodes["reach"] * (1 + 1e-9) + 1e-6
            settled.append((nodes["begin"][sure], nodes["end"][sure], kept[nearest[sure]]))
            open_ = nodes[~sure]
            leaves, inner = open_[open_["children"] == 0], open_[open_["children"] > 0]
            places.append(stretches(leaves["begin"], leaves["end"]))
            front = stretches(inner["child"], inner["child"] + inner["children"])
        begin, end, entry = (np.concatenate(x) for x in zip(*settled, strict=True))
        place = np.concatenate(places)
        return begin, end, entry, place, kept[distances(points[self.order[place]], entries[kept]).argmin(axis=1)]

    def totals(self, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """For every entry the number of its points and their sums."""
        counted = np.hstack([np.ones((len(points), 1), np.int64), points.astype(np.int64)])[self.order]
        running = np.vstack([np.zeros((1, counted.shape[1]), np.int64), counted.cumsum(axis=0)])
        begin, end, entry, place, own = self.assign(points, entries)
        out = np.zeros((len(entries), counted.shape[1]), np.int64)
        np.add.at(out, entry, running[end] - running[begin])
        np.add.at(out, own, counted[place])
        return out

    def codes(self, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """The nearest entry of every point."""
        begin, end, entry, place, own = self.assign(points, entries)
        out = np.empty(len(points), np.int64)
        out[self.order[stretches(begin, end)]] = np.repeat(entry, end - begin)
        out[self.order[place]] = own
        return out


def stretches(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All whole numbers from each begin up to its end."""
    sizes = (end - begin).astype(np.int64)
    return np.arange(sizes.sum()) + np.repeat(begin - np.concatenate([[0], sizes.cumsum()[:-1]]), sizes) if len(sizes) else sizes


def whole_numbers(vectors: DataFrame, vector: str) -> DataFrame:
    """Vectors without missing or non-finite components, scaled and rounded down, as `v`."""
    x = F.col(vector)
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    scaled = F.transform(x, lambda c: F.floor(F.greatest(F.least(c.cast("double") * SCALE, F.lit(LARGEST)), F.lit(-LARGEST))).cast("int"))
    return vectors.where(x.isNotNull() & finite).select("vec_id", "label", scaled.alias("v"))


def write_trees(rows: DataFrame, length: int, parts: int) -> DataFrame:
    """Blocks of vectors with one cover tree per part position."""
    label = rows.schema["label"].dataType.simpleString()

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        ids, labels, v = (table.column(c).combine_chunks() for c in ("vec_id", "label", "v"))
        points = v.flatten().to_numpy(zero_copy_only=False).reshape(-1, length).astype("<i4")
        trees = [CoverTree.build(p.astype(np.float64)) for p in np.split(points, parts, axis=1)]
        ends = pa.array([0, len(points)], pa.int32())
        columns = [
            pa.ListArray.from_arrays(ends, ids),
            pa.ListArray.from_arrays(ends, labels),
            pa.array([points.tobytes()], pa.binary()),
            pa.array([[t.nodes.tobytes() for t in trees]], pa.list_(pa.binary())),
            pa.array([[t.order.astype("<i4").tobytes() for t in trees]], pa.list_(pa.binary())),
        ]
        return pa.RecordBatch.from_arrays(columns, ["vec_ids", "labels", "points", "nodes", "orders"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= BLOCK_VECTORS:
                yield block(held)
                held, size = [], 0
        if size:
            yield block(held)

    schema = f"vec_ids array<long>, labels array<{label}>, points binary, nodes array<binary>, orders array<binary>"
    return rows.mapInArrow(run, schema)


def read_trees(row: dict, length: int) -> Iterator[tuple[CoverTree, np.ndarray]]:
    """Each part position's tree with its points."""
    points = np.frombuffer(row["points"], "<i4").reshape(-1, length).astype(np.float64)
    for nodes, order, part in zip(row["nodes"], row["orders"], np.split(points, len(row["nodes"]), axis=1), strict=True):
        yield CoverTree(np.frombuffer(nodes, NODE), np.frombuffer(order, "<i4")), part


def improved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every entry becomes the mean of its parts, rounded down."""
    parts, entries, width = books.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                total += [tree.totals(points, book) for (tree, points), book in zip(read_trees(row, parts * width), books, strict=True)]
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.reshape(-1)[at])], ["place", "total"])

    sums = np.zeros(parts * entries * (width + 1), np.int64)
    # as many rows as the codebooks have numbers
    for place, total in blocks.select("points", "nodes", "orders").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        sums[place] = total
    sums = sums.reshape(parts, entries, width + 1)
    used = sums[..., 0] > 0
    out = books.copy()
    out[used] = sums[used][:, 1:] // sums[used][:, :1]
    return out


def compress(vectors: DataFrame, vector: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """Code every vector of `vectors` (vec_id, label and the array column named `vector`).

    Components are multiplied by 256 and rounded down, beyond 2^24 they count as
    2^24. Codebooks start as the parts of the vectors with the smallest vec_ids.
    Returns vec_id, code (two hex digits per part), error (squared distance to
    the coded vector), label_error (errors summed over the label; missing labels
    count as one) and codebooks_sha256 (digest of the final codebooks).

    Vectors that are missing, hold a missing or non-finite component, or differ
    in length from the first one are left out. Repeated rows stay repeated;
    missing vec_ids come last. Further columns are ignored. Raises ValueError if
    the vectors can't be cut into equal parts or a code exceeds two digits.
    """
    if not 0 < entries <= 256:
        raise ValueError(f"a codebook has 1 to 256 entries, not {entries}")
    rows = whole_numbers(vectors, vector)
    first = [r.v for r in rows.orderBy(F.asc_nulls_last("vec_id"), "v").limit(entries).collect()]
    length = len(first[0]) if first else parts
    if not length or length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    label = rows.schema["label"].dataType.simpleString()
    blocks = stored(write_trees(rows.where(F.size("v") == length), length, parts), "vector-trees")
    start = np.array([v for v in first if len(v) == length], np.int64).reshape(-1, parts, length // parts)
    books = start.transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        books = improved(blocks, books)
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select(["points", "nodes", "orders"]).to_pylist()):
                codes, error = [], 0
                for (tree, points), book in zip(read_trees(row, length), books, strict=True):
                    codes.append(tree.codes(points, book))
                    error = error + ((points.astype(np.int64) - book[codes[-1]]) ** 2).sum(axis=1)
                digits = np.stack(codes, axis=1).astype(np.uint8).tobytes().hex()
                code = [digits[a : a + 2 * parts] for a in range(0, len(digits), 2 * parts)]
                columns = [batch.column("vec_ids")[i].values, batch.column("labels")[i].values, pa.array(code), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    coded = stored(blocks.mapInArrow(run, f"vec_id long, label {label}, code string, error long"), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, coded["label"].eqNullSafe(labels["of"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
