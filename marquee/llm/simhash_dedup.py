"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints at most `max_distance` bits apart meet in the middle: each
emits every variant within half that distance, and linked fingerprints share a
variant. For an odd distance one differing bit is left over; the variants are
then made once for each of three blocks of bits, with that block blanked out,
because one of the blocks always holds a differing bit. At three bits this
makes 131 variants of each distinct fingerprint instead of 2,081.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import byte_words, connected_groups, run_starts, stored, texts, whole_runs

BITS = 64
BLOCKS = 3
LANES = np.uint64(0x0101010101010101)
SHIFTS = np.arange(8, dtype=np.uint64)[:, None]


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of `hashes`; zero for none."""
    n = len(hashes)
    if not n:
        return 0
    padded = np.concatenate([hashes, np.zeros(-n % 255, np.uint64)]).reshape(-1, 255)
    # each byte of a lane sums one bit over 255 hashes, so that it can't overflow
    lanes = np.stack([((padded >> s) & LANES).sum(axis=1, dtype=np.uint64) for s in SHIFTS[:, 0]])
    counts = lanes.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    return int(np.packbits((2 * counts > n).T.reshape(-1), bitorder="little").view("<u8")[0])


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint of a text's word shingles, repeats included; zero without words."""
    words = byte_words(text)
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)] if words else []
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)))
    return majority_bits(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(shingles)))


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Rows (doc_id, fingerprint) of all documents; the fingerprint as a signed long."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(t, shingle_words) for t in texts(batch)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def ball(max_distance: int) -> list[tuple[int, int]]:
    """Pairs (kept bits, flipped bits) that make the variants of a fingerprint."""
    cuts = [BITS * i // BLOCKS for i in range(BLOCKS + 1)]
    blanked = [range(a, b) for a, b in zip(cuts, cuts[1:], strict=False)] if max_distance % 2 else [range(0)]
    out = []
    for block in blanked:
        keep = (1 << BITS) - 1 - sum(1 << b for b in block)
        free = [b for b in range(BITS) if b not in block]
        for size in range(max_distance // 2 + 1):
            out += [(signed(keep), signed(sum(1 << b for b in flips))) for flips in combinations(free, size)]
    return out


def run_links(members: np.ndarray, max_distance: int) -> tuple[list[int], list[int]]:
    """Links that connect all members within `max_distance`, at most one per member.

    Walks the group breadth first, so that a dense group takes few comparisons
    and never lists all of its pairs.
    """
    left, right = [], []
    rest = np.unique(members)
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            at = front.pop()
            near = np.bitwise_count(rest ^ at) <= max_distance
            found, rest = rest[near], rest[~near]
            left += [int(at)] * len(found)
            right += found.tolist()
            front += list(found)
    return left, right


def near_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints at most `max_distance` bits apart."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, "variant"):
            prints_, starts = rows["fingerprint"].view(np.uint64), run_starts(rows["variant"])
            sizes = np.diff(np.append(starts, len(prints_)))
            twos = starts[sizes == 2]
            a, b = prints_[twos], prints_[twos + 1]
            near = (np.bitwise_count(a ^ b) <= max_distance) & (a != b)
            left, right = [a[near]], [b[near]]
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=False):
                x, y = run_links(prints_[start : start + size], max_distance)
                left.append(np.array(x, np.uint64))
                right.append(np.array(y, np.uint64))
            a, b = np.concatenate(left).view(np.int64), np.concatenate(right).view(np.int64)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    steps = F.explode(F.array(*[F.struct(F.lit(k).alias("keep"), F.lit(x).alias("flip")) for k, x in ball(max_distance)]))
    variants = prints.select("fingerprint", steps.alias("step")).select(
        F.col("fingerprint").bitwiseAND(F.col("step.keep")).bitwiseXOR(F.col("step.flip")).alias("variant"), "fingerprint"
    )
    return variants.repartition("variant").sortWithinPartitions("variant").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    `docs` has doc_id and text; further columns are ignored. Returns one row
    per document: doc_id, fingerprint (16 hex digits), component_id (smallest
    doc_id of the group). Missing, empty and blank texts have the fingerprint
    zero and are linked like any other. Repeated rows stay repeated. A row
    without doc_id joins its group but never names it; a group of such rows
    only has no component_id.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    labels = connected_groups(near_links(distinct.select("fingerprint"), max_distance))
    grouped = distinct.join(labels, distinct.fingerprint == labels.node, "left").select(
        "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label")
    )
    ids = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    components = grouped.join(ids, "label").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The documents without near duplicates: of each group the row with the smallest doc_id stays.

    Of rows that repeat a doc_id one stays. Rows without doc_id stay where no
    other member of their group has one; of all such rows one stays.
    """
    found = near_duplicates(docs, shingle_words, max_distance)
    kept = stored(
        found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy(F.col("doc_id").alias("kept_id"))
        .agg(F.count("*").alias("rows")),
        "kept-documents",
    )

    def those(ids: DataFrame) -> DataFrame:
        return docs.join(ids.hint("shuffle_hash"), docs.doc_id.eqNullSafe(ids.kept_id), "left_semi")

    return those(kept.where("rows = 1")).union(those(kept.where("rows > 1")).dropDuplicates(["doc_id"]))
