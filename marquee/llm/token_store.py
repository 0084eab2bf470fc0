"""Token ids of a corpus in binary blocks, with a minimal perfect hash index over document keys.

The store is two tables. `blocks` holds raw little-endian ids of many documents
per row, in ascending doc_id order, with the documents' lengths. `index` maps a
doc_id to its block and record: keys are hashed into buckets of a few thousand,
and each bucket numbers its keys without gaps or collisions by a few bitmaps.
A stored fingerprint tells unknown keys from known ones. So a lookup reads one
index row and one block, however large the corpus.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import run_starts, stored, whole_runs, worker_memory

BLOCK_IDS = 1 << 20
BUCKET_KEYS = 4096
NO_KEY = -(1 << 63)
REMEMBERED = 1_000_000
# Byte-level BPE never joins text across a space, unless white space or the end follows. It
# also cuts where letters end.
UNSAFE_WORD = re.compile(r"\s|\Z")
LETTERS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^\x00-\x7f])")
# How byte-level BPE writes bytes that aren't printable characters: as the code points from 256 on, in order.
HIDDEN_BYTES = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}

BLOCKS = "shard int, block int, documents int, ids_in_block long, width int, keys binary, lengths binary, ids binary"
INDEX = "bucket long, keys int, level_sizes array<int>, bitmaps binary, fingerprints binary, shards binary, blocks binary, records binary, repeats binary"


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer and remembers the ids of words seen before."""

    def __init__(self, tokenizer: str, end_id: int) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.type = np.dtype("<u2" if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        self.end = np.array([end_id], self.type).tobytes()
        plan = json.loads(tokenizer)
        self.letters_alone = plan["normalizer"] is None and plan["pre_tokenizer"]["type"] == "ByteLevel"
        # by the word without the space before it
        self.known: dict[str, bytes] = {}

    def packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.type.char}", *ids)

    def raw(self, texts: list[str]) -> list[bytes]:
        return [self.packed(found.ids) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: set[str]) -> None:
        """Encode new words, each with a space before it, but for those that may join the text before.

        Letters at a word's start need no cutting and go straight to the model.
        """
        tokenize = self.tokenizer.model.tokenize
        heads, tails, others = [], [], []
        for word in words:
            found = LETTERS.match(word) if self.letters_alone else None
            if found:
                head = found[0]
                if head not in self.known:
                    shown = f"Ġ{head}" if head.isascii() else f" {head}".encode().decode("latin-1").translate(HIDDEN_BYTES)
                    self.known[head] = self.packed([token.id for token in tokenize(shown)])
                if len(head) < len(word):
                    heads.append(head)
                    tails.append(word[len(head) :])
            elif not UNSAFE_WORD.match(word):
                others.append(word)
        self.known.update(zip(others, self.raw([f" {word}" for word in others]), strict=True))
        endings = list(set(tails))
        ends = dict(zip(endings, self.raw(endings), strict=True))
        self.known.update((head + tail, self.known[head] + ends[tail]) for head, tail in zip(heads, tails, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Raw ids of each text with the end id.

        Texts with added tokens, which the tokenizer sets apart before anything
        else, and those with white space after a space are encoded whole.
        """
        if len(self.known) > REMEMBERED:
            # what came first is common, the latest words are mostly rare
            self.known = dict(islice(self.known.items(), REMEMBERED // 2))
        words = [None if any(a in t for a in self.added) else t.split(" ") for t in texts]
        starts = self.raw([t if w is None else w.pop(0) for t, w in zip(texts, words, strict=True)])
        self.learn(set().union(*filter(None, words)).difference(self.known))
        get = self.known.__getitem__
        out = []
        for text, start, rest in zip(texts, starts, words, strict=True):
            try:
                ids = start + b"".join(map(get, rest or ()))
            except KeyError:
                ids = self.raw([text])[0]
            out.append(ids + self.end)
        return out


def mixed(keys: np.ndarray, salt: int) -> np.ndarray:
    """Well spread 64-bit hashes of integer keys (the finaliser of splitmix64)."""
    x = keys.astype(np.uint64) + np.uint64((salt * 0x9E3779B97F4A7C15) & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class PerfectHash:
    """Numbers distinct keys from 0 without gaps.

    Each level throws the keys left over at a bitmap and keeps those that land
    alone. A key's number is the count of bits before its own.
    """

    sizes: list[int]
    bits: np.ndarray

    @staticmethod
    def build(keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = len(keys) + len(keys) // 4 + 1
            at = mixed(keys, len(sizes) + 1) % np.uint64(size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[at.astype(np.int64)]]
        return PerfectHash(sizes, np.concatenate(levels) if levels else np.zeros(0, bool))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the keys; a key that was not built in gets some number or -1."""
        ranks = np.cumsum(self.bits) - 1
        out, open_, base = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = (mixed(keys[open_], level + 1) % np.uint64(size)).astype(np.int64) + base
            hit = self.bits[at]
            out[open_[hit]] = ranks[at[hit]]
            open_, base = open_[~hit], base + size
        return out


def key_prints(keys: np.ndarray) -> np.ndarray:
    return mixed(keys, 0).astype("<u4")


@dataclass
class TokenStore:
    """The tables `blocks` and `index` of one corpus and the number of index buckets."""

    blocks: DataFrame
    index: DataFrame
    buckets: int

    def locate(self, keys: DataFrame) -> DataFrame:
        """Addresses (doc_id, shard, block, record) of the given doc_ids; none for unknown ones, several for repeated ones."""

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    asked = np.array(row["asked"], np.int64)
                    bits = np.unpackbits(np.frombuffer(row["bitmaps"], np.uint8), count=sum(row["level_sizes"])).astype(bool)
                    slots = PerfectHash(row["level_sizes"], bits).slots(asked)
                    known = slots >= 0
                    known[known] = np.frombuffer(row["fingerprints"], "<u4")[slots[known]] == key_prints(asked[known])
                    asked, slots = asked[known], slots[known]
                    shards, blocks, records, repeats = (np.frombuffer(row[c], "<i4")[slots] for c in ("shards", "blocks", "records", "repeats"))
                    each = np.repeat(np.arange(len(asked)), repeats)
                    more = np.arange(len(each)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
                    columns = [asked[each], shards[each], blocks[each], (records[each] + more).astype(np.int32)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "shard", "block", "record"])

        asked = keys.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_KEY)).alias("doc_id")).distinct()
        asked = asked.groupBy(bucket_of(self.buckets)).agg(F.collect_list("doc_id").alias("asked"))
        rows = asked.join(self.index, "bucket").select("asked", "level_sizes", "bitmaps", "fingerprints", "shards", "blocks", "records", "repeats")
        return rows.mapInArrow(run, "doc_id long, shard int, block int, record int")

    def records(self) -> DataFrame:
        """Every stored document by address: (shard, block, record, start, n_tokens, ids_crc32), read from the raw ids."""

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    lengths = np.frombuffer(row["lengths"], "<i8")
                    ends = np.cumsum(lengths)
                    ids = np.frombuffer(row["ids"], f"<u{row['width']}")
                    sums = [zlib.crc32(ids[e - n : e].astype("<u4")) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                    n = len(lengths)
                    columns = [
                        np.full(n, row["shard"], np.int32),
                        np.full(n, row["block"], np.int32),
                        np.arange(n, dtype=np.int32),
                        ends - lengths,
                        lengths,
                        np.array(sums, np.int64),
                    ]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in columns], ["shard", "block", "record", "at", "n_tokens", "ids_crc32"]
                    )

        # ids before a block: those of earlier shards and of earlier blocks of its own shard
        earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
        shards = self.blocks.groupBy("shard").agg(F.sum("ids_in_block").alias("n")).select("shard", F.sum("n").over(earlier).alias("before"))
        within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        starts = self.blocks.select("shard", "block", F.sum("ids_in_block").over(within).alias("inside")).join(shards, "shard")
        starts = starts.select("shard", "block", (F.coalesce("before", F.lit(0)) + F.coalesce("inside", F.lit(0))).alias("block_start"))
        read = self.blocks.select("shard", "block", "width", "lengths", "ids").mapInArrow(
            run, "shard int, block int, record int, at long, n_tokens long, ids_crc32 long"
        )
        return read.join(starts, ["shard", "block"]).select(
            "shard", "block", "record", (F.col("block_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
        )


def bucket_of(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("bucket")


def write_blocks(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Encode all texts and store their raw ids in ascending doc_id order."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, name = worker_memory(), (tokenizer, end_id)
        encoder = memory.get(name) or memory.setdefault(name, Encoder(tokenizer, end_id))
        shard, block, width = TaskContext.get().partitionId(), 0, encoder.type.itemsize
        keys: list[int] = []
        ids: list[bytes] = []
        held = 0

        def full() -> pa.RecordBatch:
            lengths = np.array([len(x) // width for x in ids], "<i8")
            row = [shard, block, len(keys), int(lengths.sum()), width, np.array(keys, "<i8").tobytes(), lengths.tobytes(), b"".join(ids)]
            types = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.large_binary(), pa.large_binary(), pa.large_binary()]
            names = [c.split()[0] for c in BLOCKS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t).cast(pa.binary()) if t == pa.large_binary() else pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for key, raw in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text").to_pylist()), strict=True):
                    # records of one key stay in one block
                    if held >= BLOCK_IDS * width and key != keys[-1]:
                        yield full()
                        keys, ids, held, block = [], [], 0, block + 1
                    keys.append(key)
                    ids.append(raw)
                    held += len(raw)
        if keys:
            yield full()

    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_KEY)).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    return rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, BLOCKS)


def build_index(blocks: DataFrame, buckets: int) -> DataFrame:
    """One minimal perfect hash per bucket of keys, with each key's fingerprint and address."""

    def addresses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = np.frombuffer(row["keys"], "<i8")
                first = run_starts(keys)
                columns = [keys[first], np.full(len(first), row["shard"], np.int32), np.full(len(first), row["block"], np.int32)]
                columns += [first.astype(np.int32), np.diff(np.append(first, len(keys))).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "shard", "block", "record", "repeats"])

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, "bucket"):
            starts = run_starts(rows["bucket"])
            out = []
            for a, b in zip(starts, np.append(starts[1:], len(rows["bucket"])), strict=True):
                keys = rows["doc_id"][a:b]
                found = PerfectHash.build(keys)
                order = np.argsort(found.slots(keys))
                held = {c: rows[c][a:b][order].astype("<i4").tobytes() for c in ("shard", "block", "record", "repeats")}
                out.append(
                    {
                        "bucket": int(rows["bucket"][a]),
                        "keys": len(keys),
                        "level_sizes": found.sizes,
                        "bitmaps": np.packbits(found.bits).tobytes(),
                        "fingerprints": key_prints(keys[order]).tobytes(),
                        "shards": held["shard"],
                        "blocks": held["block"],
                        "records": held["record"],
                        "repeats": held["repeats"],
                    }
                )
            kinds = [pa.int64(), pa.int32(), pa.list_(pa.int32()), *[pa.binary()] * 6]
            names = [c.split()[0] for c in INDEX.split(", ")]
            yield pa.RecordBatch.from_pylist(out, pa.schema(list(zip(names, kinds, strict=True))))

    rows = blocks.select("shard", "block", "keys").mapInArrow(addresses, "doc_id long, shard int, block int, record int, repeats int")
    rows = rows.select(bucket_of(buckets), "*").repartition("bucket").sortWithinPartitions("bucket")
    return rows.mapInArrow(build, INDEX)


def write_store(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> TokenStore:
    """Encode all documents (doc_id, text) with a `tokenizers` file and store ids and index.

    Every document ends with `end_id`. Missing texts are stored as empty ones,
    rows without doc_id under a key of their own ahead of all others, and
    repeated ids one behind the other.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    blocks = stored(write_blocks(docs, tokenizer, end_id), "token-blocks")
    documents = blocks.agg(F.sum("documents")).first()[0] or 0
    buckets = documents // BUCKET_KEYS + 1
    return TokenStore(blocks, stored(build_index(blocks, buckets), "token-index"), buckets)


def stored_tokens(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Store all documents' ids and read each back through the index: rows (doc_id, start, n_tokens, ids_crc32).

    `start` counts the ids of all documents before; `ids_crc32` is taken over
    the ids as little-endian unsigned 32-bit integers.
    """
    store = write_store(docs, tokenizer_file, end_id)
    found = store.locate(docs).join(store.records(), ["shard", "block", "record"])
    return found.select(F.when(F.col("doc_id") != NO_KEY, F.col("doc_id")).alias("doc_id"), "start", "n_tokens", "ids_crc32")
