"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases, the phrases into longer ones, and so on. Where
a cut falls depends only on a few neighbours: deterministic coin tossing gives
every symbol a small label from the lowest bit in which it differs from the
symbol before, and phrases begin at the highest labels. So equal passages get
equal phrases inside, at any offset and in any document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

LEVELS = 5
# Phrases of this level are some 30 bytes long, about five words; those below it are in too many texts.
SKETCH_LEVEL = 3
SKETCH_NAMES = 64
BATCH_BYTES = 1 << 21
TOSSES = 3

LOWEST_BIT = np.array([8, *(((x & -x).bit_length() - 1) for x in range(1, 256))], np.uint8)
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes, made in place."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def tossed(labels: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Smaller labels that still differ between neighbours; gaps get one above all others."""
    differs = labels.copy()
    differs[1:] ^= labels[:-1]
    if labels.dtype == np.uint8:
        low = LOWEST_BIT[differs]
    else:
        low = np.bitwise_count((differs & (~differs + np.uint64(1))) - np.uint64(1))
    out = (low << np.uint8(1)) | ((labels >> low) & labels.dtype.type(1)).astype(np.uint8)
    out[gaps] = 16 if labels.dtype == np.uint8 else 128
    return out


def phrases(symbols: np.ndarray) -> np.ndarray:
    """The names of the next level's phrases. Zeros part texts and stay as they are."""
    first = np.concatenate([[True], symbols[1:] != symbols[:-1]])
    names = symbols.astype(np.uint64)
    if not first.all():
        # a run of one symbol counts as one symbol of its own
        starts = np.flatnonzero(first)
        runs = np.diff(np.append(starts, len(symbols))).astype(np.uint64)
        names, symbols = names[starts], symbols[starts]
        long = runs > 1
        names[long] = mixed(names[long] + runs[long] * ODD) | np.uint64(1)
        if symbols.dtype == np.uint64:
            symbols = names
    gaps = np.flatnonzero(symbols == 0)
    labels = symbols
    for _ in range(TOSSES):
        labels = tossed(labels, gaps)
    begins = np.ones(len(labels), bool)
    begins[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    begins[-1:] = False
    begins[gaps] = True
    begins[gaps[:-1] + 1] = True
    starts = np.flatnonzero(begins)
    place = np.arange(len(labels)) - np.repeat(starts, np.diff(np.append(starts, len(labels))))
    out = mixed(np.add.reduceat(mixed(names + (place + 1).astype(np.uint64) * ODD), starts)) | np.uint64(1)
    out[np.searchsorted(starts, gaps)] = 0
    return out


def parsed(texts: list[bytes]) -> list[np.ndarray]:
    """Symbols of every level for texts that aren't empty, each text between two zeros."""
    # UTF-8 has no byte 255, so that one more than each byte leaves zero to part the texts
    levels = [np.frombuffer(b"\xff" + b"\xff".join(texts) + b"\xff", np.uint8) + np.uint8(1)]
    for _ in range(LEVELS):
        levels.append(phrases(levels[-1]))
    return levels


def text_prints(texts: list[bytes]) -> list[str]:
    """Fingerprints of texts that aren't empty."""
    levels = parsed(texts)
    sketched, top = levels[SKETCH_LEVEL], levels[-1]
    names, tops = np.flatnonzero(sketched == 0), np.flatnonzero(top == 0)
    place = np.arange(len(top)).astype(np.uint64)
    place -= np.repeat(place[tops], np.diff(np.append(tops, len(top))))
    whole = mixed(np.add.reduceat(mixed(top + place * ODD), tops))
    out = []
    for i in range(len(texts)):
        # hashed once more: the lowest bit of a name is always set
        found = np.unique((sketched[names[i] + 1 : names[i + 1]] * ODD) >> np.uint64(32))[:SKETCH_NAMES]
        digits = found.astype(">u4").tobytes().hex(" ", 4)
        out.append(f"{int(whole[i]):016x} {digits}")
    return out


@F.arrow_udf(StringType())
def phrase_print(texts: pa.Array) -> pa.Array:
    """Fingerprint of a text: a hash of its whole parse, then its phrases with the smallest hashes.

    Equal texts have equal fingerprints; missing and empty texts have the empty
    one. Length, white space and script of a text don't matter.
    """
    found, part, size = [], [], 0
    whole = texts.cast(pa.binary()).to_pylist()
    for text in whole:
        if text:
            part.append(text)
            size += len(text)
        if size > BATCH_BYTES:
            found += text_prints(part)
            part, size = [], 0
    if part:
        found += text_prints(part)
    given = iter(found)
    return pa.array([next(given) if text else "" for text in whole], pa.string())


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated share of phrases that two fingerprints have in common, from 0 to 1.

    Twice the common phrases over all phrases of both; 1 for equal fingerprints,
    missing if one of them is. Estimated from the smallest hashes of both
    together, the standard error is at most 0.07.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    left, right = (F.slice(F.split(x, " "), 2, SKETCH_NAMES) for x in (a, b))
    smallest = F.slice(F.array_sort(F.array_union(left, right)), 1, SKETCH_NAMES)
    common = F.size(F.array_intersect(F.array_intersect(smallest, left), right)) / F.size(smallest)
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(2 * common / (1 + common))
