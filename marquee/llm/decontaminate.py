"""Finding passages of benchmark items in documents.

Documents are cut into windows as long as an item, or up to the document's edge,
wherever they share five words in a row with one. Windows and items get SimHash fingerprints; an index
over blocks of bits finds every item of the window's length within
`MOST_BITS`; an exact comparison of word shingles decides. Only DataFrame
functions are used.

Looking at every fifth shingle of a document is enough to miss nothing: a
window that shares 80% of its shingles with an item shares at least five
shingles, so nine words, in a row. Shorter items may share fewer, so for them
every shingle is looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import stored

WORDS = 5
SIMILARITY = 0.8
# Shingle sets that are 80% alike differ in 10 of 64 bits on average, in more than 19 about once in a thousand.
MOST_BITS = 19
BLOCKS = MOST_BITS + 1
# Up to so many words, an item may share fewer than nine in a row.
SHORT_ITEM = 2 * WORDS - 1


def plain_words(text: Column) -> Column:
    """The text in lower case with one space between its runs of letters, marks and digits."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " "))


def with_shingles(df: DataFrame, words: str = "words") -> DataFrame:
    """Add `n_words`, `shingles` (five words each) and `numbered`, where a repeated shingle carries its number.

    Sets of numbered shingles overlap by the smaller count of each shingle.
    """
    slices = F.transform(
        F.sequence(F.lit(1), F.size(words) - (WORDS - 1)), lambda i: F.array_join(F.slice(F.col(words), i, F.lit(WORDS)), " ")
    )
    df = df.select("*", F.size(words).alias("n_words"), F.array_sort(slices).alias("sorted"), slices.alias("shingles"))
    number = F.transform("sorted", lambda s, i: F.concat_ws(" ", s, i - F.array_position(F.col("sorted"), s)))
    return df.select("*", F.when(F.size("sorted") > 0, number).alias("numbered")).drop("sorted")


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add `fingerprint`: a bit is 1 if set in the hashes of over half the shingles, repeats included."""
    hashed = df.withColumn("hashes", F.transform("shingles", lambda s: F.xxhash64(s)))
    bits = F.expr(
        "aggregate(sequence(0, 63), 0L, (acc, b) -> acc | "
        "shiftleft(cast(2 * size(filter(hashes, h -> getbit(h, b) = 1)) > size(hashes) as bigint), b))"
    )
    return hashed.withColumn("fingerprint", bits).drop("hashes")


def with_blocks(df: DataFrame, fingerprint: str = "fingerprint") -> DataFrame:
    """One row per block of the fingerprint's bits; fingerprints within MOST_BITS agree in at least one block."""
    blocks = df.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
    low, high = f"cast(block * 64 div {BLOCKS} as int)", f"cast((block + 1) * 64 div {BLOCKS} as int)"
    return blocks.withColumn("bits", F.expr(f"shiftrightunsigned({fingerprint}, {low}) & (shiftleft(1L, {high} - {low}) - 1)"))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items that documents hold, exactly or nearly.

    `docs` has doc_id and text, `items` item_id and text. Returns one row per
    document and item found: doc_id, item_id, start (first word of the passage,
    from 0), n_words and similarity (shared part of the five-word shingles,
    counted with repeats; 0.8 at least). Case, punctuation and white space don't
    matter. Items of fewer than five words have no shingle and match nothing, like
    missing texts; of repeated rows one counts.
    """
    docs = docs.select("doc_id", "text")
    tests = items.select("item_id", F.split(plain_words(F.col("text")), " ").alias("words")).where(F.size("words") >= WORDS)
    tests = stored(with_fingerprint(with_shingles(tests.distinct())).drop("words"), "items")

    # where a document shares a shingle with an item, and where the item would then begin
    seeds = tests.select(F.col("n_words").alias("length"), F.posexplode("shingles").alias("offset", "shingle")).distinct()
    seeds = seeds.withColumn("seed", F.xxhash64("shingle"))
    tiles = docs.select("doc_id", F.regexp_extract_all(plain_words(F.col("text")), F.lit(f"(?:[^ ]+ ){{{WORDS - 1}}}[^ ]+"), F.lit(0)).alias("tiles"))
    tiles = tiles.select("doc_id", F.posexplode("tiles").alias("tile", "shingle")).select("doc_id", (F.col("tile") * WORDS).alias("at"), "shingle")
    found = tiles.join(seeds.where(F.col("length") > SHORT_ITEM), "shingle")
    short = seeds.where(F.col("length") <= SHORT_ITEM)
    if not short.isEmpty():
        split = docs.select("doc_id", F.split(plain_words(F.col("text")), " ").alias("words")).where(F.size("words") >= WORDS)
        every = F.transform(F.sequence(F.lit(1), F.size("words") - (WORDS - 1)), lambda i: F.array_join(F.slice(F.col("words"), i, F.lit(WORDS)), " "))
        found = found.unionByName(split.select("doc_id", F.posexplode(every).alias("at", "shingle")).join(short, "shingle"))
    # words put in or left out move the start; each costs shingles, so that few fit above the similarity
    spare = F.floor((F.col("length") - (WORDS - 1)) * F.lit((1 - SIMILARITY) / (1 + SIMILARITY)))
    moved = F.greatest(spare - (WORDS - 1), F.lit(0))
    begin = F.col("at") - F.col("offset")
    starts = found.select("doc_id", "length", "seed", F.explode(F.sequence((begin - moved).cast("int"), (begin + moved).cast("int"))).alias("start"))
    # where the item would begin before the document, its first words may be cut off or replaced by fewer
    sizes = F.array_distinct(F.array("length", F.least(F.col("length"), F.col("length") + F.col("start"))))
    starts = starts.select("doc_id", "length", "seed", F.greatest("start", F.lit(0)).alias("start"), F.explode(sizes).alias("size"))
    starts = stored(starts.distinct(), "starts")
    # without the shingles, so that the table stays small beside the texts
    places = F.collect_set(F.struct("start", "size", "length"))
    places = stored(starts.groupBy(F.col("doc_id").alias("in_doc")).agg(places.alias("places")), "places")

    # the windows' own words; `words` is used twice so that it is made once per document
    cut = (
        docs.join(places, docs.doc_id == places.in_doc)
        .select("doc_id", "places", F.split(plain_words(F.col("text")), " ").alias("all_words"))
        .select(
            "doc_id",
            F.size("all_words").alias("doc_words"),
            F.explode(
                F.transform("places", lambda p: F.struct(p.start.alias("start"), p.length.alias("length"), F.slice(F.col("all_words"), p.start + 1, p["size"]).alias("words")))
            ).alias("cut"),
        )
        .select("doc_id", "cut.*")
        .where(F.size("words") >= WORDS)
        .distinct()
    )
    windows = stored(with_fingerprint(with_shingles(cut)).drop("words", "shingles"), "windows")

    # a window meets only items that hold a shingle it was cut for; at the edge of a document
    # it can be shorter than the item, so they meet by the item's length
    held = F.explode(F.array_distinct(F.transform("shingles", lambda s: F.xxhash64(s)))).alias("seed")
    index = with_blocks(tests.select("item_id", F.col("n_words").alias("length"), "fingerprint", held))
    cut_for = starts.select("doc_id", "start", "length", "seed").distinct()
    probes = windows.select("doc_id", "start", "length", "n_words", F.col("fingerprint").alias("probe")).join(cut_for, ["doc_id", "start", "length"])
    probes = with_blocks(probes, "probe")
    near = (
        probes.join(index, ["length", "seed", "block", "bits"])
        .where(F.bit_count(F.col("probe").bitwiseXOR(F.col("fingerprint"))) <= MOST_BITS)
        .select("doc_id", "start", "length", "n_words", "item_id")
        .distinct()
    )
    pairs = near.join(windows.select("doc_id", "start", "length", "n_words", "numbered"), ["doc_id", "start", "length", "n_words"]).join(
        tests.select("item_id", F.col("numbered").alias("expected")), "item_id"
    )
    shared = F.size(F.array_intersect("numbered", "expected")) / F.size(F.array_union("numbered", "expected"))
    return (
        pairs.select("doc_id", "item_id", "start", "n_words", shared.alias("similarity"))
        .where(F.col("similarity") >= SIMILARITY)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), "n_words")).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.back")).alias("start"), "best.n_words", "best.similarity")
    )


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found."""
    leaks = stored(find_leaks(docs, items).select(F.col("doc_id").alias("leaking_id")).distinct(), "leaking-documents")
    return docs.join(leaks, docs.doc_id == leaks.leaking_id, "left_anti")
