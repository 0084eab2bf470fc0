"""Groups of spelling variants, found with an index of grams of variable length.

A word has one gram at every letter. It grows from there while too many words
share it, so common letter pairs end up in longer grams and no list gets long.
A gram depends on its own letters only: one edit changes the grams that cover
its place and no others. The most grams that one edit can change, plus one, is
how many of its rarest grams a word has to look up to meet every near word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import stored, texts

SHORTEST_GRAM, LONGEST_GRAM = 2, 5
# A gram that more words share grows by a letter.
WORDS_PER_GRAM = 200
COUNTED_AT_ONCE = 500_000
END = " "

# Letters are A-Z, a-z and the code points C0 to FF, in UTF-8 the byte C3 and one more.
OTHER_SCRIPTS = re.compile(rb"[\xc2\xc4-\xf4][\x80-\xbf]+")
LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256)).lower()


def letter_runs(text: bytes | None) -> list[bytes]:
    """The longest runs of Latin letters in a UTF-8 text, A-Z lower-cased."""
    return OTHER_SCRIPTS.sub(b" ", text).translate(LETTERS).split() if text else []


def word_counts(docs: DataFrame, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """Rows (word, n) of the words in `text` with enough letters and occurrences."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            long = [(w, n) for w, n in ((w.decode(), n) for w, n in counts.items() if len(w) >= min_chars) if len(w) >= min_chars]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], ["word", "n"])

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                counts.update(chain.from_iterable(map(letter_runs, texts(batch.slice(at, 500)))))
                if len(counts) > COUNTED_AT_ONCE:
                    yield counted()
        yield counted()

    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def word_grams(words: DataFrame) -> DataFrame:
    """One gram of variable length for every letter of every word: rows (word, place, gram, words).

    `words` counts the places where the gram begins. Each round counts the
    grams of one length and lengthens those that are too common.
    """
    place = F.explode(F.sequence(F.lit(1), F.length("word"))).alias("place")
    growing = words.select("word", place)
    done = []
    for size in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
        grams = growing.select("word", "place", F.substring(F.concat("word", F.lit(END)), F.col("place"), F.lit(size)).alias("gram"))
        counts = grams.groupBy("gram").agg(F.count("*").alias("words"))
        counted = stored(grams.join(counts, "gram").select("word", "place", "gram", "words"), "grams")
        grows = (F.col("words") > WORDS_PER_GRAM) & ~F.endswith("gram", F.lit(END)) & F.lit(size < LONGEST_GRAM)
        done.append(counted.where(~grows))
        growing = counted.where(grows).select("word", "place")
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def lookups(grams: DataFrame) -> DataFrame:
    """The rarest grams of every word, as many as one edit can change and one more: rows (word, size, place, gram)."""
    by_place = F.array_sort(F.collect_list(F.struct("place", F.length("gram").alias("size"), "words", "gram")))
    rows = grams.groupBy("word").agg(by_place.alias("grams"))
    sizes = F.transform("grams", lambda g: g["size"])
    # an edit changes the gram that begins at its letter and those before it that reach so far
    reached = range(1, LONGEST_GRAM)
    changed = F.transform(
        sizes, lambda _, i: sum((F.coalesce((F.get(sizes, i - k) > k).cast("int"), F.lit(0)) for k in reached), start=F.lit(1))
    )
    rarest = F.array_sort(F.transform("grams", lambda g: F.struct(g["words"], g["gram"], g["place"])))
    kept = F.slice(rarest, F.lit(1), F.array_max(changed) + 1)
    return rows.select("word", F.length("word").alias("size"), F.explode(kept).alias("g")).select("word", "size", "g.place", "g.gram")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (a, b) of words that differ by exactly one inserted, deleted or replaced letter, each pair once.

    Words need more letters than the longest gram, so that one edit always
    leaves a gram as it was.
    """
    found = stored(lookups(word_grams(words)), "gram-lookups")
    # a shared gram stands at the same place, or one later behind an inserted letter
    steps = F.explode(F.array(*[F.struct(F.lit(a).alias("longer"), F.lit(b).alias("later")) for a, b in ((0, 0), (1, 0), (1, 1))]))
    asking = found.select("*", steps.alias("step")).select(
        F.col("word").alias("a"), (F.col("size") + F.col("step.longer")).alias("size"), (F.col("place") + F.col("step.later")).alias("place"), "gram"
    )
    met = asking.join(found.withColumnRenamed("word", "b"), ["gram", "place", "size"])
    return met.where((F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))).where(F.levenshtein("a", "b", 1) == 1).select("a", "b").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """Rows (word, root) for rows (word, form): the last word on the way from form to form.

    Every round doubles the steps taken. The forms must not lead round in a circle.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        step = stored(roots.join(ahead, "root", "left").select("word", "root", "ahead"), "roots")
        roots = step.select("word", F.coalesce("ahead", "root").alias("root"))
        if step.where("ahead IS NOT NULL").isEmpty():
            return roots


def group_spellings(docs: DataFrame, min_chars: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Group the words of all texts with the spelling that they most likely stand for.

    `docs` has a column text; further columns are ignored. Words are the longest
    runs of Latin letters with at least `min_chars` letters and `min_count`
    occurrences; only A-Z are lower-cased. Two words are near if one inserted,
    deleted or replaced letter makes them equal. Returns one row per word: word,
    form (its most frequent near word if that occurs at least `times` as often,
    else missing; of equally frequent ones the first in code-point order), root
    (the last form on the way from form to form, or the word), n (occurrences),
    n_near (near words) and form_n. Missing and empty texts have no words;
    repeated rows count each time. Raises ValueError if `min_chars` isn't above
    the longest gram, or `times` isn't above one.
    """
    if min_chars <= LONGEST_GRAM or times <= 1:
        raise ValueError(f"min_chars must exceed {LONGEST_GRAM} and times must exceed 1")
    words = stored(word_counts(docs, min_chars, min_count), "word-counts")
    pairs = stored(near_words(words.select("word")), "near-words")
    both = pairs.union(pairs.select("b", "a"))
    near = both.join(words.withColumnRenamed("word", "b"), "b").groupBy(F.col("a").alias("word"))
    best = near.agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "b")).alias("best"))
    counts = F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")
    found = words.join(best, "word", "left").select("word", "n", counts, F.when(-F.col("best.n") >= times * F.col("n"), F.col("best")).alias("best"))
    found = stored(found.select("word", F.col("best.b").alias("form"), "n", "n_near", (-F.col("best.n")).alias("form_n")), "forms")
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
