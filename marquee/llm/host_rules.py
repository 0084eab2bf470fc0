"""Quality rules judged by host.

Every document is measured against a few rules. Failures are summed by host and
the failure rates shrunk towards the corpus's own rate with a beta prior fitted
to all hosts, so that a host with three documents isn't condemned for one of
them. A host whose shrunken rate stays above the limit loses all its documents.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import stored

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
# Limits of the rules, in percent of words or of lines with a word.
LEAST_WORDS = 10
MOST_REPEATED_WORDS = 20
MOST_SYMBOLS = 10
MOST_REPEATED_LINES = 30
# A host goes if more than this share of its documents is expected to fail a rule.
MOST_FAILING = 0.8


def repeated_words(windows: Column) -> Column:
    """Number of words in windows that occur twice or more, given the windows' hashes in text order.

    Sorting brings equal windows together. The repeated windows' positions,
    sorted again, each count the words up to the next one's start, so that
    overlapping windows count a word once.
    """
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    pairs = F.zip_with(
        placed,
        F.slice(placed, 2, F.greatest(F.size(windows), F.lit(1))),
        lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)).otherwise(F.array().cast("array<int>")),
    )
    # a missing neighbour at the end gives an empty array as well
    at = F.array_sort(F.array_distinct(F.flatten(pairs)))
    gaps = F.zip_with(at, F.slice(at, 2, F.size(windows)), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(gaps, F.lit(0), lambda total, x: total + x)


def measure(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, host, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words) of all documents."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, SPACE), "")
    counted = docs.select(
        F.col("doc_id"),
        F.col("source").cast("string").alias("host"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        lines.alias("_lines"),
        words.alias("_words"),
    ).select(
        "doc_id",
        "host",
        "n_symbols",
        F.size("_words").alias("_n"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_one"),
    )

    def chained(a: str, b: str, shift: int) -> Column:
        return F.zip_with(a, F.slice(F.col(b), shift + 1, F.col("_n")), lambda x, y: F.xxhash64(x, y))

    # hashes of two, four and five words in a row, each made of shorter ones
    hashed = (
        counted.withColumn("_two", chained("_one", "_one", 1))
        .withColumn("_four", chained("_two", "_two", 2))
        .withColumn("_five", F.slice(chained("_four", "_one", 4), F.lit(1), F.greatest(F.col("_n") - (WINDOW - 1), F.lit(0))))
    )
    repeats = F.size(F.array_distinct("_five")) < F.size("_five")
    return hashed.select(
        "doc_id",
        "host",
        F.col("_n").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        F.when(repeats, repeated_words(F.col("_five"))).otherwise(0).cast("long").alias("n_repeat_words"),
    )


def host_rates(rows: DataFrame) -> DataFrame:
    """Rows (host, host_documents, host_failure_rate) with rates shrunk by a beta prior.

    `rows` has host and failed. The prior's mean is the corpus's failure rate,
    its strength comes from how much the hosts' own rates spread beyond what
    chance alone would do; without such spread all hosts get the corpus's rate.
    """
    hosts = stored(
        rows.groupBy("host").agg(F.count("*").alias("host_documents"), F.sum(F.col("failed").cast("long")).alias("failures")),
        "hosts",
    )
    n, bad = F.col("host_documents"), F.col("failures")
    total = hosts.agg(F.sum(n).alias("n"), F.sum(bad).alias("bad"), F.count("*").alias("hosts")).first()
    mean = (total.bad or 0) / (total.n or 1)
    chance = mean * (1 - mean)
    spread = hosts.agg(F.sum(n * F.pow(bad / n - mean, F.lit(2))).alias("x"), F.sum(n * n).alias("squares")).first()
    # method of moments for the share of the variance that lies between hosts
    free = (total.n or 0) - (spread.squares or 0) / (total.n or 1)
    between = ((spread.x or 0.0) - (total.hosts - 1) * chance) / free if free > 0 else 0.0
    between = min(max(between, 0.0), chance)
    if not between:
        return hosts.select("host", "host_documents", F.lit(float(mean)).alias("host_failure_rate"))
    # even where hosts are all good or all bad, the prior weighs as much as one document
    strength = max(chance / between - 1, 1.0)
    rate = (bad + F.lit(mean * strength)) / (n + F.lit(strength))
    return hosts.select("host", "host_documents", rate.alias("host_failure_rate"))


def judge(docs: DataFrame, most_failing: float = MOST_FAILING) -> DataFrame:
    """Measure all documents and decide which to keep, by themselves and by their host.

    `docs` has doc_id, text and source (the host). Returns one row per
    document: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (too few words or too many repeated ones),
    failed (any rule), host, host_documents, host_failure_rate and kept. A
    missing text has no words and fails; documents without a host form one
    host; repeated rows are judged and counted each.
    """
    n = F.col("n_words")
    base = (n < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_WORDS * n)
    more = (100 * F.col("n_symbols") > MOST_SYMBOLS * n) | (100 * F.col("n_dup_lines") > MOST_REPEATED_LINES * F.col("n_lines"))
    rows = stored(measure(docs).withColumn("base_failed", base).withColumn("failed", base | more), "measured")
    hosts = host_rates(rows).withColumnRenamed("host", "_host")
    return rows.join(hosts, rows.host.eqNullSafe(hosts._host)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "failed",
        "host",
        "host_documents",
        "host_failure_rate",
        (~F.col("failed") & (F.col("host_failure_rate") <= most_failing)).alias("kept"),
    )
