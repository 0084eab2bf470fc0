"""Toxicity by a classifier chain.

Categories are predicted one after the other by linear models over words and
word beginnings. Each model also sees the scores of the categories before it;
in training these are out-of-fold predictions, so that a later model learns how
far the earlier ones can be trusted on texts they haven't seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import byte_words, texts

FOLDS = 5
PREFIXES = (4, 5)
MOST_FEATURES = 200
LEAST_DOCUMENTS = 4
LEAST_Z = 4.0
# Words whose score a task remembers; the memory starts anew when it is full.
REMEMBERED = 500_000


def word_features(word: bytes) -> list[int]:
    """Hashes of a word and its beginnings."""
    return [xxhash.xxh64_intdigest(word)] + [xxhash.xxh64_intdigest(word[:n], n) for n in PREFIXES if len(word) >= n]


@dataclass
class Link:
    """One category's model: weights by feature hash, and one weight per earlier category."""

    weights: dict[int, float]
    earlier: np.ndarray
    bias: float


@dataclass
class Sample:
    """Features of labelled documents as parallel arrays of document, feature and count."""

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    names: np.ndarray
    documents: int

    @staticmethod
    def of(features: list[np.ndarray]) -> Sample:
        rows = np.repeat(np.arange(len(features), dtype=np.int32), [len(f) for f in features])
        names, columns, seen = np.unique(np.concatenate([np.zeros(0, np.uint64), *features]), return_inverse=True, return_counts=True)
        # most features are too rare to tell anything
        common = seen >= LEAST_DOCUMENTS
        place = np.cumsum(common) - 1
        rows, columns = rows[common[columns]], place[columns[common[columns]]]
        width = max(int(common.sum()), 1)
        pairs, counts = np.unique(rows * np.int64(width) + columns, return_counts=True)
        return Sample(pairs // width, pairs % width, counts, names[common], len(features))

    def telling(self, y: np.ndarray, used: np.ndarray) -> np.ndarray:
        """Features whose share of positive documents is far from the average among the used documents."""
        of_used = used[self.rows]
        seen = np.bincount(self.columns[of_used], minlength=len(self.names))
        positive = np.bincount(self.columns[of_used], weights=y[self.rows[of_used]], minlength=len(self.names))
        share = y[used].mean() if used.any() else 0.0
        z = np.abs(positive - seen * share) / np.sqrt(np.maximum(seen * share * (1 - share), 1e-9))
        z[(seen < LEAST_DOCUMENTS) | (share in (0.0, 1.0))] = 0
        best = np.argsort(-z, kind="stable")[:MOST_FEATURES]
        return best[z[best] >= LEAST_Z]

    def matrix(self, columns: np.ndarray) -> np.ndarray:
        """Counts of the given features, one row per document."""
        place = np.full(len(self.names), -1)
        place[columns] = np.arange(len(columns))
        at = place[self.columns]
        out = np.zeros((self.documents, len(columns)))
        out[self.rows[at >= 0], at[at >= 0]] = self.counts[at >= 0]
        return out


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression by damped Newton steps; the last one is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.logaddexp(0, z).sum() - y @ z + ridge @ (w * w) / 2)

    now = loss(w)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
        size = 1.0
        while size > 1e-4 and loss(w - size * step) > now:
            size /= 2
        w = w - size * step
        before, now = now, loss(w)
        if before - now < 1e-6 * max(1.0, abs(now)):
            break
    return w


@dataclass
class Chain:
    """Models of all categories in order, with the score from which the last one is called positive."""

    categories: tuple[str, ...]
    links: list[Link]
    threshold: float

    def score(self, found: np.ndarray) -> np.ndarray:
        """Probabilities by category from the summed feature weights of documents (one column per category)."""
        scores = np.zeros_like(found)
        for k, link in enumerate(self.links):
            scores[:, k] = np.clip(found[:, k] + link.bias + scores[:, :k] @ link.earlier, -30, 30)
        return 1 / (1 + np.exp(-scores))


def fit_chain(sample: Sample, labels: np.ndarray, folds: np.ndarray, categories: tuple[str, ...]) -> Chain:
    """Fit one model per column of `labels`, each with out-of-fold scores of the columns before."""
    outside = np.zeros(labels.shape)
    links = []
    for k in range(labels.shape[1]):
        y = labels[:, k].astype(float)

        def fit(used: np.ndarray, k: int = k, y: np.ndarray = y) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            columns = sample.telling(y, used)
            x = np.hstack([sample.matrix(columns), outside[:, :k]])
            return columns, x, logistic(x[used], y[used])

        held_out = np.zeros(sample.documents)
        for fold in range(FOLDS):
            used = folds != fold
            _, x, w = fit(used)
            held_out[~used] = x[~used] @ w[:-1] + w[-1]
        columns, _, w = fit(np.ones(sample.documents, bool))
        outside[:, k] = np.clip(held_out, -30, 30)
        names = sample.names[columns].tolist()
        links.append(Link(dict(zip(names, w[: len(names)].tolist(), strict=True)), w[len(names) : -1], float(w[-1])))
    return Chain(categories, links, best_threshold(1 / (1 + np.exp(-outside[:, -1])), labels[:, -1]))


def best_threshold(chance: np.ndarray, y: np.ndarray) -> float:
    """The probability between 0.3 and 0.9 with the best F1 on out-of-fold predictions; the one nearest 0.5 of equals."""
    tries = np.arange(30, 91, 5) / 100
    called = chance[None, :] >= tries[:, None]
    f1 = 2 * (called & (y == 1)).sum(1) / np.maximum(called.sum(1) + (y == 1).sum(), 1)
    good = tries[f1 >= f1.max() - 1e-9]
    return float(good[np.argmin(np.abs(good - 0.5))])


def train(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], most_labelled: int = 5_000, seed: int = 7) -> Chain:
    """Fit a chain on at most `most_labelled` labelled documents, drawn by a hash of their id.

    `labels` has doc_id and one 0/1 column per category, in chain order. Rows
    without id or with a missing label are left out; of repeated ids the
    highest labels count. Without labelled documents every probability is 0.5
    and nothing is called positive.
    """
    marked = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(*[F.max(c).cast("int").alias(f"label_{i}") for i, c in enumerate(categories)])
    chosen = marked.dropna().orderBy(F.xxhash64("labelled_id", F.lit(seed)), "labelled_id").limit(most_labelled)
    names = [f"label_{i}" for i in range(len(categories))]
    read = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    rows = read.join(chosen, read.doc_id == chosen.labelled_id).select("doc_id", "text", *names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[f for w in set(byte_words(t)) for f in word_features(w)] for t in texts(batch)]
            features = pa.array([np.array(f, np.uint64).view(np.int64) for f in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("doc_id", *names)] + [features], ["doc_id", *names, "features"])

    table = rows.mapInArrow(run, f"doc_id long, {', '.join(f'{n} int' for n in names)}, features array<long>").toArrow()
    if not table.num_rows:
        return Chain(categories, [Link({}, np.zeros(k), 0.0) for k in range(len(categories))], 0.9)
    ids = table["doc_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    features = [np.asarray(x.values).view(np.uint64) for x in table["features"]]
    features = [features[i] for i in order]
    found = np.stack([table[n].to_numpy() for n in names], axis=1)[order]
    folds = np.array([xxhash.xxh32_intdigest(str(i), seed) % FOLDS for i in ids[order]])
    sample = Sample.of(features)
    del table, features
    return fit_chain(sample, found, folds, categories)


def chances(chain: Chain) -> Callable[[list[bytes | None]], np.ndarray]:
    """A function from whole texts to probabilities by category, which remembers the words it has weighed."""
    known: dict[bytes, tuple[float, ...] | None] = {}

    def weigh(word: bytes) -> tuple[float, ...] | None:
        features = word_features(word)
        weights = tuple(sum(link.weights.get(f, 0.0) for f in features) for link in chain.links)
        return weights if any(weights) else None

    def score(found: list[bytes | None]) -> np.ndarray:
        sums = np.zeros((len(found), len(chain.links)))
        for i, text in enumerate(found):
            words = set(byte_words(text))
            if len(known) > REMEMBERED:
                known.clear()
            known.update((w, weigh(w)) for w in words.difference(known))
            if hits := list(filter(None, map(known.__getitem__, words))):
                sums[i] = np.sum(hits, axis=0)
        return chain.score(sums)

    return score


def score_documents(docs: DataFrame, chain: Chain) -> DataFrame:
    """Rows (doc_id, <category>_probability ..., <last category>) of all documents, from their whole texts.

    Missing and empty texts have no features and get the models' base rates;
    repeated rows stay repeated.
    """
    names = [f"{c}_probability" for c in chain.categories]
    verdict = chain.categories[-1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = chances(chain)
        for batch in batches:
            found = score(texts(batch))
            columns = [batch.column("doc_id"), *map(pa.array, found.T), pa.array(found[:, -1] >= chain.threshold)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *names, verdict])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id long, {', '.join(f'{n} double' for n in names)}, {verdict} boolean")


def without_positives(docs: DataFrame, chain: Chain) -> DataFrame:
    """The documents that the chain's last category doesn't call positive, with all their columns."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = chances(chain)
        for batch in batches:
            yield batch.filter(pa.array(score(texts(batch))[:, -1] < chain.threshold))

    return docs.mapInArrow(run, docs.schema)


def train_toxicity(docs: DataFrame, labels: DataFrame) -> Chain:
    """A chain of quality and toxicity from `labels` with doc_id, quality (1 is good) and toxic (1 is toxic).

    Quality comes first: broken text is often labelled by how it looks.
    """
    marks = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return train(docs, marks, ("low_quality", "toxic"))
