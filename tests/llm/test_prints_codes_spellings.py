"""Phrase fingerprints, vector codes and spelling groups against brute-force versions, on made-up rows."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import phrase_prints, spelling_groups, vector_codes

RNG = np.random.default_rng(7)
WORDS = ["".join(chr(97 + int(c)) for c in RNG.integers(0, 26, n)) for n in RNG.integers(2, 9, 400)]


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def test_equal_passages_are_parsed_alike_at_any_offset():
    passage = prose(400, 1).encode()
    parses = [phrase_prints.parsed([before.encode() + passage + b" the end"]) for before in ("", "x", "a few words before ", prose(50, 2))]
    for level, least in ((1, 0.98), (2, 0.95), (3, 0.9)):
        names = [set(p[level].tolist()) for p in parses]
        for other in names[1:]:
            assert len(names[0] & other) >= least * len(names[0])


def test_prints_dont_depend_on_other_texts():
    several = [t.encode() for t in ("a", "aa", "ab", "aaaaaaaaaaaaaaaa", "é漢😀", "\x00\x00\x01", " ", prose(2000, 3), "ab" * 500)]
    together = phrase_prints.text_prints(several)
    assert together == [phrase_prints.text_prints([t])[0] for t in several]
    assert len(set(together)) == len(several)


def test_likeness_follows_the_shared_share(spark):
    a, b = prose(3000, 4), prose(3000, 5)
    half = len(a) // 2
    rows = [(0, a, a), (1, a, a[:half] + b[:half]), (2, a, b), (3, None, ""), (4, "", a), (5, "one", "one")]
    made = spark.createDataFrame(rows, "doc_id long, x string, y string")
    prints = made.select("doc_id", phrase_prints.phrase_print("x").alias("x"), phrase_prints.phrase_print("y").alias("y"))
    near = {r.doc_id: r.near for r in prints.select("doc_id", phrase_prints.likeness("x", "y").alias("near")).collect()}
    assert near[0] == near[3] == near[5] == 1 and near[4] == 0
    assert 0.35 < near[1] < 0.65 and near[2] < 0.05
    assert prints.limit(0).count() == 0


def brute_codes(rows, parts, entries, rounds):
    kept = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: r[0])
    v = np.floor(np.array([r[1] for r in kept], np.float64) * 256).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(v, parts, axis=1):
        book = part[:entries].copy()
        for step in range(rounds + 1):
            away = ((part[:, None] - book) ** 2).sum(axis=2)
            nearest = away.argmin(axis=1)
            if step < rounds:
                for e in set(nearest.tolist()):
                    book[e] = part[nearest == e].sum(axis=0) // (nearest == e).sum()
        codes.append(nearest)
        errors = errors + away.min(axis=1)
        books.append(book)
    of_label = Counter()
    for r, e in zip(kept, errors, strict=True):
        of_label[r[2]] += int(e)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.reshape(-1)).encode()).hexdigest()
    code = ["".join(f"{c[i]:02x}" for c in codes) for i in range(len(kept))]
    return [(r[0], c, int(e), of_label[r[2]], digest) for r, c, e in zip(kept, code, errors, strict=True)]


@pytest.mark.parametrize("entries", [64, 5, 1])
def test_vector_codes_equal_comparing_all(spark, entries):
    centres = RNG.normal(size=(20, 8))
    vectors = (centres[RNG.integers(0, 20, 900)] + RNG.normal(size=(900, 8)) / 20).astype(np.float32).tolist()
    # repeated vectors, among them some that start the codebooks
    vectors[1], vectors[300:600] = vectors[0], [vectors[5]] * 300
    rows = [(i, v, i % 3 or None) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [None] + [0.0] * 7, 1), (902, [float("nan")] * 8, 2), (903, [float("inf")] * 8, 2), (904, vectors[0], None)]
    made = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("code", F.lit("x"))
    got = [tuple(r) for r in vector_codes.compress(made.repartition(3), parts=4, entries=entries).collect()]
    assert sorted(got) == sorted(brute_codes(rows, 4, entries, 2))


def test_vector_codes_of_odd_tables(spark):
    made = spark.createDataFrame([(1, [1.0, 2.0], None), (2, [1.0], None), (None, [3.0, 2.0], 1)], "vec_id long, embedding array<double>, label int")
    assert {r.vec_id for r in vector_codes.compress(made, parts=2).collect()} == {1, None}
    assert vector_codes.compress(made.limit(0), parts=2).collect() == []
    with pytest.raises(ValueError):
        vector_codes.compress(made, parts=3)


def test_trees_settle_most_clustered_vectors_at_once():
    points = np.floor(np.repeat(RNG.integers(-500, 500, (30, 4)), 200, axis=0) + RNG.normal(size=(6000, 4)) * 3)
    tree = vector_codes.CoverTree.build(points)
    assert sorted(tree.order.tolist()) == list(range(6000))
    begin, end, _, place, _ = tree.assign(points, points[::200])
    assert len(place) + (end - begin).sum() == 6000 and len(place) < 600


def brute_spellings(texts, min_chars, min_count, times):
    n = Counter(r.decode() for t in texts for r in spelling_groups.letter_runs((t or "").encode()))
    n = {w: c for w, c in n.items() if len(w) >= min_chars and c >= min_count}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    links = {w: set() for w in n}
    for a, b in combinations(n, 2):
        if near(a, b):
            links[a].add(b)
            links[b].add(a)
    best = {w: min(links[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b and n[b] >= times * n[w] else None for w, b in best.items()}
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(links[w]), n.get(form[w])))
    return out


def test_spelling_groups_equal_all_pairs(spark, monkeypatch):
    # short lists, so that grams grow
    monkeypatch.setattr(spelling_groups, "WORDS_PER_GRAM", 8)
    base = ["banana", "bananas", "bananana", "aaaaaa", "aaaaaaa", "abababab", "straße", "éclairs", "international", "x" * 400, *WORDS[:40]]
    texts = [None, "", "1 2 3 漢字", "Banana×banana÷BANANA"]
    for w in base:
        texts.append(f"{w} " * 40)
        for i in range(0, min(len(w), 12)):
            texts += [f"{w[:i]}{w[i + 1 :]} " * 6, f"{w[:i]}q{w[i:]}, " * 7, f"{w[:i]}z{w[i + 1 :]}\n" * 2]
    texts += ["bananq " * 200, "bananqr " * 3000]
    made = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = {tuple(r) for r in spelling_groups.group_spellings(made, 6, 2).collect()}
    assert got == brute_spellings(texts, 6, 2, 5)
    assert spelling_groups.group_spellings(made.limit(0)).collect() == []


def test_letter_runs():
    assert spelling_groups.letter_runs("ÀB-cé’d ×ğe\x85F".encode()) == ["Àb".encode(), "cé".encode(), b"d", "×".encode(), b"e", b"f"]
