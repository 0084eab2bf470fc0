"""Corpus operators against brute-force versions, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marquee.llm import chat_format, decontaminate, host_rules, html_text, raking, simhash_dedup, token_store, toxicity, weighted_tree

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string, _of long"
LONG = " ".join(f"w{i % 900}x{i % 7}" for i in range(6000))
TEXTS = [
    (1, "The cat sat on the mat and looked at the dog by the door, then it slept.", "en", "a"),
    (2, "the cat sat on the mat and looked at the dog by the door, then it slept.", "en", "a"),
    (3, "a b c d e f g a b c d e f g\na b c d e f g\na b c d e f g", "en", "b"),
    (4, None, None, None),
    (5, "", "fr", "b"),
    (6, " \t\n ", "fr", "b"),
    (7, LONG, "de", "a"),
    (8, "é ñ 漢字 😀 | # word", "es", "c"),
    (8, "é ñ 漢字 😀 | # word", "es", "c"),
    (None, "a row without an id", "en", "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # the last two columns clash with names that operators use inside
    return spark.createDataFrame([(i, t, x, s, len(t or ""), "x", 1) for i, t, x, s in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_simhash(text):
    w = [x.decode() for x in (text or "").encode().lower().split()]
    shingles = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] if len(w) >= 3 else [" ".join(w)] * bool(w)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs):
    got = simhash_dedup.near_duplicates(docs).collect()
    assert len(got) == len(TEXTS)
    prints = [(i, brute_simhash(t)) for i, t, *_ in TEXTS]
    assert sorted((str(r.doc_id), r.fingerprint) for r in got) == sorted((str(i), f"{p:016x}") for i, p in prints)
    group = {p: p for _, p in prints}
    for _ in prints:
        for a, b in combinations(group, 2):
            if (a ^ b).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    for r in got:
        ids = [i for i, p in prints if i is not None and group[p] == group[int(r.fingerprint, 16)]]
        assert r.component_id == (min(ids) if ids else None)


def test_ball_hashing_finds_every_pair_within_three_bits(spark):
    rng = np.random.default_rng(3)
    base = [int(x) for x in rng.integers(0, 1 << 63, 40)]
    prints = {b ^ sum(1 << int(i) for i in rng.choice(64, n, replace=False)) for b in base for n in range(5)} | set(base)
    rows = spark.createDataFrame([(simhash_dedup.signed(p),) for p in prints], "fingerprint long")
    linked = {(r.a & (1 << 64) - 1, r.b & (1 << 64) - 1) for r in simhash_dedup.near_links(rows).collect()}
    near = {frozenset(p) for p in combinations(prints, 2) if (p[0] ^ p[1]).bit_count() <= 3}
    assert {frozenset(p) for p in linked} <= near

    def groups(pairs):
        of = {p: p for p in prints}
        for _ in range(8):
            for a, b in map(tuple, pairs):
                of[a] = of[b] = min(of[a], of[b])
        return of

    assert groups(linked) == groups(near)


def test_keep_one_of_each(docs):
    kept = simhash_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(1) == 1 and 2 not in ids and ids.count(8) == 1 and ids.count(4) == 1 and 5 not in ids


def test_host_measures_equal_brute_force(docs, empty):
    got = host_rules.judge(docs).collect()
    expected = Counter()
    for i, t, *_ in TEXTS:
        w, t = words(t), t or ""
        seen = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        repeated = {p for k in range(len(w) - 4) if seen[tuple(w[k : k + 5])] > 1 for p in range(k, k + 5)}
        lines = [x for x in t.split("\n") if words(x)]
        failed = len(w) < 10 or 100 * len(repeated) > 20 * len(w)
        symbols = sum(c in "#*$%&|<>" for c in t)
        expected[(i, len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(repeated), failed)] += 1
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter(tuple(r[n] for n in names) for r in got) == expected
    assert host_rules.judge(empty).count() == 0


def test_hosts_of_failing_documents_lose_all(spark):
    rows = [(h, h == "bad" and i < 95) for h in ("bad", "good", "fair") for i in range(100)] + [("tiny", True)]
    rates = {r.host: r.host_failure_rate for r in host_rules.host_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert rates["bad"] > host_rules.MOST_FAILING > rates["tiny"] > rates["good"]


def test_shards_are_even_gapless_and_grow_by_moves_into_the_new_one(spark, docs, empty):
    many = spark.range(6000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    got = weighted_tree.shard_documents(many).collect()
    slots = {}
    for r in got:
        assert r.grown_shard in (r.shard, 24) and r.size == len(str(r.doc_id)) + 8 and r.text_crc32 == zlib.crc32(str(r.doc_id).encode())
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(slots) == 24 and all(sorted(s) == list(range(len(s))) and 180 < len(s) < 320 for s in slots.values())
    assert 150 < sum(r.grown_shard == 24 for r in got) < 340
    assert weighted_tree.shard_documents(docs).count() == len(TEXTS) and weighted_tree.shard_documents(empty).count() == 0


def test_blocks_number_a_group_without_gaps(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("k"))
    got = weighted_tree.with_slots(rows, "g", ["k"], rows_per_block=50).collect()
    assert sorted((r.g, r.slot) for r in got) == sorted((g, i) for g in range(3) for i in range(334 if g == 0 else 333))


def test_raked_cells_meet_all_targets(spark, docs, empty):
    cells = spark.createDataFrame(
        [("a", "en", "x", 900), ("a", "fr", "x", 50), ("a", "en", "y", 80), ("b", "en", "x", 60), ("b", "en", "y", 30), ("b", "fr", "x", 20), ("b", "fr", "y", 7)],
        "source string, lang string, topic string, tokens long",
    )
    targets = {"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.6, "fr": 0.4}, "topic": {"x": 0.7, "y": 0.3}}
    frames = {d: spark.createDataFrame(list(t.items()), "value string, share double") for d, t in targets.items()}
    got = raking.rake(cells, frames).collect()
    for d, shares in targets.items():
        for value, share in shares.items():
            assert sum(r.weight for r in got if r[d] == value) == pytest.approx(share, abs=1e-3)
    mixed = raking.mix_documents(docs).collect()
    assert len(mixed) == len(TEXTS) and all(0 < r.probability <= 1 for r in mixed)
    assert raking.mix_documents(empty).count() == 0 and raking.sampled_documents(docs).columns == docs.columns


def test_raking_goes_on_until_sparse_cells_meet_their_targets(spark):
    kind = "source string, lang string, tokens long"
    cells = spark.createDataFrame([("a", "en", 1000), ("a", "fr", 1), ("b", "fr", 1000), ("b", "de", 1), ("c", "de", 1000)], kind)
    targets = {"source": {"a": 0.5, "b": 0.3, "c": 0.2}, "lang": {"en": 0.3, "fr": 0.4, "de": 0.3}}
    frames = {d: spark.createDataFrame(list(t.items()), "value string, share double") for d, t in targets.items()}
    got = raking.rake(cells, frames).collect()
    for d, shares in targets.items():
        for value, share in shares.items():
            assert sum(r.weight for r in got if r[d] == value) == pytest.approx(share, rel=1e-5)
    # b has French only and French has b only, but their targets differ
    apart = raking.rake(spark.createDataFrame([("a", "en", 5), ("c", "de", 5), ("b", "fr", 5)], kind), frames).collect()
    assert max(r.missed for r in apart) > 0.1 > 1e-5 > max(r.missed for r in got)


def test_a_scarce_source_leaves_the_rest_of_the_mix_whole(spark):
    rows = [(i, "word " * 20, "en", "ab"[i % 2]) for i in range(1000)] + [(1000, "one text of five words", "en", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = {r.doc_id: r for r in raking.mix_documents(docs).collect()}
    assert sum(r.n_tokens * r.copies for r in mixed.values()) == pytest.approx(20_005, rel=0.02)
    assert mixed[1000].copies > 1 and all(r.sampled == (r.copies > 0) for r in mixed.values())
    got = Counter(r.doc_id for r in raking.sampled_documents(docs).collect())
    assert got == Counter({i: r.copies for i, r in mixed.items() if r.copies})
    half = raking.mix_documents(docs, budget=10_000).agg(F.sum(F.col("n_tokens") * F.col("copies"))).first()[0]
    assert half == pytest.approx(10_000, rel=0.1)


def test_remembered_words_give_the_plain_ids():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        encoder = token_store.Encoder(f.read(), 2)
    rng = np.random.default_rng(11)
    pieces = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u3000", "a", "Word", " straße", " œuvre", "é", "漢", "😀", ".", ",,", "'s", "1", "<|endoftext|>", "<|end"]
    made = ["".join(rng.choice(pieces, rng.integers(0, 12))) for _ in range(5000)] + ["a <|endoftext|> b", "x  <|endoftext|>"]
    for at in range(0, len(made), 500):
        for text, ids in zip(made[at : at + 500], encoder.encode(made[at : at + 500]), strict=True):
            assert np.frombuffer(ids, encoder.type).tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2], text


def test_tokens_read_back_by_key(docs, empty):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    start, expected = 0, Counter()
    for i, t, *_ in sorted(TEXTS, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 2]
        expected[(i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))] += 1
        start += len(ids)
    assert Counter(map(tuple, token_store.stored_tokens(docs, path).collect())) == expected
    assert token_store.stored_tokens(empty, path).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 5000))
    assert sorted(token_store.PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))


def test_leaks_of_edited_items_are_found(spark, docs, empty):
    item = [f"term{i}" for i in range(50)]
    edited = item[:24] + ["other"] + item[25:]
    half = item[:25]
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None), (7, " ".join(item))], "item_id long, text string")
    filler = ["on", "and", "off"] * 9
    rows = [
        (1, " ".join(filler + item + filler)),
        (2, "\n".join(filler + [w.upper() + "!" for w in item])),
        (3, " ".join(filler + edited[:46] + filler)),
        (4, " ".join(item[1:] + filler)),
        (5, " ".join(half + filler)),
        (6, None),
    ]
    held = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(held, items).collect()}
    assert set(got) == {(1, 7), (2, 7), (4, 7)}
    assert got[1, 7].start == 27 and got[1, 7].similarity == 1.0
    assert [r.doc_id for r in decontaminate.without_leaks(held, items).orderBy("doc_id").collect()] == [3, 5, 6]
    assert decontaminate.find_leaks(docs, items).count() == 0 and decontaminate.find_leaks(empty, items.limit(0)).count() == 0


def test_passages_cut_off_at_the_edge_of_a_document_are_found(spark):
    item = [f"term{i}" for i in range(24)]
    filler = ["on", "and", "off"] * 9
    rows = [(1, filler + item[:-1]), (2, item[:-1]), (3, item[4:] + filler), (4, filler + item[:-4]), (5, filler + item[:-5]), (6, item[2:-2])]
    held = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    got = {r.doc_id: r for r in decontaminate.find_leaks(held, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()}
    assert {i: r.similarity for i, r in got.items()} == pytest.approx({1: 0.95, 2: 0.95, 3: 0.8, 4: 0.8, 6: 0.8})
    assert (got[1].start, got[1].n_words, got[3].start, got[3].n_words) == (27, 23, 0, 20)


def test_short_items_are_found_at_every_position(spark):
    items = {n: [f"short{n}x{i}" for i in range(n)] for n in range(4, 10)}
    rows = [(10 * n + lead, " ".join(["on"] * lead + words + ["off"] * 7)) for n, words in items.items() for lead in range(5)]
    held = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.start, r.similarity) for r in decontaminate.find_leaks(held, tests).collect()}
    assert got == {(10 * n + lead, n, lead, 1.0) for n in range(5, 10) for lead in range(5)}


def test_chats_round_trip_and_mask_only_the_assistant(spark):
    # made-up turns that imitate turn marks and escapes
    said = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\s> [\\INST]", "", None, "<<s>> <s", "line\n\nbreak 漢"]
    rows = [(c, t, role, x) for c in (1, 2) for t, (role, x) in enumerate(zip(["user", "assistant", None] * 2, said, strict=True))]
    got = {r.conv_id: r for r in chat_format.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    text = "".join(f"{r or ''}\n{x or ''}\n" for c, _, r, x in rows if c == 1)
    learned = "".join(x or "" for c, _, r, x in rows if c == 1 and r == "assistant")
    assert got[1].turns_sha256 == hashlib.sha256(text.encode()).hexdigest() == got[2].turns_sha256
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (6, len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_layouts_are_told_apart_by_their_fields(spark):
    records = [
        {"messages": [{"role": "human", "content": "hi"}, {"role": "gpt", "content": "ho"}]},
        {"instruction": "add", "input": "1 2", "output": "3"},
        {"instruction": "add", "output": "3"},
        {"prompt": "p", "completion": "c"},
        {"prompt": "p"},
    ]
    kind = "messages array<struct<role:string,content:string>>, instruction string, input string, output string, prompt string, completion string"
    rows = spark.createDataFrame([(json.dumps(r),) for r in records], "r string").select(F.from_json("r", kind).alias("r")).select("r.*")
    got = [(r.layout, [tuple(t) for t in r.turns]) for r in chat_format.canonical_turns(rows).collect()]
    assert got == [
        ("messages", [("user", "hi"), ("assistant", "ho")]),
        ("instruction", [("user", "add"), ("user", "1 2"), ("assistant", "3")]),
        ("instruction", [("user", "add"), ("assistant", "3")]),
        ("completion", [("user", "p"), ("assistant", "c")]),
        (None, []),
    ]


def test_chain_catches_toxic_texts_it_has_not_seen(spark, docs, empty):
    rng = np.random.default_rng(2)
    # made-up insults with changing endings
    rows = [(i, " ".join([*rng.choice([f"plain{k}" for k in range(300)], 60), *([f"vilex{rng.integers(99)}"] * (i % 6 == 0))]), 1, int(i % 6 == 0)) for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    chain = toxicity.train_toxicity(frame.select("doc_id", "text"), frame.where("doc_id < 600").select("doc_id", "quality", "toxic"))
    got = toxicity.score_documents(frame, chain).where("doc_id >= 600").collect()
    assert sum(r.toxic == (r.doc_id % 6 == 0) for r in got) >= 0.98 * len(got)
    assert toxicity.without_positives(docs, chain).count() == len(TEXTS)
    untrained = toxicity.train_toxicity(empty, frame.limit(0).select("doc_id", "quality", "toxic"))
    assert not any(r.toxic for r in toxicity.score_documents(docs, untrained).collect())


def test_page_text_is_the_article_only(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies, yes.</div><article><h1>Title &amp; more</h1><p>One,   two<br>three, and a <a href=x>link</a>.<p>Next &lt;p&gt;.
    <aside>Aside</aside><div id=comments><p>Nice, very nice, really nice article!</p></div></article><form>Sign up</form><footer>&copy;</footer>"""
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "plain text <b")], "page_id long, url string, html string")
    got = {r.page_id: r for r in html_text.extract_pages(rows).collect()}
    assert got[1].text == "Title & more\nOne, two three, and a link.\nNext <p>."
    assert (got[2].text, got[3].text, got[4].text, got[1].n_chars) == ("", "", "plain text", len(got[1].text))


def test_lists_of_links_stay_in_an_article_only():
    links = "<ul><li><a href=1>First source</a><li><a href=2>Second source</a><li><a href=3>Third source</a></ul>"
    text = "<p>A sentence of the article, with commas, and with more words than any of the links around it.</p>"
    listed = "First source\nSecond source\nThird source"
    assert html_text.main_text(f"<body><article>{text}{links}</article></body>").endswith(listed)
    assert "source" not in html_text.main_text(f"<body><div>{links}{text}</div></body>")
