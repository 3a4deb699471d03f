"""Quality, duplicates, relevance and repeated passages against brute force on small made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tagwright.llm import chat, minhash, passages, relevance, rules, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, row string, component string"


def words(seed, n, kinds=400):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ba", "ko", "ti", "re", "mu"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


def table(spark, texts):
    """Documents with extra columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, "en", "web", "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t", "one", "ONE", "é ß 漢字 😀", "a" * 5000, "word " * 3000]


def test_simhash_links_equal_brute_force(spark):
    base = words(1, 300)
    near = [base.replace(" ", "  ", 3).upper()] + [" ".join(base.split()[:-i]) for i in range(1, 12)]
    texts = ODD + [base, base] + near + [words(i, 80) for i in range(2, 60)]
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}

    def slow(text):
        w = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
        runs = [" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        h = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = [slow(t) for t in texts]
    assert [got[i].print % 2**64 for i in range(len(texts))] == prints
    part = list(range(len(texts)))
    while True:
        new = [min(part[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
        if new == part:
            break
        part = new
    assert [got[i].component_id for i in range(len(texts))] == part


def test_crowded_blocks_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 7)
    draw = random.Random(3)
    prints = {0}
    while len(prints) < 120:
        prints.add(draw.choice(sorted(prints)) ^ 1 << draw.randrange(40) ^ 1 << draw.randrange(40) ^ 1 << draw.randrange(40))
    rows = [(p, i) for i, p in enumerate(sorted(prints))]
    links = [tuple(r) for r in simhash.near_links(spark.createDataFrame(rows, "print long, id long"), 3).collect()]
    part = {i: i for _, i in rows}
    while any(part[a] != part[b] for a, b in links):
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
    assert set(part.values()) == {0}


def test_masks_leave_one_equal_for_any_few_bits():
    draw = random.Random(5)
    for n in (10, 10**6, 10**9):
        masks = simhash._block_masks(n, 4)
        for _ in range(300):
            changed = sum(1 << b for b in draw.sample(range(64), 4))
            assert any(not changed & m % 2**64 for m in masks)


def test_repeated_passages_equal_brute_force(spark):
    passage, other = words(7, 150), words(8, 300)
    texts = ODD + [
        words(9, 90) + passage + words(10, 50), words(11, 70) + passage[100:], passage[:600] + "!" + passage[600:],
        other, other, other[:900] + words(12, 40), "ab" * 900, words(13, 60) + "é" * 300 + words(14, 60), "é" * 250,
    ]
    texts += [words(100 + i, 30) + passage[i * 9 :][:420] + words(200 + i, 30) for i in range(12)]
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 400] for t in data for i in range(len(t) - 399))
    got = {r.doc_id: r for r in passages.remove_repeats(table(spark, texts)).collect()}
    for i, t in enumerate(data):
        gone = bytearray(len(t))
        for at in range(len(t) - 399):
            if seen[t[at : at + 400]] > 1:
                gone[at : at + 400] = b"\1" * 400
        runs = sum(1 for j, x in enumerate(gone) if x and not (j and gone[j - 1]))
        assert (bytes(got[i].kept), got[i].n_spans, got[i].n_bytes) == (bytes(b for b, x in zip(t, gone) if not x), runs, len(t))


def test_rule_counts_equal_plain_statement(spark):
    texts = ODD + [words(20, 120), "x y z x y z q", "a b a b a b", "# $ one|two\n# $ one|two\n\n\n last", words(21, 60) + "\n" + words(21, 60)]
    got = {r.doc_id: r for r in rules.quality_by_rules(table(spark, texts)).collect()}
    for i, text in enumerate(t or "" for t in texts):
        w = [x for x in text.translate({c: " " for c in range(9, 14)}).split(" ") if x]
        runs = Counter(zip(w, w[1:], w[2:]))
        repeated = {j + k for j in range(len(w) - 2) if runs[tuple(w[j : j + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
        counts = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w)) and not (r.base_failed and r.kept)


def test_rules_learn_to_reject_what_several_of_them_blame(spark):
    good = [". ".join(words(i * 50 + j, 9).capitalize() for j in range(12)) + "." for i in range(60)]
    bad = [t.upper().replace(" ", "!! ") for t in good[:8]] + [t.replace(" ", "### ") for t in good[8:16]]
    kept = {r.doc_id: r.kept for r in rules.quality_by_rules(table(spark, good + bad)).collect()}
    assert all(kept[i] for i in range(60)) and not any(kept[60 + i] for i in range(16))


def test_relevance_ranks_held_out_target_text_first(spark):
    def topic(seed, other):
        draw = random.Random(seed)
        return " ".join(draw.choice("red green blue pink".split() if draw.random() > other else "one two six ten".split()) for _ in range(60))

    texts = [topic(i, 0.2) for i in range(40)] + [topic(100 + i, 0.8) for i in range(60)] + ODD
    got = relevance.score_relevance(table(spark, texts), spark.range(30).toDF("doc_id")).collect()
    score = {r.doc_id: r.difference for r in got}
    assert max(score[i] for i in range(30, 40)) < min(score[i] for i in range(40, 100))
    assert score[100] is None and len(got) == len(texts)


@pytest.mark.parametrize("common, group", [(8, 2_000_000), (8, 300), (1000, 300)])
def test_relevance_equals_brute_force(spark, monkeypatch, common, group):
    monkeypatch.setattr(relevance, "GROUP", group)
    texts = ODD + [words(i, 40, 50) for i in range(30)] + [None]
    docs = table(spark, texts).union(table(spark, texts).where("doc_id in (1, 10)"))
    got = {r.doc_id: r for r in relevance.score_relevance(docs, spark.range(5, 20).toDF("doc_id"), common).collect()}
    every = [(i, (t or "").split()) for i, t in enumerate(texts)] + [(i, (texts[i] or "").split()) for i in (1, 10)]
    different = len({w for _, t in every for w in t})
    size = [sum(len(t) for i, t in every if i in chosen) for chosen in (range(5, 20), range(len(texts)))]

    def model(chosen, scale):
        pairs = Counter(p for i, t in every if i in chosen for p in zip([None, *t], t))
        before, word = Counter(), Counter()
        for (a, b), n in pairs.items():
            before[a] += n * scale
            word[b] += n * scale

        def loss(a, b):
            share = (word[b] + 1) / (sum(word.values()) + different)
            return -np.log((scale * pairs[a, b] + relevance.PRIOR * share) / (before[a] + relevance.PRIOR))

        return lambda t: np.mean([loss(a, b) for a, b in zip([None, *t], t)])

    own, general = model(range(5, 20), 1.0), model(range(len(texts)), size[0] / size[1])
    assert set(got) == set(range(len(texts)))
    for i, text in enumerate(texts):
        t = (text or "").split()
        assert got[i].n_words == len(t) * (2 if i in (1, 10) else 1)
        if t:
            assert got[i].target_loss == pytest.approx(own(t), rel=1e-4) and got[i].corpus_loss == pytest.approx(general(t), rel=1e-4)
        else:
            assert got[i].target_loss is None and got[i].difference is None


def test_a_text_has_one_row_of_losses_however_many_groups_its_words_are_in(spark):
    texts = [words(i, 40, 50) for i in range(30)]
    docs = table(spark, texts).withColumn("is_target", F.col("doc_id") < 9).coalesce(1)
    flat = [np.zeros(81, np.float32)] * 2
    pairs = relevance.deal_pairs(docs, [f"none{i}" for i in range(7)], flat, 8, 64)
    assert pairs.select("group").distinct().count() > 30
    losses = relevance.add_losses(pairs, [np.full(9, 0.1)] * 2, [1.0, 1.0], [100.0, 100.0]).collect()
    assert sorted((r.doc_id, r.n_words) for r in losses) == [(i, 40) for i in range(30)]


def test_fingerprints_estimate_jaccard(spark):
    base = words(30, 600).split()
    texts = ODD + [" ".join(base), " ".join(base), " ".join(base[:450] + words(31, 150).split()), words(32, 600)]
    prints = {r.doc_id: r.f for r in table(spark, texts).select("doc_id", minhash.fingerprints("text").alias("f")).collect()}
    assert prints[0] == prints[1] == prints[2] and prints[8] == prints[9] and len(prints[8]) == minhash.BINS

    def jaccard(a, b):
        a, b = ({tuple(x[i : i + 5]) for i in range(len(x) - 4)} for x in (texts[a].split(), texts[b].split()))
        return len(a & b) / len(a | b)

    pairs = [(8, 9), (8, 10), (8, 11)]
    rows = spark.createDataFrame([(prints[a], prints[b]) for a, b in pairs] + [(None, prints[8])], "a string, b string")
    got = [r[0] for r in rows.coalesce(1).select(minhash.likeness(rows.a, rows.b)).collect()]
    assert got[3] is None and all(abs(g - jaccard(*p)) < 0.12 for g, p in zip(got, pairs))


@pytest.mark.parametrize("extra", [[], [(9, 0, "user", "hello"), (9, 0, "user", "hello")]])
def test_only_longest_logs_remain(spark, extra):
    # Invented chat turns.
    turns = [(1, "user", "hello"), (2, "assistant", "hi"), (3, "user", None), (4, None, "bye <|im_end|> now")]
    logs = {1: 2, 2: 4, 3: 4, 4: 1, 5: 3}
    rows = [(c, t, r, x) for c, n in logs.items() for t, r, x in turns[:n]]
    rows += [(6, 1, "user", "hello"), (6, 2, "user", "hi"), (None, 1, "user", "lost"), (7, 10, "user", "hello"), (7, 20, "assistant", "hi")]
    docs = spark.createDataFrame(rows + extra, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as n_turns", "2 as said")
    got = {r.conv_id: r for r in chat.format_conversations(docs).collect()}
    assert {c: (r.n_turns, r.n_logs) for c, r in got.items()} == {2: (4, 2), 6: (2, 1)}
    assert got[2].text.count("<|im_start|>") == 4 and got[2].text.count("<|im_end|>") == 4
    assert got[2].text.startswith("<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n<|im_start|>user\n<|im_end|>")


def test_equal_words_are_packed_side_by_side(spark):
    """Of a made-up text, so that they take little room once compressed."""
    docs = spark.createDataFrame([(1, "oak elm ash oak elm fir oak", True), (2, "elm oak", False)], "doc_id long, text string, is_target boolean")
    packed = relevance.deal_pairs(docs.coalesce(1), [], [np.zeros(4)] * 2, 1, 1).where("words != x''").collect()
    words = [np.frombuffer(r["words"], np.int64) for r in packed]
    assert sum(map(len, words)) == 9 and all((np.diff(w) >= 0).all() for w in words)
