"""Spelling variants, ranked search and license scans against plain statements on small made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from tagwright.llm import notices, retrieval, spelling

SCHEMA = "doc_id long, text string, word string, n string, term string, score string"


def table(spark, texts, ids=None):
    """Documents with extra columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, "x", "y", "z", "s") for i, t in zip(ids or range(len(texts)), texts)], SCHEMA)


ODD = [None, "", " \n\t", "one", "ONE", "é ß 漢字 😀", "a" * 5000 + " " + "a" * 4999, "word " * 3000]


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


@pytest.mark.parametrize("most", [20_000, 3])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(spelling, "SLICE", most)
    draw = random.Random(4)
    stems = ["".join(draw.choice("abé") for _ in range(draw.randint(6, 9))) for _ in range(60)]
    words = []
    for stem in stems:
        words += [stem] * draw.choice([1, 2, 30, 400])
        for _ in range(4):
            at = draw.randrange(len(stem))
            words += [stem[:at] + draw.choice(["", "a", "b", "aa"]) + stem[at + 1 :]] * draw.choice([1, 2, 3, 40])
    words += ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa"] * 2 + ["kooooob"] * 2 + ["koooobb"] * 25 + ["kooobb"] * 5 + ["koobobb"] * 260
    draw.shuffle(words)
    texts = ODD * 2 + [" ".join(words[i::7]) for i in range(7)] + ["ABaBaBa×2", "ababaab;" * 25]
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").replace("A", "a").replace("B", "b")) if len(w) >= 7)
    n = {w: k for w, k in n.items() if k >= 2}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if n[v] >= 10 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    expected = {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    got = [tuple(r) for r in spelling.spelling_variants(table(spark, texts)).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert any(form.get(v) for v in form.values()) and len(form) > 20


def test_no_words_no_variants(spark):
    assert spelling.spelling_variants(table(spark, ODD[:6])).collect() == []
    assert spelling.spelling_variants(table(spark, [])).collect() == []


def plain_ranking(texts, ids, items, top):
    split = lambda t: re.findall("[^\x00-/:-@\\[-`{-\x7f]+", (t or "").lower())
    docs = [(i, Counter(split(t))) for i, t in zip(ids, texts)]
    docs = [(i, c, sum(c.values())) for i, c in docs if c]
    total, df = sum(n for *_, n in docs), Counter(t for _, c, _ in docs for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c, n in docs:
            m = 50 + 50 * n * len(docs) // total
            weight = lambda t: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(split(text)) if t in c)
            scores += [(-score, i is None, i)] * (score > 0)
        scores.sort(key=lambda x: (x[0], x[1], x[2] or 0))
        out += [(item, rank + 1, i, -s) for rank, (s, _, i) in enumerate(scores[:top])]
    return sorted(out, key=str)


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "BLOCK", 900)
    draw = random.Random(8)
    vocabulary = [f"w{int(draw.paretovariate(0.7))}" for _ in range(3000)]
    texts = ODD + [" ".join(draw.choices(vocabulary, k=draw.randint(1, 90))) for _ in range(400)] + ["w1 w2 w77 W3"] * 70
    ids = [None, *range(len(texts) - 1, 0, -1)]
    ids[-30:-25] = [None] * 5
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(1, 80)))) for i in range(12)]
    items += [(20, None), (21, ""), (22, "no such"), (23, "w77, w77"), (24, "w1 w2 w3"), (None, "w5 漢字 é")]
    rows = spark.createDataFrame(items + items[:3], "item_id long, text string")
    for top in (5, 50):
        got = retrieval.rank_documents(table(spark, texts, ids).repartition(3), rows, top).collect()
        assert sorted(map(tuple, got), key=str) == plain_ranking(texts, ids, items, top)
    assert retrieval.rank_documents(table(spark, []), rows).collect() == []
    assert retrieval.rank_documents(table(spark, texts), rows.limit(0)).collect() == []


def test_licenses_are_found_with_small_mistakes(spark):
    """The mistakes in these notices are made up for the test."""
    texts = ODD + [
        "Released under the MIT License.",
        "x Relased under teh MIT-License, or the MIT\nLicense",
        "Licensed under the Apach License; version 2.0",
        "/* Permission is hereby granted, free of charge, to any\n * person obtaining a copy of this softwarre */",
        "GNU Leser General Public License",
        "permit licenses and emit license fees",
        "A General Public\tLicense general public license",
        "Distributed under the BSD licence",
        "licens " * 2000,
    ]
    got = [r for r in notices.scan_licenses(table(spark, texts)).orderBy("doc_id").collect()][len(ODD) :]
    names = [[(x.label, x.first_word) for x in r.names] for r in got]
    assert names == [[("mit", 3)], [("mit", 4), ("mit", 8)], [], [], [("gpl", 2)], [], [("gpl", 1), ("gpl", 4)], [], []]
    found = [[(x.label, x.first_word, x.last_word, x.errors) for x in r.notices] for r in got]
    assert found[0] == [("mit", 0, 4, 0)]
    assert found[1] == [("mit", 4, 5, 0), ("mit", 8, 9, 0)]
    assert found[2] == [("apache", 0, 7, 1)]
    assert found[3] == [("mit", 0, 15, 1)]
    assert found[4] == [("lgpl", 0, 4, 1)]
    assert found[5] == [] and found[7] == [("bsd", 3, 4, 0)] and found[8] == []
    assert [r.score for r in got[:1]] == [1.0] and got[5].score == 0 and 0.9 < got[2].score < 1
    assert [r.n_words for r in got][:2] == [5, 10]
    assert notices.scan_licenses(table(spark, [])).collect() == []


def test_pieces_leave_one_whole():
    draw = random.Random(2)
    for text, errors in [("released under the mit license", 3), ("mit license", 1), ("abcdefgh", 7)]:
        for _ in range(300):
            changed = list(text)
            for _ in range(errors):
                at = draw.randrange(len(changed) + 1)
                changed[at : at + draw.randint(0, 1)] = draw.choice(["", "#"])
            assert any(piece in "".join(changed) for _, piece in notices.pieces(text, errors))
