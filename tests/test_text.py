"""Text functions: hand-worked cases and whole-table checks against plain Python."""

import pytest
from pyspark.sql import functions as F

import reference_text as ref
from tagwright.functions import text as tx
from tagwright.plans import queries as q
from tagwright.plans.workspace import workspace


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_html_to_text_cases(spark):
    assert one(spark, tx.html_to_text, "<p>a</p><p>b</p>") == "ab"
    assert one(spark, tx.html_to_text, "<code>x &lt;b&gt; &amp;lt;</code>") == "x <b> &lt;"
    assert one(spark, tx.html_to_text, '<script>var t="</p>";</script><!-- c -->x') == "x"
    assert one(spark, tx.html_to_text, "List<String> of &amp things") == "List of & things"
    assert one(spark, tx.html_to_text, "<STYLE>p{}</STYLE>a<br/>b\r\n") == "ab\r\n"
    assert one(spark, tx.html_to_text, None) is None


def test_delete_punctuation_cases(spark):
    assert one(spark, tx.delete_punctuation, "C# c++ node.js utf-8 don't a_b") == "C c nodejs utf-8 dont ab"
    assert one(spark, tx.delete_punctuation, "«x» – y") == "«x» – y"


def test_lower_trim_cases(spark):
    assert one(spark, tx.lower_trim, " \tAB\n ") == "\tab\n"
    assert one(spark, tx.lower_trim, "İ ΟΔΟΣ") == "İ ΟΔΟΣ".lower()


def test_tokenize_cases(spark):
    assert one(spark, lambda c: tx.tokenize_clean(c), "a--b c—d e(f)g $5 x\ty") == [
        "a", "--", "b", "c", "—", "d", "e(", "f)", "g", "$", "5", "x", "&#9;", "y"
    ]
    assert one(spark, lambda c: tx.tokenize_clean(c), "") == []
    assert one(spark, lambda c: tx.tokenize_clean(c), "a b　c") == ["a", "b", "c"]


def test_tokenize_raw_cases(spark):
    toks = one(spark, lambda c: tx.tokenize_raw(c), "first. then a--b, done.")
    assert toks == ["first.", "then", "a", "--", "b", ",", "done", "."]


def test_drop_punct_tokens_cases(spark):
    toks = spark.createDataFrame([([".net", "c#", "-x", "?", "__init__", "&#9;", "--"],)], "t array<string>")
    assert toks.select(tx.drop_punct_tokens(F.col("t"))).first()[0] == ["c#", "-x", "--"]


def test_lemmatize_and_stop_words_cases(spark):
    verbs = ["be", "run", "use", "try", "see", "saw", "list"]
    exc = {"was": ["be"], "running": ["run"], "saw": ["see"]}
    df = spark.createDataFrame([("was running using tries saw pandas".split(),)], "t array<string>")
    got = df.select(tx.lemmatize_tokens("t", verbs, exc)).first()[0]
    assert got == ["be", "run", "use", "try", "saw", "pandas"]
    df = spark.createDataFrame([("the list would list re".split(),)], "t array<string>")
    assert df.select(tx.remove_stop_words("t", ["the", "re"])).first()[0] == ["list", "would", "list"]


def test_lemmatize_repeated_rules(spark):
    # Invented words: "fooss" needs two rounds of the s rule to reach "foo".
    verbs = ["foo", "make"]
    words = ["fooss", "making", "foo", "sss", "s", ""]
    df = spark.createDataFrame([(words,)], "t array<string>")
    got = df.select(tx.lemmatize_tokens("t", verbs, {})).first()[0]
    assert got == [ref.lemma(w, set(verbs), {}) for w in words] == ["foo", "make", "foo", "sss", "s", ""]


@pytest.fixture(scope="module")
def lexicon(spark, sf001):
    return workspace(spark, sf001).lexicon()


def test_html_to_text_matches_python(spark, sf001):
    rows = q.html_to_text(spark, sf001).collect()
    cur = {r["question_id"]: r for r in workspace(spark, sf001).current().collect()}
    bad = [r["question_id"] for r in rows if r["body_text"] != ref.html_text(cur[r["question_id"]]["body"])]
    bad += [r["question_id"] for r in rows if r["title_text"] != ref.html_text(cur[r["question_id"]]["title"])]
    assert not bad, bad[:5]


def test_html_to_text_pages_matches_python(spark, sf001):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    out = q.html_to_text_pages(spark, sf001).collect()
    assert len(out) == len(pages)
    assert all(r["text"] == ref.html_text(pages[r["page_id"]]) for r in out)


def test_normalize_text_matches_python(spark, sf001, lexicon):
    snap = {r["question_id"]: r for r in workspace(spark, sf001).snapshot().collect()}
    verbs, exc, stop = set(lexicon.verbs), lexicon.exceptions, set(lexicon.stop_words)
    out = q.normalize_text(spark, sf001).collect()
    assert len(out) == len(snap)
    for r in out:
        s = snap[r["question_id"]]
        assert r["body_norm"] == ref.normalize(s["body"] or "", verbs, exc, stop), r["question_id"]
        title = s["title"] if s["title"] is not None else "nan"
        assert r["title_norm"] == ref.normalize(title, verbs, exc, stop), r["question_id"]
        for v in (r["body_norm"], r["title_norm"]):
            assert "  " not in v and "\t" not in v and "\n" not in v and v == v.strip(" ")


def test_snapshot_cleaning_matches_python(spark, sf001):
    from tagwright.plans import pipeline as pl

    raw = {r["question_id"]: r for r in pl.passing_current_rows(pl.scan_questions(spark, sf001)).collect()}
    snap = workspace(spark, sf001).snapshot().collect()
    assert len(snap) == len(raw)
    for r in snap:
        src = raw[r["question_id"]]
        assert r["body"] == ref.clean(src["body"] or "")
        assert r["title"] == ref.clean(src["title"])
