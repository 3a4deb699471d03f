"""Reports on vocabulary, duplicates and predicted tags against plain-Python statements."""

import dataclasses
import os
import re
import shutil
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from tagwright.plans import model_jobs, queries
from tagwright.plans.workspace import Workspace, workspace


def terms(text):
    return re.findall(r"\S\S+", text.lower())


def vocabulary(rows):
    """Terms of combined texts by falling count, then by name, with their ranks."""
    counts = Counter(t for r in rows for t in terms(r["combined_text"]))
    return {t: i for i, t in enumerate(sorted(counts, key=lambda t: (-counts[t], t))[:1000], 1)}


def test_vocabulary_coverage_equals_plain_counts(spark, sf0001):
    rows = queries.combine_text(spark, sf0001).collect()
    known = vocabulary(rows)
    got = {r["question_id"]: tuple(r)[1:] for r in queries.vocabulary_coverage(spark, sf0001).collect()}
    assert len(got) == len(rows) > 0
    for r in rows:
        own = terms(r["combined_text"])
        hits = [t for t in own if t in known]
        assert got[r["question_id"]] == (len(own), len(hits), len(set(hits)), len(hits) / len(own) if own else None)


def test_top_terms_per_tag_equal_plain_counts(spark, sf0001):
    rows = queries.combine_text(spark, sf0001).collect()
    known = vocabulary(rows)
    counts = defaultdict(Counter)
    for r in rows:
        for tag in set(r["tags"]):
            counts[tag].update(t for t in terms(r["combined_text"]) if t in known)
    want = {
        (tag, rank): (term, own[term])
        for tag, own in counts.items()
        for rank, term in enumerate(sorted(own, key=lambda t: (-own[t], t))[:10], 1)
    }
    got = {(r["tag"], r["rank"]): (r["term"], r["n"]) for r in queries.top_terms_per_tag(spark, sf0001).collect()}
    assert got == want


def test_vocabulary_drift_compares_two_dates(spark, sf0001):
    new = vocabulary(queries.combine_text(spark, sf0001).collect())
    spark.conf.set("spark.tagwright.as_of", "2023-07-31")
    try:
        old = vocabulary(queries.combine_text(spark, sf0001).collect())
    finally:
        spark.conf.unset("spark.tagwright.as_of")
    status = {(True, True): "kept", (True, False): "left", (False, True): "entered"}
    want = {t: (old.get(t), new.get(t), status[t in old, t in new]) for t in old.keys() | new.keys()}
    got = {r["term"]: tuple(r)[1:] for r in queries.vocabulary_drift(spark, sf0001).collect()}
    assert got == want and old != new


def test_exact_duplicates_include_planted_copies(spark, tmp_path):
    # The copies are made up for the test: the same questions under new ids, with other punctuation in the title.
    source = data_dir("sf0.001")
    for name in ("stop_words", "verb_lemmas", "verb_exceptions"):
        shutil.copyfile(os.path.join(source, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    posts = pq.read_table(os.path.join(source, "question_posts.parquet"))
    often, once = sorted(r["question_id"] for r in queries.extract_question_snapshot(spark, source).select("question_id").collect())[:2]
    copies = []
    for question, times in ((often, 40), (once, 1)):
        own = [r for r in posts.to_pylist() if r["question_id"] == question]
        copies += [{**r, "question_id": question + 10**9 * i, "title": r["title"] and r["title"] + " ?!"} for i in range(1, times + 1) for r in own]
    pq.write_table(pa.concat_tables([posts, pa.Table.from_pylist(copies, posts.schema)]), tmp_path / "question_posts.parquet")

    groups = defaultdict(list)
    for r in queries.normalize_text(spark, str(tmp_path)).collect():
        groups[r["title_norm"] + " " + r["body_norm"]].append(r["question_id"])
    want = {q: (min(g), len(g)) for g in groups.values() if len(g) > 1 for q in g}
    got = {r["question_id"]: (r["group_id"], r["group_size"]) for r in queries.exact_duplicate_questions(spark, str(tmp_path)).collect()}
    assert got == want
    assert got[often + 40 * 10**9] == (often, 41) and got[once] == (once, 2)


def margins(model, text):
    """Margins of a text by the plain formula: term counts times idf, scaled to unit length, times the weights."""
    place = {t: i for i, t in enumerate(model.terms)}
    x = np.zeros(len(place))
    for term in terms(text):
        if term in place:
            x[place[term]] += model.idf[place[term]]
    return x / (np.linalg.norm(x) or 1) @ np.asarray(model.coef) + np.asarray(model.intercept)


@pytest.fixture
def model(spark, sf001, monkeypatch):
    """The trained model with larger intercepts, since so few questions train one that hardly ever predicts a tag."""
    trained = workspace(spark, sf001).trained()
    bold = dataclasses.replace(trained, intercept=np.asarray(trained.intercept) + 4)
    monkeypatch.setattr(Workspace, "trained", lambda self, c_value=None: bold)
    return bold


def test_missing_tags_are_predicted_but_not_given(spark, sf001, model):
    got = {(r["question_id"], r["tag"]): r["margin"] for r in model_jobs.suggest_missing_tags(spark, sf001).collect()}
    sure = {}
    for r in queries.combine_text(spark, sf001).collect():
        for tag, margin in zip(model.classes, margins(model, r["combined_text"])):
            if margin > 1e-4 and tag not in r["tags"]:
                sure[r["question_id"], tag] = margin
    assert sure and sure.keys() <= got.keys()
    assert all(got[k] == pytest.approx(sure.get(k, 0), abs=1e-4) for k in got)


def test_untagged_questions_get_their_tags(spark, sf001, model):
    labelled = {r["question_id"] for r in queries.restrict_tags(spark, sf001).collect()}
    texts = {r["question_id"]: r["title_norm"] + " " + r["body_norm"] for r in queries.normalize_text(spark, sf001).collect()}
    got = {r["question_id"]: r["tags"] for r in model_jobs.tag_untagged_questions(spark, sf001).collect()}
    assert got.keys() == texts.keys() - labelled and any(got.values())
    for question, tags in got.items():
        own = margins(model, texts[question])
        clear = [t for t, m in zip(model.classes, own) if m > 1e-4]
        close = {t for t, m in zip(model.classes, own) if abs(m) <= 1e-4}
        assert [t for t in tags if t not in close] == clear


def test_weaker_regularisation_gives_larger_weights(spark, sf001):
    low, usual, high = model_jobs.tune_regularization(spark, sf001).orderBy("c").collect()
    summary = model_jobs.evaluate_tag_model_summary(spark, sf001).first()
    assert (low["c"], usual["c"], high["c"]) == (0.1, 1.0, 10.0)
    assert (usual["micro_f1"], usual["macro_f1"]) == (summary["micro_f1"], summary["macro_f1"])
    assert 0 < low["mean_coef_norm"] < usual["mean_coef_norm"] < high["mean_coef_norm"]
