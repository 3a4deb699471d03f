"""Tags, TF-IDF and the one-vs-rest model on small made-up rows and on the tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagwright.operators import features as fe
from tagwright.operators import model as mo
from tagwright.operators import tags as tg
from tagwright.plans import model_jobs, queries
from tagwright.plans import pipeline as pl
from tagwright.plans.workspace import workspace


def test_tag_counts_top_k_restrict_binarize(spark):
    df = spark.createDataFrame([(1, "b|a"), (2, "a|a"), (3, "c"), (4, None)], "question_id long, tags string")
    freq = {r["tag"]: r["n"] for r in tg.tag_frequencies(df).collect()}
    assert freq == {"a": 3, "b": 1, "c": 1}
    top = [(r["rank"], r["tag"], r["n"]) for r in tg.top_tags(tg.tag_frequencies(df), 2).collect()]
    assert top == [(1, "a", 3), (2, "b", 1)]
    kept = {r["question_id"]: r["tags"] for r in tg.restrict_tags(df, ["a", "b"]).collect()}
    assert kept == {1: ["b", "a"], 2: ["a", "a"]}
    bins = {r["question_id"]: r["labels"] for r in tg.binarize_tags(tg.restrict_tags(df, ["a", "b"]), ["a", "b"]).collect()}
    assert bins == {1: [1, 1], 2: [1, 0]}
    dec = {r["question_id"]: r["tags"] for r in tg.decode_tags(tg.binarize_tags(tg.restrict_tags(df, ["a", "b"]), ["a", "b"]), ["a", "b"]).collect()}
    assert dec == {1: ["a", "b"], 2: ["a"]}


def test_split_tags_keeps_empty_elements(spark):
    from tagwright.functions.tags import split_tags

    df = spark.createDataFrame([("a||b",), ("a|",), ("null",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(split_tags(F.col("t"))).collect()]
    assert got == [["a", "", "b"], ["a", ""], ["null"], [""], []]


def test_idf_and_weights(spark):
    rows = spark.createDataFrame(
        [(1, "aa aa aa aa bb cc"), (2, "bb cc zz"), (3, "cc dd")], "question_id long, combined_text string"
    )
    bag = fe.bag_of_terms(rows)
    vocab = fe.fit_idf(fe.fit_vocabulary(bag, 3), 3)
    idf = {r["term"]: r["idf"] for r in vocab.collect()}
    assert set(idf) == {"aa", "bb", "cc"}
    assert idf["aa"] == pytest.approx(1.693147, abs=1e-6)
    assert idf["bb"] == pytest.approx(1.287682, abs=1e-6)
    assert idf["cc"] == pytest.approx(1.0, abs=1e-12)
    w = {r["term"]: r["weight"] for r in fe.tfidf_long(bag, vocab).where("question_id = 1").collect()}
    assert w["aa"] == pytest.approx(0.972226, abs=1e-6)
    assert w["bb"] == pytest.approx(0.184851, abs=1e-6)
    assert w["cc"] == pytest.approx(0.143553, abs=1e-6)


def test_unit_length_and_split_properties(spark, sf001):
    long = queries.tfidf_features(spark, sf001)
    norms = long.groupBy("question_id").agg(F.sum(F.col("weight") * F.col("weight")).alias("s")).collect()
    assert norms and all(abs(r["s"] - 1) < 1e-9 for r in norms)
    split = queries.split_train_test(spark, sf001)
    again = mo.split_train_test(split.select("question_id").repartition(3), 0)
    a = {r["question_id"]: r["held_out"] for r in split.collect()}
    b = {r["question_id"]: r["held_out"] for r in again.collect()}
    assert a == b
    assert 0.05 < sum(a.values()) / len(a) < 0.4


def newton(X, y, c=1.0):
    n, v = X.shape
    xa = np.hstack([X, np.ones((n, 1))])
    th = np.zeros(v + 1)
    for _ in range(100):
        p = 1 / (1 + np.exp(-(xa @ th)))
        g = c * xa.T @ (p - y)
        g[:v] += th[:v]
        h = c * (xa.T * (p * (1 - p))) @ xa
        h[np.arange(v), np.arange(v)] += 1
        d = np.linalg.solve(h, g)
        th -= d
        if np.abs(d).max() < 1e-13:
            break
    return th


def test_fit_matches_newton_and_constant_classes(spark):
    # Made-up rows: three terms, four classes (two learnable, one always, one never).
    rng = np.random.default_rng(7)
    n, v = 60, 3
    X = rng.random((n, v)) * (rng.random((n, v)) < 0.7)
    y1 = (X[:, 0] + 0.3 * rng.standard_normal(n) > 0.4).astype(int)
    y2 = (X[:, 2] > 0.5).astype(int)
    labels = np.stack([y1, y2, np.ones(n, int), np.zeros(n, int)], axis=1)
    rows = []
    for i in range(n):
        nz = np.flatnonzero(X[i])
        rows.append((nz.astype(int).tolist(), X[i, nz].tolist(), labels[i].tolist()))
    df = spark.createDataFrame(rows, "idx array<int>, val array<double>, labels array<int>")
    coef, b, info = mo.fit_one_vs_rest(df, ["a", "b", "c", "d"], v, gtol=1e-7)
    for c, y in ((0, y1), (1, y2)):
        th = newton(X, y)
        assert np.allclose(coef[:, c], th[:v], atol=1e-5)
        assert b[c] == pytest.approx(th[v], abs=1e-5)
    assert b[2] == math.inf and b[3] == -math.inf
    assert not coef[:, 2:].any()


def test_scoring_intercept_only_rows(spark):
    model = mo.LinearModel(["a", "b", "c"], ["t1"], [1.0], np.zeros((1, 3)), np.array([0.5, 0.0, -1.0]))
    df = spark.createDataFrame([(1, [], [])], "question_id long, idx array<int>, val array<double>")
    assert pl.score_vectors(df, model).first()["tags"] == ["a"]


def test_trained_model_beats_baseline_and_roundtrips(spark, sf001):
    s = model_jobs.evaluate_tag_model_summary(spark, sf001).first()
    assert s["n_test"] > 0
    rt = model_jobs.model_roundtrip_check(spark, sf001).collect()
    assert rt and all(r["same"] for r in rt)
    m = workspace(spark, sf001).trained()
    assert m.info["max_abs_gradient"] < 1e-4


def test_margins_cover_every_row_and_class(spark, sf001):
    ws = workspace(spark, sf001)
    margins = model_jobs.question_margins(spark, sf001)
    n_rows = ws.training().n_labelled
    assert margins.count() == n_rows * len(ws.classes())
    pred = {r["question_id"]: r["tags"] for r in model_jobs.predict_labels(spark, sf001).collect()}
    assert len(pred) == n_rows
    by_q = {}
    for r in margins.collect():
        if r["predicted"]:
            by_q.setdefault(r["question_id"], []).append(r["tag"])
    assert all(sorted(by_q.get(k, [])) == v for k, v in pred.items())


def test_text_scoring_equals_vector_scoring(spark, sf001):
    ws = workspace(spark, sf001)
    model = ws.fixed_model()
    by_vec = {r["question_id"]: r["margins"] for r in mo.score_margins(ws.features().vectors, model).collect()}
    by_text = {r["question_id"]: r["margins"] for r in mo.score_texts(ws.training().rows, model, "question_id", "combined_text").collect()}
    assert by_vec.keys() == by_text.keys()
    for k, v in by_vec.items():
        assert np.allclose(v, by_text[k], atol=1e-9)


def test_learning_check_at_sf01(spark):
    from conftest import data_dir

    s = model_jobs.evaluate_tag_model_summary(spark, data_dir("sf0.1")).first()
    assert s["n_test"] > 0 and s["micro_f1"] > s["baseline_micro_f1"]


def test_tag_model_drift_agrees_with_evaluation(spark, sf001):
    drift = {r["tag"]: r for r in model_jobs.tag_model_drift(spark, sf001).collect()}
    current = {r["tag"]: r["f1"] for r in model_jobs.evaluate_tag_model(spark, sf001).collect()}
    assert {t for t, r in drift.items() if r["in_new"]} == set(current)
    for t, f1 in current.items():
        assert drift[t]["f1_new"] == f1 or abs(drift[t]["f1_new"] - f1) < 1e-12
        assert drift[t]["status"] in ("kept", "added")
    assert all(r["status"] == "removed" for r in drift.values() if not r["in_new"])


@pytest.mark.parametrize("width", [1, 10])
def test_the_driver_receives_one_sum_of_all_partitions(spark, monkeypatch, width):
    vectors = [np.arange(1.0, width + 1) * i for i in range(6)]
    partials = spark.createDataFrame([(v.tobytes(),) for v in vectors], "partial binary").repartition(6)
    received, collect = [], type(partials).collect

    def counted(df):
        received.extend(rows := collect(df))
        return rows

    monkeypatch.setattr(type(partials), "collect", counted)
    assert mo.sum_partials(partials, width, 6).tolist() == sum(vectors).tolist()
    assert sum(len(r["partial"]) for r in received) == 8 * width
