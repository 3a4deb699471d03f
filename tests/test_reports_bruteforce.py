"""Jobs without a SQL statement, checked against brute-force computations."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tagwright.plans import queries, reports
from tagwright.plans.workspace import workspace


def test_approx_distinct_tags_by_month(spark, sf001):
    exact = Counter(r["month"] for r in reports.tag_counts_by_month(spark, sf001).collect())
    est = {r["month"]: r["n_tags_est"] for r in reports.approx_distinct_tags_by_month(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for m, n in exact.items():
        assert est[m] == n if n <= 100 else abs(est[m] - n) <= 0.05 * n


def test_approx_score_quantiles_rank_error(spark, sf001):
    ws = workspace(spark, sf001)
    top = set(ws.top_list())
    scores = {}
    for r in ws.current("tags", "score").where(F.col("score").isNotNull()).collect():
        for t in set((r["tags"] or "").split("|")) if r["tags"] is not None else ():
            if t in top:
                scores.setdefault(t, []).append(r["score"])
    out = reports.approx_score_quantiles_by_tag(spark, sf001).collect()
    assert {r["tag"] for r in out} == set(scores)
    for r in out:
        s = sorted(scores[r["tag"]])
        n = len(s)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(s) if v == r[col]]
            assert positions and min(abs(p - target) for p in positions) <= tol


def test_approx_top_terms_bounds(spark, sf001):
    norm = queries.normalize_text(spark, sf001).collect()
    counts = Counter(t for r in norm for text in (r["title_norm"], r["body_norm"]) for t in text.split(" ") if t)
    total = sum(counts.values())
    out = {r["token"]: r["n_est"] for r in reports.approx_top_terms(spark, sf001).collect()}
    for tok, n in counts.items():
        if n >= 0.001 * total:
            assert tok in out
        if n < 0.0009 * total:
            assert tok not in out
    for tok, est in out.items():
        assert counts[tok] <= est <= counts[tok] + 0.0001 * total


def test_heavy_hitter_summary_bounds_with_few_counters(spark):
    from tagwright.operators.sketches import heavy_hitters

    # Made-up token lists: a few frequent tokens and a long tail, spread over 6 partitions.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        toks = [f"t{int(z)}" for z in rng.zipf(1.6, size=20) if z < 400]
        rows.append((i, toks))
    df = spark.createDataFrame(rows, "id long, tokens array<string>").repartition(6)
    truth = Counter(t for _, toks in rows for t in toks)
    n = sum(truth.values())
    k = 5
    out = {r["token"]: r["n_est"] for r in heavy_hitters(df, "tokens", 0.02, k).collect()}
    for tok, c in truth.items():
        if c >= 0.02 * n + n / (k + 1):
            assert tok in out
    for tok, est in out.items():
        assert truth[tok] <= est <= truth[tok] + n / (k + 1)
