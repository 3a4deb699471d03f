"""Models, snapshots and requests followed over several refreshes, on small made-up rows."""

import datetime as dt
import math
import os
import random
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tagwright.operators.model import LinearModel, predicted_tags
from tagwright.plans import drafts, history, thresholds
from tagwright.plans.pipeline import lexicon
from tagwright.sources import bundle
from tagwright.sources.schemas import QUESTION_POSTS
from tagwright.streaming import jobs

UTC = dt.timezone.utc
SETTINGS = {"as_of": dt.date(2024, 1, 31), "days": 600, "k": 2, "max_features": 2, "c": 1.0, "n_snapshot": 1,
            "n_labelled": 1, "n_train": 1, "n_test": 0, "n_classes": 2, "n_terms": 2}


def question(i, created, active=None, score=9, answers=1, title="t", body="b", tags="a|b"):
    day = lambda s: dt.datetime.fromisoformat(s).replace(tzinfo=UTC)
    return (i, title, body, tags, answers, score, 1, day(created), day(active or created), None)


def test_snapshot_changes_have_their_reasons(spark, tmp_path):
    kept = [question(i, "2023-05-01") for i in range(5)]
    rows = kept + kept[:2] + [
        question(10, "2024-01-05"),  # asked since
        question(11, "2023-05-01", score=1), question(11, "2023-05-01", "2024-01-02"),  # voted up since
        question(12, "2022-05-20"),  # too old by now
        question(13, "2023-05-01"), question(13, "2023-05-01", "2024-01-02", score=2),  # voted down since
        question(14, "2023-05-01", title=None), question(14, "2023-05-01", "2024-01-02", title="", score=10),
        question(15, "2023-05-01", title=None), question(15, "2023-05-01", "2024-01-02", title=None),  # nothing that counts
        question(16, "2024-01-30", "2024-02-01"),  # not in the export yet
        question(17, "2022-05-20"), question(17, "2022-05-20", "2024-01-02", score=0),  # too old and voted down
    ]
    spark.createDataFrame(rows, QUESTION_POSTS).write.parquet(str(tmp_path / "question_posts.parquet"))
    got = {r.question_id: tuple(r)[1:] for r in history.snapshot_changes(spark, str(tmp_path)).collect()}
    assert got == {
        10: ("added", "new_question", None), 11: ("added", "now_qualifies", None), 12: ("removed", "aged_out", None),
        13: ("removed", "no_longer_qualifies", None), 14: ("changed", None, ["score", "title"]), 17: ("removed", "aged_out", None),
    }


def test_snapshot_sizes_add_up(spark, sf001):
    questions = history.pl.scan_questions(spark, sf001)
    sizes = []
    for day in (dt.date(2023, 12, 31), dt.date(2024, 1, 31)):
        rows = history.as_it_stood(questions, day + dt.timedelta(days=1))
        sizes.append(history.pl.passing_current_rows(rows, history.pl.Params(as_of=day)).count())
    changes = history.snapshot_changes(spark, sf001).groupBy("status").count().collect()
    n = {r["status"]: r["count"] for r in changes}
    assert sizes[0] + n["added"] - n["removed"] == sizes[1] and n["added"] > 0 and n["removed"] > 0


def test_backtest_ignores_what_happened_later(spark, tmp_path):
    cut = dt.date(2023, 7, 1)
    source = data_dir("sf0.001")
    results = []
    for name in ("given", "changed"):
        folder = tmp_path / name
        folder.mkdir()
        for table in ("stop_words", "verb_lemmas", "verb_exceptions"):
            shutil.copyfile(os.path.join(source, f"{table}.parquet"), folder / f"{table}.parquet")
        posts = spark.read.parquet(os.path.join(source, "question_posts.parquet"))
        if name == "changed":  # later versions of old questions lose all that the model could learn from
            later = (F.col("creation_date") < F.lit(cut)) & (F.col("last_activity_date") >= F.lit(cut))
            posts = posts.withColumns({c: F.when(~later, F.col(c)) for c in ("title", "body", "tags", "score")})
        posts.write.parquet(str(folder / "question_posts.parquet"))
        results.append([tuple(r) for r in history.backtest_tag_model(spark, str(folder), (cut, dt.date(2020, 1, 1)), 2).collect()])
    given, changed = results
    assert given == changed and given[0][2] > 0 and [r[:2] for r in given] == [(d, a) for d in (cut, dt.date(2020, 1, 1)) for a in (1, 2)]
    assert given[2][2:] == (0, 0, 0, None, None)
    newest = {}
    for r in posts.collect():
        if r.question_id not in newest or r.last_activity_date > newest[r.question_id].last_activity_date:
            newest[r.question_id] = r
    good = [r for r in newest.values() if (r.answer_count or 0) > 0 and (r.score or 0) > 3]
    assert [r[3] for r in given[:2]] == [sum(r.creation_date.strftime("%Y-%m") == m for r in good) for m in ("2023-07", "2023-08")]


def test_thresholds_equal_trying_every_margin(spark):
    draw = random.Random(6)
    cells = [(t, draw.choice([-2.5, -1.0, 0.0, 0.5, 1.5, draw.random()]), int(draw.random() < 0.3)) for t in "abcd" for _ in range(90)]
    cells += [("inf", x, g) for x, g in [(math.inf, 1), (math.inf, 0), (-math.inf, 1), (0.0, 0)]] + [("none", 1.0, 0), ("never", -math.inf, 1)]
    df = spark.createDataFrame(cells, "tag string, margin double, given long").repartition(5)
    got = {r.tag: tuple(r)[1:] for r in thresholds.best_thresholds(df).collect()}
    for tag in {c[0] for c in cells}:
        own = [(m, g) for t, m, g in cells if t == tag]
        n = sum(g for _, g in own)
        tried = [(2 * sum(g for m, g in own if m >= x) / (sum(m >= x for m, _ in own) + n), x) for x, _ in own]
        best = max(tried)
        assert got[tag] == ((n, best[1], best[0]) if n else (0, 0.0, None))


def test_thresholds_are_stored_and_used(spark, tmp_path):
    model = LinearModel(["a", "b"], ["x", "y"], [1.0, 1.0], np.zeros((2, 2)), np.zeros(2), np.array([-1.0, np.inf]))
    loaded = bundle.load(spark, bundle.publish(spark, model, str(tmp_path), SETTINGS))
    assert loaded.thresholds.tolist() == [-1.0, np.inf]
    margins = spark.createDataFrame([([-1.0, 5.0],), ([-1.1, np.inf],), ([0.0, 0.1],)], "m array<double>")
    with_own, common = (predicted_tags(F.col("m"), model.classes, t) for t in (loaded.thresholds, None))
    assert [tuple(r) for r in margins.select(with_own, common).collect()] == [(["a"], ["b"]), (["b"], ["b"]), (["a"], ["b"])]


def word_model(tag, word):
    """Predicts ``tag`` for every text that holds ``word``."""
    return LinearModel([tag], [word], [1.0], np.array([[2.0]]), np.array([-1.0]))


def test_drafts_meet_the_questions_they_became(spark):
    at = lambda h: dt.datetime(2024, 1, 1, h, tzinfo=UTC)
    rows = [
        (1, 7, at(1), '{"question": "frob"}'), (2, 7, at(2), '{"question": "zork frob"}'), (3, 7, at(3), '{"question": ""}'),
        (4, 8, at(1), '{"question": "zork"}'), (5, 8, at(1), '{"question": "frob"}'), (5, 8, at(1), '{"question": "frob"}'),
        (6, 9, at(1), "{"), (7, None, at(1), '{"question": "zork"}'), (8, 10, at(1), '{"question": "zork"}'), (9, 11, at(23), '{"question": "frob"}'),
    ]
    requests = spark.createDataFrame(rows, "request_id long, question_id long, received_at timestamp, payload string")
    current = spark.createDataFrame([(7, "z|q|z"), (8, "z"), (9, "z"), (11, None)], "question_id long, tags string")
    trained = spark.createDataFrame([(8,), (8,)], "question_id long")
    compared = drafts.compare_tags(spark, requests, current, trained, word_model("z", "zork"), lexicon(spark, data_dir("sf0.001")))
    day = dt.date(2024, 1, 1)
    assert sorted(tuple(r) for r in compared.collect()) == [
        (7, 2, day, ["z"], ["z"], 1, 1.0, False), (8, 5, day, [], ["z"], 0, 0.0, True), (11, 9, day, [], [], 0, None, False),
    ]
    assert [tuple(r) for r in drafts.daily_agreement(compared).collect()] == [(day, 1, 1.0)]


def test_stream_goes_on_through_a_release(spark, tmp_path):
    lex = lexicon(spark, data_dir("sf0.001"))
    landing, bundles, out, cp = (str(tmp_path / x) for x in ("landing", "bundles", "out", "cp"))
    now = dt.datetime(2024, 1, 1, tzinfo=UTC)
    land = lambda rows: spark.createDataFrame(
        [(i, 1, None, now, p) for i, p in rows], "request_id long, client_id long, sent_at timestamp, received_at timestamp, payload string"
    ).write.mode("append").parquet(os.path.join(landing, "tag_requests.parquet"))
    run = lambda: jobs.serve_stream(spark, jobs.request_stream(spark, landing, batch_bytes=1), bundles, lex, out, cp)
    land([(1, '{"question": "zork"}'), (2, "{"), (2, "{")])
    with pytest.raises(bundle.IncompleteBundleError):
        run()
    old, new = dt.date(2023, 7, 31), dt.date(2024, 1, 31)
    bundle.publish(spark, word_model("old", "zork"), bundles, SETTINGS | {"as_of": old, "version": "v1"})
    broken = bundle.publish(spark, word_model("broken", "zork"), bundles, SETTINGS | {"version": "v2"})
    shutil.rmtree(os.path.join(broken, "classes"))
    run()
    bundle.publish(spark, word_model("new", "zork"), bundles, SETTINGS | {"as_of": new, "version": "v3"})
    land([(1, '{"question": "zork"}'), (3, '{"question": "Zork!"}'), (4, '{"question": "frob"}')])
    run()
    run()
    got = sorted(tuple(r) for r in jobs.served_requests(spark, out).select("request_id", "model_as_of", "tags").collect())
    assert got == [(1, old, ["old"]), (2, old, None), (3, new, ["new"]), (4, new, [])]
