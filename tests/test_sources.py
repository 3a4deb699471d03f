"""Readers and writers: strict schemas, the CSV hand-off, bundle completeness."""

import datetime as dt
import os
import shutil

import numpy as np
import pytest

from tagwright.operators.model import LinearModel
from tagwright.plans import model_jobs
from tagwright.plans.workspace import workspace
from tagwright.sources import bundle
from tagwright.sources.schemas import SchemaError, read_strict, QUESTION_POSTS
from tagwright.sources.snapshot import MissingSnapshotError, read_snapshot, write_snapshot


def test_csv_snapshot_round_trip(spark, sf001, tmp_path):
    snap = workspace(spark, sf001).snapshot()
    path = str(tmp_path / "csv")
    write_snapshot(snap, path, fmt="csv")
    with open(os.path.join(path, "notes.log"), "w") as f:
        f.write("not a data part\n")
    back = {r["question_id"]: r for r in read_snapshot(spark, path, fmt="csv").collect()}
    orig = {r["question_id"]: r for r in snap.collect()}
    assert back.keys() == orig.keys()
    for k, o in orig.items():
        b = back[k]
        for c in ("body", "title", "tags"):
            want = o[c]
            if want is not None:
                want = want.strip() or None
            got = b[c].strip() if b[c] is not None else None
            assert (got or None) == want, (k, c)
        assert b["answer_count"] == o["answer_count"] and b["score"] == o["score"]
        assert abs((b["creation_date"] - o["creation_date"]).total_seconds()) < 0.001


def test_csv_multiline_and_words(spark, tmp_path):
    # Made-up rows with newlines, quotes and the words null and nan.
    rows = [
        (1, 'line one\nline "two"\r\nthree', 1, dt.datetime(2023, 1, 1), "null", 5, "nan"),
        (2, "", 2, dt.datetime(2023, 1, 2), "a|b", 6, None),
    ]
    df = spark.createDataFrame(
        rows, "question_id long, body string, answer_count long, creation_date timestamp, tags string, score long, title string"
    )
    path = str(tmp_path / "csv")
    write_snapshot(df, path, fmt="csv")
    back = {r["question_id"]: r for r in read_snapshot(spark, path, fmt="csv").collect()}
    assert len(back) == 2
    assert back[1]["body"] == 'line one\nline "two"\r\nthree'
    assert back[1]["tags"] == "null" and back[1]["title"] == "nan"
    assert back[2]["body"] in (None, "")


def test_empty_snapshot_folder_fails(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    (tmp_path / "empty" / "marker.txt").write_text("x")
    with pytest.raises(MissingSnapshotError):
        read_snapshot(spark, str(tmp_path / "empty"), fmt="csv")


def test_strict_schema(spark, tmp_path):
    # Made-up question table with a mistyped score and no owner column.
    df = spark.createDataFrame(
        [(1, "t", "b", "a", 1, "high", 3, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 2))],
        "question_id long, title string, body string, tags string, answer_count long, score string, "
        "view_count long, creation_date timestamp, last_activity_date timestamp",
    )
    path = str(tmp_path / "question_posts.parquet")
    df.write.parquet(path)
    with pytest.raises(SchemaError) as err:
        read_strict(spark, path, QUESTION_POSTS)
    assert "score" in str(err.value) and "owner_user_id" in str(err.value)


def test_incomplete_bundle_is_refused(spark, tmp_path):
    model = LinearModel(["a", "b"], ["t1", "t2"], [1.0, 1.5], np.ones((2, 2)), np.array([np.inf, -0.5]))
    settings = {"as_of": dt.date(2024, 1, 31), "days": 600, "k": 2, "max_features": 2, "c": 1.0,
                "n_snapshot": 1, "n_labelled": 1, "n_train": 1, "n_test": 0, "n_classes": 2, "n_terms": 2}
    path = bundle.publish(spark, model, str(tmp_path / "bundles"), settings)
    loaded = bundle.load(spark, path)
    assert loaded.classes == ["a", "b"] and loaded.intercept[0] == np.inf
    assert np.array_equal(loaded.coef, model.coef)
    second = bundle.publish(spark, model, str(tmp_path / "bundles"), settings)
    assert second != path and bundle.latest_version(spark, str(tmp_path / "bundles")) in (path, second)
    shutil.rmtree(os.path.join(path, "coefficients"))
    with pytest.raises(bundle.IncompleteBundleError) as err:
        bundle.load(spark, path)
    assert "coefficients" in str(err.value)


def test_refresh_writes_new_versions(spark, sf0001):
    first = model_jobs.refresh_tag_model(spark, sf0001).first()
    second = model_jobs.refresh_tag_model(spark, sf0001).first()
    assert first["version"] != second["version"]
    assert first["n_train"] + first["n_test"] == first["n_labelled"]
    assert first["n_snapshot"] == workspace(spark, sf0001).snapshot().count()
