"""Stored fits, registries of model versions and promotions, on small made-up models."""

import datetime as dt
import os
import random
import shutil

import numpy as np
import pytest

from conftest import data_dir
from tagwright.operators import model as mo
from tagwright.operators.passes import OtherFitError, PassLog, rows_id
from tagwright.plans import history, model_jobs
from tagwright.sources import bundle

SETTINGS = {"as_of": dt.date(2024, 1, 31), "days": 600, "k": 1, "max_features": 1, "c": 1.0, "n_snapshot": 1,
            "n_labelled": 1, "n_train": 1, "n_test": 0, "n_classes": 1, "n_terms": 1}


def test_a_stopped_fit_goes_on_where_it_was(spark, tmp_path, monkeypatch):
    draw = random.Random(1)
    rows = [(sorted(draw.sample(range(6), 3)), [draw.random() for _ in range(3)], [int(draw.random() < q) for q in (0.2, 0.5, 0)]) for _ in range(200)]
    train = spark.createDataFrame(rows, "idx array<int>, val array<double>, labels array<int>")
    fit = lambda log=None: mo.fit_one_vs_rest(train, ["a", "b", "c"], 6, log=log)
    read, whole = [], mo._partial_sums
    monkeypatch.setattr(mo, "_partial_sums", lambda *args: read.append(1) or whole(*args))
    coef, intercept, info = fit()
    passes = len(read)
    assert passes == info["passes"] > 6
    key, root = rows_id(train), str(tmp_path / "fit")
    with pytest.raises(model_jobs.Stopped):
        fit(model_jobs.StoppingLog(spark, root, key, stop_after=5))
    read.clear()
    log = PassLog(spark, root, key)
    again = fit(log)
    # The fifth pass was not stored, as every second one is.
    assert len(read) == passes - 4 and np.allclose(again[0], coef, atol=1e-6) and np.array_equal(again[1][2:], intercept[2:])
    assert (log.resumed_from >= again[2]["objective"]).all() and again[2]["objective"][2] == 0
    read.clear()
    fit(PassLog(spark, root, key))
    assert not read
    assert rows_id(train.repartition(3)) == key != rows_id(train.limit(199))
    with pytest.raises(OtherFitError):
        PassLog(spark, root, rows_id(train.limit(199)))


def test_latest_complete_version_of_a_registry_is_served(spark, tmp_path):
    folder = str(tmp_path / "tables")
    os.mkdir(folder)
    for name in ("stop_words", "verb_lemmas", "verb_exceptions"):
        shutil.copyfile(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))
    now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    payloads = ['{"question": "zork"}', '{"question": "frob"}', "{", '{"question": "<b>Zork</b> frob"}']
    requests = [(i, 1, None, now, p) for i, p in enumerate([*payloads, payloads[0]])] + [(0, 1, None, now, payloads[0])]
    write("tag_requests", requests, "request_id long, client_id long, sent_at timestamp, received_at timestamp, payload string")
    day = lambda d: dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)
    write("bundle_settings", [(5, day(3)), (9, day(3)), (7, day(2)), (11, day(9))], "version long, published_at timestamp")
    write("bundle_vocabulary", [(v, t, i, 1.0) for v in (5, 7, 9) for i, t in enumerate(["frob", "zork"])], "version long, term string, term_index int, idf double")
    classes = [(v, t, i, b) for v in (7, 9, 11) for t, i, b in (("z", 0, -0.5), ("all", 1, float("inf")), ("f", 1, -0.5), ("odd", 2, float("nan")))]
    write("bundle_classes", classes, "version long, tag string, tag_index int, intercept double")
    coefficients = [(v, *c) for v in (5, 9, 11) for c in (("z", "zork", 0.6), ("f", "frob", 2.0), ("f", "unknown", 9.0), ("gone", "zork", 9.0))]
    write("bundle_coefficients", coefficients, "version long, tag string, term string, coef double")
    got = {r.request_id: (r.version, r.tags) for r in model_jobs.serve_latest_bundle(spark, folder).collect()}
    assert got == {0: (9, ["z", "all"]), 1: (9, ["all", "f"]), 2: (9, None), 3: (9, ["all", "f"]), 4: (9, ["z", "all"])}
    shutil.rmtree(os.path.join(folder, "bundle_settings.parquet"))
    write("bundle_settings", [(5, day(3))], "version long, published_at timestamp")
    with pytest.raises(bundle.IncompleteBundleError):
        model_jobs.serve_latest_bundle(spark, folder)


def test_promoted_versions_are_loaded_before_newer_ones(spark, tmp_path):
    model = mo.LinearModel(["a"], ["x"], [1.0], np.zeros((1, 1)), np.zeros(1))
    old, new = (bundle.publish(spark, model, str(tmp_path), SETTINGS | {"version": v}) for v in ("v1", "v2"))
    assert bundle.resolve(spark, str(tmp_path)) == new
    bundle.promote(spark, old)
    assert bundle.resolve(spark, str(tmp_path)) == old
    bundle.promote(spark, new)
    assert bundle.resolve(spark, str(tmp_path)) == new


def test_only_models_that_do_no_worse_go_live(spark, tmp_path, monkeypatch):
    days = (dt.date(2019, 1, 1), dt.date(2023, 10, 31), dt.date(2023, 11, 30), dt.date(2024, 1, 31))
    scores = iter([0.5, 0.4, 0.5, 0.6, 0.5])
    monkeypatch.setattr(history, "agreement_on", lambda rows, model, classes: type("Fixed", (), {"f1": next(scores)}))
    bundles = str(tmp_path / "bundles")
    rows = [tuple(r) for r in history.gated_model_refresh(spark, data_dir("sf0.001"), days, bundles).collect()]
    assert rows[0] == (days[0], 0, None, None, False, None)
    assert [r[2:] for r in rows[1:]] == [(0.5, None, True, days[1]), (0.4, 0.5, False, days[1]), (0.6, 0.5, True, days[3])]
    assert bundle.load(spark, bundle.resolve(spark, bundles)).info["settings"]["as_of"] == days[3]
