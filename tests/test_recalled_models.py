"""A withdrawn model version leaves service and its answers are corrected, on small made-up models and requests."""

import datetime as dt
import os
import shutil

import pytest

from conftest import data_dir
from tagwright.plans import model_jobs, recalls
from tagwright.sources import bundle
from tagwright.sources.lexicon import load_lexicon


def day(d):
    return dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)


@pytest.fixture
def folder(spark, tmp_path):
    folder = str(tmp_path / "tables")
    os.mkdir(folder)
    for name in ("stop_words", "verb_lemmas", "verb_exceptions"):
        shutil.copyfile(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    zork, frob = '{"question": "zork"}', '{"question": "frob"}'
    came = [(1, 1, zork), (2, 2, zork), (3, 4, zork), (4, 5, zork), (5, 6, frob), (6, 7, "{"), (7, 7, None), (4, 5, zork)]
    write("tag_requests", [(i, 1, None, day(d), p) for i, d, p in came],
          "request_id long, client_id long, sent_at timestamp, received_at timestamp, payload string")
    # Version 3 has no classes, and 8 was published at the same time as 9.
    write("bundle_settings", [(5, day(2)), (9, day(4)), (8, day(4)), (3, day(6))], "version long, published_at timestamp")
    write("bundle_vocabulary", [(v, t, i, 1.0) for v in (3, 5, 8, 9) for i, t in enumerate(["frob", "zork"])],
          "version long, term string, term_index int, idf double")
    write("bundle_classes", [(v, t, i, -0.5) for v in (5, 8, 9) for i, t in enumerate("ab")],
          "version long, tag string, tag_index int, intercept double")
    coefficients = [(5, "a", "zork"), (8, "b", "zork"), (8, "b", "frob"), (9, "a", "zork"), (9, "b", "zork"), (9, "b", "frob")]
    write("bundle_coefficients", [(*c, 1.0) for c in coefficients], "version long, tag string, term string, coef double")
    return folder


def stored(spark, root):
    return {r.request_id: (r.version, r.tags) for r in recalls.answer_store(spark, root).read().collect()}


def changes(df):
    return {r.request_id: (r.tags_before, r.tags_after) for r in df.collect()}


def test_answers_of_a_withdrawn_version_are_corrected(spark, folder, tmp_path):
    work = str(tmp_path / "work")
    first = changes(recalls.recall_model_version(spark, folder, folder, work))
    assert first == {3: (["a", "b"], ["b"]), 4: (["a", "b"], ["b"])}
    answers = {2: (5, ["a"]), 3: (8, ["b"]), 4: (8, ["b"]), 5: (8, ["b"]), 6: (8, None), 7: (8, None)}
    assert stored(spark, os.path.join(work, "answers")) == answers
    assert {r.version for r in model_jobs.serve_latest_bundle(spark, folder).collect()} == {8}

    store, lex = recalls.answer_store(spark, os.path.join(work, "answers")), load_lexicon(spark, folder)
    requests = spark.read.parquet(os.path.join(folder, "tag_requests.parquet"))
    recall = lambda version: changes(recalls.recall(spark, requests, folder, lex, store, version))
    assert recall(9) == first and stored(spark, store.root) == answers
    # The replacement fails too: what it had corrected is corrected once more.
    assert recall(8) == {3: (["b"], ["a"]), 4: (["b"], ["a"]), 5: (["b"], [])}
    last = stored(spark, store.root)
    with pytest.raises(bundle.IncompleteBundleError):
        recall(5)
    assert stored(spark, store.root) == last and bundle.versions_in_service(spark, folder)[-1][1] == 5


def test_source_tables_stay_in_service_without_a_registry_of_their_own(spark, folder):
    assert len(changes(recalls.recall_model_version(spark, folder))) == 2
    assert bundle.versions_in_service(spark, folder)[-1][1] == 9
