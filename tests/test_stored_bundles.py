"""Requests are scored by stored bundles, every publication is a new version, and streams can be resumed."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tagwright.plans import model_jobs
from tagwright.plans.workspace import workspace
from tagwright.sources import bundle
from tagwright.streaming import queries as streams

REQUEST_TABLES = ("tag_requests", "stop_words", "verb_lemmas", "verb_exceptions")


def copy_tables(folder, names):
    folder.mkdir()
    for name in names:
        shutil.copyfile(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), folder / f"{name}.parquet")
    return str(folder)


def rows(df):
    return sorted((r.request_id, r.tags) for r in df.collect())


def test_stored_bundle_scores_without_questions(spark, tmp_path):
    source = data_dir("sf0.001")
    model_jobs.publish_model_bundle(spark, source)
    first = workspace(spark, source).published("trained")
    model_jobs.train_tag_model(spark, source)
    second = workspace(spark, source).published("trained")
    versions = os.path.dirname(second)
    assert first < second and bundle.resolve(spark, versions) == second and bundle.resolve(spark, first) == first

    folder = copy_tables(tmp_path / "requests", REQUEST_TABLES)
    want = rows(model_jobs.predict_tags_trained(spark, source))
    assert rows(model_jobs.predict_tags_trained(spark, folder, versions)) == want
    work = str(tmp_path / "run")
    cleaned = rows(model_jobs.predict_tags_cleaned(spark, folder, first))
    for _ in range(2):
        assert rows(streams.predict_tags_stream(spark, folder, first, work)) == cleaned
    with pytest.raises(bundle.IncompleteBundleError):
        model_jobs.predict_tags_trained(spark, folder, str(tmp_path))


def test_nothing_to_learn_is_an_error(spark, tmp_path):
    folder = copy_tables(tmp_path / "untagged", REQUEST_TABLES)
    posts = spark.read.parquet(os.path.join(data_dir("sf0.001"), "question_posts.parquet"))
    posts.withColumn("tags", F.lit(None).cast("string")).write.parquet(os.path.join(folder, "question_posts.parquet"))
    for job in (model_jobs.train_tag_model, model_jobs.publish_model_bundle, model_jobs.refresh_tag_model):
        with pytest.raises(ValueError, match="no labelled row"):
            job(spark, folder)
