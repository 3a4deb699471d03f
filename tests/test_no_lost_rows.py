"""Requests survive any order of arrival, results follow their inputs, and long chains are one cluster."""

import os
import shutil

import pytest
from pyspark.sql import Window, functions as F

from conftest import data_dir
from tagwright.operators.graph import connected_components
from tagwright.plans import pipeline as pl, queries
from tagwright.streaming import jobs


@pytest.mark.parametrize("newest_first", [True, False])
def test_no_request_is_lost_in_any_order(spark, tmp_path, newest_first):
    table = spark.read.parquet(os.path.join(data_dir("sf0.01"), "tag_requests.parquet"))
    order = F.desc("received_at") if newest_first else F.asc("received_at")
    thirds = table.withColumn("part", F.ntile(3).over(Window.orderBy(order))).persist()
    source = str(tmp_path / "requests")
    for i in (1, 2, 3):
        thirds.where(F.col("part") == i).drop("part").coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(source)
    jobs.dedupe_stream(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    got = jobs.deduplicated(spark, str(tmp_path / "out"))
    assert got.count() == table.select("request_id").distinct().count()
    assert got.agg(F.sum("n_copies")).first()[0] == table.count()


def test_results_follow_a_changed_table(spark, tmp_path):
    folder = tmp_path / "tables"
    shutil.copytree(data_dir("sf0.001"), folder, copy_function=shutil.copyfile)
    folder.chmod(0o755)
    before = queries.lower_trim(spark, str(folder)).count()
    os.remove(folder / "question_posts.parquet")
    shutil.copyfile(os.path.join(data_dir("sf0.01"), "question_posts.parquet"), folder / "question_posts.parquet")
    spark.catalog.clearCache()
    assert queries.lower_trim(spark, str(folder)).count() > 2 * before


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    parts = connected_components(edges.union(spark.createDataFrame([(900, 901), (901, 900), (950, 950)], "a long, b long")))
    assert {r[0]: r[1] for r in parts.collect()} == {i: 0 for i in range(301)} | {900: 900, 901: 900}


def test_payloads_must_be_one_complete_object(spark):
    # Invented request payloads, most of them deliberately malformed.
    bad = ['{"question": "a"} trailing', '{"question": "a"}{"x": 1}', "{'question': 'a'}", '{"question": "a\nb"}', '{"question": "a"},"x":{"y":1}', "[1]"]
    rows = [(i, 1, None, None, p) for i, p in enumerate([*bad, '{"question": "fine"}'])]
    table = spark.createDataFrame(rows, "request_id long, client_id long, sent_at timestamp, received_at timestamp, payload string")
    got = {r.request_id: r.reason for r in pl.parse_requests(table).collect()}
    assert got == {i: "malformed_json" for i in range(len(bad))} | {len(bad): None}
