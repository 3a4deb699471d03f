"""Joins with totals per key, where few keys hold most rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagwright.operators.graph import connected_components
from tagwright.operators.hot_keys import join_totals


@pytest.mark.parametrize("how", ["inner", "left"])
def test_common_keys_are_dealt_without_loss(spark, how):
    # Key 0 holds a third of the rows, some rows have no key, and every row comes twice.
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 != 1, F.col("id") % 40)
    rows = spark.range(3000).select(key.alias("k"), (F.col("id") % 1500).alias("x"))
    totals = rows.groupBy("k").agg(F.count("*").alias("n"), F.max("x").alias("top")).where("k % 2 = 0")
    plain = {r["k"]: (r["n"], r["top"]) for r in totals.collect()}
    own = [(r["k"], r["x"]) for r in rows.collect()]
    want = Counter((k, x, *plain.get(k, (None, None))) for k, x in own if how == "left" or k in plain)
    got = join_totals(rows, totals, "k", 3000, how, least_rows=10)
    assert got.columns == ["k", "x", "n", "top"]
    assert Counter(map(tuple, got.collect())) == want


def test_rows_of_a_common_key_meet_in_no_single_task(spark):
    # Small tables would be broadcast, and small tasks joined into one.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = spark.range(0, 20000, 1, 4).select(F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(-1).alias("k"), F.col("id").alias("x"))
        totals = rows.groupBy("k").agg(F.count("*").alias("n"))
        joined = join_totals(rows, totals, "k", 20000, least_rows=100).where("k = -1")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sum(sizes) == 6667 and max(sizes) < 6667 / 2


def test_components_around_hubs(spark):
    # A hub with a larger number than its 30,000 neighbours, one with a smaller, and a link between two leaves.
    stars = [spark.range(1, 30001).select("id", F.lit(10**6).alias("b")), spark.range(40001, 70001).select(F.lit(40000).alias("a"), "id")]
    edges = stars[0].toDF("a", "b").union(stars[1].toDF("a", "b"))
    got = connected_components(edges).groupBy("component").count().collect()
    assert {tuple(r) for r in got} == {(1, 30001), (40000, 30001)}
    linked = connected_components(edges.union(spark.createDataFrame([(500, 50000)], "a long, b long")))
    assert [tuple(r) for r in linked.groupBy("component").count().collect()] == [(1, 60002)]
