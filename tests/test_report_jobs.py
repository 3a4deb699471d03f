"""Places, lag percentiles, session settings and request reports against plain-Python counts."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagwright.operators.ranking import with_place
from tagwright.plans import model_jobs, reports
from tagwright.plans.workspace import workspace


@pytest.fixture
def setting(spark):
    """Set session settings for one test."""
    names = []

    def put(name, value):
        names.append(name)
        spark.conf.set(name, value)

    yield put
    for name in names:
        spark.conf.unset(name)


def test_places_follow_the_whole_order(spark):
    df = spark.range(0, 500, 1, 7).select("id", (F.col("id") * 37 % 11).alias("x"))
    got = {r["id"]: r["rank"] for r in with_place(df, [F.desc("x"), F.asc("id")]).collect()}
    order = sorted(range(500), key=lambda i: (-(i * 37 % 11), i))
    assert got == {i: n for n, i in enumerate(order, 1)}
    assert with_place(df.limit(0), [F.asc("id")]).count() == 0


def test_lag_percentiles_with_one_busy_client(spark):
    lag = F.when(F.col("id") % 50 == 0, F.col("id") * 3.25).otherwise(F.col("id") * 7919 % 2500 / 1000)
    client = F.when(F.col("id") % 10 == 0, F.col("id") % 30).otherwise(501)
    rows = spark.range(0, 5000, 1, 4).select(client.alias("client_id"), F.lit("2024-01-05").cast("date").alias("day"), lag.alias("lag"))
    lags = defaultdict(list)
    for r in rows.collect():
        lags[r["client_id"]].append(r["lag"])
    got = {r["client_id"]: tuple(r)[2:] for r in reports.lag_percentiles(rows).collect()}
    assert got.keys() == lags.keys()
    for client_id, own in lags.items():
        own.sort()
        at = lambda q: own[math.ceil(q * len(own)) - 1]
        assert got[client_id] == (len(own), at(0.5), at(0.95), sum(x > 3600 for x in own))


def test_jobs_follow_session_settings(spark, sf0001, setting):
    assert workspace(spark, sf0001).params.days == 600
    setting("spark.tagwright.days", "90")
    setting("spark.tagwright.as_of", "2023-06-30")
    params = workspace(spark, sf0001).params
    assert (params.days, params.as_of.isoformat(), params.score_above) == (90, "2023-06-30", 3)
    assert sum(r["n_kept"] for r in reports.top_askers(spark, sf0001).collect()) > 0
    setting("spark.tagwright.score_above", "1000000")
    assert sum(r["n_kept"] for r in reports.top_askers(spark, sf0001).collect()) == 0


def test_questions_can_come_from_a_catalog_table(spark, sf0001, setting):
    workspace(spark, sf0001).questions().where("owner_user_id = 10000001").createOrReplaceTempView("busy_asker")
    setting("spark.tagwright.question_posts", "busy_asker")
    asked = spark.table("busy_asker").select("question_id").distinct().count()
    assert [(r["owner_user_id"], r["n_questions"], r["share"]) for r in reports.top_askers(spark, sf0001).collect()] == [
        (10000001, asked, 1.0)
    ]


def test_request_reports_equal_plain_counts(spark, sf0001):
    parsed = {r["request_id"]: r for r in workspace(spark, sf0001).parsed_requests().collect()}
    hours = Counter((r["client_id"], r["received_at"].replace(minute=0, second=0, microsecond=0)) for r in parsed.values())
    got = reports.request_volume_by_client_hour(spark, sf0001).collect()
    assert {(r["client_id"], r["hour"]): r["n_requests"] for r in got} == hours
    assert sum(r["n_valid"] for r in got) == sum(r["valid"] for r in parsed.values())

    day = F.to_date("received_at").alias("day")
    days = {r["request_id"]: r["day"] for r in workspace(spark, sf0001).parsed_requests().select("request_id", day).collect()}
    valid = Counter(days[i] for i, r in parsed.items() if r["valid"])
    tagged = model_jobs.predict_tags_cleaned(spark, sf0001).collect()
    per_tag = Counter((days[r["request_id"]], t) for r in tagged for t in r["tags"] or ())
    got = reports.predicted_tag_volume_daily(spark, sf0001).collect()
    assert {(r["day"], r["tag"]): (r["n_requests"], r["share"]) for r in got} == {k: (n, n / valid[k[0]]) for k, n in per_tag.items()}
