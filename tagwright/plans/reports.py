"""Analytical reports over the question export and the request log.

All are plain aggregations over current question versions or parsed requests:
map-side partial aggregation before every shuffle, no per-row Python, and
top-k per group by window over pre-aggregated counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import tags as tf
from ..operators import select as se
from ..operators.ranking import with_place
from . import pipeline as pl
from .workspace import workspace


def _month(c) -> F.Column:
    return F.trunc(F.to_date(c), "month")


def _question_tags(current: DataFrame, *extra: str) -> DataFrame:
    """(question_id, tag, extra...) with tags distinct within each question."""
    return current.select("question_id", *extra, F.explode(tf.distinct_tags(F.col("tags"))).alias("tag"))


def tag_counts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    cur = workspace(spark, folder).current("tags", "creation_date")
    qt = _question_tags(cur, "creation_date")
    return qt.groupBy(_month("creation_date").alias("month"), "tag").agg(F.count(F.lit(1)).alias("n_questions"))


def rising_tags(spark: SparkSession, folder: str) -> DataFrame:
    """All tags used lately, by growth: the three months up to the reference date against the three before."""
    this = F.lit(workspace(spark, folder).params.as_of.replace(day=1))
    used = lambda first, last: F.sum(
        F.when(F.col("month").between(F.add_months(this, first), F.add_months(this, last)), F.col("n_questions")).otherwise(0)
    )
    agg = tag_counts_by_month(spark, folder).groupBy("tag").agg(used(-2, 0).alias("recent"), used(-5, -3).alias("prior"))
    grown = agg.where("recent > 0 OR prior > 0").withColumn("growth", (F.col("recent") + 1) / (F.col("prior") + 1))
    ranked = with_place(grown, [F.desc("growth"), F.desc("recent"), F.asc("tag")])
    return ranked.select("tag", F.col("recent").cast("long"), F.col("prior").cast("long"), "growth", F.col("rank").cast("int"))


def _kept(p: pl.Params) -> F.Column:
    """1 for a current version that the snapshot holds, else null."""
    return F.when(se.is_good(p.answers_above, p.score_above) & se.is_recent(p.as_of, p.days), 1)


def answered_rate_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    cur = ws.current("tags", "answer_count", "score", "creation_date").withColumn("kept", _kept(ws.params))
    qt = _question_tags(cur, "answer_count", "score", "kept")
    agg = qt.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_questions"),
        F.count(F.when(F.col("answer_count") > 0, 1)).alias("n_answered"),
        F.avg("score").alias("mean_score"),
        F.count("kept").alias("n_kept"),
    )
    return agg.select(
        "tag", "n_questions", "n_answered", (F.col("n_answered") / F.col("n_questions")).alias("answered_share"), "mean_score", "n_kept"
    )


def top_askers(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty askers with the most questions; one pass counts each asker's questions and everyone's."""
    ws = workspace(spark, folder)
    cur = ws.current("owner_user_id", "answer_count", "score", "creation_date").withColumn("kept", _kept(ws.params))
    per = cur.rollup("owner_user_id").agg(
        F.grouping("owner_user_id").alias("everyone"),
        F.count(F.lit(1)).alias("n_questions"),
        F.count(F.when(F.col("answer_count") > 0, 1)).alias("n_answered"),
        F.count("kept").alias("n_kept"),
    )
    order = [F.desc("n_questions"), F.asc("owner_user_id")]
    top = per.where("everyone = 1 OR owner_user_id IS NOT NULL").orderBy(F.desc("everyone"), *order).limit(21)
    total = F.max(F.when(F.col("everyone") == 1, F.col("n_questions"))).over(Window.partitionBy())
    return top.withColumn("total", total).where("everyone = 0").select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "owner_user_id",
        "n_questions",
        "n_answered",
        "n_kept",
        (F.col("n_questions") / F.col("total")).alias("share"),
    )


def owner_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Each asker's three most used tags.

    Counts are pre-aggregated per (owner, tag) before the per-owner ranking, so a
    very active asker contributes one row per distinct tag, not per question.
    """
    cur = workspace(spark, folder).current("owner_user_id", "tags").where(F.col("owner_user_id").isNotNull())
    qt = _question_tags(cur, "owner_user_id")
    n = qt.groupBy("owner_user_id", "tag").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("owner_user_id").orderBy(F.desc("n"), F.asc("tag"))
    return n.withColumn("rank", F.row_number().over(w).cast("int")).where("rank <= 3").select("owner_user_id", "rank", "tag", "n")


def request_volume_by_client_hour(spark: SparkSession, folder: str) -> DataFrame:
    req = workspace(spark, folder).parsed_requests()
    agg = req.groupBy("client_id", F.date_trunc("hour", "received_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count(F.when(F.col("valid"), 1)).alias("n_valid")
    )
    return agg.withColumn("valid_share", F.col("n_valid") / F.col("n_requests"))


def predicted_tag_volume_daily(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Requests per day and predicted tag, and their share of the day's valid requests.

    Every request is scored once.  Beside its tags each valid one also counts for a null tag,
    whose count is the day's number of valid requests.
    """
    from .model_jobs import scored_requests

    scored = scored_requests(spark, folder, "fixed", model_path, carry=("received_at",)).where("tags IS NOT NULL")
    day, no_tag = F.to_date("received_at").alias("day"), F.array(F.lit(None).cast("string"))
    n = scored.select(day, F.explode(F.concat(no_tag, "tags")).alias("tag")).groupBy("day", "tag").agg(F.count("*").alias("n_requests"))
    valid = F.max(F.when(F.col("tag").isNull(), F.col("n_requests"))).over(Window.partitionBy("day"))
    return n.withColumn("share", F.col("n_requests") / valid).where("tag IS NOT NULL")


def _top_tag_scores(ws) -> DataFrame:
    top = ws.top_list()
    cur = ws.current("score", "tags").where(F.col("score").isNotNull())
    return cur.select("score", F.explode(tf.keep_tags(tf.distinct_tags(F.col("tags")), top)).alias("tag"))


def tag_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of score per top tag.

    ``percentile_disc`` keeps a value -> count map per group (scores repeat a lot),
    merged map-side before the shuffle.
    """
    s = _top_tag_scores(workspace(spark, folder))
    return s.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY score)").cast("long").alias("p50"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY score)").cast("long").alias("p90"),
    )


def approx_score_quantiles_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Score quantiles per top tag from mergeable Greenwald-Khanna summaries (rank error < 1%)."""
    s = _top_tag_scores(workspace(spark, folder))
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], 1000)
    agg = s.groupBy("tag").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("tag", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def recency_window_sizes(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    p = ws.params
    cur = ws.current("answer_count", "score", "creation_date")
    quality = (F.col("answer_count") > p.answers_above) & (F.col("score") > p.score_above)
    aggs = []
    windows = (30, 90, 180, 365, 600, 1000)
    for d in windows:
        recent = F.col("creation_date") >= F.lit(se.recency_cut(p.as_of, d))
        aggs.append(F.count(F.when(recent, 1)).alias(f"r{d}"))
        aggs.append(F.count(F.when(recent & quality, 1)).alias(f"k{d}"))
    row = cur.agg(*aggs).first()
    return spark.createDataFrame([(d, row[f"r{d}"], row[f"k{d}"]) for d in windows], "days int, n_recent bigint, n_kept bigint")


def new_tags_by_month(spark: SparkSession, folder: str) -> DataFrame:
    cur = workspace(spark, folder).current("tags", "creation_date")
    first = _question_tags(cur, "creation_date").groupBy("tag").agg(_month(F.min("creation_date")).alias("month"))
    per = first.groupBy("month").agg(F.count(F.lit(1)).alias("n_new"))
    # One row per month: the running total is a window over a few dozen rows.
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select("month", "n_new", F.sum("n_new").over(w).cast("long").alias("n_total"))


def approx_distinct_tags_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tags per month from mergeable theta sketches: exact up to 16,000 tags, then within a few percent."""
    cur = workspace(spark, folder).current("tags", "creation_date")
    qt = cur.select(_month("creation_date").alias("month"), F.explode(tf.split_tags(F.col("tags"))).alias("tag"))
    sketch = F.theta_sketch_agg(F.concat(F.lit("#"), "tag"), 14)  # a sketch leaves out empty strings
    return qt.groupBy("month").agg(F.theta_sketch_estimate(sketch).cast("long").alias("n_tags_est"))


def approx_top_terms(spark: SparkSession, folder: str, support: float = 0.001, error: float = 0.00005) -> DataFrame:
    """Heavy-hitter tokens of all normalised snapshot text, from mergeable per-partition summaries.

    Reports every token whose count reaches ``support * N``; estimates are upper
    bounds within ``error * N`` of the true count (see ``operators.sketches``).
    """
    from ..operators.sketches import counters_for, heavy_hitters
    from ..operators.text import body_text, title_text, with_tokens

    ws = workspace(spark, folder)
    lex = ws.lexicon()
    staged = with_tokens(with_tokens(ws.snapshot(), title_text(F.col("title")), "tt", lex), body_text(F.col("body")), "bt", lex)
    tokens = staged.select(F.concat("tt", "bt").alias("tokens"))
    return heavy_hitters(tokens, "tokens", support, counters_for(error))


def request_latency_by_client_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per client and UTC day of arrival: how long requests took to arrive.

    One row per client and day with at least one request that has a send time
    (re-deliveries count once).  lag is received_at - sent_at in seconds; p50
    and p95 are nearest-rank percentiles (the value at position ceil(q * n) of
    the sorted lags); n_late counts lags above one hour.  A client whose p95
    drifts upward has a clock or network problem before its requests start to be
    dropped as late.
    """
    req = workspace(spark, folder).requests().dropDuplicates(["request_id"]).where(F.col("sent_at").isNotNull())
    lag = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / 1_000_000
    return lag_percentiles(req.select("client_id", F.to_date("received_at").alias("day"), lag.alias("lag")))


def lag_percentiles(lags: DataFrame) -> DataFrame:
    """n_requests, p50_lag_seconds, p95_lag_seconds and n_late for each (client_id, day) of ``lags``.

    A busy client's lags are never together in one task: they are counted by value, then by
    whole second; only the seconds that hold a percentile are looked into, and a second has
    at most a million values.
    """
    key = ["client_id", "day"]
    values = lags.groupBy(*key, "lag").agg(F.count("*").alias("n")).withColumn("second", F.floor("lag"))
    late = F.sum(F.when(F.col("lag") > 3600, F.col("n")).otherwise(0)).alias("late")
    seconds = values.groupBy(*key, "second").agg(F.sum("n").alias("n"), late)
    of_day = Window.partitionBy(*key)
    counted = seconds.select(
        *key,
        "second",
        (F.sum("n").over(of_day.orderBy("second")) - F.col("n")).alias("before"),
        F.col("n").alias("here"),
        F.sum("n").over(of_day).alias("n_requests"),
        F.sum("late").over(of_day).alias("n_late"),
    )
    wanted = counted.withColumn("q", F.explode(F.array(F.lit(0.5), F.lit(0.95))))
    wanted = wanted.withColumn("place", F.ceil(F.col("q") * F.col("n_requests")) - F.col("before")).where("place > 0 AND place <= here")
    in_second = Window.partitionBy(*key, "second", "q").orderBy("lag")
    reached = values.join(wanted, [*key, "second"]).withColumn("up_to", F.sum("n").over(in_second)).where("up_to >= place")
    percentile = lambda q: F.min(F.when(F.col("q") == q, F.col("lag")))
    return reached.groupBy(*key).agg(
        F.max("n_requests").alias("n_requests"),
        percentile(0.5).alias("p50_lag_seconds"),
        percentile(0.95).alias("p95_lag_seconds"),
        F.max("n_late").alias("n_late"),
    )
