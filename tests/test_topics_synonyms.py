"""Topics and tag synonyms against plain statements of what they are."""

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tagwright.plans import queries, topics


def test_topics_part_texts_that_share_no_word(spark):
    draw = random.Random(3)
    words = ["ab", "cd", "ef", "gh", "ij", "kl"]
    texts = [" ".join(draw.choices(words[:3] if i % 2 else words[3:], k=30)) for i in range(200)] + ["", "unknown"]
    counts = topics.term_counts(spark.createDataFrame([(t,) for t in texts], "text string"), "text", words)
    found = topics.topic_terms(topics.fit_topics(counts, n_topics=2, seed=1))
    assert np.allclose(found.sum(axis=1), 1) and (found > 0).all()
    assert sorted(round(float(x)) for x in found[:, :3].sum(axis=1)) == [0, 1]
    assert np.abs(found[:, :3].sum(axis=1) - 0.5).min() > 0.45


def test_topic_shares_cover_every_training_text(spark, sf0001, tmp_path):
    got = topics.question_topics(spark, sf0001, n_topics=3, shares=str(tmp_path / "shares"))
    sums = got.groupBy("topic").agg(F.sum("probability").alias("p"), F.min("probability").alias("least")).collect()
    assert [r.topic for r in sorted(sums)] == [0, 1, 2] and all(abs(r.p - 1) < 1e-9 and r.least > 0 for r in sums)
    shares = {r.question_id: r.shares for r in spark.read.parquet(str(tmp_path / "shares")).collect()}
    assert set(shares) == {r.question_id for r in queries.combine_text(spark, sf0001).collect()}
    assert all(len(s) == 3 and min(abs(sum(s) - x) for x in (0, 1)) < 1e-6 for s in shares.values())
